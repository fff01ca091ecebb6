"""Reduces allocation overhead and memory use in Python workers, which Spark reuses across tasks."""

import ctypes
import platform

import pyarrow as pa

# glibc mallopt parameter IDs for M_TRIM_THRESHOLD and M_MMAP_THRESHOLD.
_TRIM_THRESHOLD, _MMAP_THRESHOLD = -1, -3


def reuse_freed_memory() -> None:
    """Retain up to 256 MB of freed memory in this process for reuse by NumPy and Arrow arrays.

    By default the allocator returns each freed array of a few megabytes to the OS, so tasks that
    allocate thousands of them spend more time on page faults than on computation.
    """
    if libc := _load_glibc():
        libc.mallopt(_MMAP_THRESHOLD, 32 * 2**20)
        libc.mallopt(_TRIM_THRESHOLD, 256 * 2**20)
        pa.set_memory_pool(pa.system_memory_pool())


def release_freed_memory() -> None:
    """Return freed memory to the OS so that peak usage does not accumulate across steps."""
    if libc := _load_glibc():
        libc.malloc_trim(0)


def _load_glibc() -> ctypes.CDLL | None:
    return ctypes.CDLL(None) if platform.libc_ver()[0] == "glibc" else None
