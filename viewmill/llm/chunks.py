"""Process each partition's text in chunks of a few megabytes and tokenize it into words."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewmill.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    lengths_to_segment_ids,
    concat_ranges,
    batch_slices,
)
from viewmill.llm.memory import release_freed_memory, reuse_freed_memory

CHUNK_BYTES = 4 * 2**20

# Minimum size counted per row, which caps the number of rows in a chunk.
_ROW_BYTES = 512

Columns = Mapping[str, Any]


@dataclass(frozen=True)
class Chunk:
    """A record batch with its texts concatenated in ``data``; text ``i`` starts at ``offsets[i]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        """Create a chunk from a record batch whose ``text`` column has no nulls."""
        texts = batch["text"].cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(batch, data, offsets - offsets[0])

    def __len__(self) -> int:
        return self.rows.num_rows

    def __getitem__(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy(zero_copy_only=False)

    def lower(self) -> Self:
        """Return a copy with the ASCII letters in ``data`` lowercased."""
        return replace(
            self, data=self.data + (self.data - ord("A") < 26) * np.uint8(32)
        )


@dataclass(frozen=True)
class TokenizedChunk:
    """Dictionary-encoded words: ``codes`` index ``vocabulary``; text ``i`` starts at ``offsets[i]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, consistent across chunks."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of each word n-gram. N-grams never span texts."""
        window_counts = np.maximum(self.counts - window_size + 1, 0)
        return lengths_to_segment_ids(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )

    def joined(self, selection: np.ndarray, word_counts: np.ndarray) -> pa.Array:
        """Join the selected words with single spaces, in groups sized by ``word_counts``."""
        words = self.vocabulary.take(self.codes[selection])
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(word_counts), words
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", words.type))


def split_on_whitespace(chunk: Chunk) -> TokenizedChunk:
    """Tokenize on ASCII whitespace: space and the characters from tab to carriage return."""
    return _split_by_mask(
        chunk, (chunk.data != ord(" ")) & (chunk.data - ord("\t") > 4)
    )


def split_lowercase(chunk: Chunk, categories: str) -> TokenizedChunk:
    """Tokenize into lowercased runs of characters from the given major Unicode categories.

    The texts must be valid UTF-8.
    """

    def in_categories(points: Iterable[int]) -> np.ndarray:
        return np.array(
            [unicodedata.category(chr(p))[0] in categories for p in points], bool
        )

    word_mask = in_categories(range(256)).take(chunk.data)
    non_ascii_indices = np.flatnonzero(chunk.data >= 0x80)
    utf8_bytes = chunk.data[non_ascii_indices]
    points, inverse = np.unique(
        code_points(utf8_bytes.tobytes().decode()), return_inverse=True
    )
    word_mask[non_ascii_indices] = in_categories(points)[inverse][
        np.cumsum(utf8_bytes >= 0xC0) - 1
    ]

    words = _split_by_mask(chunk, word_mask)
    lowered = pc.utf8_lower(
        words.vocabulary.cast(pa.large_string())
    ).dictionary_encode()
    return TokenizedChunk(
        lowered.indices.to_numpy()[words.codes], lowered.dictionary, words.offsets
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from named arrays or lists."""
    return pa.RecordBatch.from_pydict(dict(columns), schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[Chunk], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    together: str | None = None,
) -> DataFrame:
    """Apply ``func`` to chunks of about ``chunk_bytes`` of text and return the rows it yields.

    Texts are never split. Consecutive rows with the same value in the ``together`` column stay in
    the same chunk.
    """
    result_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for batch in _rebatch(batches, chunk_bytes, together):
            for columns in func(Chunk.of(batch)):
                yield record_batch(columns, result_schema)
        release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def _rebatch(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, together: str | None
) -> Iterator[pa.RecordBatch]:
    """Regroup Spark's batches by byte size, carrying each trailing chunk into the next batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch]) if pending else batch
        boundaries = np.arange(batch.num_rows + 1)
        if together:
            boundaries = boundaries[
                np.append(run_start_mask(batch[together].to_numpy()), True)
            ]
        row_sizes = np.maximum(pc.binary_length(batch["text"]).to_numpy(), _ROW_BYTES)
        slices = batch_slices(
            np.diff(lengths_to_offsets(row_sizes)[boundaries]), chunk_bytes
        )
        *full_chunks, last_chunk = (
            batch[boundaries[s.start] : boundaries[s.stop]] for s in slices
        )
        yield from full_chunks
        pending = [last_chunk]
    yield from pending


def _split_by_mask(chunk: Chunk, word_mask: np.ndarray) -> TokenizedChunk:
    is_word_start = word_mask.copy()
    is_word_start[1:] &= ~word_mask[:-1]
    text_starts = chunk.offsets[chunk.offsets < len(word_mask)]
    is_word_start[text_starts] = word_mask[text_starts]
    word_bytes = chunk.data[word_mask]
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[word_mask]), len(word_bytes))
    )
    encoded = words.dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(is_word_start), chunk.offsets)
    return TokenizedChunk(encoded.indices.to_numpy(), encoded.dictionary, offsets)
