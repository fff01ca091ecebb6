"""HyperMinHash sketches over word shingles (Yu and Weber, IEEE TKDE 34(1), 2022).

Each shingle is hashed to one of `BUCKETS` buckets. A bucket stores its minimum hash in 16 bits: the
leading zero count and the `MANTISSA_BITS` bits after the leading one. An empty bucket holds 0.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from viewmill.llm.arrays import (
    group_rows,
    hash_rows,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sort_rows,
)
from viewmill.llm.chunks import Chunk, hash_strings, split_on_whitespace

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits used, chosen so that a double represents the value exactly.
_VALUE_BITS = 52
# LSH bands are as long as possible without exceeding this miss rate for pairs at the threshold.
_FALSE_NEGATIVE_RATE = 1e-5


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a chunk. Those of text ``i`` start at ``offsets[i]``.

    ``words`` has one column per shingle position, holding indices into ``hashes``.
    """

    words: list[np.ndarray]
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, chunk: Chunk, width: int) -> Self:
        """Build ASCII-lowercased word shingles, padding short non-empty texts to ``width``."""
        tokens = split_on_whitespace(chunk.lower())
        padding = np.where(tokens.counts > 0, np.maximum(width - tokens.counts, 0), 0)
        codes = np.insert(tokens.codes + 1, np.repeat(tokens.offsets[1:], padding), 0)
        counts = np.maximum(tokens.counts + padding - width + 1, 0)
        doc_idx = lengths_to_segment_ids(counts)
        starts = concat_ranges(lengths_to_offsets(tokens.counts + padding)[:-1], counts)
        order, group_starts = sort_rows(
            [doc_idx, *(codes[pos:][starts] for pos in range(width))]
        )
        distinct_idx = order[group_starts]
        words = [codes[pos:][starts[distinct_idx]] for pos in range(width)]
        hashes = np.insert(hash_strings(tokens.vocabulary), 0, 0)
        return cls(
            words,
            hashes,
            lengths_to_offsets(
                np.bincount(doc_idx[distinct_idx], minlength=len(chunk))
            ),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each text."""
        return np.diff(self.offsets)

    def names(self) -> np.ndarray:
        """Return a chunk-local ID for each shingle, shared if and only if shingles are equal."""
        return group_rows(self.words)[1]

    def registers(self) -> np.ndarray:
        """Return each text's sketch as a row of `BUCKETS` registers."""
        return sketch(
            hash_rows(*(self.hashes[column] for column in self.words)), self.sizes
        )


def sketch(hashes: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Compute each set's registers from the concatenated hashes of all sets."""
    empty_value = 2**_VALUE_BITS
    register_idx = lengths_to_segment_ids(set_sizes) * BUCKETS + (
        hashes >> 64 - BUCKET_BITS
    ).view(np.int64)
    min_hashes = np.full(len(set_sizes) * BUCKETS, empty_value, np.uint64)
    np.minimum.at(min_hashes, register_idx, hashes & empty_value - 1 | 1)
    fraction, exponent = np.frexp(min_hashes.astype(float))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = (_VALUE_BITS + 1 - exponent) << MANTISSA_BITS | mantissa
    return registers.astype(np.uint16).reshape(-1, BUCKETS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and number of buckets used for each pair of non-empty sets.

    Registers can collide when different minima quantize to the same floating-point value. The
    estimate is corrected by subtracting the expected number of collisions for these set sizes.
    """
    num_used = np.count_nonzero(left | right, axis=1)
    num_matching = num_used - np.count_nonzero(left != right, axis=1)
    load = (left_sizes + right_sizes) / BUCKETS
    size_balance = left_sizes / BUCKETS * right_sizes / BUCKETS / load**2
    prob_at_least_two = -np.expm1(-load) - load * np.exp(-load)
    expected_collisions = (
        BUCKETS
        * size_balance
        * prob_at_least_two
        / (2**MANTISSA_BITS * 2 * math.log(2))
    )
    return (num_matching - expected_collisions) / (
        num_used - expected_collisions
    ), num_used


def choose_band_length(threshold: float) -> int:
    """Return the number of registers per LSH band for a similarity threshold."""
    lengths = range(BUCKETS, 1, -1)
    return next(
        (
            n
            for n in lengths
            if (1 - threshold**n) ** (BUCKETS // n) <= _FALSE_NEGATIVE_RATE
        ),
        1,
    )


def compute_band_keys(registers: np.ndarray, band_length: int) -> np.ndarray:
    """Hash each LSH band of each sketch.

    Short texts leave most buckets empty and would all collide on all-zero bands. Sketches are
    therefore densified: each empty bucket copies the first non-empty bucket in its own fixed random
    probe sequence (Shrivastava, ICML 2017).
    """
    bucket_ids = np.arange(BUCKETS)
    probe_order = np.argsort(
        hash_rows(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS), axis=0
    )
    densified = registers * np.int64(BUCKETS) + bucket_ids
    row, bucket = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe in probe_order:
        source = probe[bucket]
        is_filled = registers[row, source] != 0
        densified[row[is_filled], bucket[is_filled]] = densified[
            row[is_filled], source[is_filled]
        ]
        row, bucket = row[~is_filled], bucket[~is_filled]
    num_bands = BUCKETS // band_length
    band_columns = (
        densified[:, pos : num_bands * band_length : band_length]
        for pos in range(band_length)
    )
    return hash_rows(*band_columns, bucket_ids[:num_bands]).view(np.int64)
