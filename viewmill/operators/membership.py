"""Bloom filtering of a large table by the keys of a smaller one, without shuffling the large one."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 12
# Each block is an 80-byte row, so this caps the broadcast at 40 MB.
_MAX_BLOCKS = 2**19

# The number of keys at which the largest filter still has a false positive rate of only 1%.
FILTER_CAPACITY = 48 * _MAX_BLOCKS


def possibly_among(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], wanted_count: int
) -> DataFrame:
    """Return all rows whose key is in ``wanted``, plus a few false positives.

    ``wanted_count`` is the approximate number of keys, used to size the Bloom filter.
    """
    return _apply_bloom_filter(rows, wanted, keys, wanted_count, passing=True)


def split_by_keys(
    rows: DataFrame, wanted: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against a materialized table.

    Only the possible matches need to be shuffled for a join. The filter size is capped; exceeding
    its capacity only increases the false positive rate.
    """
    count = wanted.count()
    return possibly_among(rows, wanted, keys, count), _apply_bloom_filter(
        rows, wanted, keys, count, False
    )


def anti_join_keys(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose ``key`` is not in the materialized ``excluded`` table.

    If the keys fit in a Bloom filter, ``rows`` is scanned twice and only candidates are shuffled.
    """
    count = excluded.count()
    join_condition = col(f"kept.{key}") == col(f"unwanted.{key}")

    def anti_join(frame: DataFrame) -> DataFrame:
        return frame.alias("kept").join(
            excluded.alias("unwanted"), join_condition, "left_anti"
        )

    if count > FILTER_CAPACITY:
        return anti_join(rows)
    candidates, unmatched = (
        _apply_bloom_filter(rows, excluded, [key], count, passing)
        for passing in (True, False)
    )
    return unmatched.union(anti_join(candidates))


def _apply_bloom_filter(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    wanted_count: int,
    passing: bool,
) -> DataFrame:
    """Return the rows that pass a blocked Bloom filter, or those that fail if ``passing`` is False.

    The filter is a DataFrame. A key's hash selects a block and one bit in each of its words.
    """
    num_blocks = min(max(1, math.ceil(wanted_count / _KEYS_PER_BLOCK)), _MAX_BLOCKS)
    # The prefix is longer than any input column name, so temporary columns cannot collide.
    prefix = "_" * (1 + max(map(len, rows.columns)))
    block, bit_hash = f"{prefix}block", f"{prefix}lot"
    hashes = {
        block: pmod(xxhash64(*keys), lit(num_blocks)),
        bit_hash: xxhash64(lit(1), *keys),
    }
    masks = {
        f"{prefix}{word}": expr(
            f"shiftleft(1L, int(shiftright({bit_hash}, {6 * word}) & 63))"
        )
        for word in range(_WORDS_PER_BLOCK)
    }
    words = [bit_or(mask).alias(name) for name, mask in masks.items()]
    # Align the key types, since equal numbers of different types hash differently.
    cast_keys = (
        col(k.name).try_cast(k.dataType).alias(k.name)
        for k in rows.select(*keys).schema
    )
    bloom_filter = (
        wanted.select(*cast_keys).withColumns(hashes).groupBy(block).agg(*words)
    )
    has_all_bits = reduce(
        and_, (col(name).bitwiseAND(mask) != 0 for name, mask in masks.items())
    )
    joined = rows.withColumns(hashes).join(broadcast(bloom_filter), block, "left")
    return joined.filter(coalesce(has_all_bits, lit(False)) == passing).drop(
        *hashes, *masks
    )
