"""Skew-aware many-to-one joins.

`lookup` chooses a join strategy from the measured size of each table:

1. A table within the broadcast threshold is broadcast, avoiding a shuffle.
2. For a larger table, the most frequent keys may still fit and match most rows, as is typical for
   assets. Those keys are broadcast, and only the long tail is shuffled.
3. Shuffle joins salt their hot keys to keep tasks balanced.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from viewmill.operators.columns import named, quoted
from viewmill.scratch import materialize_with_metrics
from viewmill.session import (
    get_broadcast_threshold,
    create_local_dataframe,
    get_shuffle_partitions,
)

# A join function with the same signature as `lookup`.
Lookup = Callable[..., DataFrame]

SLICES_PER_PARTITION = 4
_BUCKETS_PER_SLICE = 8

# Broadcasting hot keys separately costs a second scan, which is only worthwhile if at least this
# fraction of the rows avoids the shuffle.
_MIN_HOT_KEY_SHARE = 0.5

_ROW_OVERHEAD_BYTES = 16
_HASHED_PARTITION_BYTES = 32 * 2**20


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per join key.

    Attributes:
        rows: The join key columns and the values to look up.
        keys: The names of the join key columns.
        size: The measured size of ``rows`` in bytes.
        demand: The join keys with a ``count`` of probe-side rows for each. If provided, hot keys
            are detected without scanning the probe side.
        popularity: The column of ``rows`` that contains the same count, if any.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    size: int
    demand: DataFrame | None = None
    popularity: str | None = None

    @classmethod
    def measure(
        cls, rows: DataFrame, *keys: str, demand: DataFrame | None = None
    ) -> LookupTable:
        """Create a lookup table and measure its size. ``rows`` should be cheap to rescan."""
        size_bytes = rows.agg(F.sum(estimate_row_bytes(rows.schema))).first()[0]
        return cls(rows, keys, size_bytes or 0, demand)

    @classmethod
    def store(cls, rows: DataFrame, *keys: str) -> LookupTable:
        """Materialize a lookup table, measuring its size during the write."""
        materialized, (size_bytes,) = materialize_with_metrics(
            rows, F.sum(estimate_row_bytes(rows.schema))
        )
        return cls(materialized, keys, size_bytes or 0)


def lookup(rows: DataFrame, *tables: LookupTable) -> DataFrame:
    """Left join each table to ``rows``. The added columns are null for null or unmatched keys.

    Shuffle joins run first to avoid shuffling the broadcast columns. If a shuffled table has no
    ``demand``, computing the key counts takes an extra scan of ``rows``.
    """
    threshold = get_broadcast_threshold(rows.sparkSession)
    small_tables = [table for table in tables if table.size <= threshold]
    large_tables = [table for table in tables if table.size > threshold]

    joined = rows
    for table in sorted(large_tables, key=lambda table: table.size):
        probe_keys = rows.select(*table.keys, lit(1).alias("count"))
        hot_buckets = find_hot_buckets(
            probe_keys if table.demand is None else table.demand, table.keys
        )
        # Splitting on hot keys scans the input twice, so only do it for the first join.
        hot_rows = select_hot_rows(table, threshold) if joined is rows else None
        if hot_rows is None:
            joined = salted_join(joined, table, hot_buckets)
        else:
            matched = rows.join(broadcast(hot_rows), list(table.keys))
            long_tail = rows.join(broadcast(hot_rows), list(table.keys), "left_anti")
            joined = matched.unionByName(salted_join(long_tail, table, hot_buckets))
    for table in small_tables:
        joined = joined.join(broadcast(table.rows), list(table.keys), "left")

    value_columns = [
        name
        for table in tables
        for name in table.rows.columns
        if name not in table.keys
    ]
    return joined.select(*map(quoted, [*rows.columns, *value_columns]))


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in a join's hash table. Only atomic types are supported."""
    size_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(schema)).cast("long")
    for field in schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot bound the size of the nested column {field.name}")
        if isinstance(field.dataType, StringType | BinaryType):
            size_bytes += coalesce(octet_length(named(field.name)), lit(0))
    return size_bytes


def select_hot_rows(table: LookupTable, max_bytes: int) -> DataFrame | None:
    """Return the hottest rows that fit in ``max_bytes``, or None unless they cover most lookups.

    Keys are binned by the bit length of their frequency, so at most 64 rows are collected.
    """
    if table.popularity is None or max_bytes <= 0:
        return None
    frequency_bin = length(F.bin(table.popularity))
    histogram = table.rows.groupBy(frequency_bin.alias("grade")).agg(
        F.sum(estimate_row_bytes(table.rows.schema)).alias("size"),
        F.sum(table.popularity).alias("lookups"),
    )
    all_bins = sorted(histogram.collect(), reverse=True)
    cumulative_sizes = accumulate(row.size for row in all_bins)
    hot_bins = [
        row for row, size in zip(all_bins, cumulative_sizes) if size <= max_bytes
    ]
    hot_lookups, total_lookups = (
        sum(row.lookups for row in bins) for bins in (hot_bins, all_bins)
    )
    if not hot_bins or hot_lookups < _MIN_HOT_KEY_SHARE * total_lookups:
        return None
    return table.rows.filter(frequency_bin >= hot_bins[-1].grade)


def find_hot_buckets(demand: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hash bucket that exceeds one slice of rows to the number of slices it needs.

    A slice is a fixed fraction of a shuffle partition, and there are a few buckets per slice. The
    volume shuffled and collected therefore depends on the partition count, not the data size.
    Cold keys that share a bucket with a hot key are also salted, which is harmless.
    """
    bucket_totals = demand.groupBy(_bucket(demand, keys)).sum("count").toArrow()
    counts = dict(zip(*(column.to_pylist() for column in bucket_totals.columns)))
    num_slices = SLICES_PER_PARTITION * get_shuffle_partitions(demand.sparkSession)
    rows_per_slice = sum(counts.values()) / num_slices
    return {
        bucket: math.ceil(count / rows_per_slice)
        for bucket, count in counts.items()
        if count > rows_per_slice
    }


def is_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate that is true for keys in a bucket reported by `find_hot_buckets`."""
    hot_buckets = find_hot_buckets(rows.select(key, lit(1).alias("count")), [key])
    return _bucket(rows, [key]).isin(sorted(hot_buckets))


def salted_join(
    rows: DataFrame, table: LookupTable, hot_buckets: Mapping[int, int]
) -> DataFrame:
    """Left join, salting the keys in ``hot_buckets`` and replicating their lookup rows per salt.

    The salt depends on a row's values and input partition but not on row order, so partitioning
    is deterministic across task retries.
    """
    if not hot_buckets:
        return _shuffled_join(rows, table.rows, table.keys, table.size)
    bucket_slices = create_local_dataframe(
        rows.sparkSession, hot_buckets.items(), "_bucket bigint, _slices bigint"
    )

    def add_salt(frame: DataFrame, salt: Column) -> DataFrame:
        is_hot = _bucket(frame, table.keys) == col("_bucket")
        joined = frame.join(broadcast(bucket_slices), is_hot, "left")
        return joined.withColumn("_salt", salt).drop(*bucket_slices.columns)

    num_slices = coalesce("_slices", lit(1))
    atomic_columns = [
        named(field.name)
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    ]
    row_salt = pmod(xxhash64(spark_partition_id(), *atomic_columns), num_slices)
    salted = add_salt(rows, when(num_slices > 1, row_salt).otherwise(0))
    replicated = add_salt(table.rows, explode(sequence(lit(0), num_slices - 1)))
    return _shuffled_join(salted, replicated, [*table.keys, "_salt"], table.size).drop(
        "_salt"
    )


def _shuffled_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], size_bytes: int
) -> DataFrame:
    if size_bytes <= _HASHED_PARTITION_BYTES * get_shuffle_partitions(
        rows.sparkSession
    ):
        # Each build-side partition fits in memory, so a hash join avoids sorting the larger side.
        table = table.hint("shuffle_hash")
    return rows.join(table, list(keys), "left")


def _bucket(frame: DataFrame, keys: Sequence[str]) -> Column:
    """Return the key hash's leading bits. Cast to string, as ints and longs hash differently."""
    num_buckets = (
        _BUCKETS_PER_SLICE
        * SLICES_PER_PARTITION
        * get_shuffle_partitions(frame.sparkSession)
    )
    key_hash = xxhash64(*(col(key).cast("string") for key in keys))
    return shiftrightunsigned(key_hash, 64 - (num_buckets - 1).bit_length())
