"""Deduplication without shuffling full rows.

Two events are duplicates if all their raw columns are equal, but most jobs need only a few small
columns downstream. Each row therefore gets a 128-bit fingerprint during the scan, and only the
fingerprint and the required columns are shuffled. For a trillion distinct rows, the probability
of any fingerprint collision is about 1e-15.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from viewmill.operators.columns import quoted
from viewmill.operators.membership import split_by_keys
from viewmill.scratch import materialize
from viewmill.session import session_setting

FINGERPRINT_COLUMNS = ("_fingerprint_high", "_fingerprint_low")

# Key-only rows compress so well that AQE's size-based coalescing would create oversized tasks.
_DISABLE_COALESCE_CONF = "spark.sql.adaptive.coalescePartitions.enabled", "false"


def with_fingerprint(
    frame: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Add a fingerprint of ``columns`` (default: all). Nulls match nulls and NaNs match NaNs."""
    fields = (
        [frame.schema[name] for name in columns] if columns else frame.schema.fields
    )
    values = ", ".join(map(_to_hashable_sql, fields))
    # Spark's hash functions skip nulls, so null positions are hashed separately.
    null_flags = ", ".join(f"isnull({quoted(field.name)})" for field in fields)
    hashes = F.expr(f"xxhash64({values}, {null_flags})"), F.expr(
        f"xxhash64(1, {null_flags}, {values})"
    )
    return frame.withColumns(dict(zip(FINGERPRINT_COLUMNS, hashes)))


def deduplicate_by_fingerprint(
    fingerprinted: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` once per fingerprint. They must depend only on the fingerprinted values.

    Duplicates are combined map-side, so a heavily duplicated row does not cause shuffle skew.
    """
    return (
        fingerprinted.select(*columns, *FINGERPRINT_COLUMNS)
        .distinct()
        .drop(*FINGERPRINT_COLUMNS)
    )


def select_from_distinct_rows(frame: DataFrame, *columns: Column | str) -> DataFrame:
    """Compute ``frame.distinct().select(*columns)`` without shuffling full rows."""
    return deduplicate_by_fingerprint(with_fingerprint(frame), *columns)


def split_duplicate_candidates(
    frame: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows whose ``keys`` are known to be unique.

    Only the keys are shuffled, but ``frame`` is scanned once for the keys and again for each output.
    This is worthwhile before an aggregation, since the unique rows themselves are never shuffled.
    """
    duplicate_keys = frame.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
    with session_setting(frame.sparkSession, *_DISABLE_COALESCE_CONF):
        duplicate_keys = materialize(duplicate_keys)
    return split_by_keys(frame, duplicate_keys, *keys)


def _to_hashable_sql(field: StructField) -> str:
    expr = quoted(field.name)
    if isinstance(field.dataType, MapType):
        expr = f"sort_array(map_entries({expr}))"
    if isinstance(field.dataType, MapType | ArrayType | StructType):
        # The string representation preserves the positions of nested nulls.
        return f"{expr}, string({expr})"
    return expr
