"""Helpers for creating and configuring Spark sessions and building small local DataFrames."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs repeat the same few dozen stages, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Snapshots exported by dataframe libraries often contain nanosecond timestamps.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}

# Spark's default 10 MB threshold assumes compressed file sizes. This library measures in-memory
# table sizes, which are several times larger.
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_UNIT = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's defaults. Resource sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("viewmill").config(
        map={**DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_or_create_session() -> SparkSession:
    """Return the active session, creating one if needed."""
    return SparkSession.getActiveSession() or build_session()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if broadcasting is disabled."""
    configured = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if configured is None:
        return DEFAULT_BROADCAST_BYTES
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", configured.strip().lower()
    ).groups()
    return int(amount) * _BYTES_PER_UNIT[unit]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a config value. Streaming queries started in the block retain it."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
