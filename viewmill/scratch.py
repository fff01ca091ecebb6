"""Intermediate tables materialized to the cluster's shared storage to survive executor loss."""

import json
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import struct, to_json

from viewmill import files
from viewmill.session import is_local_mode, session_setting

_scope_tables: ContextVar[list[str] | None] = ContextVar("scope_tables", default=None)
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    scratch_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not scratch_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="viewmill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/viewmill/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, using ``spark`` if given.

    Unlike a cache, the table survives executor loss and lets each reader prune columns. It is
    deleted by `release_tables`, when the enclosing `scratch_scope` exits, or otherwise when the
    application exits. ``options`` are passed to the Parquet writer.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.options(**options or {}).parquet(path)
    scope_paths = _scope_tables.get()
    if scope_paths is None:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    else:
        scope_paths.append(path)
    materialized = spark.read.schema(df.schema).parquet(path)
    _table_paths[materialized] = path
    return materialized


def materialize_partitioned(df: DataFrame) -> DataFrame:
    """Like `materialize`, but use a checkpoint to preserve ``df``'s partitioning and sort order.

    If those came from a join, a later join on the same key needs no further shuffle or sort of it.
    """
    spark = df.sparkSession
    get_scratch_dir(spark)
    # Spark loses the partitioning of an adaptive (AQE) plan, and of a key aliased to its own name.
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        checkpointed = df.toDF(*(f"saved_{name}" for name in df.columns)).checkpoint()
    path = checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    if (scope_paths := _scope_tables.get()) is not None:
        scope_paths.append(path)
    materialized = checkpointed.toDF(*df.columns)
    _table_paths[materialized] = path
    return materialized


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[Any]]:
    """Materialize ``df`` and return it with the aggregate ``metrics`` observed during the write.

    Metric values must be numbers, or maps or arrays of numbers.
    """
    observation = Observation()
    metrics_json = to_json(struct(*metrics), {"ignoreNullFields": "false"}).alias(
        "totals"
    )
    materialized = materialize(df.observe(observation, metrics_json))
    return materialized, list(json.loads(observation.get["totals"]).values())


def release_tables(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`, which must not be read again; ignore any others."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            _delete_path(table.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block on exit, to limit storage use in long runs."""
    scope_paths: list[str] = []
    token = _scope_tables.set(scope_paths)
    try:
        yield
    finally:
        _scope_tables.reset(token)
        for path in scope_paths:
            _delete_path(spark, path)


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
