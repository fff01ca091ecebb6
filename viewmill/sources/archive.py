"""Read all retained snapshots as a listing table and a rows table, for multi-snapshot jobs."""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, asc, col, desc, lit
from pyspark.sql.types import TimestampType

from viewmill import files
from viewmill.functions.times import to_naive_timestamp
from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.ordering import add_row_numbers
from viewmill.session import create_local_dataframe
from viewmill.sources.snapshots import (
    ExportCompletionPolicy,
    NoSnapshotError,
    Snapshot,
    list_snapshots,
    read_snapshot,
)
from viewmill.sources.tables import TABLES, conform_events, read_table, build_schema

log = logging.getLogger(__name__)

SNAPSHOT_SUBFOLDER = "snapshots"


def read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``snapshot_files`` and ``snapshot_rows`` tables from a data folder.

    Falls back to the raw snapshots in `SNAPSHOT_SUBFOLDER` if ``snapshot_files`` does not exist.
    """
    if not files.exists(spark, f"{data_dir}/snapshot_files.parquet"):
        return read_archive_from_folder(spark, f"{data_dir}/{SNAPSHOT_SUBFOLDER}")
    return (
        read_table(spark, data_dir, "snapshot_files"),
        read_table(spark, data_dir, "snapshot_rows"),
    )


def read_archive_from_folder(
    spark: SparkSession,
    folder: str,
    policy: ExportCompletionPolicy = ExportCompletionPolicy(),
) -> tuple[DataFrame, DataFrame]:
    """Return the listing and rows of the completed snapshots in a folder.

    Filtering on ``snapshot_path`` prunes the other snapshots from the scan.
    """
    completed_snapshots = []
    for snapshot in list_snapshots(spark, folder, policy):
        if snapshot.is_finished:
            completed_snapshots.append(snapshot)
        else:
            log.warning("skipping %s, which is not finished", snapshot.path)
    if not completed_snapshots:
        raise NoSnapshotError(f"no snapshot in {folder}")
    entries = [
        (snapshot.path, snapshot.modified_at) for snapshot in completed_snapshots
    ]
    listing = create_local_dataframe(
        spark, entries, build_schema(TABLES["snapshot_files"])
    )
    snapshot_dfs = [
        _read_archive_rows(spark, snapshot) for snapshot in completed_snapshots
    ]
    return listing, reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), snapshot_dfs
    )


def select_latest_snapshots(listing: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest rows of a (``snapshot_path``, ``modified_at``) listing, newest first."""
    return listing.orderBy(*_newest_first()).limit(count)


def with_recency_rank(listing: DataFrame) -> DataFrame:
    """Add a ``recency`` rank to a listing, starting at 1 for the latest snapshot."""
    ranked_listing = add_row_numbers(listing, _newest_first(), "recency")
    return ranked_listing.withColumn("recency", col("recency") + 1)


def select_latest_snapshot_rows(
    listing: DataFrame, rows: DataFrame, count: int = 1
) -> DataFrame:
    """Return the latest snapshots' rows with their ``recency`` rank, pruning other snapshots."""
    paths = [
        row.snapshot_path for row in select_latest_snapshots(listing, count).collect()
    ]
    recency = array_position(lit(paths).cast("array<string>"), col("snapshot_path"))
    return rows.filter(col("snapshot_path").isin(paths)).withColumn("recency", recency)


def select_ranked_snapshot_rows(
    ranked_listing: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return the rows of the snapshots in a listing ranked by `with_recency_rank`.

    ``snapshot_path`` is replaced with the more compact ``recency`` rank.
    """
    rank_lookup = LookupTable.measure(
        ranked_listing.select("snapshot_path", "recency"), "snapshot_path"
    )
    return (
        lookup(rows, rank_lookup)
        .filter(col("recency").isNotNull())
        .drop("snapshot_path")
    )


def with_snapshot_paths(df: DataFrame, ranked_listing: DataFrame) -> DataFrame:
    """Replace ``recency`` with the corresponding ``snapshot_path``."""
    path_lookup = LookupTable.measure(
        ranked_listing.select("recency", "snapshot_path"), "recency"
    )
    return lookup(df, path_lookup).drop("recency")


def _newest_first() -> list[Column]:
    return [desc("modified_at"), asc("snapshot_path")]


def _read_archive_rows(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Read a snapshot's rows and add ``snapshot_path``.

    ``event_time`` is cast to string because its type varies between exports.
    """
    events = conform_events(read_snapshot(spark, snapshot))
    event_time = col("event_time")
    time_type = events.schema["event_time"].dataType
    if isinstance(time_type, TimestampType):
        event_time = to_naive_timestamp(event_time, time_type)
    events_with_path = events.select(lit(snapshot.path).alias("snapshot_path"), "*")
    return events_with_path.withColumn("event_time", event_time.cast("string"))
