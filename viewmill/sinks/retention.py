"""Find obsolete folders that no job will read again. Deleting them is left to their owner."""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from viewmill import files
from viewmill.sinks.parquet import PREVIOUS_FOLDER, STAGING_PREFIX
from viewmill.sinks.versioned import RUNS_FOLDER, iter_committed_steps, list_active_runs

MIN_AGE = timedelta(days=7)

# A stream that replays its last batch reads the full step before the latest one.
_FULL_STEPS_TO_RETAIN = 2


def find_obsolete_paths(
    spark: SparkSession, folder: str, min_age: timedelta = MIN_AGE
) -> list[str]:
    """List replaced tables, orphaned staging folders and superseded steps and runs under a folder.

    To protect active writers, only paths last modified at least ``min_age`` ago are returned.
    """
    cutoff = datetime.now(UTC).replace(tzinfo=None) - min_age
    return sorted(
        entry.path
        for entry in _iter_unused_entries(spark, folder)
        if entry.modified_at <= cutoff
    )


def _iter_unused_entries(
    spark: SparkSession, folder: str
) -> Iterator[files.FileStatus]:
    superseded_paths = set(_iter_superseded_steps(spark, folder))
    for entry in files.list_directory(spark, folder):
        if entry.name == PREVIOUS_FOLDER:
            yield from files.list_directory(spark, entry.path)
        elif entry.name == RUNS_FOLDER:
            active_paths = {run.path for run in list_active_runs(spark, folder)}
            yield from (
                run
                for run in files.list_directory(spark, entry.path)
                if run.path not in active_paths
            )
        elif entry.name.startswith(STAGING_PREFIX) or entry.path in superseded_paths:
            yield entry
        elif entry.is_folder and not files.is_complete(spark, entry.path):
            yield from _iter_unused_entries(spark, entry.path)


def _iter_superseded_steps(spark: SparkSession, table_path: str) -> Iterator[str]:
    newer_full_steps = 0
    for step in iter_committed_steps(spark, table_path):
        if newer_full_steps >= _FULL_STEPS_TO_RETAIN:
            yield step.path
        newer_full_steps += step.is_full
