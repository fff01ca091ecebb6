"""Versioned Parquet tables, written as a sequence of atomic, idempotent commits called steps."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from viewmill import files
from viewmill.session import create_local_dataframe
from viewmill.sinks.parquet import write_table

VERSION = "_version"
# The leading underscore hides this folder from plain Parquet readers, so they see only the steps.
RUNS_FOLDER = "_runs"
Merge = Callable[[DataFrame], DataFrame]


def latest_per(*keys: str) -> Merge:
    """Return a merge function for upserts that keeps the latest row per key."""

    def merge(rows: DataFrame) -> DataFrame:
        values = struct(*rows.drop(*keys, VERSION).columns)
        latest_df = rows.groupBy(*keys).agg(max_by(values, VERSION).alias("_newest"))
        return latest_df.select(*keys, "_newest.*")

    return merge


def summed_per(*keys: str, greatest: Sequence[str] = ()) -> Merge:
    """Return a merge function that sums deltas per key, taking the max of ``greatest`` columns."""

    def merge(rows: DataFrame) -> DataFrame:
        aggregations = [
            (F.max(name) if name in greatest else F.sum(name)).alias(name)
            for name in rows.drop(*keys, VERSION).columns
        ]
        return rows.groupBy(*keys).agg(*aggregations)

    return merge


class Step(NamedTuple):
    """One commit folder of a versioned table. A full step supersedes all earlier steps."""

    version: int
    is_full: bool
    path: str


def iter_committed_steps(spark: SparkSession, table_path: str) -> Iterator[Step]:
    """Iterate over a table's committed steps, newest first."""
    steps = [
        Step(int(match[1]), bool(match[2]), entry.path)
        for entry in files.list_directory(spark, table_path)
        if (match := re.fullmatch(r"step=(\d+)(-full)?", entry.name))
    ]
    return (
        step
        for step in sorted(steps, reverse=True)
        if files.is_complete(spark, step.path)
    )


class SortedRun(NamedTuple):
    """A sorted copy of steps ``first`` through ``last``, built in ``level`` compaction passes."""

    last: int
    level: int
    first: int
    path: str


def list_active_runs(spark: SparkSession, table_path: str) -> list[SortedRun]:
    """List a table's committed runs that are not covered by a larger run, newest first."""
    all_runs = [
        SortedRun(*map(int, match.groups()), entry.path)
        for entry in files.list_directory(spark, f"{table_path}/{RUNS_FOLDER}")
        if (match := re.fullmatch(r"(\d+)-level(\d+)-from(\d+)", entry.name))
    ]
    runs: list[SortedRun] = []
    for run in sorted(all_runs, reverse=True):
        if (not runs or run.last < runs[-1].first) and files.is_complete(
            spark, run.path
        ):
            runs.append(run)
    return runs


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table, stored as one ``step=<version>`` folder per step.

    A step is committed once its folder is marked complete, and writing an existing version is a
    no-op. A stream that uses its batch ids as versions therefore gets exactly-once writes, and an
    interrupted write never exposes a partial step. Committed folders are never modified or deleted.

    Without a ``merge`` function the table is the union of its steps, which any Parquet reader can
    read as a partitioned table. With one, rows are merged on read, and every ``compact_after``
    steps the table is compacted into a full step.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Merge | None = None
    compact_after: int = 16

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next(
            (step.version for step in iter_committed_steps(self.spark, self.path)), None
        )

    def next_version(self) -> int:
        """Return the next unused version, for writers that do not supply their own."""
        return (self.last_version() or 0) + 1

    def has(self, version: int) -> bool:
        """Return whether the table is at or past this version."""
        latest_version = self.last_version()
        return latest_version is not None and latest_version >= version

    def add(self, rows: DataFrame, version: int, **options: str) -> None:
        """Append rows as one step; ``options`` are passed to the Parquet writer."""
        steps = self._live_steps() if self.merge else []
        if len(steps) >= self.compact_after:
            versioned_df = rows.withColumn(VERSION, lit(version))
            self.replace(
                self.merge(self._scan(steps).unionByName(versioned_df)), version
            )
        else:
            self._write(rows, version, f"step={version}", options)

    def replace(self, rows: DataFrame, version: int, **options: str) -> None:
        """Replace the table's contents with ``rows`` by writing a full step."""
        self._write(rows, version, f"step={version}-full", options)

    def gather(self, *sort_columns: str) -> None:
        """Compact an append-only table's latest steps into a sorted run once enough accumulate.

        Compaction is tiered: every ``compact_after`` steps form a run, and that many runs form a
        run of the next level. Reads then open O(log n) folders, and each row is copied O(log n)
        times.
        """
        while True:
            runs = list_active_runs(self.spark, self.path)
            steps = (
                SortedRun(s.version, 0, s.version, s.path)
                for s in self._live_steps(runs=runs)
            )
            candidates = [*steps, *runs]
            to_compact = list(
                takewhile(lambda run: run.level == candidates[0].level, candidates)
            )
            if len(to_compact) < self.compact_after:
                return
            sorted_df = (
                self._scan(to_compact)
                .repartitionByRange(*sort_columns)
                .sortWithinPartitions(*sort_columns)
            )
            run_name = f"{to_compact[0].last}-level{to_compact[0].level + 1}-from{to_compact[-1].first}"
            write_table(sorted_df, f"{self.path}/{RUNS_FOLDER}", run_name)

    def read(self, before: int | None = None, narrow: Merge | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to version ``before``.

        ``narrow`` filters out unwanted keys ahead of the merge, so their rows are not shuffled.
        """
        runs = list_active_runs(self.spark, self.path)
        steps = self._live_steps(before, runs)
        rows = self._scan([*steps, *runs])
        if runs and before is not None:
            rows = rows.filter(col(VERSION) < before)
        if narrow:
            rows = narrow(rows)
        return self.merge(rows) if self.merge and len(steps) > 1 else rows.drop(VERSION)

    def read_steps(self) -> list[DataFrame]:
        """Read each step from the newest back to the last full step, keeping `VERSION`."""
        return [self._scan([step]) for step in self._live_steps()]

    def read_since(self, version: int) -> DataFrame:
        """Read the rows appended after a version, keeping `VERSION`. Full steps are skipped."""
        steps = iter_committed_steps(self.spark, self.path)
        newer_steps = takewhile(lambda step: step.version > version, steps)
        return self._scan([step for step in newer_steps if not step.is_full])

    def read_step(self, version: int) -> DataFrame:
        """Read the rows written by a single step."""
        for step in iter_committed_steps(self.spark, self.path):
            if step.version == version:
                return self._scan([step]).drop(VERSION)
        raise FileNotFoundError(f"{self.path} has no step {version}")

    def _write(
        self, rows: DataFrame, version: int, step_name: str, options: dict[str, str]
    ) -> None:
        if not self.has(version):
            versioned_df = rows.withColumn(VERSION, lit(version).cast("long"))
            write_table(versioned_df, self.path, step_name, **options)

    def _scan(self, steps: Sequence[Step | SortedRun]) -> DataFrame:
        schema = f"{self.schema}, {VERSION} bigint"
        if not steps:
            return create_local_dataframe(self.spark, [], schema)
        paths = [files.literal_path(step.path) for step in steps]
        return self.spark.read.schema(schema).parquet(*paths)

    def _live_steps(
        self, before: int | None = None, runs: Sequence[SortedRun] = ()
    ) -> list[Step]:
        """List steps from the newest back to the last full step, excluding any covered by runs."""
        steps = []
        for step in iter_committed_steps(self.spark, self.path):
            if runs and step.version <= runs[0].last:
                break
            if before is None or step.version < before:
                steps.append(step)
                if step.is_full:
                    break
        return steps
