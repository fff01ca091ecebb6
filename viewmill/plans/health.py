"""Run metadata for each refresh, and the health check that blocks publishing a bad snapshot.

A truncated export is still a valid Parquet file and still the latest one. Publishing it would
reduce every view count in the online store, so a refresh can first compare it with the last run.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, SparkSession

from viewmill import files

SUMMARY_FILE = "_summary.json"


class UnhealthySnapshotError(ValueError):
    """Raised when a snapshot differs so much from the previous one that it is probably invalid."""


@dataclass(frozen=True)
class RunSummary:
    """Input statistics and settings for a training table, stored in the table's folder.

    Attributes:
        tag: The snapshot tag.
        views: The number of distinct events in the snapshot.
        prior: The mean label, or None if there are no events or the settings drop the label.
        null_counts: The null count for each raw column that contains nulls.
        settings: The feature settings, in settings file format.
    """

    tag: str
    views: int
    prior: float | None
    null_counts: dict[str, int]
    settings: dict[str, Any]

    @classmethod
    def load(cls, spark: SparkSession, table_path: str) -> RunSummary:
        """Load the summary from a training table's folder."""
        return cls(**json.loads(files.read_text(spark, f"{table_path}/{SUMMARY_FILE}")))

    @classmethod
    def last_in(cls, spark: SparkSession, output_folder: str) -> RunSummary | None:
        """Return the most recently written summary among a folder's training tables, if any."""
        modified_times = {
            entry.path: files.get_file_status(
                spark, f"{entry.path}/{SUMMARY_FILE}"
            ).modified_at
            for entry in files.list_directory(spark, output_folder)
            if entry.is_folder and files.exists(spark, f"{entry.path}/{SUMMARY_FILE}")
        }
        return (
            cls.load(spark, max(modified_times, key=modified_times.get))
            if modified_times
            else None
        )

    def save(self, spark: SparkSession, table_path: str) -> None:
        """Write the summary to a training table's folder."""
        text = json.dumps(asdict(self), indent=2, sort_keys=True)
        files.write_text(spark, f"{table_path}/{SUMMARY_FILE}", text)


@dataclass(frozen=True)
class HealthLimits:
    """Thresholds for a snapshot's drift from an earlier one. The checks accept numbers or columns.

    Consecutive snapshots share nearly all their views, so only a broken export or an upstream
    change of units exceeds these loose defaults.
    """

    min_size_ratio: float = 0.5
    max_prior_shift: float = 0.1

    def is_truncated(
        self, view_count: Column | int, baseline_count: Column | int
    ) -> Column | bool:
        """Return whether the view count is below ``min_size_ratio`` times the baseline."""
        return view_count < baseline_count * self.min_size_ratio

    def is_shifted(
        self, prior: Column | float, baseline_prior: Column | float
    ) -> Column | bool:
        """Return whether the mean label is more than ``max_prior_shift`` from the baseline."""
        shift = prior - baseline_prior
        return (shift > self.max_prior_shift) | (shift < -self.max_prior_shift)

    def check(self, run: RunSummary, last_run: RunSummary | None) -> None:
        """Raise `UnhealthySnapshotError` if a run exceeds the limits. A first run always passes."""
        if last_run is None:
            return
        if self.is_truncated(run.views, last_run.views):
            raise UnhealthySnapshotError(
                f"snapshot {run.tag!r} has {run.views} views, after {last_run.views} last time"
            )
        if None not in (run.prior, last_run.prior) and self.is_shifted(
            run.prior, last_run.prior
        ):
            raise UnhealthySnapshotError(
                f"snapshot {run.tag!r} has the prior {run.prior:.3f},"
                f" after {last_run.prior:.3f} last time"
            )
