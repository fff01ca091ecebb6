"""The refresh cycle: export a raw snapshot, build its training table and publish its features."""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, create_map, lit

from viewmill.features.recency import trailing_events
from viewmill.functions.times import moment
from viewmill.operators.nulls import NULL_PATTERN, null_counts, null_pattern
from viewmill.operators.pruning import received_at_partition_filter
from viewmill.plans.health import HealthLimits, RunSummary
from viewmill.plans.publishing import publish_training_table
from viewmill.plans.training import encode_views, prepare_ingested, prepare_views
from viewmill.scratch import materialize_with_metrics, scratch_scope
from viewmill.session import create_local_dataframe
from viewmill.settings import (
    DEFAULT_SETTINGS,
    SNAPSHOT_PREFIX,
    TRAINING_PREFIX,
    WINDOW_MONTHS,
    FeatureSettings,
    require_known_columns,
)
from viewmill.sinks.online import OnlineStore
from viewmill.sinks.parquet import replace_table, table_path, write_table
from viewmill.sources.snapshots import (
    ExportCompletionPolicy,
    Snapshot,
    wait_for_latest_snapshot,
    read_snapshot,
)
from viewmill.sources.tables import EVENT_COLUMNS, conform_events

log = logging.getLogger(__name__)

# Timestamp format used in snapshot names.
TAG_FORMAT = "%d_%m_%Y_%H_%M_%S"


@dataclass(frozen=True)
class TrainingExport:
    """The result of an export: a DataFrame over the saved table, its run summary and its path."""

    table: DataFrame
    summary: RunSummary
    path: str

    @property
    def tag(self) -> str:
        """The tag under which the table is saved."""
        return self.summary.tag

    @property
    def was_written(self) -> bool:
        """Whether the table was written. False for an empty snapshot."""
        return self.summary.views > 0


def filter_window_as_of(
    events: DataFrame, as_of: datetime, months: int = WINDOW_MONTHS
) -> DataFrame:
    """Return the rows in the rolling window that were received by ``as_of``."""
    is_received = received_at_partition_filter(events, latest=as_of) & (
        col("received_at") <= moment(as_of)
    )
    return trailing_events(events, as_of, months).filter(is_received)


def export_snapshot(
    events: DataFrame,
    snapshot_folder: str,
    as_of: datetime,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Write the rolling window's events received by ``as_of`` as a raw snapshot.

    Returns the written rows. A refresh ignores the snapshot until it is marked complete.
    """
    window_events = filter_window_as_of(events, as_of, months)
    name = SNAPSHOT_PREFIX + as_of.strftime(TAG_FORMAT)
    return write_table(window_events.select(*EVENT_COLUMNS), snapshot_folder, name)


def export_training_table(
    events: DataFrame,
    output_folder: str,
    tag: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    limits: HealthLimits | None = None,
) -> TrainingExport:
    """Build and save a training table under a tag, and report null counts for the raw columns.

    Nothing is written for empty input, so a failed export cannot overwrite a valid table.

    Raises:
        SchemaError: A column is missing or has the wrong type.
        UnhealthySnapshotError: Drift from the folder's latest table exceeds ``limits``.
    """
    events = conform_events(events)
    with_null_pattern = events.select("*", null_pattern(events.columns))
    views = prepare_views(with_null_pattern, settings, carried=[NULL_PATTERN])
    return _export_views(
        views, null_counts(events.columns), output_folder, tag, settings, limits
    )


def export_newest_snapshot(
    spark: SparkSession,
    snapshot_folder: str,
    output_folder: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> TrainingExport:
    """Save the latest snapshot's training table under its tag, without publishing anything."""
    snapshot = wait_for_latest_snapshot(spark, snapshot_folder)
    events = read_snapshot(spark, snapshot)
    return export_training_table(events, output_folder, snapshot.tag, settings)


@dataclass(frozen=True)
class RefreshJob:
    """A full refresh: save the training table, then publish asset and user records from it.

    Every step is idempotent, so a rerun produces the same table and store contents, even after
    an interrupted run.

    Attributes:
        output_folder: Where training tables are written, one per tag.
        asset_store: Where asset records are published.
        user_store: Where user records are published; it may be the asset store.
        settings: Which features to compute and publish.
        limits: Optional thresholds for rejecting a snapshot that drifts from the previous one.
        exporter: The policy for deciding when a multi-file snapshot is complete.
    """

    output_folder: str
    asset_store: OnlineStore
    user_store: OnlineStore
    settings: FeatureSettings = DEFAULT_SETTINGS
    limits: HealthLimits | None = None
    exporter: ExportCompletionPolicy = ExportCompletionPolicy()

    def __post_init__(self) -> None:
        for layout in self.settings.asset_record, self.settings.user_record:
            require_known_columns(
                f"{layout.entity}_record", layout.columns, self.settings.final_columns
            )

    def from_folder(self, spark: SparkSession, snapshot_folder: str) -> TrainingExport:
        """Refresh from the latest snapshot in a folder."""
        snapshot = wait_for_latest_snapshot(
            spark, snapshot_folder, exporter=self.exporter
        )
        return self.from_snapshot(spark, snapshot)

    def from_snapshot(self, spark: SparkSession, snapshot: Snapshot) -> TrainingExport:
        """Refresh from the given snapshot."""
        log.info("refreshing from %s", snapshot.path)
        return self.from_events(read_snapshot(spark, snapshot), snapshot.tag)

    def from_events(self, events: DataFrame, tag: str) -> TrainingExport:
        """Refresh using events from any source, such as a warehouse view."""
        return self._publish(
            export_training_table(
                events, self.output_folder, tag, self.settings, self.limits
            )
        )

    def from_ingested(
        self, views: DataFrame, as_of: datetime, months: int = WINDOW_MONTHS
    ) -> TrainingExport:
        """Refresh from the `ViewIngest` table, using the window's views received by ``as_of``.

        Ingested views need no snapshot, labelling or deduplication shuffle.
        """
        window_views = prepare_ingested(
            filter_window_as_of(views, as_of, months), self.settings
        )
        empty_null_counts = create_map().cast("map<string, bigint>")
        tag = as_of.strftime(TAG_FORMAT)
        return self._publish(
            _export_views(
                window_views,
                empty_null_counts,
                self.output_folder,
                tag,
                self.settings,
                self.limits,
            )
        )

    def _publish(self, export: TrainingExport) -> TrainingExport:
        if export.was_written:
            publish_training_table(
                export.table, self.asset_store, self.user_store, self.settings
            )
            log.info("saved and published %r", export.tag)
        return export


def _export_views(
    views: DataFrame,
    null_counts_expr: Column,
    output_folder: str,
    tag: str,
    settings: FeatureSettings,
    limits: HealthLimits | None,
) -> TrainingExport:
    spark = views.sparkSession
    path = table_path(output_folder, TRAINING_PREFIX + tag)
    prior_expr = avg("target" if "target" in settings.kept else lit(None))
    with scratch_scope(spark):
        views, metrics = materialize_with_metrics(
            views, count("*"), prior_expr, null_counts_expr
        )
        summary = RunSummary(tag, *metrics, asdict(settings))
        if not summary.views:
            log.warning("snapshot %r has no rows; nothing is written", tag)
            empty_table = create_local_dataframe(
                spark, [], encode_views(views, settings).schema
            )
            return TrainingExport(empty_table, summary, path)
        log.info(
            "snapshot %r has %d views; nulls: %s",
            tag,
            summary.views,
            summary.null_counts,
        )
        if limits:
            limits.check(summary, RunSummary.last_in(spark, output_folder))
        table = encode_views(views.drop(NULL_PATTERN), settings)
        saved_table = replace_table(table, path, compression=settings.compression)
    summary.save(spark, path)
    return TrainingExport(saved_table, summary, path)
