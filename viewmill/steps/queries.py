"""Individual refresh steps in pipeline order, each run against a directory of input tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from viewmill.features.entities import user_table
from viewmill.features.model_inputs import FEATURE_KEYS
from viewmill.features.recency import trailing_events
from viewmill.functions.records import store_key
from viewmill.operators import columns, derive, encoding, ordering
from viewmill.operators.copies import deduplicate_by_fingerprint, with_fingerprint
from viewmill.operators.hashing import with_hashes
from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.totals import group_totals, watch_probability, with_prior
from viewmill.operators.views import CATEGORY_COLUMN, select_views, view_column
from viewmill.plans.publishing import cast_to_store_strings, build_online_records
from viewmill.plans.refresh import TAG_FORMAT, export_training_table
from viewmill.plans.training import build_training_table, prepare_views
from viewmill.scratch import materialize, new_scratch_path
from viewmill.settings import AS_OF, DEFAULT_SETTINGS, USER_RECORD
from viewmill.sinks.online import explode_record_fields
from viewmill.sources import archive, snapshots
from viewmill.sources.tables import read_events, read_raw, read_table


def newest_in_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest's latest snapshot, which a refresh reads, with its row count."""
    manifest, rows = archive.read_archive(spark, data_dir)
    row_count = (
        archive.select_latest_snapshot_rows(manifest, rows).agg(count("*")).scalar()
    )
    return archive.select_latest_snapshots(manifest).withColumn("row_count", row_count)


def snapshot_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot row's event id and the tag under which its training table is saved."""
    tag = snapshots.snapshot_tag("snapshot_path").alias("snapshot_tag")
    return read_table(spark, data_dir, "snapshot_rows").select("event_id", tag)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw events and validate their schema."""
    return read_events(spark, data_dir)


def trailing_window(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Filter the raw events to the rolling window ending at ``as_of``."""
    return trailing_events(read_events(spark, data_dir), as_of)


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw events."""
    return read_events(spark, data_dir).distinct()


def uppercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase the raw column names to match the internal names used in the settings."""
    return columns.uppercase_columns(read_raw(spark, data_dir, "watch_events"))


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the video watched in each raw event."""
    return read_events(spark, data_dir).select(
        "event_id", view_column("completion_rate")
    )


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw event by whether it reached the completion threshold."""
    return read_events(spark, data_dir).select("event_id", view_column("target"))


def completion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view with its completion rate and label."""
    column_names = [
        "event_id",
        "watch_time",
        "video_duration",
        "completion_rate",
        "target",
    ]
    return select_views(read_events(spark, data_dir), *column_names)


def drop_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw events' category lists and drop the source columns."""
    return derive.split_category_lists(uppercase_columns(spark, data_dir))


def split_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both category lists of each view into first item and remainder, filling nulls."""
    split_df = derive.split_category_lists(
        with_fingerprint(uppercase_columns(spark, data_dir))
    )
    categories = deduplicate_by_fingerprint(
        split_df, "EVENT_ID", "PC_1", "PC_2", "SC_1", "SC_2"
    )
    return columns.fill_missing_text(categories).toDF(
        *map(str.lower, categories.columns)
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each snapshot row's event time string into a timestamp."""
    return _select_time_part(spark, data_dir, "EVENT_TIME")


def ts_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour from each snapshot row's event time."""
    return _select_time_part(spark, data_dir, "ts_hour")


def ts_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the minute from each snapshot row's event time."""
    return _select_time_part(spark, data_dir, "ts_minute")


def ts_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the weekday (Monday = 0) from each snapshot row's event time."""
    return _select_time_part(spark, data_dir, "ts_weekday")


def ts_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of the month from each snapshot row's event time."""
    return _select_time_part(spark, data_dir, "ts_day")


def ts_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month from each snapshot row's event time."""
    return _select_time_part(spark, data_dir, "ts_month")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null strings in the raw events with a placeholder."""
    return columns.fill_missing_text(read_events(spark, data_dir))


def hash_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event's user, category and asset with their hashes."""
    keys = read_events(spark, data_dir).select(*map(view_column, FEATURE_KEYS))
    return with_hashes(keys, {f"{key}_hash": key for key in FEATURE_KEYS})


def select_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views with only the columns required for encoding."""
    return prepare_views(read_events(spark, data_dir))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prior as the mean label over all views."""
    return select_views(read_events(spark, data_dir), "target").agg(
        avg("target").alias("prior")
    )


def group_mean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's view count, completed view count and unsmoothed mean label."""
    mean = col("positives") / col("views")
    return _compute_asset_totals(spark, data_dir).withColumn("mean_target", mean)


def attach_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the prior used for smoothing to each asset's totals."""
    return with_prior(_compute_asset_totals(spark, data_dir))


def smoothed_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's smoothed mean label."""
    return attach_prior(spark, data_dir).select(
        "asset_id", watch_probability().alias("prob")
    )


def join_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each view to the totals of its (user, category) group."""
    views = _materialize_views(spark, data_dir)
    join_keys = ("user_id", CATEGORY_COLUMN)
    return lookup(views, LookupTable.store(group_totals(views, *join_keys), *join_keys))


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each view's asset."""
    return encoding.target_encode(_materialize_views(spark, data_dir), "asset_id")


def target_encode_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each view's user, category and asset."""
    return encoding.target_encode(_materialize_views(spark, data_dir), *FEATURE_KEYS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw events per logged-in user."""
    return (
        read_events(spark, data_dir).dropna(subset="user_id").groupBy("user_id").count()
    )


def join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw event to its user's event count, which is null for logged-out users."""
    counts = LookupTable.store(value_counts(spark, data_dir), "user_id")
    return lookup(read_events(spark, data_dir).select("user_id", "event_id"), counts)


def count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode each view's asset."""
    return encoding.count_encode(_materialize_views(spark, data_dir), "asset_id")


def count_encode_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode each view's asset and user."""
    return encoding.count_encode(
        _materialize_views(spark, data_dir), "asset_id", "user_id"
    )


def select_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, keeping its internal column names."""
    return build_training_table(
        read_events(spark, data_dir), replace(DEFAULT_SETTINGS, renames={})
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the columns required for encoding to the names the model expects."""
    return columns.rename_columns(
        select_required(spark, data_dir), DEFAULT_SETTINGS.renames
    )


def sink_parquet(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the event log's training table, tagged with ``as_of``, and read it back."""
    output_dir = new_scratch_path(spark, "training")
    tag = as_of.strftime(TAG_FORMAT)
    return export_training_table(read_events(spark, data_dir), output_dir, tag).table


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest received event for each user."""
    order_by = ["received_at", "event_id", "asset_id"]
    events = read_events(spark, data_dir).select(view_column("user_id"), *order_by)
    return ordering.first_per_key(events, ["user_id"], order_by)


def stringify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each user's features to strings for the online store."""
    return cast_to_store_strings(
        _compute_user_features(spark, data_dir).select(*USER_RECORD.columns)
    )


def feature_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset with its online store key."""
    assets = read_events(spark, data_dir).select(view_column("asset_id")).distinct()
    return assets.withColumn("store_key", store_key("asset", col("asset_id")))


def feature_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each user's online record into one row per field."""
    return explode_record_fields(
        build_online_records(_compute_user_features(spark, data_dir), USER_RECORD)
    )


def _select_time_part(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    rows = columns.uppercase_columns(read_table(spark, data_dir, "snapshot_rows"))
    return (
        derive.add_time_parts(rows)
        .select("EVENT_ID", column)
        .toDF("event_id", column.lower())
    )


def _materialize_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        select_views(read_events(spark, data_dir), *FEATURE_KEYS, "target")
    )


def _compute_asset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    views = select_views(read_events(spark, data_dir), "asset_id", "target")
    return group_totals(views, "asset_id")


def _compute_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_table(
        select_views(read_events(spark, data_dir), "user_id", "target"), pooled=True
    )
