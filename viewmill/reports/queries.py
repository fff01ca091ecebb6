"""Entry points that run the data quality reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from viewmill.plans.health import HealthLimits
from viewmill.reports import events, keys, snapshots, store
from viewmill.scratch import new_scratch_path
from viewmill.settings import CHANGE_TOLERANCE
from viewmill.sources.archive import read_archive
from viewmill.sources.tables import read_events, read_raw, read_table


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw columns contain nulls, and in how many views.

    The training job silently fills null strings, so this is where a broken field shows up. NaN and
    empty strings count as non-null, and columns without nulls are omitted.
    """
    return events.profile_nulls(read_raw(spark, data_dir, "watch_events"))


def event_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the snapshots' timestamp strings into time parts and log the number of failures.

    One row per distinct snapshot row, with hour, minute, weekday, day and month in the viewer's
    local time. Rows without a valid ISO date or timestamp are kept, with null time parts.
    """
    parsed, _ = events.parse_snapshot_times(
        read_table(spark, data_dir, "snapshot_rows")
    )
    return parsed


def event_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the views quarantined for invalid ids, numbers or timestamps, with the reasons.

    Every view is written with all its columns to one of two tables in ``folder``: ``valid_views``,
    which a refresh can read in place of the raw events, or ``quarantine``.
    """
    folder = folder or new_scratch_path(spark, "validation")
    _, quarantine = events.validate_events(read_events(spark, data_dir), folder)
    return quarantine.select("event_id", "received_at", "reasons")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate events, separating exact duplicates from resends that inflate view counts.

    One row per duplicated event id. Each of its ``distinct_rows`` counts as a view, and
    ``labels_differ`` flags events that enter training with both a positive and a negative label.
    """
    return events.find_duplicate_events(read_events(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delays and how many views miss a refresh.

    Also counts views with a null or future event time, and gives the exact median and 99th
    percentile delay in seconds for the remaining views.
    """
    return events.summarize_late_arrivals(read_events(spark, data_dir))


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids with colliding hashes and how the collisions distort their features.

    The training table groups by a 32-bit hash, so collisions grow quadratically with the number of
    ids. One row per colliding id, with its individual and pooled count and probability.
    """
    return keys.find_hash_collisions(read_events(spark, data_dir))


def id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids and categories whose statistics are split across spelling variants.

    Keys are compared byte by byte, so ``Music`` and ``music`` are two categories. One row per
    group of variants, with the view counts that upstream normalization would merge.
    """
    return keys.find_spelling_variants(read_events(spark, data_dir))


def asset_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report assets whose published category probability depends on which row is kept.

    One row per asset with multiple categories, showing the published category, the most frequent
    one, and the range of category probabilities.
    """
    return keys.find_category_conflicts(read_events(spark, data_dir))


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw snapshot with its tag, recency rank and row counts.

    A refresh reads the snapshot with recency 1, ranked by upload time rather than by name.
    Truncated exports can be identified by their row counts.
    """
    return snapshots.build_snapshot_catalog(*read_archive(spark, data_dir))


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which snapshots are safe to publish, comparing size and mean label with earlier ones.

    One row per snapshot, whose verdict is ``healthy``, ``empty``, ``truncated`` to less than half
    the baseline views, or ``shifted`` by more than 0.1. A guarded refresh applies the same limits.
    """
    return snapshots.check_snapshot_health(
        *read_archive(spark, data_dir), HealthLimits()
    )


def snapshot_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events added or removed between the two latest snapshots.

    This explains why features changed from one refresh to the next. A modified event appears twice,
    as ``removed`` and as ``added``.
    """
    return snapshots.diff_snapshot_rows(*read_archive(spark, data_dir))


def feature_changes(
    spark: SparkSession, data_dir: str, tolerance: float = CHANGE_TOLERANCE
) -> DataFrame:
    """Report users and assets whose features changed between the two latest snapshots.

    One row per id that was added or removed, whose count changed, or whose probability changed by
    more than ``tolerance``. These are the only records that a refresh needs to publish.
    """
    return snapshots.diff_snapshot_features(*read_archive(spark, data_dir), tolerance)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each snapshot's probability distribution and the latest one's.

    One row per snapshot and entity with the population stability index (PSI) over ten bins. A model
    trained on a snapshot with a high PSI is due for retraining.
    """
    return snapshots.compute_probability_drift(*read_archive(spark, data_dir))


def stale_store_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stale online records, which never expire and the next refresh will not update.

    One row per user or asset key missing from the latest snapshot, with the last snapshot that
    contained its id. These are the candidates for eviction when the store fills up.
    """
    store_dump = read_table(spark, data_dir, "online_store")
    return store.find_stale_records(*read_archive(spark, data_dir), store_dump)


def store_offline_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training-serving skew in the watch probabilities.

    One row per user and asset in the latest snapshot. Its ``status`` is ``close``, ``skewed`` by
    more than 0.05, ``unusable`` or ``missing``; after a successful refresh all are ``close``.
    """
    store_dump = read_table(spark, data_dir, "online_store")
    return store.compute_serving_skew(*read_archive(spark, data_dir), store_dump)


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily online store coverage of the users and candidates in ranking requests.

    Lookup misses are ranked without features, so a drop in coverage indicates a failed refresh or
    a spike in new content.
    """
    requests = read_table(spark, data_dir, "ranking_requests")
    return store.compute_request_coverage(
        requests, read_table(spark, data_dir, "online_store")
    )
