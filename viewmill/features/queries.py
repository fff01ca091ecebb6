"""Jobs that build feature tables from a directory of input tables.

Jobs that persist state take a ``folder``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from viewmill.features import corrections, entities, history, recency, sessions
from viewmill.features.incremental import WindowTotals
from viewmill.features.model_inputs import FEATURE_KEYS, encode_after_cutoff
from viewmill.features.vocabulary import Vocabulary
from viewmill.functions.categories import first_item
from viewmill.operators.encoding import count_encode, target_encode
from viewmill.operators.ordering import first_per_key, add_row_numbers
from viewmill.operators.views import CATEGORY_COLUMN, select_views, view_column
from viewmill.scratch import materialize, new_scratch_path
from viewmill.settings import (
    AS_OF,
    HOLDOUT_START,
    SMOOTHING,
    WINDOW_MONTHS,
    encoding_name,
)
from viewmill.sources.tables import read_events


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's view count and watch probability without hash collisions.

    One row per user, grouped by raw id, whereas the training table groups by hashed id.
    Logged-out views are grouped under ``Unknown``, so the counts sum to the total view count.
    """
    return entities.user_table(
        select_views(read_events(spark, data_dir), "user_id", "target")
    )


def asset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's view count, watch probability and category without hash collisions.

    One row per asset. A retagged asset is assigned its lexicographically smallest known category.
    The category's probability is computed over the views of all assets.
    """
    views = select_views(
        read_events(spark, data_dir), "asset_id", CATEGORY_COLUMN, "target"
    )
    return entities.asset_table(views)


def category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's watch probability with its view count, reach, raw mean and prior.

    One row per category, with exact distinct counts of users and assets. Shows how much of an
    encoding comes from observed data and how much from smoothing.
    """
    return entities.category_table(read_events(spark, data_dir))


def category_tag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view counts and watch probabilities for every tag in both category lists.

    The training table uses only the first primary category. This returns one row per list and
    trimmed tag. Duplicate tags within a view's list are counted once.
    """
    return entities.tag_table(read_events(spark, data_dir))


def time_of_week_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's completion rate by time of week.

    One row per category, weekday and hour, in the viewer's local time.
    """
    return entities.time_of_week_table(read_events(spark, data_dir))


def trailing_window_features(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Compute user, asset and category features over the rolling window ending at ``as_of``.

    One row per id with a view in the window, regardless of arrival time. Views outside the window
    are excluded from both the totals and the prior.
    """
    return recency.window_features(read_events(spark, data_dir), as_of, months)


def recent_window_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute user and asset view counts and watch probabilities over the last 1, 7 and 28 days.

    Captures trending videos and drops in user activity that a three-month window hides. One row per
    id with a view in the last 28 days.
    """
    return recency.short_window_features(read_events(spark, data_dir), as_of)


def decayed_features(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    half_life_days: float = recency.HALF_LIFE_DAYS,
) -> DataFrame:
    """Compute user, asset and category features with exponential time decay.

    Rolling-window features jump when a burst of views expires. Here each view's weight halves
    every half-life instead. One row per id with a view at or before ``as_of``.
    """
    return recency.time_decayed_features(
        read_events(spark, data_dir), as_of, half_life_days
    )


def incremental_feature_merge(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = 7,
    folder: str | None = None,
) -> DataFrame:
    """Incrementally update stored window totals to ``as_of`` from new and expired views.

    If ``folder`` has no totals, they are initialized as of ``days`` days earlier. One row per user
    and asset in the old or new window, with added and expired view counts and the new totals.
    """
    events = read_events(spark, data_dir)
    totals = WindowTotals(spark, folder or new_scratch_path(spark, "window-totals"))
    if totals.as_of() is None:
        totals.advance(events, as_of - timedelta(days=days))
    return totals.advance(events, as_of)


def served_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical view with point-in-time features from the preceding refresh.

    The training table leaks future data into a view's features. These features use only views that
    had occurred and been received by the last refresh, which avoids training-serving skew.
    """
    return history.features_as_served(read_events(spark, data_dir))


def rolling_asset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily history of each asset's rolling view count and watch probability.

    One row per asset and day with views, for tracking a video's popularity over time.
    """
    return history.asset_history(read_events(spark, data_dir))


def encode_later_views(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HOLDOUT_START,
    folder: str | None = None,
) -> DataFrame:
    """Encode views at or after the cutoff with the statistics saved at that cutoff.

    Matches serving behaviour between refreshes: unseen ids get the prior and a count of 0, and
    later labels never affect the features.
    """
    statistics_path = folder or new_scratch_path(spark, "statistics")
    return encode_after_cutoff(read_events(spark, data_dir), cutoff, statistics_path)


def target_encode_composite(
    spark: SparkSession, data_dir: str, smoothing: float = SMOOTHING
) -> DataFrame:
    """Target-encode each view on the composite key of user and category.

    Captures category preferences that neither key shows alone. Nulls are not filled: a view with no
    user or category gets a null encoding, but still contributes to the prior.
    """
    key = ("user_id", CATEGORY_COLUMN)
    nullable_keys = [
        col("user_id"),
        first_item("primary_categories").alias(CATEGORY_COLUMN),
    ]
    views = materialize(
        select_views(read_events(spark, data_dir), "event_id", *nullable_keys, "target")
    )
    encoded = target_encode(views, key, label="target", smoothing=smoothing)
    probability = col(encoding_name("TE", key)).alias("prob_user_pc_1_watch")
    return encoded.select("event_id", *key, probability, "target")


def count_encode_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode raw rows by asset and number them in arrival order.

    Joins do not preserve the order that sequence models need, so it is restored and exposed as
    ``row_position``. Duplicates are counted, and rows with a null asset get 0.
    """
    columns = ["event_id", "received_at", "asset_id"]
    encoded = count_encode(read_events(spark, data_dir).select(*columns), "asset_id")
    arrival_order = ["received_at", "event_id", asc_nulls_last("asset_id")]
    return add_row_numbers(encoded, arrival_order, "row_position").select(
        "row_position", *columns, col("CE_asset_id").alias("asset_count")
    )


def first_view_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest received row for each asset.

    Shows an asset's age and original tags. All values come from the same row, so nulls are never
    filled from later rows.
    """
    order_by = [
        "received_at",
        "event_id",
        "user_id",
        "primary_categories",
        "event_time",
    ]
    events = read_events(spark, data_dir).select(view_column("asset_id"), *order_by)
    return first_per_key(events, ["asset_id"], order_by)


def resend_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and asset features after deduplicating resent views.

    Dropping exact duplicates misses versions that a device resends, often with more watch time,
    which inflate view counts. These are merged into one view, completed if any version is.
    """
    return corrections.deduplicated_playback_features(read_events(spark, data_dir))


def viewer_weighted_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's watch probability with all viewers weighted equally.

    This prevents bots and heavy repeat viewers from dominating the result. If ``votes`` is far
    below ``asset_vv``, the asset's unweighted probability may be unreliable.
    """
    return corrections.viewer_weighted_probabilities(read_events(spark, data_dir))


def category_backed_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's watch probability, using its category's probability as the prior.

    A cold-start video ranks like its category until it has views of its own. One row per asset.
    """
    return corrections.category_smoothed_probabilities(read_events(spark, data_dir))


def duration_adjusted_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's watch probability, adjusted for duration bias.

    The label is based on the fraction watched, which favours short videos. To correct for this,
    each asset is compared with videos of similar duration.
    """
    return corrections.duration_adjusted_probabilities(read_events(spark, data_dir))


def watch_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = sessions.SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each user's views and count the videos started and completed per session.

    View counts alone cannot distinguish daily visits from one long session. One row per session,
    which ends when the user starts no video for more than ``gap_minutes``.
    """
    return sessions.user_sessions(read_events(spark, data_dir), gap_minutes)


def entity_vocabulary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assign a stable, dense integer code to every user, asset and category.

    Unlike 32-bit hashes, codes never collide and can index an embedding table directly. Rerunning
    on the same folder assigns codes to new ids and preserves existing ones.
    """
    vocabulary = Vocabulary(spark, folder or new_scratch_path(spark, "vocabulary"))
    vocabulary.extend(select_views(read_events(spark, data_dir), *FEATURE_KEYS))
    return vocabulary.read()
