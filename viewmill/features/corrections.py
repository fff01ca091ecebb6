"""Watch probabilities corrected for biases in the baseline target encoding.

The baseline counts every distinct row once and shrinks every ID toward the global prior. It is
therefore biased by redelivered events, repeat views and the higher completion rate of short videos.
It also has no signal for cold-start assets, even though their category is informative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from viewmill.features.entities import asset_totals, category_totals
from viewmill.functions.labels import is_finite
from viewmill.functions.smoothing import smoothed_mean
from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.totals import (
    entity_totals,
    group_totals,
    sum_columns,
    watch_probability,
    with_prior,
)
from viewmill.operators.views import (
    CATEGORY_COLUMN,
    PUBLISHED_ENTITIES,
    select_views,
    view_column,
)
from viewmill.settings import SMOOTHING

# Lower bounds, in seconds, of duration bands that group videos with similar completion rates.
DURATION_BANDS = (0, 10, 15, 20, 30, 45, 60, 120)
_UNKNOWN_DURATION = -1


def deduplicated_playback_features(events: DataFrame) -> DataFrame:
    """Compute user and asset totals and probabilities after deduplicating redelivered events.

    A playback is keyed by event ID, user and asset, and is positive if any of its versions is.
    This also removes exact duplicates, so only five columns are read.
    """
    playbacks = events.groupBy(
        "event_id", view_column("user_id"), view_column("asset_id")
    ).agg(F.max(view_column("target")).alias("target"))
    totals = with_prior(entity_totals(playbacks, PUBLISHED_ENTITIES))
    return totals.withColumn("prob", watch_probability()).drop("prior")


def viewer_weighted_probabilities(events: DataFrame) -> DataFrame:
    """Compute each asset's watch probability, weighting every viewer's mean label equally.

    Logged-out views cannot be attributed to a viewer, so each counts as a separate observation.
    """
    views = select_views(events, "asset_id", col("user_id"), "target")
    weight = when(isnull("user_id"), col("views")).otherwise(1)
    assets = (
        group_totals(views, "asset_id", "user_id")
        .groupBy("asset_id")
        .agg(
            F.sum("views").alias("asset_vv"),
            F.sum(weight).alias("votes"),
            F.sum(weight * (col("positives") / col("views"))).alias("positives"),
        )
    )
    return with_prior(assets.withColumnRenamed("votes", "views")).select(
        "asset_id",
        "asset_vv",
        col("views").alias("votes"),
        watch_probability().alias("prob"),
    )


def category_smoothed_probabilities(events: DataFrame) -> DataFrame:
    """Compute each asset's watch probability, using its category's probability as the prior."""
    views = select_views(events, "asset_id", CATEGORY_COLUMN, "target")
    totals = with_prior(group_totals(views, "asset_id", CATEGORY_COLUMN))
    categories = category_totals(totals).select(
        CATEGORY_COLUMN, watch_probability().alias("prob_pc_1_watch")
    )
    probability = smoothed_mean(col("positives"), col("views"), col("prob_pc_1_watch"))
    return lookup(
        asset_totals(totals), LookupTable.measure(categories, CATEGORY_COLUMN)
    ).select(
        "asset_id",
        CATEGORY_COLUMN,
        col("views").alias("asset_vv"),
        "prob_pc_1_watch",
        probability.alias("prob"),
    )


def duration_adjusted_probabilities(events: DataFrame) -> DataFrame:
    """Compute each asset's watch probability, adjusted for video duration.

    ``expected_positives`` is the number of completions expected at the rate of the asset's duration
    band. The smoothed residual (observed minus expected) is added to the prior without clipping.
    """
    views = select_views(events, "asset_id", duration_band().alias("band"), "target")
    totals = with_prior(group_totals(views, "asset_id", "band"))
    band_rates = (
        totals.groupBy("band", "prior")
        .agg(*sum_columns("views", "positives"))
        .select("band", watch_probability().alias("band_rate"))
    )
    expected_positives = F.sum(col("views") * col("band_rate")).alias(
        "expected_positives"
    )
    residual = (col("positives") - col("expected_positives")) / (
        col("views") + SMOOTHING
    )
    return (
        lookup(totals, LookupTable.measure(band_rates, "band"))
        .groupBy("asset_id", "prior")
        .agg(*sum_columns("views", "positives"), expected_positives)
        .withColumn("adjusted_prob", col("prior") + residual)
        .drop("prior")
    )


def duration_band() -> Column:
    """Return the duration band's lower bound, or a sentinel for missing or invalid durations."""
    duration = col("video_duration")
    candidate_bounds = [
        when(duration >= bound, bound) for bound in reversed(DURATION_BANDS)
    ]
    is_valid = is_finite(duration) & (duration > 0)
    return when(is_valid, coalesce(*candidate_bounds)).otherwise(_UNKNOWN_DURATION)
