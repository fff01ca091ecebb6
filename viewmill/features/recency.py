"""Recency features based on the rolling window, short windows and exponential time decay."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from viewmill.functions.smoothing import mean_label, smoothed_mean
from viewmill.functions.times import in_window, moment, seconds_between, window_start
from viewmill.operators.pruning import event_time_partition_filter
from viewmill.operators.totals import (
    ENTITY_KEY,
    entity_totals,
    unpivot_entities,
    watch_probability,
    with_prior,
)
from viewmill.operators.views import (
    ALL_ENTITIES,
    CATEGORY_COLUMN,
    PUBLISHED_ENTITIES,
    select_views,
)
from viewmill.scratch import materialize
from viewmill.settings import WINDOW_MONTHS, SettingsError

SHORT_WINDOW_DAYS = (1, 7, 28)
HALF_LIFE_DAYS = 14.0


def trailing_events(
    events: DataFrame, as_of: datetime, months: int = WINDOW_MONTHS
) -> DataFrame:
    """Filter events to the window of ``months`` calendar months ending at ``as_of``."""
    end = moment(as_of)
    pruned_events = events.filter(
        event_time_partition_filter(events, window_start(end, months), end)
    )
    return pruned_events.filter(in_window(col("event_time"), end, months))


def window_features(
    events: DataFrame, as_of: datetime, months: int = WINDOW_MONTHS
) -> DataFrame:
    """Compute rolling-window totals and watch probability per user, asset and category."""
    recent_events = trailing_events(events, as_of, months)
    views = select_views(
        recent_events, "user_id", "asset_id", CATEGORY_COLUMN, "target"
    )
    totals = with_prior(entity_totals(views, ALL_ENTITIES))
    return totals.withColumn("prob", watch_probability()).drop("prior")


def short_window_features(
    events: DataFrame, as_of: datetime, window_days: Sequence[int] = SHORT_WINDOW_DAYS
) -> DataFrame:
    """Compute ``views_<n>d`` and ``prob_<n>d`` per user and asset for each trailing n-day window.

    All windows are computed in one aggregation, and each is smoothed toward its own prior. Ids with
    no views in the longest window are excluded.
    """
    event_time = col("event_time")
    window_filters = {
        days: event_time > moment(as_of - timedelta(days=days))
        for days in sorted(window_days)
    }
    shortest_window = coalesce(
        *(when(is_in_window, days) for days, is_in_window in window_filters.items())
    )
    pruned_events = events.filter(
        event_time_partition_filter(
            events, as_of - timedelta(days=max(window_days)), as_of
        )
    )
    recent_events = pruned_events.filter(
        window_filters[max(window_days)] & (event_time <= moment(as_of))
    )
    views = select_views(
        recent_events,
        "user_id",
        "asset_id",
        "target",
        shortest_window.alias("shortest_window"),
    )

    agg_exprs = []
    for days in window_days:
        is_in_window = col("shortest_window") <= days
        agg_exprs.append(count_if(is_in_window).alias(f"views_{days}d"))
        agg_exprs.append(
            count_if(is_in_window & (col("target") == 1)).alias(f"positives_{days}d")
        )
    totals = materialize(
        unpivot_entities(views, PUBLISHED_ENTITIES).groupBy(*ENTITY_KEY).agg(*agg_exprs)
    )

    priors = totals.agg(
        *(mean_label(f"positives_{n}d", f"views_{n}d") for n in window_days)
    ).first()
    features = []
    for days, prior in zip(window_days, priors):
        count = col(f"views_{days}d")
        positives = col(f"positives_{days}d")
        probability = smoothed_mean(positives, count, lit(prior).cast("double"))
        features += [count, probability.alias(f"prob_{days}d")]
    return totals.select(*ENTITY_KEY, *features)


def time_decayed_features(
    events: DataFrame, as_of: datetime, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Compute exponentially decayed totals and watch probability per user, asset and category.

    A view's weight halves for every half-life between its event time and ``as_of``. The prior uses
    the same weights, and an id's probability converges to it as the id's weights approach zero.
    """
    if half_life_days <= 0:
        raise SettingsError("the half-life must be positive")
    past_events = events.filter(col("event_time") <= moment(as_of))
    views = select_views(
        past_events, "user_id", "asset_id", CATEGORY_COLUMN, "target", "event_time"
    )
    age_seconds = seconds_between(col("event_time"), moment(as_of))
    half_lives = age_seconds / timedelta(days=half_life_days).total_seconds()
    weighted = views.withColumn("weight", F.pow(lit(0.5), half_lives))
    totals = (
        unpivot_entities(weighted, ALL_ENTITIES)
        .groupBy(*ENTITY_KEY)
        .agg(
            F.sum("weight").alias("views"),
            F.sum(col("weight") * col("target")).alias("positives"),
        )
    )
    return with_prior(totals).select(
        *ENTITY_KEY, col("views").alias("decayed_vv"), watch_probability().alias("prob")
    )
