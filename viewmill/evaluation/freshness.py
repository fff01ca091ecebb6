"""Evaluate how window length and refresh interval affect feature quality.

Both directly drive the cost of the refresh job, so each is evaluated by the prediction error on
holdout views and by the share of those views whose ID has no history in the window.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from viewmill.features.history import (
    point_in_time_priors,
    timed_views,
    build_timeline,
    point_in_time_totals,
)
from viewmill.features.model_inputs import FEATURE_KEYS
from viewmill.functions.smoothing import squared_error
from viewmill.functions.times import moment, refresh_number, window_start
from viewmill.operators.joins import lookup
from viewmill.operators.totals import (
    ENTITY_KEY,
    unpivot_entities,
    watch_probability,
    with_prior,
)
from viewmill.operators.views import ALL_ENTITIES, PUBLISHED_ENTITIES, split_views
from viewmill.settings import REFRESH_HOURS, SettingsError

WINDOW_LENGTHS = (1, 2, 3, 4)
INTERVAL_HOURS = (4, 12, 24, 168)


def window_length_errors(
    events: DataFrame, cutoff: datetime, lengths: Sequence[int] = WINDOW_LENGTHS
) -> DataFrame:
    """Compute the holdout error for each lookback window, in ``months`` before the cutoff."""
    event_time = col("event_time")
    window_filters = {
        months: event_time > window_start(moment(cutoff), months)
        for months in sorted(lengths)
    }
    age = coalesce(
        *(when(in_window, months) for months, in_window in window_filters.items())
    ).alias("age")
    views = split_views(
        events.filter(window_filters[max(lengths)]),
        cutoff,
        *FEATURE_KEYS,
        "target",
        age,
    )

    is_history = col("is_history")
    is_positive = col("target") == 1
    window_aggs = [
        struct(
            lit(months).cast("long").alias("months"),
            count_if(is_history & (col("age") <= months)).alias("views"),
            count_if(is_history & (col("age") <= months) & is_positive).alias(
                "positives"
            ),
            count_if(~is_history).alias("later_views"),
            count_if(~is_history & is_positive).alias("later_positives"),
        )
        for months in lengths
    ]
    totals = (
        unpivot_entities(views, ALL_ENTITIES)
        .groupBy(*ENTITY_KEY)
        .agg(array(*window_aggs).alias("windows"))
        .select("entity", inline("windows"))
    )
    return _compute_errors(with_prior(totals, ["months"]), "months")


def refresh_interval_errors(
    events: DataFrame, cutoff: datetime, intervals: Sequence[int] = INTERVAL_HOURS
) -> DataFrame:
    """Compute the holdout error for each simulated refresh interval, in ``hours``.

    Each view is scored with the user and asset probabilities as of the preceding simulated refresh.
    Refreshes are aligned to the Unix epoch, and the cutoff is rounded down to a regular refresh.
    """
    if any(hours <= 0 or hours % REFRESH_HOURS for hours in intervals):
        raise SettingsError(
            f"intervals must be positive multiples of {REFRESH_HOURS} hours"
        )
    views = timed_views(events)
    holdout = views.filter(col("moment") >= refresh_number(moment(cutoff)))

    # One point-in-time lookup per view and interval, with separate count columns per interval.
    count_columns, interval_structs = {}, []
    for hours in intervals:
        matches_interval = col("hours") == hours
        count_columns[f"views_{hours}"] = when(matches_interval, 1)
        count_columns[f"positives_{hours}"] = when(matches_interval, col("target"))
        interval_structs.append(
            struct(
                lit(hours).cast("long").alias("hours"),
                col(f"views_{hours}").alias("later_views"),
                col(f"positives_{hours}").alias("later_positives"),
            )
        )
    skipped_refreshes = pmod("moment", (col("hours") / REFRESH_HOURS).cast("long"))
    lookup_requests = (
        holdout.withColumn("hours", explode(lit(list(intervals))))
        .withColumns({"moment": col("moment") - skipped_refreshes, **count_columns})
        .select("user_id", "asset_id", "moment", *count_columns)
    )
    timeline = build_timeline(views, lookup_requests)
    totals_by_id = point_in_time_totals(
        unpivot_entities(timeline, PUBLISHED_ENTITIES), ENTITY_KEY, list(count_columns)
    )
    totals = lookup(totals_by_id, point_in_time_priors(timeline))
    interval_totals = totals.select("*", inline(array(*interval_structs))).dropna(
        subset="later_views"
    )
    return _compute_errors(interval_totals, "hours")


def _compute_errors(totals: DataFrame, setting_column: str) -> DataFrame:
    """Aggregate holdout metrics per entity and setting, skipping empty windows (null prior)."""
    holdout_count = col("later_views")
    error = squared_error(col("later_positives"), holdout_count, watch_probability())
    unseen_count = when(col("views") == 0, holdout_count).otherwise(0)
    return (
        totals.filter(isnotnull("prior") & (holdout_count > 0))
        .groupBy("entity", setting_column)
        .agg(
            F.sum(holdout_count).alias("holdout_views"),
            (F.sum(unseen_count) / F.sum(holdout_count)).alias("unseen_share"),
            (F.sum(error) / F.sum(holdout_count)).alias("squared_error"),
        )
    )
