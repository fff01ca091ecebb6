"""In-sample label and feature diagnostics, computed over all views."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    inline,
    length,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from viewmill.functions.labels import completion_label
from viewmill.functions.smoothing import smoothed_mean, squared_error
from viewmill.operators.totals import entity_totals, watch_probability, with_prior
from viewmill.operators.views import ALL_ENTITIES, CATEGORY_COLUMN, select_views

THRESHOLD_PERCENTS = (50, 60, 70, 80, 90, 100)


def completion_rates_by_threshold(
    events: DataFrame, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute the positive label rate per category and completion threshold."""
    threshold_aggs = [
        struct(
            lit(percent).cast("long").alias("threshold_pct"),
            F.sum(completion_label(col("completion_rate"), percent / 100)).alias(
                "positives"
            ),
        )
        for percent in percents
    ]
    return (
        select_views(events, CATEGORY_COLUMN, "completion_rate")
        .groupBy(CATEGORY_COLUMN)
        .agg(count("*").alias("views"), array(*threshold_aggs).alias("outcomes"))
        .select(CATEGORY_COLUMN, "views", inline("outcomes"))
        .select(CATEGORY_COLUMN, "threshold_pct", "views", "positives")
        .withColumn("positive_share", col("positives") / col("views"))
    )


def measure_label_leakage(events: DataFrame) -> DataFrame:
    """Compare the mean squared error of in-sample and leave-one-out encodings by group size.

    Views in a group with the same label have the same error, so both metrics can be derived from
    the group totals without a join back to the views.
    """
    views = select_views(events, "user_id", "asset_id", CATEGORY_COLUMN, "target")
    group_size = col("views")
    positives = col("positives")
    prior = col("prior")
    in_sample_error = squared_error(positives, group_size, watch_probability())
    loo_positive = smoothed_mean(positives - 1, group_size - 1, prior)
    loo_negative = smoothed_mean(positives, group_size - 1, prior)
    loo_error = (
        positives * (1 - loo_positive) ** 2 + (group_size - positives) * loo_negative**2
    )
    return (
        with_prior(entity_totals(views, ALL_ENTITIES))
        .groupBy(
            "entity",
            length(group_size.cast("string")).cast("long").alias("size_digits"),
        )
        .agg(
            F.sum(group_size).alias("views"),
            (F.sum(in_sample_error) / F.sum(group_size)).alias("error_with_own"),
            (F.sum(loo_error) / F.sum(group_size)).alias("error_without_own"),
        )
    )


def correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass; null if either column is constant."""

    def stddev_or_null(column: str) -> Column:
        return when(F.min(column) < F.max(column), stddev_pop(column))

    pairs = [
        struct(
            lit(a).alias("feature_a"),
            lit(b).alias("feature_b"),
            try_divide(covar_pop(a, b), stddev_or_null(a) * stddev_or_null(b)).alias(
                "correlation"
            ),
        )
        for a, b in combinations(sorted(df.columns), 2)
    ]
    return df.agg(array(*pairs).alias("pairs")).select(inline("pairs"))
