"""Approximate distribution of completion rates using quantile sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from viewmill.functions.labels import completion_rate, is_finite
from viewmill.operators.views import CATEGORY_COLUMN, select_views

PERCENTS = (10, 25, 50, 75, 90, 99)

# The relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5000


def estimate_completion_quantiles(
    events: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of finite completion rates per category. Each is an observed value."""
    valid_views = select_views(
        events.filter(is_finite(completion_rate())), CATEGORY_COLUMN, "completion_rate"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    rates = percentile_approx("completion_rate", probabilities, RANK_ACCURACY)
    rates_by_percentile = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), rates
    )
    return (
        valid_views.groupBy(CATEGORY_COLUMN)
        .agg(count("*").alias("views"), rates_by_percentile.alias("rates"))
        .select("*", explode("rates").alias("pct", "completion_rate"))
        .select(CATEGORY_COLUMN, "pct", "views", "completion_rate")
    )
