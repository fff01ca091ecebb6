"""Approximate queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from viewmill.scratch import new_scratch_path
from viewmill.sketches import distinct, frequency, quantiles
from viewmill.sources.tables import read_events


def approx_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's view count and approximate distinct viewer count.

    A view count far above the viewer count indicates a video replayed by a small audience.
    Logged-out views do not count toward viewers. The standard error is 0.8%.
    """
    return distinct.estimate_unique_viewers(read_events(spark, data_dir))


def approx_rolling_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many records a refresh would publish each day, for sizing the store.

    For each day with views, counts the distinct users and distinct assets in the trailing
    three-month window. The standard error is 0.8%.
    """
    return distinct.estimate_rolling_entity_counts(read_events(spark, data_dir))


def approx_completion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate completion rate percentiles for each category.

    They show where the label threshold of 0.8 falls in each category's distribution. Non-finite
    rates are excluded, and the relative rank error is at most 1/5,000.
    """
    return quantiles.estimate_completion_quantiles(read_events(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the raw events, such as viral assets and bots.

    Returns every id with at least 0.5% of all rows, including duplicates. These ids skew the prior,
    and therefore every low-frequency id, toward their own completion rate.
    """
    return frequency.find_heavy_hitters(read_events(spark, data_dir))


def approx_count_encode(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate each user's and asset's view count from a persisted, fixed-size count-min sketch.

    A service can hold the sketch in memory regardless of id cardinality. Counts are never
    underestimated, and for 99% of ids the overestimate is at most 1/100,000 of all views.
    """
    folder = folder or new_scratch_path(spark, "view-counts")
    sketch = frequency.CountMinSketch.with_error()
    return frequency.estimate_view_counts(read_events(spark, data_dir), folder, sketch)
