"""Approximate distinct counts using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    sequence,
    when,
    xxhash64,
)

from viewmill.functions.times import expiry_date
from viewmill.operators.totals import unpivot_entities
from viewmill.operators.views import PUBLISHED_ENTITIES, select_views, view_column

# 2**14 registers give a standard error of 0.8%, and are nearly exact at low cardinality.
REGISTER_BITS = 14


def id_sketch(id_column: str) -> Column:
    """Aggregate non-null ids into a sketch, hashing them first because it ignores empty strings."""
    return hll_sketch_agg(
        when(isnotnull(id_column), xxhash64(id_column)), REGISTER_BITS
    )


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's cardinality, independent of input order, duplicates and partitioning.

    The estimate of an unmerged sketch depends on its input order. Merging the sketch with itself
    makes the estimate depend only on its registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_unique_viewers(events: DataFrame) -> DataFrame:
    """Return each asset's exact view count and approximate count of distinct logged-in viewers."""
    return (
        select_views(events, "asset_id", col("user_id"))
        .groupBy("asset_id")
        .agg(
            count("*").alias("asset_vv"),
            estimate_distinct_count(id_sketch("user_id")).alias("viewers"),
        )
    )


def estimate_rolling_entity_counts(events: DataFrame) -> DataFrame:
    """Estimate the distinct users and assets in the rolling window ending on each day with events.

    Events are aggregated into daily sketches, and each sketch is merged into every window that
    contains its day. Duplicates do not affect a sketch, so raw events are never shuffled.
    """
    day = col("event_time").cast("date").alias("day")
    ids = events.dropna(subset="event_time").select(
        day, view_column("user_id"), view_column("asset_id")
    )
    window_ends = sequence("day", date_sub(expiry_date(col("day")), 1))
    return (
        unpivot_entities(ids, PUBLISHED_ENTITIES)
        .groupBy("entity", "day")
        .agg(id_sketch("entity_id").alias("sketch"))
        .withColumn("view_date", explode(window_ends))
        .groupBy("entity", "view_date")
        .agg(
            estimate_distinct_count(hll_union_agg("sketch")).alias("records"),
            F.max("day").alias("last_day"),
        )
        .filter(col("last_day") == col("view_date"))
        .drop("last_day")
    )
