"""Reports on the training job's keys: hash collisions, spelling variants and category conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, trim

from viewmill.features.entities import category_totals
from viewmill.functions.categories import most_frequent, min_known_category
from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.totals import (
    ENTITY_KEY,
    entity_totals,
    group_totals,
    unpivot_entities,
    pool_by_hash,
    watch_probability,
    with_prior,
)
from viewmill.operators.views import ALL_ENTITIES, CATEGORY_COLUMN, select_views


def find_hash_collisions(events: DataFrame) -> DataFrame:
    """Find users, assets and categories with colliding hashes, with per-id and pooled features."""
    views = select_views(events, "user_id", "asset_id", CATEGORY_COLUMN, "target")
    entity_stats = with_prior(entity_totals(views, ALL_ENTITIES)).withColumns(
        {"own_views": col("views"), "own_prob": watch_probability()}
    )
    return (
        pool_by_hash(entity_stats, "entity_id", ["entity"])
        .filter(col("sharing_values") > 1)
        .select(
            *ENTITY_KEY,
            "hash_value",
            "sharing_values",
            "own_views",
            "own_prob",
            col("views").alias("pooled_views"),
            watch_probability().alias("pooled_prob"),
        )
    )


def find_spelling_variants(events: DataFrame) -> DataFrame:
    """Find ids and categories that differ only in case or leading and trailing spaces.

    Returns one row per entity and normalized id. ``stray_views`` counts the views missing from the
    most frequent spelling's statistics.
    """
    views = select_views(events, "user_id", "asset_id", CATEGORY_COLUMN)
    return (
        unpivot_entities(views, ALL_ENTITIES)
        .groupBy(*ENTITY_KEY)
        .count()
        .groupBy("entity", lower(trim("entity_id")).alias("normalized_id"))
        .agg(
            count("*").alias("spellings"),
            most_frequent("entity_id", "count").alias("commonest_spelling"),
            F.sum("count").alias("views"),
            (F.sum("count") - F.max("count")).alias("stray_views"),
        )
        .filter(col("spellings") > 1)
    )


def find_category_conflicts(events: DataFrame) -> DataFrame:
    """Find assets with multiple categories, and the range of those categories' probabilities."""
    views = select_views(events, "asset_id", CATEGORY_COLUMN, "target")
    totals = with_prior(group_totals(views, "asset_id", CATEGORY_COLUMN))
    category_probs = category_totals(totals).select(
        CATEGORY_COLUMN, watch_probability().alias("prob")
    )
    return (
        lookup(totals, LookupTable.measure(category_probs, CATEGORY_COLUMN))
        .groupBy("asset_id")
        .agg(
            count("*").alias("category_count"),
            min_known_category(CATEGORY_COLUMN).alias("published_category"),
            most_frequent(CATEGORY_COLUMN, "views").alias("commonest_category"),
            F.min("prob").alias("min_prob"),
            F.max("prob").alias("max_prob"),
        )
        .filter(col("category_count") > 1)
    )
