"""User, asset and category features, computed from aggregates without a join back to views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, explode

from viewmill.functions.categories import distinct_items, min_known_category
from viewmill.functions.smoothing import mean_label
from viewmill.functions.times import time_parts
from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.totals import (
    ENTITY_KEY,
    entity_totals,
    group_totals,
    pool_by_hash,
    sum_columns,
    watch_probability,
    with_prior,
)
from viewmill.operators.views import CATEGORY_COLUMN, PUBLISHED_ENTITIES, select_views
from viewmill.scratch import materialize


def user_table(
    views: DataFrame, pooled: bool = False, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each user's view count, completed view count and watch probability.

    If ``pooled`` is true, IDs with the same hash share statistics, as in the training table.
    """
    return users_from_totals(group_totals(views, *scope, "user_id"), pooled, scope)


def users_from_totals(
    totals: DataFrame, pooled: bool = False, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the `user_table` output from view and positive counts per user."""
    users = with_prior(totals, scope)
    if pooled:
        users = pool_by_hash(users, "user_id", scope)
    return users.select(
        *scope,
        "user_id",
        col("views").alias("user_vv"),
        "positives",
        watch_probability().alias("prob_user_watch"),
    )


def asset_totals(totals: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Roll up (asset, category) totals to the asset level, preserving the prior.

    A retagged asset is assigned its lexicographically smallest known category.
    """
    category = min_known_category(CATEGORY_COLUMN).alias(CATEGORY_COLUMN)
    return totals.groupBy(*scope, "asset_id", "prior").agg(
        *sum_columns("views", "positives"), category
    )


def category_totals(totals: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Roll up (asset, category) totals to the category level, preserving the prior."""
    return totals.groupBy(*scope, CATEGORY_COLUMN, "prior").agg(
        *sum_columns("views", "positives")
    )


def most_viewed_categories(totals: DataFrame, limit: int) -> list[str]:
    """Return the top ``limit`` category names by total views, breaking ties by name."""
    ranked = (
        totals.groupBy(CATEGORY_COLUMN)
        .agg(*sum_columns("views"))
        .orderBy(desc("views"), CATEGORY_COLUMN)
    )
    return [name for name, _ in ranked.limit(limit).collect()]


def asset_table(
    views: DataFrame, pooled: bool = False, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each asset's view count, watch probability, category and category probability.

    See `user_table` for ``pooled``.
    """
    return assets_from_totals(
        group_totals(views, *scope, "asset_id", CATEGORY_COLUMN), pooled, scope
    )


def assets_from_totals(
    totals: DataFrame, pooled: bool = False, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the `asset_table` output from view and positive counts per (asset, category)."""
    totals_with_prior = with_prior(totals, scope)
    categories = category_totals(totals_with_prior, scope)
    assets = asset_totals(totals_with_prior, scope)
    if pooled:
        categories = pool_by_hash(categories, CATEGORY_COLUMN, scope)
        assets = pool_by_hash(assets, "asset_id", scope)
    categories = categories.select(
        *scope, CATEGORY_COLUMN, watch_probability().alias("prob_pc_1_watch")
    )
    return lookup(
        assets, LookupTable.store(categories, *scope, CATEGORY_COLUMN)
    ).select(
        *scope,
        "asset_id",
        CATEGORY_COLUMN,
        "prob_pc_1_watch",
        col("views").alias("asset_vv"),
        watch_probability().alias("prob_asset_watch"),
    )


def published_values(events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the ``vv`` and ``prob`` that a refresh would publish for every user and asset."""
    views = select_views(events, *scope, "user_id", "asset_id", "target")
    totals = with_prior(entity_totals(views, PUBLISHED_ENTITIES, scope), scope)
    return pool_by_hash(totals, "entity_id", [*scope, "entity"]).select(
        *scope, *ENTITY_KEY, col("views").alias("vv"), watch_probability().alias("prob")
    )


def category_table(events: DataFrame) -> DataFrame:
    """Compute each category's encoding with its view, user and asset counts, raw mean and prior."""
    views = select_views(events, "user_id", "asset_id", CATEGORY_COLUMN, "target")
    totals = views.groupBy(CATEGORY_COLUMN).agg(
        count("*").alias("views"),
        F.sum("target").alias("positives"),
        count_distinct("user_id").alias("users"),
        count_distinct("asset_id").alias("assets"),
    )
    return with_prior(totals).select(
        CATEGORY_COLUMN,
        "views",
        "users",
        "assets",
        (col("positives") / col("views")).alias("mean_target"),
        "prior",
        watch_probability().alias("prob_pc_1_watch"),
    )


def time_of_week_table(events: DataFrame) -> DataFrame:
    """Compute each category's watch probability by weekday and hour.

    Views without a timestamp contribute only to the prior.
    """
    parts = time_parts("event_time")
    time_keys = ["ts_weekday", "ts_hour"]
    views = select_views(
        events,
        CATEGORY_COLUMN,
        "target",
        *(parts[name].alias(name) for name in time_keys),
    )
    totals = with_prior(group_totals(views, CATEGORY_COLUMN, *time_keys)).dropna(
        subset=time_keys
    )
    return totals.withColumn("prob", watch_probability()).drop("prior")


def tag_table(events: DataFrame) -> DataFrame:
    """Compute view count, asset count and watch probability per primary and secondary tag.

    An asset's views mostly share the same tag lists, so they are aggregated before exploding.
    """
    tag_columns = {"primary": "primary_categories", "secondary": "secondary_categories"}
    aliased_columns = [col(column).alias(name) for name, column in tag_columns.items()]
    views = select_views(events, col("asset_id"), *aliased_columns, "target")
    totals = materialize(group_totals(views, "asset_id", *tag_columns))
    return (
        totals.unpivot(
            ["asset_id", "views", "positives"], list(tag_columns), "list_name", "items"
        )
        .withColumn("tag", explode(distinct_items("items")))
        .groupBy("list_name", "tag")
        .agg(
            *sum_columns("views", "positives"),
            count_distinct("asset_id").alias("assets"),
        )
        .withColumn("prior", totals.agg(mean_label()).scalar())
        .select(
            "list_name", "tag", "views", "assets", watch_probability().alias("prob")
        )
    )
