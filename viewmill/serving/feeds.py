"""Precomputed top-N lists for cold-start feeds and candidate generation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from viewmill.features.entities import asset_totals
from viewmill.operators.ordering import top_per_group
from viewmill.operators.totals import group_totals, watch_probability, with_prior
from viewmill.operators.views import CATEGORY_COLUMN, select_views
from viewmill.settings import FEED_LENGTH, UNKNOWN

TOP_CATEGORIES_PER_USER = 3


def rank_assets_per_category(events: DataFrame, top_n: int = FEED_LENGTH) -> DataFrame:
    """Return the top assets per category by watch probability, for use as a cold-start feed."""
    views = select_views(events, "asset_id", CATEGORY_COLUMN, "target")
    assets = (
        asset_totals(with_prior(group_totals(views, "asset_id", CATEGORY_COLUMN)))
        .filter(col("asset_id") != UNKNOWN)
        .withColumns(
            {"asset_vv": col("views"), "prob_asset_watch": watch_probability()}
        )
    )
    order_by = [desc("prob_asset_watch"), desc("asset_vv"), "asset_id"]
    ranked = top_per_group(assets, [CATEGORY_COLUMN], order_by, top_n)
    return ranked.select(
        CATEGORY_COLUMN, "place", "asset_id", "asset_vv", "prob_asset_watch"
    )


def rank_categories_per_user(
    events: DataFrame, top_n: int = TOP_CATEGORIES_PER_USER
) -> DataFrame:
    """Return the top categories per user by watch probability."""
    views = select_views(events, "user_id", CATEGORY_COLUMN, "target")
    totals = with_prior(group_totals(views, "user_id", CATEGORY_COLUMN))
    order_by = [desc("prob"), desc("views"), CATEGORY_COLUMN]
    ranked = top_per_group(
        totals.withColumn("prob", watch_probability()), ["user_id"], order_by, top_n
    )
    return ranked.select("user_id", "place", CATEGORY_COLUMN, "views", "prob")
