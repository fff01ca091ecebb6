"""Find co-watched assets: pairs that the same user finishes within 30 minutes of each other.

Views are aggregated to one row per user, asset and 30-minute bucket. Rows in the same bucket always
match. For adjacent buckets, the earlier bucket's last view is compared with the later bucket's
first view. This limits the self-join to a one-hour span, regardless of a user's history length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    when,
)

from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.ordering import top_per_group
from viewmill.scratch import materialize
from viewmill.serving.outcomes import (
    MATCH_WINDOW,
    floor_to_half_hour,
    select_matchable_events,
)
from viewmill.settings import FEED_LENGTH

_USER_BUCKET_KEY = ["user_id", "half_hour"]


def find_related_assets(
    events: DataFrame, top_n: int = FEED_LENGTH, assets_per_slice: int = 128
) -> DataFrame:
    """Return the top co-watched assets for each asset by Jaccard-style audience similarity.

    Skewed user buckets, such as those of bots, are salted into slices of about ``assets_per_slice``
    assets to spread pair generation across tasks.
    """
    finished = select_matchable_events(events).filter(col("target") == 1)
    activity = materialize(
        finished.withColumn("half_hour", floor_to_half_hour("event_time"))
        .groupBy(*_USER_BUCKET_KEY, "asset_id")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )
    audiences = LookupTable.store(
        activity.groupBy("asset_id").agg(count_distinct("user_id").alias("audience")),
        "asset_id",
    )
    related_audiences = audiences.rows.toDF("related_asset_id", "related_audience")
    pairs = lookup(
        materialize(_count_shared_users(activity, assets_per_slice)),
        audiences,
        LookupTable(related_audiences, ("related_asset_id",), audiences.size),
    )
    shared_users = col("shared_users")
    similarity = shared_users / (
        col("audience") + col("related_audience") - shared_users
    )
    id_columns = "asset_id", "related_asset_id"
    stacked_ids = stack(lit(2), *id_columns, *reversed(id_columns)).alias(*id_columns)
    symmetric_pairs = pairs.select(
        stacked_ids, shared_users, similarity.alias("similarity")
    )
    order_by = [desc("similarity"), desc("shared_users"), "related_asset_id"]
    return top_per_group(symmetric_pairs, ["asset_id"], order_by, top_n).select(
        "asset_id", "place", "related_asset_id", "shared_users", "similarity"
    )


def _count_shared_users(activity: DataFrame, assets_per_slice: int) -> DataFrame:
    """Count the distinct users who co-watched each unordered pair of assets."""
    num_salts = ceil(count("*") / assets_per_slice).cast("int").alias("slices")
    skewed_keys = (
        activity.groupBy(*_USER_BUCKET_KEY).agg(num_salts).filter(col("slices") > 1)
    )
    skewed_keys = LookupTable.store(skewed_keys, *_USER_BUCKET_KEY)
    num_salts = coalesce("slices", lit(1))

    salted = lookup(activity, skewed_keys).select(
        *_USER_BUCKET_KEY,
        pmod(F.hash("asset_id"), num_salts).alias("slice"),
        "asset_id",
        "last"
    )
    join_buckets = explode(array("half_hour", col("half_hour") - lit(MATCH_WINDOW)))
    expanded = activity.select(
        "user_id",
        join_buckets.alias("half_hour"),
        col("asset_id").alias("other"),
        "first",
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated = lookup(expanded, skewed_keys).withColumn("slice", all_salts)
    # Pairs within the same bucket appear in both orders, so keep only one.
    in_next_bucket = col("first") >= col("half_hour") + lit(MATCH_WINDOW)
    is_valid_pair = when(in_next_bucket, col("asset_id") != col("other")).otherwise(
        col("asset_id") < col("other")
    )
    return (
        salted.join(replicated.hint("merge"), [*_USER_BUCKET_KEY, "slice"])
        .filter(is_valid_pair & (col("first") <= col("last") + lit(MATCH_WINDOW)))
        .groupBy(
            least("asset_id", "other").alias("asset_id"),
            greatest("asset_id", "other").alias("related_asset_id"),
        )
        .agg(count_distinct("user_id").alias("shared_users"))
    )
