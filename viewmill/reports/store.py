"""Online store reports: stale records, training-serving skew and request coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from viewmill.features.entities import published_values
from viewmill.functions.categories import fill_unknown
from viewmill.functions.records import usable_probability
from viewmill.operators.totals import ENTITY_KEY, unpivot_entities
from viewmill.operators.views import PUBLISHED_ENTITIES, view_column
from viewmill.serving.candidates import deduplicate_requests
from viewmill.serving.store import select_entity_fields
from viewmill.sources.archive import (
    select_ranked_snapshot_rows,
    select_latest_snapshot_rows,
    with_snapshot_paths,
    with_recency_rank,
)

SKEW_TOLERANCE = 0.05


def find_stale_records(
    listing: DataFrame, rows: DataFrame, store_dump: DataFrame
) -> DataFrame:
    """Find records the next refresh will not update, with the last snapshot containing their id."""
    ranked = with_recency_rank(listing)
    ids = select_ranked_snapshot_rows(ranked, rows).select(
        "recency", view_column("user_id"), view_column("asset_id")
    )
    last_seen = (
        unpivot_entities(ids, PUBLISHED_ENTITIES)
        .groupBy(*ENTITY_KEY)
        .agg(F.min("recency").alias("recency"))
    )
    stale = (
        select_entity_fields(store_dump)
        .groupBy("store_key", *ENTITY_KEY)
        .agg(count("*").alias("field_count"))
        .join(last_seen, ENTITY_KEY, "left")
        .filter(~col("recency").eqNullSafe(1))
    )
    return with_snapshot_paths(stale, ranked).select(
        "store_key",
        *ENTITY_KEY,
        "field_count",
        col("snapshot_path").alias("last_snapshot_path"),
    )


def compute_serving_skew(
    listing: DataFrame,
    rows: DataFrame,
    store_dump: DataFrame,
    tolerance: float = SKEW_TOLERANCE,
) -> DataFrame:
    """Compare each user's and asset's probability in the latest snapshot with the served value."""
    online_features = (
        select_entity_fields(store_dump)
        .filter(col("field_name") == concat(lit("prob_"), "entity", lit("_watch")))
        .select(*ENTITY_KEY, "field_value")
        .withColumn("stored_prob", usable_probability(col("field_value")))
    )
    status = (
        when(isnull("field_value"), "missing")
        .when(isnull("stored_prob"), "unusable")
        .when(F.abs(col("stored_prob") - col("prob")) > tolerance, "skewed")
        .otherwise("close")
    )
    offline_features = published_values(select_latest_snapshot_rows(listing, rows))
    return offline_features.join(online_features, ENTITY_KEY, "left").select(
        *ENTITY_KEY, "vv", "prob", "stored_prob", status.alias("status")
    )


def compute_request_coverage(requests: DataFrame, store_dump: DataFrame) -> DataFrame:
    """Count user and candidate lookups per day, and how many of them are found in the store.

    Lookups are pre-aggregated by day and id, so a hot asset adds only one row per day to the join.
    """
    request_date = col("requested_at").cast("date").alias("request_date")
    lookup_ids = array_prepend(coalesce("candidates", array()), col("user_id"))
    lookup_counts = (
        deduplicate_requests(requests, request_date, "user_id", "candidates")
        .select("request_date", posexplode(lookup_ids).alias("position", "id"))
        .groupBy(
            "request_date",
            when(col("position") == 0, "user").otherwise("asset").alias("entity"),
            fill_unknown("id").alias("entity_id"),
        )
        .count()
    )
    stored_keys = (
        select_entity_fields(store_dump)
        .select(*ENTITY_KEY)
        .distinct()
        .withColumn("held", lit(True))
    )
    is_user = col("entity") == "user"
    is_found = isnotnull("held")
    conditions = {
        "requests": is_user,
        "users_found": is_user & is_found,
        "lookups": ~is_user,
        "assets_found": ~is_user & is_found,
    }
    return (
        lookup_counts.join(stored_keys, ENTITY_KEY, "left")
        .groupBy("request_date")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            count_if(~is_user & ~is_found).alias("missing_assets"),
        )
    )
