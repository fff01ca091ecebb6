"""Look up online store features for the candidates in ranking requests, and rank them."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc_nulls_last,
    explode,
    lit,
    posexplode,
)

from viewmill.functions.categories import fill_unknown
from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.ordering import top_per_group
from viewmill.operators.views import view_column
from viewmill.serving.store import build_served_feature_lookup
from viewmill.settings import FEED_LENGTH

_USER_FIELDS = ("prob_user_watch", "user_vv")
_ASSET_FIELDS = ("prob_pc_1_watch", "prob_asset_watch", "asset_vv")


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate requests by id, selecting the id and ``columns``.

    Rows with the same id are assumed to be identical. The result is partitioned by id, which a
    later per-request ranking can reuse.
    """
    return requests.select("request_id", *columns).dropDuplicates(["request_id"])


def explode_candidates(requests: DataFrame) -> DataFrame:
    """Explode ``candidates`` into one row per distinct, non-null ``asset_id``."""
    exploded = requests.withColumn("asset_id", explode(array_distinct("candidates")))
    return exploded.drop("candidates").dropna(subset="asset_id")


def top_k_per_request(
    candidates: DataFrame, score_column: str, k: int = FEED_LENGTH
) -> DataFrame:
    """Return each request's top ``k`` assets by score, with nulls last and ties broken by id."""
    order = [desc_nulls_last(score_column), "asset_id"]
    top_k = top_per_group(candidates, ["request_id"], order, k)
    return top_k.select("request_id", "place", "asset_id", score_column)


def lookup_candidate_features(requests: DataFrame, store_dump: DataFrame) -> DataFrame:
    """Look up the five served features for every candidate slot in every request.

    User features are joined once per request, before the candidate list is exploded.
    """
    unique_requests = deduplicate_requests(
        requests, view_column("user_id"), "candidates"
    )
    slots = (
        lookup(
            unique_requests,
            _build_feature_lookup(requests, store_dump, "user", _USER_FIELDS),
        )
        .select("*", posexplode("candidates").alias("slot", "asset_id"))
        .withColumns(
            {"slot": col("slot").cast("long"), "asset_id": fill_unknown("asset_id")}
        )
        .drop("candidates")
    )
    return lookup(
        slots, _build_feature_lookup(requests, store_dump, "asset", _ASSET_FIELDS)
    ).select(
        "request_id",
        "slot",
        "user_id",
        "asset_id",
        "prob_user_watch",
        *_ASSET_FIELDS,
        "user_vv",
    )


def rank_by_served_probability(
    requests: DataFrame, store_dump: DataFrame, k: int = FEED_LENGTH
) -> DataFrame:
    """Return each request's top ``k`` candidates by the asset probability in the online store."""
    candidates = explode_candidates(deduplicate_requests(requests, "candidates"))
    scored = lookup(
        candidates,
        _build_feature_lookup(requests, store_dump, "asset", ["prob_asset_watch"]),
    )
    return top_k_per_request(scored, "prob_asset_watch", k)


def _build_feature_lookup(
    requests: DataFrame, store_dump: DataFrame, entity: str, fields: Sequence[str]
) -> LookupTable:
    """Build a served feature lookup, counting hot keys in the raw requests to avoid a shuffle."""
    key = f"{entity}_id"
    ids = col("user_id") if entity == "user" else explode("candidates")
    key_counts = requests.select(ids.alias(key)).select(
        view_column(key), lit(1).alias("count")
    )
    return replace(
        build_served_feature_lookup(store_dump, entity, fields), demand=key_counts
    )
