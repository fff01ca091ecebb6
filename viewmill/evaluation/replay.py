"""Offline replay evaluation of ranking strategies on logged feed requests.

Completion is only observed for videos that were started. The evaluation therefore uses requests
where some, but not all, started videos were completed, and measures how often each strategy ranks
a completed video first among them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, max_by, struct

from viewmill.plans.leak_free import with_served_features
from viewmill.serving.outcomes import compute_impression_outcomes


def top_pick_rates(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return the number of mixed-outcome ``requests`` and the precision@1 of each ``ranking``."""
    started_impressions = with_served_features(
        compute_impression_outcomes(requests, events).filter("started"), events
    )
    label = col("finished").cast("double")
    position_score = -col("position")
    top_pick_aggs = {
        "random": avg(label),
        "logged_order": max_by(label, position_score),
        "asset_vv": max_by(label, struct("asset_vv", position_score)),
        "prob_asset_watch": max_by(label, struct("prob_asset_watch", position_score)),
    }
    return (
        started_impressions.groupBy("request_id")
        .agg(*(expr.alias(name) for name, expr in top_pick_aggs.items()))
        .filter((col("random") > 0) & (col("random") < 1))
        .agg(
            count("*").alias("requests"),
            *(avg(name).alias(name) for name in top_pick_aggs)
        )
        .unpivot("requests", list(top_pick_aggs), "ranking", "finished_share")
        .select("ranking", "requests", "finished_share")
    )
