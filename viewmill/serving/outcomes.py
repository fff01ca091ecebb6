"""Attribute video starts and completions to the impressions of ranking requests.

An event matches an impression if the same user starts that asset within 30 minutes after the
request. A range join would pair all of a bot's requests with all of its views, so timestamps are
grouped into 30-minute buckets instead. A request's match window spans the end of its own bucket and
the start of the next. Only the last view of the former and the first view of the latter matter, so
each impression needs a single lookup. Duplicates do not affect min and max timestamps, so events
need no deduplication.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    try_divide,
    when,
    window,
)

from viewmill.functions.times import EPOCH, moment
from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.pruning import event_time_partition_filter
from viewmill.operators.views import view_column
from viewmill.scratch import materialize
from viewmill.serving.candidates import deduplicate_requests

MATCH_WINDOW = timedelta(minutes=30)
STAGES = ("started", "finished")

_IMPRESSION_JOIN_KEY = ("user_id", "asset_id", "half_hour")


def floor_to_half_hour(timestamp: Column | str) -> Column:
    """Return the start of a timestamp's 30-minute bucket. Rows with null timestamps are dropped."""
    return window(timestamp, f"{MATCH_WINDOW.seconds} seconds").start


def select_matchable_events(events: DataFrame) -> DataFrame:
    """Select user, asset, event time and label, dropping events with a null user, asset or time."""
    keys = ["user_id", "asset_id", "event_time"]
    return events.dropna(subset=keys).select(*keys, view_column("target"))


def summarize_activity(views: DataFrame) -> DataFrame:
    """Aggregate the first and last event time of each stage per user, asset and ``half_hour``.

    Summaries from different batches can be unioned without re-aggregation.
    """
    timestamp = col("event_time")
    stage_times = {
        "started": timestamp,
        "finished": when(col("target") == 1, timestamp),
    }
    return views.groupBy(*_IMPRESSION_JOIN_KEY).agg(
        *(
            F.min(timestamp).alias(f"first_{stage}")
            for stage, timestamp in stage_times.items()
        ),
        *(
            F.max(timestamp).alias(f"last_{stage}")
            for stage, timestamp in stage_times.items()
        ),
    )


def expand_to_request_buckets(activity: DataFrame) -> DataFrame:
    """Emit each row for its own bucket and, with ``is_next`` set, for the preceding bucket."""
    expanded = activity.withColumn("is_next", explode(lit([False, True])))
    previous_bucket = when(col("is_next"), col("half_hour") - lit(MATCH_WINDOW))
    return expanded.withColumn("half_hour", coalesce(previous_bucket, "half_hour"))


def match_impressions(requests: DataFrame, activity: DataFrame) -> DataFrame:
    """Return one row per distinct non-null candidate, with ``started`` and ``finished`` flags.

    ``requests`` must be deduplicated and have a ``half_hour`` column. ``position`` is the
    impression's zero-based index within its request. A request with no impressions yields one row
    with a null ``asset_id``.
    """
    is_next = col("is_next")
    requested_at = col("requested_at")
    bounds, outcomes = [], []
    for stage in STAGES:
        last_in_current = f"last_{stage}"
        first_in_next = f"next_{stage}"
        bounds.append(
            F.max(when(~is_next, col(f"last_{stage}"))).alias(last_in_current)
        )
        bounds.append(F.min(when(is_next, col(f"first_{stage}"))).alias(first_in_next))
        in_current_bucket = col(last_in_current) >= requested_at
        in_next_bucket = col(first_in_next) <= requested_at + lit(MATCH_WINDOW)
        outcomes.append(
            coalesce(in_current_bucket | in_next_bucket, lit(False)).alias(stage)
        )
    bucket_bounds = (
        expand_to_request_buckets(activity).groupBy(*_IMPRESSION_JOIN_KEY).agg(*bounds)
    )

    exploded = posexplode_outer(array_distinct(array_compact("candidates")))
    impressions = requests.select("*", exploded.alias("position", "asset_id")).drop(
        "candidates"
    )
    position = col("position").cast("long")
    return lookup(
        impressions, LookupTable.store(bucket_bounds, *_IMPRESSION_JOIN_KEY)
    ).select("request_id", "requested_at", position, "user_id", "asset_id", *outcomes)


def compute_impression_outcomes(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Run `match_impressions` on full request and event logs, dropping empty requests.

    Views cannot be attributed to logged-out requests, so their outcomes are null rather than false.
    The event scan is pruned to the time range that can match the requests.
    """
    deduplicated = deduplicate_requests(
        requests, "user_id", "requested_at", "candidates"
    )
    bucketed = materialize(
        deduplicated.withColumn("half_hour", floor_to_half_hour("requested_at"))
    )
    min_time, max_time = bucketed.agg(
        F.min("requested_at"), F.max("requested_at")
    ).first()
    bounds = [moment(min_time or EPOCH), moment(max_time or EPOCH) + lit(MATCH_WINDOW)]
    in_range = events.filter(
        event_time_partition_filter(events, *bounds)
        & col("event_time").between(*bounds)
    )
    views = select_matchable_events(in_range).withColumn(
        "half_hour", floor_to_half_hour("event_time")
    )
    impressions = match_impressions(bucketed, summarize_activity(views)).dropna(
        subset="asset_id"
    )
    return impressions.withColumns(
        {s: when(isnotnull("user_id"), col(s)) for s in STAGES}
    )


def aggregate_outcomes_by_position(impressions: DataFrame) -> DataFrame:
    """Compute start and finish rates per position from `compute_impression_outcomes` output.

    Impressions with unknown outcomes are counted separately as ``unobserved``.
    """
    return (
        impressions.groupBy("position")
        .agg(
            count("started").alias("offered"),
            count_if(isnull("started")).alias("unobserved"),
            *(count_if(stage).alias(stage) for stage in STAGES),
        )
        .withColumn("start_rate", try_divide("started", "offered"))
        .withColumn("finish_rate", try_divide("finished", "started"))
    )
