"""Streaming counts of the videos offered, started and finished per ranking request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from viewmill.operators.joins import LookupTable, lookup
from viewmill.scratch import materialize, scratch_scope
from viewmill.serving.outcomes import (
    STAGES,
    floor_to_half_hour,
    match_impressions,
    select_matchable_events,
    summarize_activity,
    expand_to_request_buckets,
)
from viewmill.sinks.versioned import VersionedTable, latest_per
from viewmill.streaming.job import StreamJob, collect_epoch_days, is_near_days

_REQUEST_COLUMNS = ("request_id", "user_id", "requested_at", "candidates")


class RequestOutcomes(StreamJob):
    """Joins a stream of requests with a stream of events, regardless of arrival order.

    Requests and event summaries are stored by date. Each batch computes outcomes for its own
    requests and recomputes them for earlier requests that its events may match. See
    `viewmill.serving.outcomes` for the matching logic.
    """

    INPUTS = ("ranking_requests", "watch_events")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        common_schema = "day date, half_hour timestamp_ntz, user_id string"
        self._requests = self._table(
            "requests",
            f"{common_schema}, request_id bigint, requested_at timestamp_ntz, candidates array<string>",
        )
        timestamp_fields = [
            f"{bound}_{stage} timestamp_ntz"
            for stage in STAGES
            for bound in ("first", "last")
        ]
        self._activity = self._table(
            "activity", ", ".join([common_schema, "asset_id string", *timestamp_fields])
        )
        self._outcomes = self._table(
            "outcomes",
            "request_id bigint, offered bigint, started bigint, finished bigint",
            latest_per("request_id"),
        )

    def read(self) -> DataFrame:
        """Return the latest outcome for every request, including unmatched requests."""
        return self._outcomes.read()

    def _writer(self, requests: DataFrame, events: DataFrame) -> DataStreamWriter:
        # Read both streams in one query so that a single checkpoint tracks their offsets.
        combined = requests.select(*_REQUEST_COLUMNS).unionByName(
            select_matchable_events(events), allowMissingColumns=True
        )
        bucketed = combined.withColumn(
            "half_hour", floor_to_half_hour(coalesce("requested_at", "event_time"))
        )
        return bucketed.writeStream.foreachBatch(self._on_batch)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Materialize first, or the request and event branches would each scan both inputs.
            batch, is_request = materialize(batch, self.spark), isnotnull("request_id")
            new_requests = (
                batch.filter(is_request)
                .select(*_REQUEST_COLUMNS, "half_hour")
                .distinct()
            )
            pending = _append_batch(self._requests, new_requests, batch_id)
            activity = _append_batch(
                self._activity, summarize_activity(batch.filter(~is_request)), batch_id
            )
            if batch_id > 0:
                affected_requests = _find_affected_requests(
                    activity, self._requests.read(before=batch_id)
                )
                pending = materialize(pending.unionByName(affected_requests).distinct())
            in_date_range = is_near_days(
                col("day"), collect_epoch_days(pending, "day"), after=1
            )
            impressions = match_impressions(
                pending, self._activity.read().filter(in_date_range)
            )
            outcomes = impressions.groupBy("request_id").agg(
                count("asset_id").alias("offered"),
                *(count_if(stage).alias(stage) for stage in STAGES),
            )
            self._outcomes.add(outcomes, batch_id)


def _append_batch(table: VersionedTable, df: DataFrame, batch_id: int) -> DataFrame:
    """Append a batch to the table, sorted by day within partitions, and return the written rows."""
    with_day = df.withColumn("day", col("half_hour").cast("date"))
    table.add(with_day.sortWithinPartitions("day"), batch_id)
    return table.read_step(batch_id)


def _find_affected_requests(activity: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requests whose user was active in the same or the next half-hour bucket."""
    active_buckets = (
        expand_to_request_buckets(activity).groupBy("user_id", "half_hour").count()
    )
    candidate_requests = requests.filter(
        is_near_days(col("day"), collect_epoch_days(activity, "day"), before=1)
    )
    joined = lookup(
        candidate_requests, LookupTable.store(active_buckets, "user_id", "half_hour")
    )
    return joined.dropna(subset="count").drop("count")
