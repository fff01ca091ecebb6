"""Streaming aggregates per user, per category window and per arrival period."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewmill.functions.times import refresh_time
from viewmill.operators.membership import possibly_among
from viewmill.operators.totals import (
    group_totals,
    sum_columns,
    watch_probability,
    with_prior,
)
from viewmill.operators.views import CATEGORY_COLUMN, view_column
from viewmill.plans.publishing import build_online_records
from viewmill.session import create_local_dataframe, session_setting
from viewmill.settings import CHANGE_TOLERANCE, USER_RECORD
from viewmill.sinks.online import OnlineStore
from viewmill.sinks.versioned import latest_per, summed_per
from viewmill.sources.tables import EVENT_COLUMNS
from viewmill.streaming.job import StreamJob, ViewJob

MONITORED_COLUMNS = tuple(name for name in EVENT_COLUMNS if name != "event_id")

_STATE_PARTITIONS = 4


class UserTotals(ViewJob):
    """Incrementally maintains each user's view count and watch probability.

    A batch upserts totals only for its own users. The prior changes with every view, so it is
    applied at read time to avoid rewriting all users. If ``store`` is given, each batch publishes
    its users to it. All users are republished only when the prior drifts by more than half of
    `CHANGE_TOLERANCE`, which keeps every served probability within that tolerance.
    """

    def __init__(
        self, spark: SparkSession, folder: str, store: OnlineStore | None = None
    ) -> None:
        super().__init__(spark, folder, ["user_id", "target", "received_at"])
        self._store = store
        self._totals = self._table(
            "user_totals",
            "user_id string, views bigint, positives bigint, last_received timestamp_ntz",
            summed_per("user_id", greatest=["last_received"]),
        )
        self._published = self._table(
            "published", "views bigint, positives bigint, prior double"
        )

    def read(self) -> DataFrame:
        """Return every user's features, smoothed with the current prior."""
        return _select_user_features(with_prior(self._totals.read()))

    def _process(self, views: DataFrame, batch_id: int) -> None:
        increments = views.groupBy("user_id").agg(
            count("*").alias("views"),
            F.sum("target").alias("positives"),
            F.max("received_at").alias("last_received"),
        )
        self._totals.add(increments, batch_id)
        if self._store:
            self._publish(views, batch_id)

    def _publish(self, views: DataFrame, batch_id: int) -> None:
        """Publish user features, recording global totals and the prior of the last full publish."""
        previous = self._published.read(before=batch_id).first()
        view_count, positives = group_totals(views).first()
        if previous is None:
            total_views, positives = (
                self._totals.read().agg(*sum_columns("views", "positives")).first()
            )
        else:
            total_views = previous.views + view_count
            positives = previous.positives + (positives or 0)
        if not total_views:
            return
        prior = positives / total_views
        publish_all = (
            previous is None or abs(prior - previous.prior) > CHANGE_TOLERANCE / 2
        )
        batch_filter = partial(
            possibly_among, wanted=views, keys=["user_id"], wanted_count=view_count
        )
        users = self._totals.read(narrow=None if publish_all else batch_filter)
        features = _select_user_features(users.withColumn("prior", lit(prior)))
        self._store.upsert(build_online_records(features, USER_RECORD))
        state_rows = [
            (total_views, positives, prior if publish_all else previous.prior)
        ]
        self._published.replace(
            create_local_dataframe(self.spark, state_rows, self._published.schema),
            batch_id,
        )


def _select_user_features(totals: DataFrame) -> DataFrame:
    return totals.select(
        "user_id",
        col("views").alias("user_vv"),
        "positives",
        watch_probability().alias("prob_user_watch"),
        "last_received",
    )


class CategoryWindows(ViewJob):
    """Counts views per category and refresh window, updating past windows as late views arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        window_end = refresh_time(view_column("view_period") + 1)
        is_late = (col("received_at") > window_end).alias("is_late")
        super().__init__(
            spark, folder, ["view_period", CATEGORY_COLUMN, "target", is_late]
        )
        self._windows = self._table(
            "category_windows",
            f"window_start timestamp_ntz, {CATEGORY_COLUMN} string, views bigint, positives bigint,"
            " late_views bigint",
            summed_per("window_start", CATEGORY_COLUMN),
        )

    def read(self) -> DataFrame:
        """Return totals per window and category; ``late_views`` arrived after the window ended."""
        share = (col("positives") / col("views")).alias("positive_share")
        return self._windows.read().select(
            "window_start", CATEGORY_COLUMN, "views", "positives", share, "late_views"
        )

    def _process(self, views: DataFrame, batch_id: int) -> None:
        increments = (
            views.dropna(subset="view_period")
            .groupBy("view_period", CATEGORY_COLUMN)
            .agg(
                count("*").alias("views"),
                F.sum("target").alias("positives"),
                count_if("is_late").alias("late_views"),
            )
            .withColumn("window_start", refresh_time(col("view_period")))
            .drop("view_period")
        )
        self._windows.add(increments, batch_id)


class NullMonitor(StreamJob):
    """Counts nulls per raw column among the rows that arrive in each refresh period.

    Duplicates are included, so this is a plain streaming aggregate with one state row per period.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        count_fields = ", ".join(
            f"{name} bigint" for name in ("row_count", *MONITORED_COLUMNS)
        )
        schema = f"window_start timestamp_ntz, {count_fields}"
        self._counts = self._table("null_counts", schema, latest_per("window_start"))

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with few shuffle partitions, since each has a state store and the state is tiny."""
        with session_setting(
            self.spark, "spark.sql.shuffle.partitions", str(_STATE_PARTITIONS)
        ):
            return super().start(*streams, every=every)

    def read(self) -> DataFrame:
        """Return the null count and null rate for each period and column."""
        return (
            self._counts.read()
            .unpivot(["window_start", "row_count"], None, "column_name", "null_count")
            .select("window_start", "column_name", "row_count", "null_count")
            .withColumn("null_share", col("null_count") / col("row_count"))
        )

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        window_start = refresh_time(view_column("arrival_period")).alias("window_start")
        counts = events.groupBy(window_start).agg(
            count("*").alias("row_count"),
            *(count_if(isnull(name)).alias(name) for name in MONITORED_COLUMNS),
        )
        return counts.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        if self._counts.has(batch_id):
            # A replayed batch must still be computed, or its state would not be committed.
            updates.write.format("noop").mode("append").save()
        else:
            self._counts.add(updates, batch_id)
