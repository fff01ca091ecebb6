"""Streaming jobs for rolling-window asset features and trending assets per refresh."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence, when

from viewmill.functions.times import (
    REFRESHES_PER_DAY,
    in_window,
    moment,
    refresh_date,
    refresh_time,
    window_start,
)
from viewmill.operators.ordering import top_per_group
from viewmill.operators.totals import sum_columns, watch_probability, with_prior
from viewmill.plans.publishing import build_online_records
from viewmill.session import create_local_dataframe
from viewmill.settings import FEED_LENGTH, RecordLayout
from viewmill.sinks.online import OnlineStore
from viewmill.sinks.versioned import latest_per
from viewmill.streaming.job import ViewJob, collect_epoch_days, is_near_days

_OWN_FIELDS = RecordLayout(
    "asset", "asset_id", ("asset_id", "asset_vv", "prob_asset_watch")
)

# Once exploded into windows, summed and sorted, each count row uses over 1 KB of task memory.
_COUNTS_PER_TASK = 100_000


class TrailingAssetFeatures(ViewJob):
    """Maintains each asset's features over the rolling window ending at the latest arrival time.

    The ledger is sorted by date. When the window slides, only the dates its boundaries cross are
    reread, to add views that enter and subtract those that expire. If ``store`` is given, each
    batch publishes the asset-level fields to it; the refresh publishes the category probability.
    """

    def __init__(
        self, spark: SparkSession, folder: str, store: OnlineStore | None = None
    ) -> None:
        columns = ["view_date", "event_time", "received_at", "asset_id", "target"]
        super().__init__(spark, folder, columns, order=["view_date"])
        self._store = store
        self._clock = self._table("clock", "as_of timestamp_ntz")
        self._features = self._table(
            "asset_features",
            "asset_id string, as_of timestamp_ntz, views bigint, positives bigint,"
            " prob_asset_watch double",
        )

    def read(self) -> DataFrame:
        """Return the features of assets with views in the current window."""
        return (
            self._features.read()
            .withColumnRenamed("views", "asset_vv")
            .drop("positives")
        )

    def _process(self, views: DataFrame, batch_id: int) -> None:
        (prev_as_of,) = self._clock.read(before=batch_id).first() or (None,)
        (max_received_at,) = views.agg(F.max("received_at")).first()
        if max_received_at is None:
            return
        as_of = max(prev_as_of or max_received_at, max_received_at)

        deltas = _to_signed_deltas(views.filter(_in_trailing_window(as_of)), lit(1))
        if prev_as_of is not None:
            prev_totals = self._features.read(before=batch_id).select(*deltas.columns)
            deltas = deltas.union(prev_totals).union(
                self._crossings(prev_as_of, as_of, batch_id)
            )
        totals = (
            deltas.groupBy("asset_id")
            .agg(*sum_columns("views", "positives"))
            .filter("views > 0")
        )
        features = with_prior(totals).select(
            *totals.columns,
            moment(as_of).alias("as_of"),
            watch_probability().alias("prob_asset_watch"),
        )
        self._features.replace(features, batch_id)
        self._clock.replace(
            create_local_dataframe(self.spark, [(as_of,)], self._clock.schema), batch_id
        )
        if self._store:
            self._store.upsert(build_online_records(self.read(), _OWN_FIELDS))

    def _crossings(
        self, prev_as_of: datetime, as_of: datetime, batch_id: int
    ) -> DataFrame:
        """Return signed deltas for earlier views that enter or leave the window as it slides.

        Near the end of a month, expired views can re-enter the window.
        """
        window_ends = [moment(prev_as_of), moment(as_of)]
        is_crossed_date = _date_between(*window_ends) | _date_between(
            *map(window_start, window_ends)
        )
        crossing_views = self._ledger.read(before=batch_id).filter(
            is_crossed_date
            & (_in_trailing_window(prev_as_of) != _in_trailing_window(as_of))
        )
        return _to_signed_deltas(
            crossing_views, when(_in_trailing_window(as_of), 1).otherwise(-1)
        )


class TrendingAssets(ViewJob):
    """Maintains a ranking of the most viewed assets in the 24 hours before each refresh.

    Views are pre-aggregated per asset and refresh period rather than per window. Each batch
    then re-ranks only the windows that overlap the dates in that batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, places: int = FEED_LENGTH
    ) -> None:
        super().__init__(spark, folder, ["view_period", col("asset_id")])
        self._places = places
        self._counts = self._table(
            "counts",
            "view_date date, view_period bigint, asset_id string, count bigint",
        )
        self._top = self._table(
            "trending",
            "window_end timestamp_ntz, place bigint, asset_id string, views bigint",
            latest_per("window_end", "place"),
        )

    def read(self) -> DataFrame:
        """Return the ranking for every window that has views, including windows still open."""
        return self._top.read()

    def _process(self, views: DataFrame, batch_id: int) -> None:
        period = col("view_period")
        counts = views.dropna().groupBy("view_period", "asset_id").count()
        dated_counts = counts.withColumn("view_date", refresh_time(period).cast("date"))
        self._counts.add(dated_counts.sortWithinPartitions("view_date"), batch_id)

        window_counts = self._window_views(
            collect_epoch_days(self._counts.read_step(batch_id), "view_date")
        )
        top_assets = top_per_group(
            window_counts, ["end"], [desc("views"), "asset_id"], self._places
        )
        window_end = refresh_time(col("end")).alias("window_end")
        self._top.add(
            top_assets.select(window_end, "place", "asset_id", "views"), batch_id
        )

    def _window_views(self, days: set[int]) -> DataFrame:
        """Count views per asset and window ``end`` for the windows that overlap ``days``."""
        # A day's views fall in windows ending that day or the next, each with a one-day lookback.
        counts = self._counts.read().filter(
            is_near_days(col("view_date"), days, before=1, after=1)
        )
        # Spark would size partitions by the compressed counts, about 1% of their expanded size.
        num_partitions = math.ceil(counts.count() / _COUNTS_PER_TASK)
        period = col("view_period")
        return (
            # Shuffle before exploding each count into its six windows. Skew is limited because
            # the number of periods bounds the rows of the hottest asset.
            counts.repartition(
                max(num_partitions, self.spark.sparkContext.defaultParallelism),
                "asset_id",
            )
            .withColumn(
                "end", explode(sequence(period + 1, period + REFRESHES_PER_DAY))
            )
            .filter(is_near_days(refresh_date(col("end")), days, after=1))
            .groupBy("end", "asset_id")
            .agg(F.sum("count").alias("views"))
        )


def _in_trailing_window(as_of: datetime) -> Column:
    return in_window(col("event_time"), moment(as_of))


def _date_between(start: Column, end: Column) -> Column:
    return col("view_date").between(start.cast("date"), end.cast("date"))


def _to_signed_deltas(views: DataFrame, sign: Column) -> DataFrame:
    positives = sign * col("target")
    return views.select("asset_id", sign.alias("views"), positives.alias("positives"))
