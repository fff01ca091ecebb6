"""Entry points that run each streaming job once over the files in a directory of input tables.

A job stores its checkpoint and tables in ``folder`` and resumes from them on the next run. Without
``folder``, it starts from scratch under ``spark.checkpoint.dir``. Results do not depend on batch
boundaries, event order or where the job was stopped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewmill.scratch import new_scratch_path
from viewmill.sources.tables import read_table, stream_table
from viewmill.streaming.aggregates import CategoryWindows, NullMonitor, UserTotals
from viewmill.streaming.assets import TrailingAssetFeatures, TrendingAssets
from viewmill.streaming.learning import OnlineRanker
from viewmill.streaming.outcomes import RequestOutcomes
from viewmill.streaming.views import ViewEnrichment, ViewIngest


def stream_ingest_views(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate, clean and label views as they arrive.

    The views are appended to the Parquet table ``views``, so downstream readers do not need to
    deduplicate. Late views and those with a missing or invalid timestamp are kept.
    """
    job = ViewIngest(spark, folder or new_scratch_path(spark, "view-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "watch_events"))


def stream_enrich_views(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich each incoming view with the probabilities served by the online store.

    This log of served features and labels is the most reliable source for training and monitoring.
    Missing or invalid probabilities are null.
    """
    read_dump = partial(read_table, spark, data_dir, "online_store")
    job = ViewEnrichment(
        spark, folder or new_scratch_path(spark, "view-enrichment"), read_dump
    )
    return job.catch_up(stream_table(spark, data_dir, "watch_events"))


def stream_user_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each user's view count and watch probability without waiting for a snapshot.

    Returns one row per user over the whole stream, smoothed with the latest prior and including
    the user's last arrival time.
    """
    job = UserTotals(spark, folder or new_scratch_path(spark, "user-totals"))
    return job.catch_up(stream_table(spark, data_dir, "watch_events"))


def stream_trailing_asset_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute asset features over the rolling window ending at the latest arrival time.

    Old views expire as the window advances, and future-dated views are included once it reaches
    them. Assets with no views in the window are omitted.
    """
    job = TrailingAssetFeatures(
        spark, folder or new_scratch_path(spark, "trailing-assets")
    )
    return job.catch_up(stream_table(spark, data_dir, "watch_events"))


def stream_category_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count views, completions and late views per category between refreshes.

    Returns one row per four-hour event-time window and category. Views are counted however late
    they arrive; ``late_views`` counts those that arrived after the window's own refresh.
    """
    job = CategoryWindows(spark, folder or new_scratch_path(spark, "category-windows"))
    return job.catch_up(stream_table(spark, data_dir, "watch_events"))


def stream_trending_assets(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rank the ten most viewed assets in the 24 hours before each refresh.

    A window's ranking is updated when late views arrive. Views with no asset ID or event time are
    excluded.
    """
    job = TrendingAssets(spark, folder or new_scratch_path(spark, "trending-assets"))
    return job.catch_up(stream_table(spark, data_dir, "watch_events"))


def stream_null_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count nulls per column and arrival period, before missing values are filled.

    A client release that drops a field shows up here within four hours. Every raw row is counted.
    """
    job = NullMonitor(spark, folder or new_scratch_path(spark, "null-monitor"))
    return job.catch_up(stream_table(spark, data_dir, "watch_events"))


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count how many of each request's videos were started and finished within 30 minutes.

    Returns one row per request, including unmatched requests. This is the feed's success metric,
    and it is updated when a request or its views arrive late.
    """
    job = RequestOutcomes(spark, folder or new_scratch_path(spark, "request-outcomes"))
    requests = stream_table(spark, data_dir, "ranking_requests")
    return job.catch_up(requests, stream_table(spark, data_dir, "watch_events"))


def stream_model_update(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Evaluate an online ranking model on each refresh's views, then train it on them.

    Returns one row per refresh with the loss of the model and of a prior-only baseline. Weights are
    saved with every batch. Unlike the other jobs, the result depends on the order of the batches.
    """
    job = OnlineRanker(spark, folder or new_scratch_path(spark, "online-ranker"))
    return job.catch_up(stream_table(spark, data_dir, "watch_events"))
