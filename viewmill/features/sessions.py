"""Sessionization of user views by inactivity gap.

Sorting all of a user's views in one task would cause severe skew for bots. Instead, views are
pre-aggregated into time buckets as long as the gap, since a bucket cannot span two sessions.
Only one row per bucket is sorted, so the time range bounds the number of rows per user.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when, window

from viewmill.operators.ordering import CUMULATIVE_FRAME
from viewmill.operators.totals import sum_columns
from viewmill.operators.views import select_views

SESSION_GAP_MINUTES = 30


def user_sessions(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return each session's user, first and last event time, and total and completed view counts.

    A new session begins when consecutive views start more than ``gap_minutes`` apart. Views with a
    null user id or event time are excluded.
    """
    valid_events = events.dropna(subset=["user_id", "event_time"])
    buckets = (
        select_views(valid_events, "user_id", "event_time", "target")
        .groupBy("user_id", window("event_time", f"{gap_minutes} minutes").start)
        .agg(
            F.min("event_time").alias("first_view"),
            F.max("event_time").alias("last_view"),
            count("*").alias("views"),
            F.sum("target").alias("positives"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first_view")
    timeout_at = lag("last_view").over(user_window) + lit(
        timedelta(minutes=gap_minutes)
    )
    new_session_start = when(
        timeout_at.isNull() | (col("first_view") > timeout_at), col("first_view")
    )
    return (
        buckets.withColumn("opens_at", new_session_start)
        .withColumn(
            "session_start",
            F.max("opens_at").over(user_window.rowsBetween(*CUMULATIVE_FRAME)),
        )
        .groupBy("user_id", "session_start")
        .agg(F.max("last_view").alias("last_view"), *sum_columns("views", "positives"))
    )
