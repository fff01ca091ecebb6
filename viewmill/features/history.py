"""Point-in-time features.

Instead of joining each view to every window that contains it, emit a +1 delta when it enters the
window and a -1 delta when it expires. A running sum per id then gives the totals at any time. Views
are first aggregated per id into cohorts with the same entry and expiry times, so the row count of
a hot key is bounded by the time range rather than by its number of views.

Except in `asset_history`, ``moment`` is a refresh number. A refresh includes the views in its
window that have both occurred and been received by the refresh time.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

from viewmill.functions.smoothing import smoothed_mean
from viewmill.functions.times import (
    REFRESHES_PER_DAY,
    expiry_date,
    first_refresh_number,
    refresh_date,
    refresh_time,
    window_start,
)
from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.pruning import event_time_partition_filter
from viewmill.operators.totals import group_totals, sum_columns, watch_probability
from viewmill.operators.views import PUBLISHED_ENTITIES, select_views, view_column
from viewmill.scratch import materialize

SERVED_FEATURES = ("user_vv", "asset_vv", "prob_user_watch", "prob_asset_watch")

_TOTAL_COLUMNS = ("views", "positives")
_TIMING_COLUMNS = ("moment", "known_from", "starts_at_refresh")


def asset_history(events: DataFrame) -> DataFrame:
    """Return each asset's rolling view count and watch probability for every day it has views."""
    views = select_views(
        events.dropna(subset="event_time"), "asset_id", "view_date", "target"
    )
    daily = materialize(group_totals(views, "asset_id", "view_date"))
    totals = _running_totals(_daily_deltas(daily.repartition("asset_id")), ["asset_id"])
    return lookup(totals.filter(col("sign") > 0), _priors(_daily_deltas(daily))).select(
        "asset_id",
        "view_date",
        "day_views",
        col("views").alias("asset_vv"),
        watch_probability().alias("prob_asset_watch"),
    )


def features_as_served(events: DataFrame) -> DataFrame:
    """Return each timestamped view with its user and asset features as of the preceding refresh."""
    id_columns = ["event_id", "user_id", "asset_id"]
    views = timed_views(events, "event_id")
    timeline = build_timeline(views).withColumn("count", lit(1))
    return _add_features(
        views.select(*id_columns, "moment", "target"), timeline
    ).select(
        *id_columns,
        refresh_time(col("moment")).alias("refresh_time"),
        *SERVED_FEATURES,
        "target",
    )


def add_served_features(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add `SERVED_FEATURES` to a materialized DataFrame with a user id, asset id and ``moment``.

    Reads only the events in the time range covered by those refreshes' windows.
    """
    refresh_range = df.agg(F.min("moment"), F.max("moment")).first()
    first_refresh, last_refresh = (
        refresh_time(lit(number or 0)) for number in refresh_range
    )
    # Near month end, a later window can start at an earlier time, but never on an earlier date.
    bounds = [
        window_start(first_refresh).cast("date").cast("timestamp_ntz"),
        last_refresh,
    ]
    events = events.filter(
        event_time_partition_filter(events, *bounds)
        & col("event_time").between(*bounds)
    )
    requests = df.select("user_id", "asset_id", "moment", lit(1).alias("count"))
    return _add_features(df, build_timeline(timed_views(events), requests))


def timed_views(events: DataFrame, *columns: str) -> DataFrame:
    """Materialize timestamped views with the columns that determine which refreshes include them.

    ``moment`` is the last refresh at or before the event time, ``starts_at_refresh`` is whether the
    two coincide, and ``known_from`` is the first refresh at which the view is available.
    """
    refresh_number = view_column("view_period")
    timing_exprs = [
        refresh_number,
        greatest(refresh_number, view_column("arrival_period")) + 1,
        refresh_time(refresh_number) == col("event_time"),
    ]
    timing_columns = [
        column.alias(name) for column, name in zip(timing_exprs, _TIMING_COLUMNS)
    ]
    timed_events = events.dropna(subset="event_time")
    return materialize(
        select_views(
            timed_events, *columns, "user_id", "asset_id", "target", *timing_columns
        )
    )


def build_timeline(views: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Union `timed_views` with optional feature requests (user, asset, ``moment`` and counts)."""
    measures = lit(1).alias("views"), col("target").alias("positives")
    timeline = views.select("user_id", "asset_id", *_TIMING_COLUMNS, *measures)
    if requests is None:
        return timeline
    return timeline.unionByName(requests, allowMissingColumns=True)


def point_in_time_totals(
    timeline: DataFrame, key: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Return window totals and request counts for each key and refresh requested in a timeline."""
    cohorts = timeline.groupBy(*key, *_TIMING_COLUMNS).agg(
        *sum_columns(*_TOTAL_COLUMNS, *count_columns)
    )
    # Repartition before exploding each cohort into three or more deltas, to shuffle fewer rows.
    return (
        _running_totals(_refresh_deltas(cohorts.repartition(*key)), key)
        .filter(col("sign") == 0)
        .dropna(how="all", subset=count_columns)
        .groupBy(*key, "moment", *_TOTAL_COLUMNS)
        .agg(*sum_columns(*count_columns))
    )


def point_in_time_priors(timeline: DataFrame) -> LookupTable:
    """Return the global mean label at each refresh in a timeline, or null for an empty window."""
    return _priors(
        _refresh_deltas(
            timeline.groupBy(*_TIMING_COLUMNS).agg(*sum_columns(*_TOTAL_COLUMNS))
        )
    )


def _add_features(df: DataFrame, timeline: DataFrame) -> DataFrame:
    tables = [point_in_time_priors(timeline)]
    probabilities = {}
    for entity in PUBLISHED_ENTITIES:
        id_column = f"{entity}_id"
        count_column = f"{entity}_vv"
        positives_column = f"{entity}_positives"
        totals = point_in_time_totals(timeline, [id_column], ["count"])
        totals = totals.withColumnsRenamed(
            {"views": count_column, "positives": positives_column}
        )
        table = LookupTable.store(totals, id_column, "moment")
        tables.append(replace(table, rows=table.rows.drop("count"), demand=table.rows))
        probability = smoothed_mean(
            col(positives_column), col(count_column), col("prior")
        )
        probabilities[f"prob_{entity}_watch"] = probability
    return (
        lookup(df, *tables)
        .withColumns(probabilities)
        .select(*df.columns, *SERVED_FEATURES)
    )


def _daily_deltas(daily: DataFrame) -> DataFrame:
    """Explode daily totals into a positive delta on the view date and a negative one at expiry."""
    view_date = col("view_date")
    sign = col("sign")
    deltas = daily.withColumn("sign", explode(lit([1, -1])))
    effective_date = when(sign > 0, view_date).otherwise(expiry_date(view_date))
    return deltas.withColumns(
        {"moment": effective_date, "day_views": col("views"), **_signed_totals(sign)}
    )


def _refresh_deltas(cohorts: DataFrame) -> DataFrame:
    """Explode each cohort into entry and exit deltas, plus a ``sign`` 0 row at its own refresh.

    From ``edge_start`` to ``edge_end``, the window starts on the cohort's date, and only the first
    ``edge_refreshes`` of each day include the cohort. Usually there is one such day and thus one
    in-window interval, but the windows of 29, 30 and 31 May all start on the last day of February.
    """
    cohort_date = refresh_date(col("moment"))
    refresh_of_day = pmod("moment", lit(REFRESHES_PER_DAY))
    with_boundaries = cohorts.withColumns(
        {
            "edge_start": first_refresh_number(expiry_date(cohort_date)),
            "edge_end": first_refresh_number(expiry_date(date_add(cohort_date, 1))),
            "edge_refreshes": refresh_of_day + (~col("starts_at_refresh")).cast("int"),
        }
    )
    edge_days = ((col("edge_end") - col("edge_start")) / REFRESHES_PER_DAY).cast("int")
    num_intervals = when(isnull("views"), 0).otherwise(greatest(edge_days, lit(1)))

    # Index -1 is the cohort's own refresh; 0 and 1 bound the first interval, 2 and 3 the second.
    delta_index = col("change")
    day_start = col("edge_start") + shiftright(delta_index, 1) * REFRESHES_PER_DAY
    interval_start = greatest("known_from", when(delta_index > 1, day_start))
    interval_end = greatest(
        interval_start, least(day_start + col("edge_refreshes"), "edge_end")
    )
    sign = when(delta_index < 0, 0).when(delta_index % 2 == 0, 1).otherwise(-1)
    refresh_number = (
        when(sign == 0, col("moment"))
        .when(sign > 0, interval_start)
        .otherwise(interval_end)
    )
    deltas = with_boundaries.withColumn(
        "change", explode(sequence(lit(-1), 2 * num_intervals - 1))
    )
    return deltas.withColumns(
        {"sign": sign, "moment": refresh_number, **_signed_totals(sign)}
    )


def _signed_totals(sign: Column) -> dict[str, Column]:
    return {name: sign * zeroifnull(name) for name in _TOTAL_COLUMNS}


def _running_totals(deltas: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute cumulative totals per key, including all deltas at or before each ``moment``."""
    window_spec = Window.partitionBy(*key).orderBy("moment")
    return deltas.withColumns(
        {name: F.sum(name).over(window_spec) for name in _TOTAL_COLUMNS}
    )


def _priors(deltas: DataFrame) -> LookupTable:
    """Compute the prior per ``moment``. The time range bounds the rows, so one partition suffices."""
    global_deltas = deltas.groupBy("moment").agg(*sum_columns(*_TOTAL_COLUMNS))
    prior = try_divide("positives", "views").alias("prior")
    return LookupTable.store(
        _running_totals(global_deltas, []).select("moment", prior), "moment"
    )
