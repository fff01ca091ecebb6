"""Data quality reports on raw events, covering issues that the training job would mask."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from viewmill.functions.labels import is_finite
from viewmill.functions.times import (
    next_refresh_number,
    parse_time,
    refresh_time,
    time_parts,
)
from viewmill.operators.copies import (
    FINGERPRINT_COLUMNS,
    select_from_distinct_rows,
    with_fingerprint,
)
from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.nulls import null_counts, null_pattern
from viewmill.operators.ordering import add_running_totals
from viewmill.operators.totals import sum_columns
from viewmill.operators.views import select_views, view_column
from viewmill.scratch import materialize
from viewmill.sinks.parquet import write_table
from viewmill.sources.tables import conform_table

log = logging.getLogger(__name__)

DELAY_PERCENTILES = (50, 99)


def profile_nulls(events: DataFrame) -> DataFrame:
    """Return the null count and rate over distinct events for each raw column that has nulls."""
    return (
        select_from_distinct_rows(events, null_pattern(events.columns))
        .agg(count("*").alias("views"), null_counts(events.columns).alias("nulls"))
        .select("views", explode("nulls").alias("column_name", "null_count"))
        .withColumn("null_share", col("null_count") / col("views"))
        .drop("views")
    )


def parse_snapshot_times(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct snapshot rows with parsed times and time parts, and the unparseable count."""
    parsed = materialize(
        select_from_distinct_rows(
            rows, "snapshot_path", "event_id", "event_time"
        ).withColumn("parsed_time", parse_time("event_time"))
    )
    num_failed = parsed.filter(isnotnull("event_time") & isnull("parsed_time")).count()
    log.log(
        logging.WARNING if num_failed else logging.INFO,
        "%d unreadable times",
        num_failed,
    )
    return parsed.withColumns(time_parts("parsed_time")), num_failed


def violated_rules() -> Column:
    """Return the comma-separated names of the rules an event violates; empty if it is valid."""
    rules = {
        "missing_user": col("user_id") != "",
        "missing_asset": col("asset_id") != "",
        "bad_watch_time": is_finite(col("watch_time")) & (col("watch_time") >= 0),
        "bad_duration": is_finite(col("video_duration")) & (col("video_duration") > 0),
        "bad_event_time": col("event_time") <= col("received_at"),
    }
    return concat_ws(
        ",", *(when(rule, None).otherwise(name) for name, rule in rules.items())
    )


def validate_events(
    events: DataFrame, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write each distinct event to ``valid_views`` or, with failure reasons, to ``quarantine``.

    Duplicates violate the same rules, so events are split before deduplication and each is shuffled
    only once. Returns both tables.
    """
    checked = conform_table(events, "watch_events").withColumn(
        "reasons", violated_rules()
    )
    is_valid = col("reasons") == ""
    valid = checked.filter(is_valid).drop("reasons")
    invalid = checked.filter(~is_valid)
    return (
        write_table(valid.distinct(), output_folder, "valid_views"),
        write_table(invalid.distinct(), output_folder, "quarantine"),
    )


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Find duplicate event ids. Each of an id's ``distinct_rows`` counts as a view."""
    versions = (
        with_fingerprint(events)
        .groupBy("event_id", "received_at", view_column("target"), *FINGERPRINT_COLUMNS)
        .count()
    )
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            (F.min("target") != F.max("target")).alias("labels_differ"),
        )
        .filter(col("row_count") > 1)
    )


def summarize_late_arrivals(events: DataFrame) -> DataFrame:
    """Count untimed, early and late views per arrival date, with exact delay percentiles.

    A view is late if a refresh ran between its start and its arrival. Percentiles come from a
    cumulative histogram of delays in seconds, so no task holds a whole day of data.
    """
    started = col("event_time")
    received = col("received_at")
    conditions = {
        "views": lit(True),
        "untimed_views": started.isNull(),
        "early_views": started > received,
        "late_views": refresh_time(next_refresh_number(started)) < received,
    }
    histogram = materialize(
        select_views(events, "event_time", "received_at")
        .groupBy(
            received.cast("date").alias("received_date"),
            when(started <= received, (received - started).cast("long")).alias("delay"),
        )
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    daily_counts = histogram.groupBy("received_date").agg(*sum_columns(*conditions))
    delays = histogram.dropna(subset="delay").select("received_date", "delay", "views")
    return daily_counts.join(_delay_percentiles(delays), "received_date", "left")


def _delay_percentiles(delays: DataFrame) -> DataFrame:
    daily_totals = delays.groupBy("received_date").agg(
        F.sum("views").alias("day_views")
    )
    cumulative = lookup(
        add_running_totals(delays, ["received_date"], ["delay"], "views"),
        LookupTable.measure(daily_totals, "received_date"),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("running_views") * 100 >= col("day_views") * percent
        return F.min(when(reaches_percentile, col("delay"))).alias(f"p{percent}_delay")

    return cumulative.groupBy("received_date").agg(*map(percentile, DELAY_PERCENTILES))
