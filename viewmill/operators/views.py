"""Views: deduplicated, labelled watch events with missing values filled."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from viewmill.functions.categories import first_item, fill_unknown
from viewmill.functions.labels import completion_label, completion_rate
from viewmill.functions.times import moment, refresh_number
from viewmill.operators.copies import select_from_distinct_rows
from viewmill.operators.pruning import event_time_partition_filter

CATEGORY_COLUMN = "primary_category_1"
ENTITY_COLUMNS = {"user": "user_id", "asset": "asset_id", "category": CATEGORY_COLUMN}
ALL_ENTITIES = tuple(ENTITY_COLUMNS)
PUBLISHED_ENTITIES = ("user", "asset")

# A period is the interval between two refreshes, identified by the earlier refresh's number.
_DERIVED_COLUMNS: dict[str, Callable[[], Column]] = {
    "user_id": lambda: fill_unknown("user_id"),
    "asset_id": lambda: fill_unknown("asset_id"),
    CATEGORY_COLUMN: lambda: fill_unknown(first_item("primary_categories")),
    "completion_rate": completion_rate,
    "target": lambda: completion_label(completion_rate()),
    "view_date": lambda: col("event_time").cast("date"),
    "view_period": lambda: refresh_number(col("event_time")),
    "arrival_period": lambda: refresh_number(col("received_at")),
}


def view_column(column: Column | str) -> Column:
    """Resolve a view column to an expression over raw events.

    A name resolves to the matching derived column, falling back to the raw column. Expressions
    are returned unchanged, so ``F.col("user_id")`` gives the raw ID without null filling.
    """
    if isinstance(column, Column):
        return column
    return (
        _DERIVED_COLUMNS[column]().alias(column)
        if column in _DERIVED_COLUMNS
        else col(column)
    )


def select_views(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate events and select ``columns``, resolved by `view_column`."""
    return select_from_distinct_rows(events, *map(view_column, columns))


def views_before(
    events: DataFrame, cutoff: datetime, *columns: Column | str
) -> DataFrame:
    """Return the views that started before the cutoff (the history set)."""
    is_history = event_time_partition_filter(events, latest=cutoff) & (
        col("event_time") < moment(cutoff)
    )
    return select_views(events.filter(is_history), *columns)


def views_from(
    events: DataFrame, cutoff: datetime, *columns: Column | str
) -> DataFrame:
    """Return the views that started at or after the cutoff (the holdout set)."""
    is_holdout = event_time_partition_filter(events, earliest=cutoff) & (
        col("event_time") >= moment(cutoff)
    )
    return select_views(events.filter(is_holdout), *columns)


def split_views(
    events: DataFrame, cutoff: datetime, *columns: Column | str
) -> DataFrame:
    """Return history and holdout views from a single scan, with an ``is_history`` flag."""
    is_history = (col("event_time") < moment(cutoff)).alias("is_history")
    return select_views(
        events.filter(col("event_time").isNotNull()), *columns, is_history
    )
