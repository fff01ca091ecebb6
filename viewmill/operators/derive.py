"""Row-level transformations that add derived columns to raw events with uppercase column names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewmill.functions.categories import first_item, later_items
from viewmill.functions.labels import completion_label, completion_rate
from viewmill.functions.times import time_parts, to_naive_timestamp
from viewmill.settings import COMPLETION_THRESHOLD

CATEGORY_LISTS = {"PC": "PRIMARY_CATEGORIES", "SC": "SECONDARY_CATEGORIES"}


def add_label(events: DataFrame, threshold: float = COMPLETION_THRESHOLD) -> DataFrame:
    """Add ``completion_rate`` and ``target``."""
    rate = completion_rate("WATCH_TIME", "VIDEO_DURATION")
    return events.withColumns(
        {"completion_rate": rate, "target": completion_label(rate, threshold)}
    )


def split_category_lists(events: DataFrame) -> DataFrame:
    """Replace each category list with its first and remaining items (``PC_1`` to ``SC_2``)."""
    split_columns = {}
    for prefix, source in CATEGORY_LISTS.items():
        split_columns[f"{prefix}_1"] = first_item(source)
        split_columns[f"{prefix}_2"] = later_items(source)
    return events.withColumns(split_columns).drop(*CATEGORY_LISTS.values())


def add_time_parts(events: DataFrame) -> DataFrame:
    """Parse ``EVENT_TIME`` as a timestamp (null if invalid) and add its calendar features."""
    timestamp = to_naive_timestamp(
        col("EVENT_TIME"), events.schema["EVENT_TIME"].dataType
    )
    return events.withColumn("EVENT_TIME", timestamp).withColumns(
        time_parts("EVENT_TIME")
    )
