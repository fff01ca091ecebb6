"""Partition pruning for date-partitioned event logs.

Spark does not push TIMESTAMP_NTZ filters down to Parquet, so a job covering a few days would
still scan years of data. Large logs should therefore be partitioned by ``event_date``,
``received_date`` or both, derived from ``event_time`` and ``received_at``. Jobs combine these
predicates with their exact filters; they are always true if the partition column is absent.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from viewmill.functions.times import moment

TimeBound = Column | datetime | None


def event_time_partition_filter(
    events: DataFrame, earliest: TimeBound = None, latest: TimeBound = None
) -> Column:
    """Return a predicate that prunes partitions outside the ``event_time`` bounds."""
    return _date_between(events, "event_date", earliest, latest)


def received_at_partition_filter(
    events: DataFrame, earliest: TimeBound = None, latest: TimeBound = None
) -> Column:
    """Return a predicate that prunes partitions outside the ``received_at`` bounds."""
    return _date_between(events, "received_date", earliest, latest)


def _date_between(
    events: DataFrame, partition_column: str, earliest: TimeBound, latest: TimeBound
) -> Column:
    condition = lit(True)
    if partition_column in events.columns and earliest is not None:
        condition &= col(partition_column) >= _to_date(earliest)
    if partition_column in events.columns and latest is not None:
        condition &= col(partition_column) <= _to_date(latest)
    return condition


def _to_date(timestamp: Column | datetime) -> Column:
    return (moment(timestamp) if isinstance(timestamp, datetime) else timestamp).cast(
        "date"
    )
