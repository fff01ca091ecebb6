"""Rolling-window totals, updated incrementally between refreshes."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from viewmill.features.recency import trailing_events
from viewmill.functions.smoothing import mean_label
from viewmill.functions.times import EPOCH, in_window, moment, window_start
from viewmill.operators.pruning import (
    received_at_partition_filter,
    event_time_partition_filter,
)
from viewmill.operators.totals import (
    ENTITY_KEY,
    unpivot_entities,
    sum_columns,
    watch_probability,
)
from viewmill.operators.views import CATEGORY_COLUMN, PUBLISHED_ENTITIES, select_views
from viewmill.settings import WINDOW_MONTHS
from viewmill.sinks.versioned import VersionedTable

_MICROSECOND = timedelta(microseconds=1)
_COUNT_COLUMNS = ("added", "expired", "views", "positives")


def timestamp_to_version(as_of: datetime) -> int:
    """Convert a timestamp to a table version, in microseconds since the epoch."""
    return (as_of - EPOCH) // _MICROSECOND


def get_table_timestamp(table: VersionedTable) -> datetime | None:
    """Return the timestamp of the table's latest version, or None if it has no versions."""
    version = table.last_version()
    return None if version is None else EPOCH + version * _MICROSECOND


class WindowTotals:
    """A persisted table of rolling-window view and positive counts per user and asset.

    The window includes only views received by the as-of timestamp. That timestamp is also the table
    version, so it is updated atomically with the totals. With ``by_category``, an asset has one row
    for each category it was watched under.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        months: int = WINDOW_MONTHS,
        by_category: bool = False,
    ) -> None:
        self._details = [CATEGORY_COLUMN] if by_category else []
        self._key = [*ENTITY_KEY, *self._details]
        columns = [
            *(f"{name} string" for name in self._key),
            *(f"{n} bigint" for n in _COUNT_COLUMNS),
        ]
        self._table = VersionedTable(spark, path, ", ".join(columns))
        self._months = months

    def as_of(self) -> datetime | None:
        """Return the as-of timestamp of the stored totals."""
        return get_table_timestamp(self._table)

    def read(self) -> DataFrame:
        """Return the totals for ids with at least one view in the window."""
        return self._table.read().filter(col("views") > 0).drop("added", "expired")

    def advance(self, events: DataFrame, as_of: datetime) -> DataFrame:
        """Update the totals to ``as_of``, shuffling only the views that enter or leave the window.

        The first call does a full load. Ids with no remaining views are deleted. Returns the
        ``added`` and ``expired`` view counts, new totals and probability for every id in the old or
        new window. Idempotent for the same ``as_of``.
        """
        previous_as_of = self.as_of()
        if previous_as_of is not None and as_of < previous_as_of:
            raise ValueError(
                f"the totals are already at {previous_as_of}, after {as_of}"
            )
        if as_of != previous_as_of:
            existing = self.read().withColumns({"added": lit(0), "expired": lit(0)})
            combined = self._changes(events, previous_as_of, as_of).unionByName(
                existing
            )
            self._table.replace(
                combined.groupBy(*self._key).agg(*sum_columns(*_COUNT_COLUMNS)),
                timestamp_to_version(as_of),
            )
        merged = self._table.read()
        probability = when(col("views") > 0, watch_probability())
        with_prior = merged.withColumn("prior", merged.agg(mean_label()).scalar())
        return with_prior.withColumn("prob", probability).drop("prior")

    def _changes(
        self, events: DataFrame, previous_as_of: datetime | None, as_of: datetime
    ) -> DataFrame:
        """Return a delta per entity for each view that entered or left the window between runs."""
        is_in_window = self._counts_at(as_of)
        if previous_as_of is None:
            changed_events = trailing_events(events, as_of, self._months).filter(
                is_in_window
            )
        else:
            starts = [
                window_start(moment(end), self._months)
                for end in (previous_as_of, as_of)
            ]
            boundary_filter = event_time_partition_filter(
                events, *starts
            ) | event_time_partition_filter(events, previous_as_of, as_of)
            pruned_events = events.filter(
                boundary_filter
                | received_at_partition_filter(events, previous_as_of, as_of)
            )
            changed_events = pruned_events.filter(
                is_in_window != self._counts_at(previous_as_of)
            )
        sign = when(is_in_window, 1).otherwise(-1).alias("views")
        deltas = select_views(
            changed_events, "user_id", "asset_id", *self._details, "target", sign
        )
        is_asset = col("entity") == "asset"
        return unpivot_entities(deltas, PUBLISHED_ENTITIES).select(
            *ENTITY_KEY,
            *(when(is_asset, col(name)).alias(name) for name in self._details),
            (col("views") > 0).cast("long").alias("added"),
            (col("views") < 0).cast("long").alias("expired"),
            "views",
            (col("views") * col("target")).alias("positives"),
        )

    def _counts_at(self, as_of: datetime) -> Column:
        end = moment(as_of)
        return in_window(col("event_time"), end, self._months) & (
            col("received_at") <= end
        )
