"""Base classes for streaming jobs: checkpointing, triggers and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewmill.scratch import scratch_scope
from viewmill.session import create_local_dataframe
from viewmill.sinks.versioned import Merge, VersionedTable
from viewmill.sources.tables import TABLES, build_schema
from viewmill.streaming.ledger import ViewLedger, to_ledger_entries


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one shared folder.

    A job restarted on the same folder resumes from its checkpoint. Spark then replays the
    uncommitted batch, so each batch must version its writes with its batch id, and must read the
    job's own tables as they were before that id. ``INPUTS`` lists the source tables of the job's
    input streams, in argument order.
    """

    INPUTS: tuple[str, ...] = ("watch_events",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"4 hours"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(*streams).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the job's result."""
        self.start(*streams).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its last completed batch."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    def _table(
        self, name: str, schema: str, merge: Merge | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, merge)


class ViewJob(StreamJob):
    """A job that deduplicates the event stream and processes each distinct view once.

    The views are projected to ``columns`` and stored in the ``views`` table; see `ViewLedger`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[Column | str],
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, folder)
        self._columns = columns
        empty_events = create_local_dataframe(
            spark, [], build_schema(TABLES["watch_events"])
        )
        schema = to_ledger_entries(empty_events, columns).schema.toDDL()
        self._ledger = ViewLedger(self._table("views", schema), order)

    @abstractmethod
    def _process(self, views: DataFrame, batch_id: int) -> None:
        """Update the job's tables with the batch's new views, which are cheap to reread."""

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        return to_ledger_entries(events, self._columns).writeStream.foreachBatch(
            self._on_batch
        )

    def _on_batch(self, entries: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self._process(self._ledger.admit(entries, batch_id), batch_id)


def collect_epoch_days(df: DataFrame, date_column: str) -> set[int]:
    """Collect a column's distinct non-null dates as days since the Unix epoch.

    The result has one value per date, so it is small enough to collect to the driver.
    """
    days = df.select(unix_date(date_column)).dropna().distinct()
    return {day for (day,) in days.collect()}


def is_near_days(
    date: Column, days: set[int], before: int = 0, after: int = 0
) -> Column:
    """Build a pushdown filter matching ``days``, each extended by ``before`` and ``after`` days.

    ``days`` holds epoch days, as returned by `collect_epoch_days`.
    """
    matching_days = sorted(
        {day + offset for day in days for offset in range(-before, after + 1)}
    )
    return date.isin([expr(f"date_from_unix_date({day})") for day in matching_days])
