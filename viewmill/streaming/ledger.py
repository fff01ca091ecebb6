"""Streaming deduplication of views, with no limit on how late a duplicate can arrive.

``dropDuplicates`` would keep every view in the executors' state stores indefinitely, and would send
all duplicates of a row to one task. The ledger uses a Parquet table instead:

* Duplicates within a batch are removed by ``distinct``, which partially aggregates in each task.
* A duplicate has the same arrival time as its original, so only the ledger files for the batch's
  arrival periods are read, and only their fingerprints.
* Older periods, for which a batch has only a few late rows, are pruned with a Bloom filter built
  from those rows. Shuffle size therefore scales with the batch rather than with the history.
* The deltas of past batches are compacted into progressively larger runs, sorted by period and
  fingerprint.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, zeroifnull

from viewmill.operators.copies import FINGERPRINT_COLUMNS, with_fingerprint
from viewmill.operators.membership import FILTER_CAPACITY, possibly_among
from viewmill.operators.views import view_column
from viewmill.scratch import materialize
from viewmill.sinks.versioned import VersionedTable

_PERIOD = "_arrival_period"
_METADATA_COLUMNS = (_PERIOD, *FINGERPRINT_COLUMNS)


def to_ledger_entries(events: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Project raw events to the given `view_column` columns, arrival period and fingerprint."""
    period = zeroifnull(view_column("arrival_period")).alias(_PERIOD)
    return with_fingerprint(events).select(
        *map(view_column, columns), period, *FINGERPRINT_COLUMNS
    )


class ViewLedger:
    """Stores deduplicated views as a table of `to_ledger_entries` rows, with one delta per batch.

    Files are sorted by the ``order`` columns to enable data skipping when readers filter on them.
    """

    def __init__(self, table: VersionedTable, order: Sequence[str] = ()) -> None:
        self._table = table
        self._order = order

    def admit(self, entries: DataFrame, batch_id: int) -> DataFrame:
        """Append unseen entries and return their views. Replaying a batch returns the same rows."""
        if not self._table.has(batch_id):
            new_entries = entries.distinct()
            if self._table.last_version() is not None:
                batch_entries = materialize(new_entries, self._table.spark)
                unseen = batch_entries.join(
                    self._rivals_of(batch_entries),
                    list(FINGERPRINT_COLUMNS),
                    "left_anti",
                )
                new_entries = unseen.select(*entries.columns)
            if self._order:
                new_entries = new_entries.sortWithinPartitions(*self._order)
            self._table.add(new_entries, batch_id)
        self._table.gather(_PERIOD, *self._order, *FINGERPRINT_COLUMNS)
        return self._table.read_step(batch_id).drop(*_METADATA_COLUMNS)

    def read(self, before: int | None = None) -> DataFrame:
        """Return all views, or only those from batches earlier than ``before``."""
        return self._table.read(before).drop(*_METADATA_COLUMNS)

    def _rivals_of(self, entries: DataFrame) -> DataFrame:
        """Return the stored fingerprints that may match the entries, with no false negatives."""
        # Safe to collect: the number of periods is bounded by the time range.
        period_counts = dict(entries.groupBy(_PERIOD).count().collect())
        periods = sorted(period_counts, key=period_counts.get)
        cumulative_counts = [
            n
            for n in accumulate(map(period_counts.get, periods))
            if n <= FILTER_CAPACITY
        ]
        is_sparse = col(_PERIOD).isin(periods[: len(cumulative_counts)])
        is_dense = col(_PERIOD).isin(periods[len(cumulative_counts) :])

        existing = self._table.read().select(*_METADATA_COLUMNS)
        sparse_entries = entries.filter(is_sparse)
        sparse_count = max(cumulative_counts, default=0)
        candidates = possibly_among(
            existing.filter(is_sparse),
            sparse_entries,
            FINGERPRINT_COLUMNS,
            sparse_count,
        )
        return (
            existing.filter(is_dense)
            .unionByName(candidates)
            .select(*FINGERPRINT_COLUMNS)
        )
