"""Streaming refresh that polls at every trigger and publishes only when a newer snapshot exists."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from viewmill.files import literal_path
from viewmill.plans.health import UnhealthySnapshotError
from viewmill.plans.refresh import RefreshJob
from viewmill.session import create_local_dataframe
from viewmill.settings import REFRESH_HOURS
from viewmill.sources.snapshots import (
    NoSnapshotError,
    Snapshot,
    get_latest_snapshot,
    wait_for_latest_snapshot,
)
from viewmill.streaming.job import StreamJob

log = logging.getLogger(__name__)

REFRESH_INTERVAL = f"{REFRESH_HOURS} hours"

# A directory's part files appear shortly before its commit marker.
COMMIT_TIMEOUT = timedelta(minutes=10)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class SnapshotWatcher(StreamJob):
    """Keeps the training table and the online store in sync with the latest snapshot.

    Snapshots overlap and supersede each other, so their rows must not be accumulated. The stream
    carries only metadata for new files, plus one heartbeat per trigger, because the file source
    does not detect files overwritten in place. Each batch refreshes from the latest snapshot
    unless that version has already been published.
    """

    INPUTS = ()

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        snapshot_folder: str,
        refresh: RefreshJob,
    ) -> None:
        super().__init__(spark, folder)
        self._snapshot_folder = snapshot_folder
        self._refresh = refresh
        self._published = self._table(
            "published", "snapshot_path string, modified_at timestamp_ntz"
        )

    def read(self) -> DataFrame:
        """Return the path and modification time of the last fully published snapshot, if any."""
        return self._published.read()

    def _writer(self) -> DataStreamWriter:
        new_files = (
            self.spark.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .options(recursiveFileLookup="true", ignoreMissingFiles="true")
            .load(literal_path(self._snapshot_folder))
        )
        rate_reader = self.spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", 1
        )
        heartbeats = (
            rate_reader.option("numPartitions", 1).load().select(lit(None), lit(0))
        )
        combined = new_files.select("path", "length").union(heartbeats)
        return combined.writeStream.foreachBatch(self._on_tick)

    def _on_tick(self, batch: DataFrame, batch_id: int) -> None:
        file_count, total_bytes = batch.agg(count("path"), F.sum("length")).first()
        log.info("%s files of %s bytes arrived", file_count, total_bytes)
        folder = self._snapshot_folder
        exporter = self._refresh.exporter
        try:
            self._publish_if_newer(
                wait_for_latest_snapshot(self.spark, folder, COMMIT_TIMEOUT, exporter)
            )
        except (NoSnapshotError, UnhealthySnapshotError) as error:
            # Retrying the batch would not help, and the next snapshot may be valid.
            log.error("the published features are left as they are: %s", error)

    def _publish_if_newer(self, candidate: Snapshot) -> None:
        published = [Snapshot(*row) for row in self.read().collect()]
        if get_latest_snapshot([*published, candidate]) in published:
            return
        self._refresh.from_snapshot(self.spark, candidate)
        record = [(candidate.path, candidate.modified_at)]
        table = self._published
        table.replace(
            create_local_dataframe(self.spark, record, table.schema),
            table.next_version(),
        )
