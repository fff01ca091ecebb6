"""Streaming jobs that append deduplicated views to a table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewmill.operators.joins import lookup
from viewmill.operators.views import CATEGORY_COLUMN
from viewmill.serving.store import build_served_feature_lookup
from viewmill.streaming.job import ViewJob

log = logging.getLogger(__name__)


class ViewIngest(ViewJob):
    """Writes cleaned, labelled events to the Parquet table ``views`` for downstream batch jobs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        id_columns = ["event_id", "user_id", "asset_id", CATEGORY_COLUMN]
        super().__init__(
            spark, folder, [*id_columns, "event_time", "received_at", "target"]
        )

    def read(self) -> DataFrame:
        """Return all views ingested so far."""
        return self._ledger.read()

    def _process(self, views: DataFrame, batch_id: int) -> None:
        log.info("appended batch %d to %s/views", batch_id, self.folder)


class ViewEnrichment(ViewJob):
    """Logs each view with the probabilities that the online store serves when it arrives.

    ``read_dump`` returns the store's rows. It is called for every batch to pick up refreshes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, read_dump: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, folder, ["event_id", "user_id", "asset_id", "target"])
        self._read_dump = read_dump
        self._log = self._table(
            "enriched_views",
            "event_id bigint, user_id string, asset_id string, prob_user_watch double,"
            " prob_pc_1_watch double, prob_asset_watch double, target bigint",
        )

    def read(self) -> DataFrame:
        """Return all views enriched so far; probabilities that could not be served are null."""
        return self._log.read()

    def _process(self, views: DataFrame, batch_id: int) -> None:
        dump = self._read_dump()
        user_lookup = build_served_feature_lookup(dump, "user", ["prob_user_watch"])
        asset_lookup = build_served_feature_lookup(
            dump, "asset", ["prob_pc_1_watch", "prob_asset_watch"]
        )
        self._log.add(lookup(views, user_lookup, asset_lookup), batch_id)
