"""Incremental online store refresh that reads only the views entering or leaving the window.

A full refresh scans three months of data to pick up four hours of changes. When no new training
table is needed, records can instead be built from persisted, incrementally updated window totals.

Snapshots have no arrival time or platform columns, so a full refresh treats a redelivered view as
a duplicate. To match that behaviour, this job maintains a narrow table of each view's first arrival.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from viewmill.features.entities import assets_from_totals, users_from_totals
from viewmill.features.incremental import (
    WindowTotals,
    get_table_timestamp,
    timestamp_to_version,
)
from viewmill.functions.categories import first_item
from viewmill.functions.times import moment, window_start
from viewmill.operators.copies import FINGERPRINT_COLUMNS, with_fingerprint
from viewmill.operators.membership import possibly_among
from viewmill.operators.pruning import (
    received_at_partition_filter,
    event_time_partition_filter,
)
from viewmill.plans.publishing import build_online_records
from viewmill.scratch import materialize_with_metrics, scratch_scope
from viewmill.settings import ASSET_RECORD, USER_RECORD, WINDOW_MONTHS
from viewmill.sinks.online import OnlineStore
from viewmill.sinks.versioned import VersionedTable
from viewmill.sources.tables import EVENT_COLUMNS


def refresh_from_totals(
    events: DataFrame,
    as_of: datetime,
    state_folder: str,
    asset_store: OnlineStore,
    user_store: OnlineStore,
    months: int = WINDOW_MONTHS,
) -> None:
    """Publish the same records as a default refresh of the window's events received by ``as_of``.

    The event log must be complete up to ``as_of``, since later runs only read later arrivals. The
    first run bootstraps ``state_folder`` from the full window. Reruns are idempotent.
    """
    totals = update_totals(events, as_of, state_folder, months)
    with scratch_scope(events.sparkSession):
        for layout, build_features, store in (
            (ASSET_RECORD, assets_from_totals, asset_store),
            (USER_RECORD, users_from_totals, user_store),
        ):
            entity_totals = totals.filter(col("entity") == layout.entity)
            totals_by_id = entity_totals.withColumnRenamed(
                "entity_id", layout.id_column
            )
            store.upsert(
                build_online_records(build_features(totals_by_id, pooled=True), layout)
            )


def update_totals(
    events: DataFrame, as_of: datetime, state_folder: str, months: int = WINDOW_MONTHS
) -> DataFrame:
    """Advance the persisted state to ``as_of`` without publishing, and return the totals."""
    totals = WindowTotals(
        events.sparkSession, f"{state_folder}/totals", months, by_category=True
    )
    with scratch_scope(events.sparkSession):
        totals.advance(
            _update_first_arrivals(events, as_of, f"{state_folder}/arrivals", months),
            as_of,
        )
    return totals.read()


def _update_first_arrivals(
    events: DataFrame, as_of: datetime, path: str, months: int
) -> DataFrame:
    """Update the first-arrivals table through ``as_of`` and return it as an event log."""
    spark = events.sparkSession
    received_at = col("received_at")
    # Near the end of a month the window start can move backwards, but never to an earlier date.
    start_date = window_start(moment(as_of), months).cast("date")
    candidates = events.filter(
        event_time_partition_filter(events, start_date) & (received_at <= moment(as_of))
    )
    table = VersionedTable(
        spark, path, _deduplicate_by_first_arrival(candidates).schema.toDDL()
    )

    high_watermark = get_table_timestamp(table)
    if high_watermark is None or high_watermark < as_of:
        candidates = candidates.filter(
            received_at_partition_filter(events, high_watermark, as_of)
        )
        if high_watermark is not None:
            candidates = candidates.filter(received_at > moment(high_watermark))
        arrivals = _deduplicate_by_first_arrival(candidates).filter(
            col("event_date") >= start_date
        )
        if high_watermark is not None:
            arrivals, (arrival_count,) = materialize_with_metrics(arrivals, count("*"))
            existing_keys = (
                table.read()
                .filter(col("event_date") >= start_date)
                .select(*FINGERPRINT_COLUMNS)
            )
            possible_duplicates = possibly_among(
                existing_keys, arrivals, FINGERPRINT_COLUMNS, arrival_count
            )
            arrivals = arrivals.join(
                possible_duplicates, list(FINGERPRINT_COLUMNS), "left_anti"
            )
        table.add(
            arrivals.sortWithinPartitions("event_date"), timestamp_to_version(as_of)
        )
    table.gather("event_date", *FINGERPRINT_COLUMNS)
    return table.read()


def _deduplicate_by_first_arrival(events: DataFrame) -> DataFrame:
    """Deduplicate on the snapshot columns, keeping the earliest arrival and adding date columns.

    Event columns that the totals do not need are dropped.
    """
    required_columns = (
        "user_id",
        "asset_id",
        "watch_time",
        "video_duration",
        "event_time",
    )
    category = first_item("primary_categories").alias("primary_categories")
    date_columns = {"event_date": "event_time", "received_date": "received_at"}
    return (
        with_fingerprint(events, EVENT_COLUMNS)
        .groupBy(*FINGERPRINT_COLUMNS, *required_columns, category)
        .agg(F.min("received_at").alias("received_at"))
        .withColumns(
            {name: col(source).cast("date") for name, source in date_columns.items()}
        )
    )
