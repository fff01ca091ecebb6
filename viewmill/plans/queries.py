"""Training and publishing jobs that run on a folder of input tables.

Jobs that persist data take a ``folder``, which defaults to a new folder under
``spark.checkpoint.dir``. The main refresh job reads a folder of snapshot files and is defined in
`viewmill.plans.refresh`.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewmill import files
from viewmill.functions.records import entity_key_prefix
from viewmill.plans import leak_free
from viewmill.plans.incremental import update_totals, refresh_from_totals
from viewmill.plans.publishing import publish_assets, publish_users, roll_back
from viewmill.plans.recovery import backfill, rebuild_store
from viewmill.plans.refresh import TAG_FORMAT, RefreshJob, export_snapshot
from viewmill.plans.training import build_training_table
from viewmill.scratch import new_scratch_path
from viewmill.serving.outcomes import compute_impression_outcomes
from viewmill.settings import (
    AS_OF,
    CHANGE_TOLERANCE,
    REFRESH_HOURS,
    WINDOW_MONTHS,
    FeatureSettings,
)
from viewmill.sinks.mirrored import MirroredStore
from viewmill.sinks.online import ParquetStore, open_store, restore_dump
from viewmill.sources.archive import (
    select_latest_snapshots,
    read_archive,
    select_latest_snapshot_rows,
)
from viewmill.sources.snapshots import parse_snapshot_tag
from viewmill.sources.tables import read_events, read_raw, read_table, stream_table
from viewmill.streaming.views import ViewIngest

# Feature settings that encode a view's context instead of its user and asset.
_CONTEXT_COLUMNS = {
    "EVENT_ID": "event_id",
    "PC_2": "pc_2",
    "SC_1": "sc_1",
    "PLATFORM": "platform",
    "ts_hour": "ts_hour",
    "TE_PC_2": "prob_pc_2_watch",
    "TE_SC_1": "prob_sc_1_watch",
    "TE_ts_hour": "prob_hour_watch",
    "CE_SC_1": "sc_1_vv",
    "CE_PLATFORM": "platform_vv",
    "target": "target",
}
CONTEXT_SETTINGS = FeatureSettings(
    kept=("EVENT_ID", "PC_2", "SC_1", "PLATFORM", "ts_hour", "target"),
    target_encoded=("PC_2", "SC_1", "ts_hour"),
    count_encoded=("SC_1", "PLATFORM"),
    output=tuple(_CONTEXT_COLUMNS),
    renames=_CONTEXT_COLUMNS,
)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranking model's training table: label, hashed keys, probabilities and view counts.

    Returns one row per distinct event. Statistics are grouped by the user, asset and category hashes
    and include the row's own label, so they exactly match the published values.
    """
    return build_training_table(read_raw(spark, data_dir, "watch_events"))


def configured_training_table(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = CONTEXT_SETTINGS
) -> DataFrame:
    """Build a training table with custom settings, to try out features without changing code.

    By default it encodes a view's context: categories after the first, first tag, hour and platform.
    """
    return build_training_table(read_raw(spark, data_dir, "watch_events"), settings)


def out_of_fold_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training table with out-of-fold features to prevent target leakage.

    Views are split into five folds by event id, and each fold is encoded from the other four. This
    keeps a model from overfitting to the probabilities of rarely seen users and assets.
    """
    return leak_free.build_out_of_fold_rows(read_events(spark, data_dir))


def request_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training table of all feed impressions, including those that were never played.

    Returns one row per request and candidate: its position, the features from the last refresh
    before the request, and whether the user started and finished the video within half an hour.
    Both labels are null for logged-out requests, because views cannot be attributed to them.
    """
    requests = read_table(spark, data_dir, "ranking_requests")
    events = read_events(spark, data_dir)
    return leak_free.with_served_features(
        compute_impression_outcomes(requests, events), events
    )


def publish_asset_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish each asset's id, view count, watch probability and category probability.

    The records are upserted into a Parquet store seeded from the online store.
    Returns every field under an asset key after the upsert, including unchanged fields.
    """
    store = _get_or_create_store(spark, data_dir, folder)
    publish_assets(read_events(spark, data_dir), store)
    return store.dump(spark, entity_key_prefix("asset"))


def publish_user_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish each user's watch probability and view count.

    The records are upserted into a Parquet store seeded from the online store, which may also hold
    the asset records. Returns every field under a user key after the upsert.
    """
    store = _get_or_create_store(spark, data_dir, folder)
    publish_users(read_events(spark, data_dir), store)
    return store.dump(spark, entity_key_prefix("user"))


def publish_changed_fields(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = CHANGE_TOLERANCE,
    folder: str | None = None,
) -> DataFrame:
    """Publish the minimal changes needed to sync the online store with the latest snapshot.

    A field is written if it is missing or changed; a probability must change by more than the
    tolerance. The fields go to the Parquet store ``outbox`` for a bulk loader. Returns the fields
    written by this run, or no rows if nothing has changed since the last run.
    """
    folder = folder or new_scratch_path(spark, "changed-fields")
    outbox = ParquetStore(f"{folder}/outbox")
    store = MirroredStore(
        outbox, _get_or_create_store(spark, data_dir, f"{folder}/mirror"), tolerance
    )
    latest_events = select_latest_snapshot_rows(*read_archive(spark, data_dir))
    start_version = outbox.version(spark)
    publish_assets(latest_events, store)
    publish_users(latest_events, store)
    return outbox.sent_since(spark, start_version)


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Refresh a store from persisted totals and the views that entered or left the window.

    If the folder has no totals, they are first bootstrapped as of the previous refresh. Returns the
    fields in the folder's Parquet store, which match a full refresh of the same window.
    """
    events = read_events(spark, data_dir)
    folder = folder or new_scratch_path(spark, "incremental")
    state_folder = f"{folder}/kept"
    store = ParquetStore(f"{folder}/store")
    if not files.exists(spark, state_folder):
        update_totals(events, as_of - timedelta(hours=REFRESH_HOURS), state_folder)
    refresh_from_totals(events, as_of, state_folder, store, store)
    return store.dump(spark)


def ingested_views_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    months: int = WINDOW_MONTHS,
    folder: str | None = None,
) -> DataFrame:
    """Refresh the online store from the event stream, without a snapshot.

    Appends new events to the labelled views table, saves the window's training table from it, and
    publishes to a copy of the online store. Returns the full contents of that copy.
    """
    folder = folder or new_scratch_path(spark, "ingested-refresh")
    ingest = ViewIngest(spark, f"{folder}/ingest")
    views = ingest.catch_up(stream_table(spark, data_dir, "watch_events"))
    store = _get_or_create_store(spark, data_dir, f"{folder}/store")
    RefreshJob(f"{folder}/training", store, store).from_ingested(views, as_of, months)
    return store.dump(spark)


def store_rollback(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report how rolling back the latest refresh changes each field in the online store.

    Publishes the two latest non-empty snapshots to a copy of the store, then rolls back the newer
    one using the saved training tables. Returns one row per field present before the rollback, with
    its ``old_value`` and its resulting ``field_value``, which is null if the field was deleted.
    """
    folder = folder or new_scratch_path(spark, "rollback")
    listing, snapshot_rows = read_archive(spark, data_dir)
    non_empty_snapshots = listing.join(
        snapshot_rows.select("snapshot_path").distinct(), "snapshot_path", "left_semi"
    )
    paths = [
        row.snapshot_path
        for row in select_latest_snapshots(non_empty_snapshots, 2).collect()
    ]
    store = _get_or_create_store(spark, data_dir, f"{folder}/store")
    table_paths = []
    for index, path in enumerate(reversed(paths)):
        # Two snapshots may have the same tag, so write each table to a separate folder.
        job = RefreshJob(f"{folder}/training-{index}", store, store)
        events = snapshot_rows.filter(col("snapshot_path") == path).drop(
            "snapshot_path"
        )
        table_paths.append(job.from_events(events, parse_snapshot_tag(path)).path)
    before_rollback = store.dump(spark).withColumnRenamed("field_value", "old_value")
    if len(table_paths) == 2:
        roll_back(spark, *table_paths, store, store)
    return before_rollback.join(store.dump(spark), ["store_key", "field_name"], "left")


def export_raw_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    months: int = WINDOW_MONTHS,
    folder: str | None = None,
) -> DataFrame:
    """Export the event log's rolling window as a snapshot for the next refresh.

    The snapshot contains the raw rows received by ``as_of``, including duplicates, and is named
    after that timestamp. Returns the written rows with the snapshot tag.
    """
    folder = folder or new_scratch_path(spark, "snapshots")
    snapshot_rows = export_snapshot(read_events(spark, data_dir), folder, as_of, months)
    return snapshot_rows.select(
        lit(as_of.strftime(TAG_FORMAT)).alias("snapshot_tag"), "*"
    )


def snapshot_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill training tables for all archived snapshots, using per-snapshot statistics.

    Snapshots that already have a table in the folder are skipped, so an interrupted run can resume.
    Returns the rows of all tables with their snapshot path, without the hash columns.
    """
    training_rows = backfill(
        *read_archive(spark, data_dir), folder or new_scratch_path(spark, "backfill")
    )
    return training_rows.drop(
        "primary_category_1_hash", "asset_id_hash", "user_id_hash"
    )


def store_rebuild(
    spark: SparkSession,
    data_dir: str,
    asset_store: str | None = None,
    user_store: str | None = None,
) -> DataFrame:
    """Recover a lost online store from the archived snapshots.

    The latest snapshot alone would miss inactive users and assets, so each is published from the
    latest snapshot that contains it. Returns each record's values and source snapshot.
    """
    asset_store = asset_store or new_scratch_path(spark, "store")
    stores = open_store(asset_store), open_store(user_store or asset_store)
    return rebuild_store(*read_archive(spark, data_dir), *stores)


def _get_or_create_store(
    spark: SparkSession, data_dir: str, folder: str | None
) -> ParquetStore:
    """Open the Parquet store in ``folder``, seeding it from the online store dump if it is new."""
    store = ParquetStore(folder or new_scratch_path(spark, "store"))
    if store.version(spark) == 0:
        restore_dump(read_table(spark, data_dir, "online_store"), store)
    return store
