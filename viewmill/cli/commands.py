"""CLI commands for feature store refresh, publishing, recovery and streaming."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

from viewmill.models.ranking import rank_requests
from viewmill.plans import publishing, recovery
from viewmill.plans.health import HealthLimits
from viewmill.plans.incremental import refresh_from_totals
from viewmill.plans.refresh import (
    TAG_FORMAT,
    RefreshJob,
    export_snapshot,
    export_training_table,
)
from viewmill.session import get_or_create_session
from viewmill.settings import SettingsError
from viewmill.sinks.mirrored import MirroredStore
from viewmill.sinks.online import OnlineStore, ParquetStore, open_store
from viewmill.sinks.parquet import write_table
from viewmill.sinks.retention import find_obsolete_paths
from viewmill.sources.archive import read_archive_from_folder
from viewmill.sources.snapshots import ExportCompletionPolicy
from viewmill.sources.tables import conform_table, read_table, stream_table
from viewmill.sources.warehouse import WarehouseView, read_view
from viewmill.streaming.aggregates import CategoryWindows, NullMonitor, UserTotals
from viewmill.streaming.assets import TrailingAssetFeatures, TrendingAssets
from viewmill.streaming.learning import OnlineRanker
from viewmill.streaming.outcomes import RequestOutcomes
from viewmill.streaming.refresh import SnapshotWatcher
from viewmill.streaming.views import ViewEnrichment, ViewIngest

STREAM_JOBS = {
    "ingest-views": ViewIngest,
    "enrich-views": ViewEnrichment,
    "user-features": UserTotals,
    "asset-features": TrailingAssetFeatures,
    "category-windows": CategoryWindows,
    "trending-assets": TrendingAssets,
    "null-monitor": NullMonitor,
    "request-outcomes": RequestOutcomes,
    "model-update": OnlineRanker,
}


def refresh(args: Namespace) -> None:
    """Write the latest snapshot's training table and publish its features.

    The snapshot is selected by modification time. Its table is written as preprocessed_data_<tag>
    in the output directory, and then the asset and user records are upserted. Safe to rerun.
    """
    _build_refresh_job(args).from_folder(get_or_create_session(), args.snapshots)


def refresh_from_warehouse(args: Namespace) -> None:
    """Refresh from a SQL view instead of a snapshot."""
    source = WarehouseView(
        args.url, args.view, split_column=args.split_column, readers=args.readers
    )
    _build_refresh_job(args).from_events(
        read_view(get_or_create_session(), source), _resolve_tag(args)
    )


def refresh_from_stream(args: Namespace) -> None:
    """Refresh from the views stored in the state directory of the ingest-views streaming job."""
    views_df = ViewIngest(get_or_create_session(), args.state).read()
    _build_refresh_job(args).from_ingested(views_df, args.as_of, args.months)


def refresh_incrementally(args: Namespace) -> None:
    """Publish features from stored aggregates and event log changes, without a training table.

    The log must be complete up to the end of the window. The first run reads the full window.
    """
    events_df = conform_table(
        get_or_create_session().read.parquet(args.events), "watch_events"
    )
    refresh_from_totals(
        events_df, args.as_of, args.folder, *_build_stores(args), args.months
    )


def watch(args: Namespace) -> None:
    """Refresh whenever a newer snapshot arrives.

    Restarting with the same state directory resumes the previous run. An older, late-arriving
    snapshot does not overwrite existing data.
    """
    watcher = SnapshotWatcher(
        get_or_create_session(), args.state, args.snapshots, _build_refresh_job(args)
    )
    watcher.start(every=None if args.once else args.every).awaitTermination()


def stream(args: Namespace) -> None:
    """Run a streaming job that updates a table as new event log files arrive.

    The user-features and asset-features jobs can also publish after each micro-batch. They group by
    raw rather than hashed IDs, and user counts cover the entire stream.
    """
    spark = get_or_create_session()
    job_cls = STREAM_JOBS[args.job]
    if args.publish_to:
        if job_cls not in (UserTotals, TrailingAssetFeatures):
            raise SettingsError(f"{args.job} has nothing to publish")
        job = job_cls(spark, args.state, _store(args, args.publish_to))
    elif job_cls is ViewEnrichment:
        job = job_cls(
            spark, args.state, partial(read_table, spark, args.data, "online_store")
        )
    else:
        job = job_cls(spark, args.state)
    streams = [stream_table(spark, args.data, name) for name in job_cls.INPUTS]
    job.start(*streams, every=None if args.once else args.every).awaitTermination()


def cut_snapshot(args: Namespace) -> None:
    """Export the rolling window of the event log as a snapshot."""
    events_df = conform_table(
        get_or_create_session().read.parquet(args.events), "watch_events"
    )
    export_snapshot(events_df, args.snapshots, args.as_of, args.months)


def training_table(args: Namespace) -> None:
    """Write a training table from any Parquet events table, without publishing features."""
    events_df = get_or_create_session().read.parquet(args.events)
    export_training_table(events_df, args.output, _resolve_tag(args), args.settings)


def rank(args: Namespace) -> None:
    """Rank requests with a model saved by score_ranking_requests or watch_model_search."""
    requests_df = conform_table(
        get_or_create_session().read.parquet(args.requests), "ranking_requests"
    )
    rank_requests(requests_df, args.model, args.places).write.parquet(args.output)


def republish(args: Namespace) -> None:
    """Republish features from an earlier training table to roll back a bad refresh."""
    if args.undo:
        publishing.roll_back(
            get_or_create_session(), args.table, args.undo, *_build_stores(args)
        )
    else:
        publishing.republish(get_or_create_session(), args.table, *_build_stores(args))


def backfill(args: Namespace) -> None:
    """Backfill training tables for snapshots that do not have one in the output directory."""
    archive = read_archive_from_folder(
        get_or_create_session(), args.snapshots, _build_exporter(args)
    )
    recovery.backfill(*archive, args.output, args.settings)


def rebuild_store(args: Namespace) -> None:
    """Rebuild the online store from all snapshots, using the latest one that contains each ID."""
    archive = read_archive_from_folder(
        get_or_create_session(), args.snapshots, _build_exporter(args)
    )
    recovery.rebuild_store(*archive, *_build_stores(args))


def dump_store(args: Namespace) -> None:
    """Export a Parquet store or mirror to the data directory's online_store table for reporting."""
    store_df = ParquetStore(args.folder).dump(get_or_create_session())
    write_table(store_df, args.data, "online_store.parquet")


def list_obsolete(args: Namespace) -> None:
    """Print the paths under a directory that no job will read again, without deleting them."""
    for path in find_obsolete_paths(
        get_or_create_session(), args.folder, timedelta(days=args.min_age_days)
    ):
        print(path)


class Command(NamedTuple):
    """A CLI command's handler and its required and optional option names."""

    run: Callable[[Namespace], None]
    required: Sequence[str]
    optional: Sequence[str] = ()


_STORE_OPTIONS = ("user_store", "writers")
_PUBLISH_OPTIONS = (*_STORE_OPTIONS, "mirror")
_REFRESH_OPTIONS = (*_PUBLISH_OPTIONS, "settings", "guard")
_SCHEDULE_OPTIONS = ("every", "once")
_LISTING_OPTIONS = ("done_after_minutes",)

COMMANDS = {
    "refresh": Command(
        refresh,
        ("snapshots", "output", "asset_store"),
        _REFRESH_OPTIONS + _LISTING_OPTIONS,
    ),
    "refresh-from-warehouse": Command(
        refresh_from_warehouse,
        ("url", "view", "output", "asset_store"),
        ("tag", "split_column", "readers", *_REFRESH_OPTIONS),
    ),
    "refresh-from-stream": Command(
        refresh_from_stream,
        ("state", "as_of", "output", "asset_store"),
        ("months", *_REFRESH_OPTIONS),
    ),
    "refresh-incrementally": Command(
        refresh_incrementally,
        ("events", "as_of", "folder", "asset_store"),
        ("months", *_PUBLISH_OPTIONS),
    ),
    "watch": Command(
        watch,
        ("snapshots", "output", "asset_store", "state"),
        _REFRESH_OPTIONS + _LISTING_OPTIONS + _SCHEDULE_OPTIONS,
    ),
    "stream": Command(
        stream,
        ("data", "state"),
        (*_SCHEDULE_OPTIONS, "publish_to", "writers", "mirror"),
    ),
    "export-snapshot": Command(
        cut_snapshot, ("events", "snapshots", "as_of"), ("months",)
    ),
    "training-table": Command(
        training_table, ("events", "output"), ("tag", "settings")
    ),
    "rank": Command(rank, ("requests", "model", "output"), ("places",)),
    "republish": Command(
        republish, ("table", "asset_store"), ("undo", *_PUBLISH_OPTIONS)
    ),
    "backfill": Command(
        backfill, ("snapshots", "output"), ("settings", *_LISTING_OPTIONS)
    ),
    "rebuild-store": Command(
        rebuild_store, ("snapshots", "asset_store"), _STORE_OPTIONS + _LISTING_OPTIONS
    ),
    "dump-store": Command(dump_store, ("folder", "data")),
    "list-obsolete": Command(list_obsolete, ("folder",), ("min_age_days",)),
}


def _store(args: Namespace, location: str) -> OnlineStore:
    store = open_store(location, writers=args.writers)
    mirror_path = getattr(args, "mirror", None)
    return MirroredStore(store, ParquetStore(mirror_path)) if mirror_path else store


def _build_stores(args: Namespace) -> tuple[OnlineStore, OnlineStore]:
    """Return the asset and user stores. The user store defaults to the asset store's location."""
    return _store(args, args.asset_store), _store(
        args, args.user_store or args.asset_store
    )


def _build_refresh_job(args: Namespace) -> RefreshJob:
    limits = HealthLimits() if args.guard else None
    return RefreshJob(
        args.output, *_build_stores(args), args.settings, limits, _build_exporter(args)
    )


def _build_exporter(args: Namespace) -> ExportCompletionPolicy:
    minutes = getattr(args, "done_after_minutes", None)
    return ExportCompletionPolicy(
        done_after=None if minutes is None else timedelta(minutes=minutes)
    )


def _resolve_tag(args: Namespace) -> str:
    return args.tag or datetime.now(UTC).strftime(TAG_FORMAT)
