"""Tests for batch and streaming refreshes from snapshots to the online store."""

from dataclasses import replace
from datetime import datetime
from types import SimpleNamespace

import pytest

from tests import golden
from tests.support import (
    UnreachableStore,
    assert_same_rows,
    make_event,
    get_file_mtimes,
    make_input_df,
    write_snapshot,
    collect_rows,
)
from viewmill.operators.columns import SchemaError
from viewmill.plans.health import HealthLimits, RunSummary, UnhealthySnapshotError
from viewmill.plans.incremental import refresh_from_totals
from viewmill.plans.publishing import republish, roll_back
from viewmill.plans.refresh import RefreshJob, filter_window_as_of, export_snapshot
from viewmill.plans.training import build_training_table
from viewmill.session import create_local_dataframe
from viewmill.settings import AS_OF, DEFAULT_SETTINGS, FeatureSettings, SettingsError
from viewmill.sinks.online import ParquetStore, restore_dump
from viewmill.sources.tables import read_events, stream_table
from viewmill.streaming.refresh import SnapshotWatcher
from viewmill.streaming.views import ViewIngest


@pytest.fixture
def site(tmp_path):
    """Set up a refresh job, an empty store and snapshots, with the golden events in the latest."""
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "written"
    write_snapshot(
        raw_dir / "raw_ranking_data_z.parquet", [make_event(99, user_id="old")], hour=1
    )
    write_snapshot(raw_dir / "raw_ranking_data_may.parquet", golden.EVENTS, hour=5)
    store = ParquetStore(f"{output_dir}/store")
    refresh_job = RefreshJob(f"{output_dir}/training", store, store)
    return SimpleNamespace(
        raw=raw_dir, written=output_dir, store=store, refresh=refresh_job
    )


def test_refresh_saves_table_reports_nulls_and_populates_both_stores(spark, site):
    user_store = ParquetStore(f"{site.written}/users")
    export = replace(site.refresh, user_store=user_store).from_folder(
        spark, str(site.raw)
    )
    assert export.summary.null_counts == {
        "PRIMARY_CATEGORIES": 2,
        "USER_ID": 1,
        "WATCH_TIME": 1,
    }
    golden.assert_saved_table(spark, site.written / "training/preprocessed_data_may")
    assert_same_rows(site.store.dump(spark), golden.ASSET_FIELDS)
    assert_same_rows(user_store.dump(spark), golden.USER_FIELDS)


def test_rerun_after_failure_produces_same_table_and_store(spark, site):
    with pytest.raises(ConnectionError):
        replace(site.refresh, user_store=UnreachableStore()).from_folder(
            spark, str(site.raw)
        )
    golden.assert_saved_table(spark, site.written / "training/preprocessed_data_may")
    assert_same_rows(site.store.dump(spark), golden.ASSET_FIELDS)

    site.refresh.from_folder(spark, str(site.raw))
    golden.assert_saved_table(spark, site.written / "training/preprocessed_data_may")
    assert_same_rows(site.store.dump(spark), golden.ALL_FIELDS)


@pytest.mark.parametrize("has_footer", [True, False])
def test_empty_snapshot_writes_nothing(spark, site, has_footer):
    empty_snapshot = site.raw / "raw_ranking_data_failed.parquet"
    write_snapshot(empty_snapshot, [], hour=9) if has_footer else empty_snapshot.touch()
    export = site.refresh.from_folder(spark, str(site.raw))
    assert (export.tag, export.was_written, export.table.count()) == (
        "failed",
        False,
        0,
    )
    assert not site.written.exists()


def test_invalid_input_or_settings_write_nothing(spark, site):
    events_df = make_input_df(spark, "watch_events", golden.EVENTS)
    with pytest.raises(SchemaError):
        site.refresh.from_events(events_df.drop("event_time"), "broken")
    with pytest.raises(SettingsError, match="asset_record"):
        replace(site.refresh, settings=replace(DEFAULT_SETTINGS, renames={}))
    assert not site.written.exists()


def test_next_refresh_reads_exported_snapshot(spark, site):
    late_event = make_event(50, received_at="2024-06-02")
    events_df = make_input_df(spark, "watch_events", [*golden.EVENTS, late_event])
    export_snapshot(events_df.limit(2), str(site.raw), datetime(2024, 5, 31, 12))
    assert (
        export_snapshot(events_df, str(site.raw), datetime(2024, 5, 31, 12)).count()
        == 9
    )
    assert site.refresh.from_folder(spark, str(site.raw)).tag == "31_05_2024_12_00_00"
    assert_same_rows(site.store.dump(spark), golden.ALL_FIELDS)


def test_watcher_tracks_latest_snapshot_across_restarts(spark, site, tmp_path):
    def run_watcher(refresh_job=site.refresh):
        return SnapshotWatcher(
            spark, f"{tmp_path}/state", str(site.raw), refresh_job
        ).catch_up()

    with pytest.raises(Exception, match="the store is down"):
        run_watcher(replace(site.refresh, user_store=UnreachableStore()))
    run_watcher()
    assert_same_rows(site.store.dump(spark), golden.ALL_FIELDS)

    mtimes_before = get_file_mtimes(site.written)
    run_watcher()
    write_snapshot(site.raw / "raw_ranking_data_late.parquet", [make_event(1)], hour=3)
    run_watcher()
    assert get_file_mtimes(site.written) == mtimes_before

    write_snapshot(
        site.raw / "raw_ranking_data_june.parquet", golden.EVENTS[:1], hour=7
    )
    assert run_watcher().first().snapshot_path.endswith("june.parquet")
    counts_df = (
        site.store.dump(spark).filter("field_name = 'user_vv'").orderBy("store_key")
    )
    assert [value for *_, value in collect_rows(counts_df)] == ["1", "1", "2", "2"]


def test_watcher_detects_overwritten_snapshot_and_ignores_unrelated_file(
    spark, site, tmp_path
):
    watcher = SnapshotWatcher(spark, f"{tmp_path}/state", str(site.raw), site.refresh)
    write_snapshot(site.raw / "raw_ranking_data_may.parquet", golden.EVENTS[:1], hour=5)
    (site.raw / "manifest.json").write_text("{}")
    watcher.catch_up()
    assert site.store.dump(spark).count() == 6
    write_snapshot(site.raw / "raw_ranking_data_may.parquet", golden.EVENTS, hour=9)
    watcher.catch_up()
    assert_same_rows(site.store.dump(spark), golden.ALL_FIELDS)


def test_table_is_saved_with_run_summary_and_settings(spark, site):
    settings = replace(DEFAULT_SETTINGS, smoothing=5)
    replace(site.refresh, settings=settings).from_folder(spark, str(site.raw))
    summary = RunSummary.last_in(spark, site.refresh.output_folder)
    assert (summary.tag, summary.views, summary.prior) == ("may", 8, 3 / 8)
    assert FeatureSettings.from_mapping(summary.settings) == settings


def test_health_checks_reject_truncated_and_drifted_snapshots(spark, site):
    job_with_limits = replace(site.refresh, limits=HealthLimits())
    job_with_limits.from_folder(spark, str(site.raw))
    mtimes_before = get_file_mtimes(site.written)

    events_in_ms = [row | {"watch_time": 9000.0} for row in golden.EVENTS]
    for rows, expected_error in (golden.EVENTS[:3], "after 8 last time"), (
        events_in_ms,
        "prior",
    ):
        with pytest.raises(UnhealthySnapshotError, match=expected_error):
            job_with_limits.from_events(
                make_input_df(spark, "watch_events", rows), "broken"
            )
    assert get_file_mtimes(site.written) == mtimes_before


def test_watcher_continues_after_unhealthy_snapshot(spark, site, tmp_path):
    job_with_limits = replace(site.refresh, limits=HealthLimits())
    watcher = SnapshotWatcher(
        spark, f"{tmp_path}/state", str(site.raw), job_with_limits
    )
    watcher.catch_up()
    write_snapshot(
        site.raw / "raw_ranking_data_broken.parquet", golden.EVENTS[:1], hour=6
    )
    assert watcher.catch_up().first().snapshot_path.endswith("may.parquet")
    write_snapshot(site.raw / "raw_ranking_data_june.parquet", golden.EVENTS, hour=7)
    assert watcher.catch_up().first().snapshot_path.endswith("june.parquet")


def test_republishing_earlier_table_reverts_refresh(spark, site):
    site.refresh.from_folder(spark, str(site.raw))
    site.refresh.from_events(
        make_input_df(spark, "watch_events", golden.EVENTS[:3]), "bad"
    )
    republish(
        spark, f"{site.written}/training/preprocessed_data_may", site.store, site.store
    )
    assert_same_rows(site.store.dump(spark), golden.ALL_FIELDS)


def test_rollback_deletes_fields_added_by_bad_refresh(spark, site):
    unrelated_fields = [("recommendations_preprocessing_user:stranger", "note", "kept")]
    schema = "store_key string, field_name string, field_value string"
    restore_dump(create_local_dataframe(spark, unrelated_fields, schema), site.store)
    good_export = site.refresh.from_folder(spark, str(site.raw))
    bad_events = [
        *golden.EVENTS[:3],
        make_event(77, user_id="stranger", asset_id="unseen"),
    ]
    bad_export = site.refresh.from_events(
        make_input_df(spark, "watch_events", bad_events), "bad"
    )

    with pytest.raises(ConnectionError):
        roll_back(
            spark, good_export.path, bad_export.path, site.store, UnreachableStore()
        )
    for _ in range(2):
        roll_back(spark, good_export.path, bad_export.path, site.store, site.store)
        assert_same_rows(
            site.store.dump(spark), [*golden.ALL_FIELDS, *unrelated_fields]
        )


def test_streaming_ingest_produces_same_training_table_as_batch(
    spark, site, awkward_dir, tmp_path
):
    ingest = ViewIngest(spark, f"{tmp_path}/ingest")
    views_df = ingest.catch_up(stream_table(spark, awkward_dir, "watch_events"))
    expected_df = build_training_table(
        filter_window_as_of(read_events(spark, awkward_dir), AS_OF)
    )
    assert_same_rows(site.refresh.from_ingested(views_df, AS_OF).table, expected_df)


def test_incremental_refresh_matches_full_refresh(spark, sample_dir, tmp_path):
    arrival_times = "2024-05-20", "2024-05-30 19:00", "2024-05-31 01:00"
    resent_events = [
        make_event(-1, received_at=time, platform=time) for time in arrival_times
    ]
    events_df = read_events(spark, sample_dir).union(
        make_input_df(spark, "watch_events", resent_events)
    )
    incremental, full = (
        ParquetStore(f"{tmp_path}/{name}") for name in ("stepwise", "full")
    )
    for as_of in datetime(2024, 5, 24), datetime(2024, 5, 30, 20), AS_OF:
        refresh_from_totals(
            events_df, as_of, f"{tmp_path}/kept", incremental, incremental
        )
        export_snapshot(events_df, f"{tmp_path}/raw", as_of)
        RefreshJob(f"{tmp_path}/training", full, full).from_folder(
            spark, f"{tmp_path}/raw"
        )
        assert_same_rows(incremental.dump(spark), full.dump(spark))
