"""Tests for backfills, store rebuilds and incremental totals, including failures and reruns."""

from datetime import datetime
from inspect import signature

import pytest
from pyspark.sql.functions import col, raise_error, to_date, when

from tests.awkward import SNAPSHOTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_event,
    get_file_mtimes,
    make_input_df,
    collect_rows,
    run_checks_concurrently,
)
from viewmill.catalog import get_all_queries
from viewmill.features.incremental import WindowTotals
from viewmill.plans import recovery, sql
from viewmill.plans.refresh import RefreshJob
from viewmill.sinks.online import ParquetStore
from viewmill.sources.archive import read_archive
from viewmill.sources.tables import read_events


def test_backfill_resumes_without_reprocessing_completed_snapshots(
    spark, awkward_dir, tmp_path
):
    listing, events_df = read_archive(spark, awkward_dir)
    is_last_snapshot = col("snapshot_path") == max(SNAPSHOTS)
    failing_user_id = when(is_last_snapshot, raise_error("stopped")).otherwise(
        col("user_id")
    )
    failing_df = events_df.withColumn("user_id", failing_user_id)
    with pytest.raises(Exception, match="stopped"):
        recovery.backfill(listing, failing_df, str(tmp_path), wave_size=3)
    mtimes_before = get_file_mtimes(tmp_path)
    assert mtimes_before

    backfilled_df = recovery.backfill(listing, events_df, str(tmp_path))

    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert len(list(tmp_path.glob("preprocessed_data_b-*"))) == 2
    actual_df = backfilled_df.drop(
        "primary_category_1_hash", "asset_id_hash", "user_id_hash"
    )
    assert_matches_sql(actual_df, sql.SNAPSHOT_BACKFILL, awkward_dir)


def test_store_rebuild_matches_replaying_all_snapshots(spark, awkward_dir, tmp_path):
    listing, events_df = read_archive(spark, awkward_dir)
    refreshed, rebuilt = (
        ParquetStore(f"{tmp_path}/{name}") for name in ("refreshed", "rebuilt")
    )
    refresh_job = RefreshJob(f"{tmp_path}/training", refreshed, refreshed)
    for path in sorted(sorted(SNAPSHOTS, reverse=True), key=SNAPSHOTS.get):
        refresh_job.from_events(
            events_df.filter(col("snapshot_path") == path), tag="any"
        )

    for _ in range(2):
        recovery.rebuild_store(listing, events_df, rebuilt, rebuilt)
        assert_same_rows(rebuilt.dump(spark), refreshed.dump(spark))


def test_incremental_totals_match_full_recompute(spark, awkward_dir, tmp_path):
    events_df = read_events(spark, awkward_dir)
    end = datetime(2024, 5, 31, 2)
    incremental, recomputed = (
        WindowTotals(spark, f"{tmp_path}/{name}") for name in ("advanced", "fresh")
    )
    for as_of in datetime(2024, 2, 1), datetime(2024, 5, 30, 20), end:
        report = collect_rows(incremental.advance(events_df, as_of))
    recomputed.advance(events_df, end)
    assert_same_rows(incremental.read(), recomputed.read())

    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(incremental.advance(events_df, end), report)
    assert get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(ValueError, match="already at"):
        incremental.advance(events_df, datetime(2024, 5, 1))

    incremental.advance(events_df, datetime(2030, 1, 1))
    assert incremental.read().isEmpty()


def test_advancing_window_prunes_unaffected_date_partitions(spark, tmp_path):
    days = ["2024-01-10", "2024-02-26", "2024-04-10", "2024-05-28"]
    rows = [make_event(i, event_time=day) for i, day in enumerate(days)]
    rows.append(make_event(9, event_time="2024-04-10", received_at="2024-05-30"))
    partition_cols = {
        "event_date": to_date("event_time"),
        "received_date": to_date("received_at"),
    }
    input_df = make_input_df(spark, "watch_events", rows).withColumns(partition_cols)
    input_df.write.partitionBy(*partition_cols).parquet(
        f"{tmp_path}/watch_events.parquet"
    )
    events_df = read_events(spark, str(tmp_path))
    totals = WindowTotals(spark, f"{tmp_path}/totals")

    def corrupt_partition(day):
        (file,) = tmp_path.glob(f"*/event_date={day}/received_date={day}/*.parquet")
        file.write_bytes(bytes(file.stat().st_size))

    corrupt_partition("2024-01-10")
    totals.advance(events_df, datetime(2024, 5, 24))
    corrupt_partition("2024-04-10")
    report_df = totals.advance(events_df, datetime(2024, 5, 31))
    assert_same_rows(report_df.select("added", "expired", "views"), [(2, 1, 3)] * 2)


@pytest.fixture(scope="module")
def run_twice(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("reruns")

    def run(name):
        query = get_all_queries()[name]
        session = spark.newSession()
        return [
            collect_rows(query(session, awkward_dir, folder=f"{root}/{name}"))
            for _ in range(2)
        ]

    yield from run_checks_concurrently(request, run)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in get_all_queries().items()
        if "folder" in signature(job).parameters
    ],
)
def test_job_rerun_in_same_folder_is_idempotent(run_twice, name):
    first, second = run_twice(name=name)
    assert first
    assert_same_rows(second, [] if name == "publish_changed_fields" else first)
