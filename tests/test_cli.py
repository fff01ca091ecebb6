"""End-to-end CLI tests, from argument parsing to output files."""

from pathlib import Path

import pytest

from tests import golden
from tests.support import (
    assert_same_rows,
    make_event,
    write_snapshot,
    collect_rows,
    write_tables,
)
from viewmill.catalog import get_all_queries
from viewmill.cli import build_parser, main
from viewmill.cli.commands import COMMANDS
from viewmill.sinks.online import ParquetStore
from viewmill.sources.tables import read_table
from viewmill.streaming.aggregates import UserTotals


@pytest.fixture
def snapshots(tmp_path):
    snapshot_dir = tmp_path / "snapshots"
    write_snapshot(
        snapshot_dir / "raw_ranking_data_z.parquet", golden.EVENTS[:3], hour=1
    )
    write_snapshot(snapshot_dir / "raw_ranking_data_may.parquet", golden.EVENTS, hour=5)
    return snapshot_dir


def test_help_and_list_cover_all_commands_and_queries(capsys):
    parser = build_parser()
    for args in [
        *([name] for name in COMMANDS),
        *(["query", name] for name in get_all_queries()),
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert args[-1] in capsys.readouterr().out
    main(["list"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize("command", ["refresh", "watch"])
def test_refresh_writes_training_table_and_online_store(
    spark, snapshots, tmp_path, monkeypatch, command
):
    monkeypatch.setenv("VIEWMILL_ASSET_STORE", f"{tmp_path}/store")
    streaming_args = (
        [f"--state={tmp_path}/state", "--once"] if command == "watch" else []
    )
    main(
        [
            command,
            f"--snapshots={snapshots}",
            f"--output={tmp_path}",
            "--guard",
            *streaming_args,
        ]
    )
    golden.assert_saved_table(spark, tmp_path / "preprocessed_data_may")
    assert_same_rows(ParquetStore(f"{tmp_path}/store").dump(spark), golden.ALL_FIELDS)


def test_event_log_to_store_dump_end_to_end(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", watch_events=golden.EVENTS)
    events_path = f"{data_dir}/watch_events.parquet"
    snapshot_path = f"{tmp_path}/raw_ranking_data_31_05_2024_12_00_00"
    store_args = [f"--asset-store={tmp_path}/store", f"--mirror={tmp_path}/mirror"]
    main(
        [
            "export-snapshot",
            f"--events={events_path}",
            f"--snapshots={tmp_path}",
            "--as-of=2024-05-31T12",
        ]
    )
    main(
        [
            "training-table",
            f"--events={snapshot_path}",
            f"--output={tmp_path}",
            "--tag=may",
        ]
    )
    main(["republish", f"--table={tmp_path}/preprocessed_data_may", *store_args])
    main(["dump-store", f"--folder={tmp_path}/mirror", f"--data={data_dir}"])
    assert_same_rows(read_table(spark, data_dir, "online_store"), golden.ALL_FIELDS)


def test_incremental_refresh(spark, tmp_path):
    expiring_event = make_event(99, event_time="2024-01-15")
    data_dir = write_tables(tmp_path, watch_events=[expiring_event, *golden.EVENTS])
    path_args = [
        f"--events={data_dir}/watch_events.parquet",
        f"--folder={tmp_path}/totals",
    ]
    for as_of in "2024-03-01", "2024-05-31", "2024-05-31":
        main(
            [
                "refresh-incrementally",
                *path_args,
                f"--asset-store={data_dir}/store",
                f"--as-of={as_of}",
            ]
        )
    assert_same_rows(ParquetStore(f"{data_dir}/store").dump(spark), golden.ALL_FIELDS)


def test_backfill_and_rebuild_store_from_snapshots(spark, snapshots, tmp_path):
    main(["backfill", f"--snapshots={snapshots}", f"--output={tmp_path}/training"])
    main(
        ["rebuild-store", f"--snapshots={snapshots}", f"--asset-store={tmp_path}/store"]
    )
    (table_path,) = tmp_path.glob("training/preprocessed_data_may-*")
    golden.assert_saved_table(spark, table_path)
    assert_same_rows(ParquetStore(f"{tmp_path}/store").dump(spark), golden.ALL_FIELDS)


def test_as_of_option_applies_only_to_supported_queries(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, watch_events=[make_event(1), make_event(2, event_time="2024-04-20")]
    )
    options = [f"--data={data_dir}", "--as-of=2024-04-10"]
    main(["query", "trailing_window", *options, f"--output={tmp_path}/result"])
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/result").select("event_id")
    ) == [(1,)]
    with pytest.raises(SystemExit):
        main(["query", "null_profile", *options])
    assert "unrecognized arguments: --as-of" in capsys.readouterr().err


def test_streaming_jobs_publish_their_features(spark, tmp_path):
    data_dir = write_tables(tmp_path, watch_events=golden.EVENTS)
    options = [f"--data={data_dir}", f"--publish-to={tmp_path}/store", "--once"]
    for job in "user-features", "asset-features":
        main(["stream", job, f"--state={tmp_path}/{job}", *options])
    expected_fields = [row for row in golden.ALL_FIELDS if row[1] != "prob_pc_1_watch"]
    assert_same_rows(ParquetStore(f"{tmp_path}/store").dump(spark), expected_fields)
    user_totals_df = UserTotals(spark, f"{tmp_path}/user-features").read()
    assert sum(row.user_vv for row in user_totals_df.collect()) == 8
    with pytest.raises(SystemExit, match="nothing to publish"):
        main(["stream", "null-monitor", f"--state={tmp_path}/unused", *options])


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    refresh_args = [
        "refresh",
        f"--snapshots={tmp_path}/none",
        "--output=unused",
        "--asset-store=unused",
    ]
    with pytest.raises(SystemExit, match="no snapshot in"):
        main(refresh_args)

    (tmp_path / "settings.yaml").write_text("smoothing: -1")
    with pytest.raises(SystemExit):
        main([*refresh_args, f"--settings={tmp_path}/settings.yaml"])
    assert "smoothing must not be negative" in capsys.readouterr().err


def test_documentation_lists_every_query():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in get_all_queries() if f"`{name}`" not in jobs_doc] == []
