"""Tests for snapshot discovery and for reading snapshots and warehouse views."""

import threading
from datetime import datetime, timedelta
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    make_event,
    make_input_df,
    write_snapshot,
    physical_plan,
    collect_rows,
)
from viewmill.session import create_local_dataframe
from viewmill.sources import snapshots
from viewmill.sources.archive import read_archive


def test_selects_latest_snapshot_and_breaks_ties_by_smallest_path(spark, tmp_path):
    hour_by_path = {
        "raw_ranking_data_z.parquet": 0,
        "raw_ranking_data_b.parquet.gzip": 8,
        "archive/raw_ranking_data_[01].v2.parquet": 8,
        "_previous/raw_ranking_data_hidden.parquet": 9,
    }
    for event_id, (path, hour) in enumerate(hour_by_path.items()):
        write_snapshot(tmp_path / path, [make_event(event_id)], hour)
    snapshot = snapshots.wait_for_latest_snapshot(spark, str(tmp_path))
    assert snapshot.tag == "[01]"
    assert collect_rows(
        snapshots.read_snapshot(spark, snapshot).select("event_id")
    ) == [(2,)]


def test_raises_when_directory_has_no_snapshots(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    for directory in tmp_path, tmp_path / "absent":
        with pytest.raises(snapshots.NoSnapshotError):
            snapshots.wait_for_latest_snapshot(spark, str(directory))


def test_multipart_snapshot_is_skipped_until_complete(spark, tmp_path, caplog):
    write_snapshot(tmp_path / "raw_ranking_data_old.parquet", [make_event(1)], hour=0)
    for part in range(2):
        write_snapshot(
            tmp_path / f"raw_ranking_data_new/part-{part}.parquet",
            [make_event(part)],
            hour=5,
        )
    (tmp_path / "raw_ranking_data_new/part-1.parquet").touch()
    assert snapshots.wait_for_latest_snapshot(spark, str(tmp_path)).tag == "old"
    assert "raw_ranking_data_new, which is not finished" in caplog.text

    threading.Timer(1, (tmp_path / "raw_ranking_data_new/_SUCCESS").touch).start()
    snapshot = snapshots.wait_for_latest_snapshot(
        spark, str(tmp_path), patience=timedelta(minutes=1)
    )
    assert (snapshot.tag, snapshots.read_snapshot(spark, snapshot).count()) == (
        "new",
        2,
    )


@pytest.mark.parametrize(
    "part",
    [
        "raw_ranking_data_new/data_{}.parquet",
        "raw_ranking_data_new/part-{}.parquet",
        "2024/new/data_{}.parquet",
        "new/shard={}/data.parquet",
    ],
)
def test_export_without_success_marker_is_rejected_or_read_in_full(
    spark, tmp_path, part
):
    write_snapshot(tmp_path / "raw_ranking_data_old.parquet", [make_event(9)], hour=0)
    for i in range(3):
        write_snapshot(tmp_path / part.format(i), [make_event(i)], hour=5 + i)
    with pytest.raises(snapshots.StalledExportError, match="new is unfinished"):
        snapshots.wait_for_latest_snapshot(spark, str(tmp_path))

    inactivity_policy = snapshots.ExportCompletionPolicy(
        done_after=timedelta(minutes=5)
    )
    snapshot = snapshots.wait_for_latest_snapshot(
        spark, str(tmp_path), exporter=inactivity_policy
    )
    assert (snapshot.tag, snapshots.read_snapshot(spark, snapshot).count()) == (
        "new",
        3,
    )
    (tmp_path / part.format(0)).touch()
    assert (
        snapshots.wait_for_latest_snapshot(
            spark, str(tmp_path), exporter=inactivity_policy
        ).tag
        == "old"
    )


def test_completed_snapshot_is_not_treated_as_partition(spark, tmp_path):
    write_snapshot(tmp_path / "raw_ranking_data_old.parquet", [make_event(9)], hour=0)
    export_dir = tmp_path / "manual/run=1.parquet"
    for part in range(2):
        write_snapshot(export_dir / f"part-{part}.parquet", [make_event(part)], hour=5)
    (export_dir / "_SUCCESS").touch()
    snapshot = snapshots.wait_for_latest_snapshot(spark, str(tmp_path))
    assert (snapshot.tag, snapshots.read_snapshot(spark, snapshot).count()) == (
        "run=1",
        2,
    )


@pytest.mark.parametrize(
    ("partition", "marked"), [("shard={}", True), ("source={}.parquet", False)]
)
def test_partition_is_not_treated_as_snapshot(spark, tmp_path, partition, marked):
    for i in range(2):
        partition_dir = tmp_path / "new" / partition.format(i)
        write_snapshot(partition_dir / "data.parquet", [make_event(i)], hour=5)
        if marked:
            (partition_dir / "_SUCCESS").touch()
    listing = snapshots.list_snapshots(spark, str(tmp_path))
    assert [(snapshot.tag, snapshot.is_finished) for snapshot in listing] == [
        ("new", False)
    ]


def test_non_parquet_and_incomplete_files_are_skipped_and_logged(
    spark, tmp_path, caplog
):
    write_snapshot(tmp_path / "raw_ranking_data_old.parquet", [make_event(1)], hour=0)
    (tmp_path / "manifest.json").write_text("{}")
    # Simulate a Parquet file whose footer has not been written yet.
    (tmp_path / "raw_ranking_data_new.parquet").write_bytes(b"PAR1" + bytes(99))
    assert snapshots.wait_for_latest_snapshot(spark, str(tmp_path)).tag == "old"
    assert "manifest.json, which is not a Parquet file" in caplog.text
    assert "new.parquet, which is not finished" in caplog.text


def test_reads_nanosecond_timestamps(spark, tmp_path):
    event_time = datetime(2024, 4, 1, 10, 0, 0, 123456)
    pq.write_table(
        pa.table({"EVENT_TIME": pa.array([event_time], pa.timestamp("ns"))}),
        tmp_path / "s",
    )
    snapshot = snapshots.wait_for_latest_snapshot(spark, str(tmp_path))
    assert collect_rows(snapshots.read_snapshot(spark, snapshot)) == [(event_time,)]


def test_archive_unions_snapshots_with_different_schemas(spark, tmp_path):
    snapshots_dir = tmp_path / "snapshots"
    write_snapshot(snapshots_dir / "timed.parquet", [make_event(1)], hour=1)
    string_time_df = make_input_df(
        spark, "snapshot_rows", [make_event(2) | {"event_time": "soon"}]
    )
    string_time_df.drop("snapshot_path").write.parquet(str(snapshots_dir / "textual"))
    (snapshots_dir / "failed.parquet").touch()

    listing_df, archive_df = read_archive(spark, str(tmp_path))

    assert listing_df.count() == 3
    tagged_df = archive_df.select(
        snapshots.snapshot_tag("snapshot_path"), "event_id", "event_time"
    )
    assert_same_rows(
        tagged_df, [("timed", 1, "2024-04-01 10:00:00"), ("textual", 2, "soon")]
    )
    assert (
        physical_plan(archive_df.filter("snapshot_path LIKE '%textual'")).count(
            "FileScan"
        )
        == 1
    )


def test_snapshot_tag_parsing_matches_in_python_and_spark(spark):
    expected_tags = {
        "a.b/raw_ranking_data_01_02.v2.parquet": "01_02",
        "raw_ranking_data_copy_raw_ranking_data_x": "x",
        "raw_ranking_data_a/RAW_ranking_data_b.parquet": "RAW_ranking_data_b",
        "feed/": "",
    }
    paths_df = create_local_dataframe(
        spark, [(path,) for path in expected_tags], "path string"
    )
    assert (
        dict(collect_rows(paths_df.withColumn("tag", snapshots.snapshot_tag("path"))))
        == expected_tags
    )
    assert {
        path: snapshots.parse_snapshot_tag(path) for path in expected_tags
    } == expected_tags


@pytest.fixture(scope="module")
def warehouse_url(spark):
    """Return the JDBC URL of an embedded Derby database with a view over five synthetic rows."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:test_{uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in (
        """CREATE TABLE log ("Event_Id" BIGINT, user_id VARCHAR(9), event_time TIMESTAMP)""",
        """INSERT INTO log VALUES (-5, 'é', '2024-03-10 02:30:00.123456'), (NULL, '', NULL),
           (900, 'a', NULL), (900, 'a', NULL), (900, 'a ', NULL)""",
        """CREATE VIEW feed AS SELECT log.*, 'a1' AS asset_id, 1e0 AS watch_time,
           2e0 AS video_duration, 'x' AS primary_categories, 'y' AS secondary_categories
           FROM log""",
    ):
        connection.createStatement().execute(statement)
    connection.close()
    return url
