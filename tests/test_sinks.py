"""Tests for Parquet outputs, versioned tables, online stores and scratch tables."""

import json
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import assert_true, col, create_map, lit

from tests.support import assert_same_rows, get_file_mtimes, collect_rows
from viewmill.scratch import materialize, release_tables, scratch_scope, get_scratch_dir
from viewmill.session import create_local_dataframe
from viewmill.sinks.mirrored import MirroredStore
from viewmill.sinks.online import ParquetStore, open_store
from viewmill.sinks.parquet import write_table
from viewmill.sinks.redis_store import RedisStore
from viewmill.sinks.retention import find_obsolete_paths
from viewmill.sinks.versioned import VersionedTable, latest_per, summed_per

EXPECTED_BATCH_SIZES = {
    0: [],
    999: [999],
    1000: [1000],
    1001: [1, 1000],
    2500: [500, 1000, 1000],
}


def make_numbered_records(spark, count):
    id_str = col("id").cast("string")
    fields = create_map(lit("a"), id_str, lit("b"), id_str).alias("fields")
    return spark.range(count, numPartitions=1).select(id_str.alias("store_key"), fields)


def make_failing_df(spark):
    return spark.range(3).filter(assert_true(col("id") < 2, "stopped").isNull())


def test_rerun_overwrites_only_target_table(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path), "other")
    write_table(spark.range(5), str(tmp_path), "table")
    mtimes_before = get_file_mtimes(tmp_path / "other")
    assert write_table(spark.range(2), str(tmp_path), "table").count() == 2
    assert (tmp_path / "table/_SUCCESS").exists()
    assert get_file_mtimes(tmp_path / "other") == mtimes_before


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path), "table")
    with pytest.raises(Exception, match="stopped"):
        write_table(make_failing_df(spark), str(tmp_path), "table")
    assert spark.read.parquet(f"{tmp_path}/table").count() == 5


@pytest.mark.parametrize("name", ["", "..", "../table"])
def test_write_table_rejects_empty_name_and_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a table name"):
        write_table(spark.range(1), str(tmp_path), name)


def test_versioned_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id long")
    table.add(spark.range(1), version=0)
    table.add(spark.range(9), version=0)
    with pytest.raises(Exception, match="stopped"):
        table.replace(make_failing_df(spark), version=1)
    assert (table.last_version(), collect_rows(table.read())) == (0, [(0,)])

    table.replace(spark.range(5, 6), version=1)
    assert (collect_rows(table.read()), collect_rows(table.read(before=1))) == (
        [(5,)],
        [(0,)],
    )


@pytest.mark.parametrize(("merge", "expected"), [(latest_per, 4), (summed_per, 10)])
def test_compaction_preserves_table_contents(spark, tmp_path, merge, expected):
    table = VersionedTable(
        spark, str(tmp_path), "key int, n long", merge("key"), compact_after=2
    )
    for version in range(1, 5):
        table.add(
            create_local_dataframe(spark, [(0, version), (version, 1)], table.schema),
            version,
        )
    assert_same_rows(table.read(), [(0, expected), (1, 1), (2, 1), (3, 1), (4, 1)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


@pytest.mark.parametrize(("count", "sizes"), EXPECTED_BATCH_SIZES.items())
def test_parquet_store_writes_batches_of_1000(spark, tmp_path, count, sizes):
    ParquetStore(str(tmp_path)).upsert(make_numbered_records(spark, count))
    footers = [pq.read_metadata(file) for file in tmp_path.rglob("*.parquet")]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    assert sorted(group.num_rows for group in row_groups) == sizes


def test_store_compaction_merges_row_groups_and_drops_tombstones(spark, tmp_path):
    store = ParquetStore(str(tmp_path), compact_after=2)
    store.upsert(make_single_record(spark, a="1", b="2"))
    store.upsert(make_numbered_records(spark, 2500))
    version_before = store.version(spark)
    store.upsert(make_single_record(spark, a=None, c="3"))

    footers = [
        pq.read_metadata(urlparse(file).path) for file in store.dump(spark).inputFiles()
    ]
    assert sum(footer.num_rows for footer in footers) == 5002
    assert all(footer.num_row_groups <= 1 for footer in footers)
    assert_same_rows(store.dump(spark, "k"), [("k", "b", "2"), ("k", "c", "3")])
    assert_same_rows(
        store.sent_since(spark, version_before), [("k", "a", None), ("k", "c", "3")]
    )


def test_gather_compacts_versions_into_files_hidden_from_parquet_readers(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id long", compact_after=2)
    for version in range(7):
        table.add(spark.range(version, version + 1), version)
        table.gather("id")
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert_same_rows(table.read(), spark.range(7))
    assert_same_rows(table.read(before=3), spark.range(3))
    assert spark.read.parquet(str(tmp_path)).count() == 7
    assert len(find_obsolete_paths(spark, str(tmp_path), min_age=timedelta(0))) == 2


def test_upsert_preserves_other_keys_and_fields(spark, tmp_path):
    store = ParquetStore(str(tmp_path))
    schema = "store_key string, fields map<string, string>"
    store.upsert(
        create_local_dataframe(
            spark, [("k", {"a": "1", "note": "x"}), ("gone", {"a": "1"})], schema
        )
    )
    store.upsert(create_local_dataframe(spark, [("k", {"a": "0", "b": "2"})], schema))
    expected = [
        ("k", "a", "0"),
        ("k", "b", "2"),
        ("k", "note", "x"),
        ("gone", "a", "1"),
    ]
    assert_same_rows(store.dump(spark), expected)


@pytest.mark.parametrize(("count", "sizes"), EXPECTED_BATCH_SIZES.items())
def test_redis_store_pipelines_batches_of_1000(spark, tmp_path, count, sizes):
    def fake_pipeline(transaction):
        """Return a fake Redis pipeline that writes each batch to a file."""
        queued = {}
        return SimpleNamespace(
            hset=lambda key, mapping: queued.update({key: mapping}),
            execute=lambda: (tmp_path / uuid4().hex).write_text(json.dumps(queued)),
        )

    store = RedisStore(
        lambda: SimpleNamespace(pipeline=fake_pipeline, close=lambda: None)
    )
    store.upsert(make_numbered_records(spark, count))

    batches = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    assert sorted(map(len, batches)) == sizes
    sent_records = {key: fields for batch in batches for key, fields in batch.items()}
    assert sent_records == {str(n): {"a": str(n), "b": str(n)} for n in range(count)}


def test_task_retry_resends_all_records_after_redis_disconnect(spark, tmp_path):
    def fake_pipeline(transaction):
        """Return a fake Redis pipeline whose connection fails once, after the first batch."""
        keys = []

        def execute():
            if TaskContext.get().attemptNumber() == 0 and any(tmp_path.iterdir()):
                raise ConnectionError("connection lost")
            (tmp_path / uuid4().hex).write_text(json.dumps(keys))

        return SimpleNamespace(
            hset=lambda key, mapping: keys.append(key), execute=execute
        )

    store = RedisStore(
        lambda: SimpleNamespace(pipeline=fake_pipeline, close=lambda: None)
    )
    store.upsert(make_numbered_records(spark, 2500))

    sent_keys = [
        key for file in tmp_path.iterdir() for key in json.loads(file.read_text())
    ]
    assert (len(sent_keys), len(set(sent_keys))) == (3500, 2500)


def make_single_record(spark, **fields):
    return create_local_dataframe(
        spark, [("k", fields)], "store_key string, fields map<string, string>"
    )


def test_redis_store_deletes_null_fields(spark, tmp_path):
    def fake_pipeline(transaction):
        """Return a fake Redis pipeline that records each command as a file."""
        return SimpleNamespace(
            hset=lambda key, mapping: (
                tmp_path / f"set {key} {''.join(mapping)}"
            ).touch(),
            hdel=lambda key, *names: (tmp_path / f"del {key} {''.join(names)}").touch(),
            execute=lambda: None,
        )

    store = RedisStore(
        lambda: SimpleNamespace(pipeline=fake_pipeline, close=lambda: None)
    )
    assert store.send(make_single_record(spark, a=None, b="2")).collect() == [
        ("k", {"a": None, "b": "2"})
    ]
    assert {file.name for file in tmp_path.iterdir()} == {"set k b", "del k a"}


def test_mirrored_store_skips_updates_until_cumulative_change_exceeds_tolerance(
    spark, tmp_path
):
    sent = []
    spy_store = SimpleNamespace(
        upsert=lambda records: sent.append(dict(records.collect()).get("k"))
    )
    store = MirroredStore(spy_store, ParquetStore(str(tmp_path)), tolerance=0.01)
    for probability, count in (
        ("0.500", "7"),
        ("0.506", "7"),
        ("0.509", "8"),
        ("0.512", "8"),
    ):
        store.upsert(make_single_record(spark, prob_x=probability, vv=count))
    assert sent == [
        {"prob_x": "0.500", "vv": "7"},
        None,
        {"vv": "8"},
        {"prob_x": "0.512"},
    ]


def test_mirrored_store_resends_field_after_interrupted_write(spark, tmp_path):
    live_store = ParquetStore(f"{tmp_path}/live")
    mirror = ParquetStore(f"{tmp_path}/mirror")

    def upsert_then_fail(records):
        live_store.upsert(records)
        raise ConnectionError("no answer")

    MirroredStore(live_store, mirror).upsert(make_single_record(spark, vv="1"))
    failing_store = MirroredStore(SimpleNamespace(upsert=upsert_then_fail), mirror)
    with pytest.raises(ConnectionError):
        failing_store.upsert(make_single_record(spark, vv="2"))
    MirroredStore(live_store, mirror).upsert(make_single_record(spark, vv="1"))
    assert collect_rows(live_store.dump(spark)) == [("k", "vv", "1")]


def test_only_unused_paths_are_obsolete(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/job/totals", "id long")
    for version, write in enumerate(
        [table.add, table.replace, table.add, table.replace]
    ):
        write(spark.range(1), version)
    for _ in range(2):
        write_table(spark.range(1), str(tmp_path), "table")

    assert find_obsolete_paths(spark, str(tmp_path)) == []
    replaced, superseded = find_obsolete_paths(
        spark, str(tmp_path), min_age=timedelta(0)
    )
    assert "/_previous/table-" in replaced
    assert superseded.endswith("/job/totals/step=0")


def test_success_marker_is_written_when_disabled_in_committer(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    write_table(session.range(1), str(tmp_path), "table")
    assert (tmp_path / "table/_SUCCESS").exists()


def test_open_store_selects_backend_by_uri_scheme():
    assert isinstance(open_store("redis://localhost:6379/8"), RedisStore)
    assert isinstance(open_store("hdfs:///features/store"), ParquetStore)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert inner_file.is_relative_to(urlparse(get_scratch_dir(spark)).path)
        assert inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_only_original_materialized_dataframe_can_be_released(spark):
    materialized_df = materialize(spark.range(3))
    file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    release_tables(materialized_df.select("id"), spark.read.parquet(str(file)))
    assert file.exists()
    release_tables(materialized_df)
    assert not file.exists()


def test_scratch_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
