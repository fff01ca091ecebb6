"""Tests for hashing, deduplication, skew-safe joins and distributed ordering."""

import math
import random
import struct
from dataclasses import replace
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    floor,
    lit,
    pmod,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import assert_same_rows, physical_plan, collect_rows
from viewmill.operators import membership
from viewmill.operators.columns import SchemaError, rename_columns
from viewmill.operators.copies import select_from_distinct_rows
from viewmill.operators.hashing import with_hashes
from viewmill.operators.joins import (
    SLICES_PER_PARTITION,
    LookupTable,
    find_hot_buckets,
    lookup,
    select_hot_rows,
)
from viewmill.operators.ordering import (
    first_per_key,
    add_row_numbers,
    add_running_totals,
    top_per_group,
)
from viewmill.scratch import materialize_partitioned, scratch_scope, get_scratch_dir
from viewmill.session import (
    DEFAULT_BROADCAST_BYTES,
    get_broadcast_threshold,
    create_local_dataframe,
)


def murmur3(data: bytes) -> int:
    """Compute the 32-bit MurmurHash3 (seed 0) in pure Python, as a reference implementation."""

    def rotate_left(word, bits):
        word %= 2**32
        return (word << bits | word >> (32 - bits)) % 2**32

    state = 0
    for start in range(0, len(data), 4):
        (block,) = struct.unpack("<I", data[start : start + 4].ljust(4, b"\0"))
        state ^= rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593 % 2**32
        if start + 4 <= len(data):
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B % 2**32
    state = (state ^ state >> 13) * 0xC2B2AE35 % 2**32
    return state ^ state >> 16


def compute_hashes(spark, texts):
    df = create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(2)
    return dict(collect_rows(with_hashes(df, {"hash": "text"})))


def test_hashes_match_known_values(spark):
    expected = {
        "": 0,
        "abc": 3017643002,
        "test": 3127628307,
        "hello": 613153351,
        None: None,
    }
    assert compute_hashes(spark, expected) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(max_size=40), min_size=20, max_size=40))
def test_hashes_match_reference_murmur3(spark, texts):
    texts = [*texts, "".join(texts) * 50]
    assert compute_hashes(spark, texts) == {
        text: murmur3(text.encode()) for text in texts
    }


def test_filter_does_not_duplicate_hash_expression(spark):
    hashed_df = with_hashes(spark.range(9).toDF("number"), {"code": "number"})
    assert physical_plan(hashed_df.filter("code > 5")).count("hash(") == 1


def test_deduplication_matches_spark_distinct(spark):
    rng = random.Random(1)
    texts = [None, "", "a", "ab", "b"]
    numbers = [None, 0.0, -0.0, math.nan, -math.nan, 1.0]
    arrays = [None, [], [None], [None, "a"], ["a", None], ["a"]]
    rows = [
        tuple(map(rng.choice, (texts, texts, numbers, arrays))) for _ in range(3000)
    ]
    df = create_local_dataframe(
        spark, rows, "a string, `b.c` string, x double, items array<string>"
    )
    assert_same_rows(select_from_distinct_rows(df, "a"), df.distinct().select("a"))


def test_deduplication_ignores_map_entry_order(spark):
    rows = [(1, {"a": 1, "b": 2}), (1, {"b": 2, "a": 1}), (1, {"a": 2, "b": 1})]
    df = create_local_dataframe(spark, rows, "id long, extra map<string, int>")
    assert select_from_distinct_rows(df, "id").count() == 2


def test_column_renames_apply_simultaneously(spark):
    df = create_local_dataframe(spark, [(1, 2)], "a int, b int")
    assert rename_columns(df, {"a": "b", "b": "a"}).first().asDict() == {"b": 1, "a": 2}
    with pytest.raises(SchemaError):
        rename_columns(df, {"a": "B"})


def test_lookup_broadcasts_only_tables_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    df = session.range(100_000)

    def is_shuffled(text_length):
        lookup_df = session.range(100).withColumn("text", repeat(lit("x"), text_length))
        return "hashpartitioning" in physical_plan(
            lookup(df, LookupTable.measure(lookup_df, "id"))
        )

    assert not is_shuffled(text_length=10)
    assert is_shuffled(text_length=1000)


def test_broadcast_threshold_is_read_from_session_config(spark):
    session = spark.newSession()
    assert get_broadcast_threshold(session) == DEFAULT_BROADCAST_BYTES
    for value, expected in {
        "-1": -1,
        "500": 500,
        "10485760b": 10 * 2**20,
        "2GB": 2**31,
    }.items():
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", value)
        assert get_broadcast_threshold(session) == expected


def test_lookup_shuffles_only_long_tail_of_large_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    join_key = when(col("id") > 5, floor(30_000 / col("id")))
    df = session.range(30_000).select(join_key.alias("key"), "id")
    counts = LookupTable.store(df.groupBy("key").count(), "key")
    table = replace(counts, demand=counts.rows, popularity="count")

    assert LookupTable.measure(select_hot_rows(table, 4096)).size <= 4096 < table.size
    assert "LeftAnti" in physical_plan(lookup(df, table))
    assert_same_rows(lookup(df, table), df.join(counts.rows, "key", "left"))


def test_table_without_hot_keys_is_not_split(spark):
    uniform_table = LookupTable.measure(
        spark.range(1000).withColumn("count", lit(3)), "id"
    )
    assert select_hot_rows(replace(uniform_table, popularity="count"), 4096) is None


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_spreads_hot_key_across_partitions(no_broadcast, hot_key):
    no_broadcast.conf.set("spark.sql.adaptive.enabled", "false")
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 5000)
    df = no_broadcast.range(60_000, numPartitions=40).select(join_key.alias("key"))
    lookup_df = no_broadcast.range(4000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )

    joined_df = lookup(df, LookupTable.measure(lookup_df, "key"))

    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    partition_sizes = dict(joined_df.groupBy(spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) < 0.2 * 60_000


def test_hot_key_matches_wider_integer_join_key(no_broadcast):
    df = no_broadcast.range(5000).withColumn("key", lit(7))
    lookup_df = create_local_dataframe(
        no_broadcast, [(7, "found")], "key long, value string"
    )
    assert lookup(df, LookupTable.measure(lookup_df, "key")).dropna().count() == 5000


def test_uniform_keys_are_not_salted(no_broadcast):
    table = LookupTable.measure(
        no_broadcast.range(4000).withColumn("value", lit(1)), "id"
    )
    joined_df = lookup(no_broadcast.range(5000), table)
    assert "_salt" not in physical_plan(joined_df)
    assert tuple(joined_df.agg(count("*"), count("value")).first()) == (5000, 4000)


def test_hot_bucket_count_is_bounded(spark):
    key_counts_df = spark.range(1, 50_000).withColumn("count", ceil(1e6 / col("id")))
    assert 0 < len(find_hot_buckets(key_counts_df, ["id"])) < SLICES_PER_PARTITION * 8


def test_first_per_key_preserves_null_values(spark):
    rows = [
        ("k", 2, "later"),
        ("k", 1, None),
        ("k", None, "unordered"),
        ("j", None, "only"),
    ]
    first_df = first_per_key(
        create_local_dataframe(spark, rows, "key string, n int, v string"),
        ["key"],
        ["n"],
    )
    assert_same_rows(first_df, [("k", 1, None), ("j", None, "only")])


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(99).withColumn("g", col("id") % 2), ["g"], [desc("id")], 1
    )
    assert_same_rows(top_df, [(98, 0, 1), (97, 1, 1)])
    assert "Partial" in physical_plan(top_df).partition("Exchange")[2]


def test_rows_are_numbered_and_returned_in_order(no_broadcast):
    no_broadcast.conf.set("spark.sql.adaptive.enabled", "false")
    df = no_broadcast.range(5000).select(pmod(xxhash64("id"), lit(900)).alias("value"))
    numbered_df = add_row_numbers(df, ["value"], "position")
    assert numbered_df.rdd.getNumPartitions() > 1
    expected = [
        (value, position) for position, (value,) in enumerate(sorted(collect_rows(df)))
    ]
    assert collect_rows(numbered_df) == expected


def test_row_numbering_spreads_ties_across_partitions(no_broadcast):
    no_broadcast.conf.set("spark.sql.adaptive.enabled", "false")
    value = when(col("id") % 2 == 0, 7).otherwise(col("id")).alias("value")
    numbered_df = add_row_numbers(
        no_broadcast.range(8000, numPartitions=40).select(value), ["value"], "n"
    )
    partition_sizes = dict(numbered_df.groupBy(spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) < 0.25 * 8000


def test_running_totals_accumulate_across_range_partitions(no_broadcast):
    no_broadcast.conf.set("spark.sql.adaptive.enabled", "false")
    amounts = {"hot": [n % 7 for n in range(3000)], "cold": [5, -1, 2]}
    rows = [
        (group, n, amount)
        for group in amounts
        for n, amount in enumerate(amounts[group])
    ]
    df = create_local_dataframe(no_broadcast, rows, "g string, n int, amount long")
    totals = [total for group in amounts for total in accumulate(amounts[group])]
    expected = [(*row, total) for row, total in zip(rows, totals)]
    assert_same_rows(add_running_totals(df, ["g"], ["n"], "amount"), expected)


@pytest.mark.parametrize("capacity", [0, membership.FILTER_CAPACITY])
def test_anti_join_handles_mixed_key_types_and_column_name_collisions(
    spark, monkeypatch, capacity
):
    monkeypatch.setattr(membership, "FILTER_CAPACITY", capacity)
    df = create_local_dataframe(
        spark, [(n, n) for n in [*range(3000), None]], "id int, _block int"
    )
    unmatched_df = membership.anti_join_keys(
        df, spark.range(0, 2**33, 2**20).union(spark.range(900)), "id"
    )
    assert unmatched_df.columns == df.columns
    assert_same_rows(unmatched_df, [(n, n) for n in [*range(900, 3000), None]])


def test_split_by_keys_preserves_all_rows_when_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(membership, "_MAX_BLOCKS", 4)
    df = spark.range(4000).selectExpr("nullif(id % 2000, 7) AS id")
    candidates_df, unmatched_df = membership.split_by_keys(
        df, spark.range(0, 2000, 5), "id"
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.filter("id % 5 = 0").isEmpty() and not unmatched_df.isEmpty()


def test_partitioned_table_avoids_reshuffle_and_is_deleted_on_scope_exit(no_broadcast):
    ids_df = no_broadcast.range(50).select(col("id").cast("long").alias("id"))
    scratch_dir = Path(urlparse(get_scratch_dir(no_broadcast)).path)
    initial_checkpoints = set(scratch_dir.rglob("rdd-*"))
    with scratch_scope(no_broadcast):
        materialized_df = materialize_partitioned(
            ids_df.join(no_broadcast.range(30), "id")
        )
        joined_df = materialized_df.join(no_broadcast.range(10), "id")
        assert physical_plan(joined_df).count("Exchange") == 1
        assert (
            joined_df.count() == 10
            and set(scratch_dir.rglob("rdd-*")) - initial_checkpoints
        )
    assert not set(scratch_dir.rglob("rdd-*")) - initial_checkpoints
