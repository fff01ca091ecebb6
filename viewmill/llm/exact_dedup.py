"""Exact deduplication using deterministic block IDs and only DataFrame operations.

Each text is split into fixed-size blocks, and sorting assigns every distinct block an integer ID
(the ``name`` column). Adjacent IDs are paired and assigned new IDs, level by level, until one is
left. Two texts finish at the same level with the same ID if and only if they are equal. Hashes are
used only for partitioning, so collisions cannot cause false matches at any scale.
"""

import math
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    create_map,
    dense_rank,
    explode,
    greatest,
    length,
    lit,
    pmod,
    rank,
    regexp_replace,
    row_number,
    sequence,
    shiftright,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from viewmill.llm.corpus import spread_join, store, select_texts
from viewmill.scratch import release_tables
from viewmill.session import get_shuffle_partitions

_SLICES_PER_PARTITION = 2
_BUCKETS_PER_SLICE = 8
_MIN_SLICE_ROWS = 200


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace (space, tab through carriage return) with one space."""
    # The pattern skips single spaces, which are by far the most common run and need no replacing.
    return regexp_replace(text.cast("string"), r"\s(?:\s+|(?<! ))", " ")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Group documents whose texts are identical after `collapse_whitespace`.

    Returns ``doc_id``, ``keep_id`` (the group's smallest ID), ``group_size`` and ``kept`` for each
    document. Null and empty texts form one group, and whitespace-only texts form another.
    Rows with a null ID are dropped, and rows with the same ID are counted once.
    """
    texts = select_texts(docs).withColumn(
        "text", collapse_whitespace(col("text")).cast("binary")
    )
    content_ids = assign_content_ids(texts, block_bytes)
    groups = content_ids.groupBy("identity").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = groups.filter(col("group_size") > 1)
    keep_id = coalesce("keep_id", "doc_id")
    return spread_join(
        content_ids, duplicate_groups, "identity", "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def assign_content_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each ``doc_id`` an ``identity`` that is shared if and only if the texts are equal."""
    num_blocks = greatest(ceil(length("text") / block_bytes), lit(1)).cast("int")
    block = substring("text", col("place") * block_bytes + 1, block_bytes)
    parts = (
        texts.withColumn("parts", num_blocks)
        .withColumn("place", explode(sequence(lit(0), col("parts") - 1)))
        .select("doc_id", "parts", "place", block.alias("content"))
    )
    level_results, temp_tables = [], []
    for level in count():
        sliced_parts, max_parts, has_split = _split_skewed_buckets(parts)
        temp_tables.append(store(_assign_ids_within_slices(sliced_parts)))
        part_ids = (
            _reconcile_ids_across_slices(temp_tables[-1])
            if has_split
            else temp_tables[-1]
        )
        content_id = struct(lit(level).alias("level"), "name").alias("identity")
        level_results.append(
            part_ids.filter(col("parts") == 1).select("doc_id", content_id)
        )
        if max_parts <= 1:
            break
        parts = _pair_adjacent_ids(part_ids.filter(col("parts") > 1))
    content_ids = store(reduce(DataFrame.union, level_results))
    release_tables(*temp_tables)
    return content_ids


def _split_skewed_buckets(parts: DataFrame) -> tuple[DataFrame, int, bool]:
    """Bucket parts by content hash and split skewed buckets into slices by salting.

    Returns the parts with ``slot`` (partition key), ``slots`` (slot count) and ``split`` (whether
    the bucket was split) columns; the maximum part count of any text; and whether any bucket was
    split. Only a few counts per shuffle partition are collected, regardless of data size.
    """
    target_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(parts.sparkSession)
    num_buckets = _BUCKETS_PER_SLICE * target_slices
    bucketed_parts = parts.withColumn(
        "bucket", pmod(xxhash64("content"), lit(num_buckets)).cast("int")
    )
    bucket_stats = (
        bucketed_parts.groupBy("bucket").agg(F.count("*"), F.max("parts")).collect()
    )
    slice_rows = max(
        math.ceil(sum(size for _, size, _ in bucket_stats) / target_slices),
        _MIN_SLICE_ROWS,
    )
    slice_counts = {
        bucket: math.ceil(size / slice_rows)
        for bucket, size, _ in bucket_stats
        if size > slice_rows
    }

    num_slices = lit(1)
    if slice_counts:
        slice_count_map = create_map(
            *map(lit, chain.from_iterable(slice_counts.items()))
        )
        num_slices = coalesce(try_element_at(slice_count_map, "bucket"), num_slices)
    slot = pmod(xxhash64("doc_id", "place"), num_slices) * num_buckets + col("bucket")
    num_slots = lit(num_buckets * max(slice_counts.values(), default=1)).cast("long")
    sliced_parts = bucketed_parts.withColumns(
        {"slot": slot, "slots": num_slots, "split": num_slices > 1}
    )
    return (
        sliced_parts,
        max((max_parts for _, _, max_parts in bucket_stats), default=0),
        bool(slice_counts),
    )


def _assign_ids_within_slices(sliced_parts: DataFrame) -> DataFrame:
    """Assign IDs by slot and content rank. Split buckets retain each content once per slice."""
    window = Window.partitionBy("slot").orderBy("content")
    is_first = rank().over(window) == row_number().over(window)
    return sliced_parts.select(
        "doc_id",
        "parts",
        "place",
        (dense_rank().over(window) * col("slots") + col("slot")).alias("name"),
        when(col("split") & is_first, col("content")).alias("content"),
    )


def _reconcile_ids_across_slices(part_ids: DataFrame) -> DataFrame:
    """Replace the IDs assigned to the same content in different slices with their minimum."""
    min_id = F.min("name").over(Window.partitionBy("content"))
    id_mapping = part_ids.filter(col("content").isNotNull()).select(
        "name", min_id.alias("least")
    )
    return part_ids.join(id_mapping, "name", "left").withColumn(
        "name", coalesce("least", "name")
    )


def _pair_adjacent_ids(part_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs to form the next level's parts, padding an unpaired last ID with -1."""
    left, right = (
        F.max(when(col("place") % 2 == side, col("name")).otherwise(-1))
        for side in (0, 1)
    )
    return part_ids.groupBy(
        "doc_id",
        shiftright(col("parts") + 1, 1).alias("parts"),
        shiftright("place", 1).alias("place"),
    ).agg(struct(left.alias("left"), right.alias("right")).alias("content"))
