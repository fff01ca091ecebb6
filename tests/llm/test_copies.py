"""Tests for block-based exact deduplication and HyperMinHash near-duplicate detection."""

import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    replace_random_words,
    edge_case_texts,
    random_text,
    read_column,
)
from tests.support import assert_same_rows, physical_plan, collect_rows, run_sql
from viewmill.llm import exact_dedup, near_dedup, queries
from viewmill.llm.arrays import hash_rows
from viewmill.llm.corpus import store
from viewmill.llm.exact_dedup import find_exact_duplicates
from viewmill.llm.hyperminhash import (
    BUCKETS,
    compute_band_keys,
    choose_band_length,
    estimate_jaccard,
    sketch,
)
from viewmill.llm.near_dedup import SimilarityConfig, near_duplicates
from viewmill.llm.sql import EXACT_COPIES


def expected_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (n, min(ids), len(ids), n == min(ids)) for ids in groups.values() for n in ids
    ]


def test_exact_dedup_handles_edge_case_texts(spark):
    texts = edge_case_texts()
    texts |= dict(enumerate(texts.values())) | {
        20: texts[2**63 - 1] + "!",
        21: " one",
        22: "One",
    }
    assert_same_rows(
        find_exact_duplicates(documents(spark, texts)), expected_groups(texts)
    )


def test_small_blocks_distinguish_order_length_and_level(no_broadcast, monkeypatch):
    plans = []
    monkeypatch.setattr(
        exact_dedup, "store", lambda df: plans.append(physical_plan(df)) or store(df)
    )
    patterns = ["ab", "abab", "ababab", "abababab", "abcd", "cdab", "a"]
    patterns += ["aé", "a\u00a0b", "a \n b", "a b"]
    texts = dict(
        enumerate([*patterns, *patterns, *["abab\tab"] * 1500, *["abab ac"] * 700])
    )
    result = find_exact_duplicates(documents(no_broadcast, texts), block_bytes=2)
    assert_same_rows(result, expected_groups(texts))
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, physical_plan(result)])
    )


def test_skewed_bucket_is_split_across_slots(spark):
    content = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("content")
    blocks = spark.range(30_000).select(col("id").alias("doc_id"), content)
    blocks = blocks.withColumns({"parts": lit(1), "place": lit(0)})
    rebalanced, *_ = exact_dedup._split_skewed_buckets(blocks)
    assert rebalanced.groupBy("slot").count().agg(F.max("count")).first()[0] < 2500


def sketch_set_pairs(num_pairs, shared, own):
    """Sketch pairs of sets with ``shared`` common elements and ``own`` unique to each set."""
    elements = hash_rows(np.arange(num_pairs * (shared + 2 * own))).reshape(
        num_pairs, -1
    )
    sizes = np.full(num_pairs, shared + own)
    left = elements[:, : shared + own]
    right = elements[:, own:]
    return sketch(left.ravel(), sizes), sketch(right.ravel(), sizes), sizes, sizes


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (160, 20), (4000, 500)])
def test_similar_sets_have_accurate_jaccard_estimate_and_share_lsh_band(shared, own):
    left, right, *sizes = sketch_set_pairs(400, shared, own)
    assert estimate_jaccard(left, right, *sizes)[0].mean() == pytest.approx(
        0.8, abs=0.01
    )
    left_bands, right_bands = (
        compute_band_keys(registers, choose_band_length(0.8))
        for registers in (left, right)
    )
    assert (left_bands == right_bands).any(axis=1).all()
    assert len(np.unique(left_bands)) == left_bands.size


def test_jaccard_estimate_corrects_for_register_collisions():
    left, right, *sizes = sketch_set_pairs(4000, shared=0, own=1000)
    collision_rate = np.count_nonzero((left == right) & (left > 0)) / (4000 * BUCKETS)
    assert abs(estimate_jaccard(left, right, *sizes)[0].mean()) < collision_rate / 4


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(3, "0.85", 4), (5, "0.8", 1024)]
)
def test_near_duplicates_match_brute_force(no_broadcast, width, threshold, block):
    base_text = random_text(120, seed=1)
    edit_chain = [random_text(200, seed=2)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, step))
    variants = [replace_random_words(base_text, 1 + n % 6, n) for n in range(90)]
    edited_variants = [
        replace_random_words(text, 1, n) for n, text in enumerate(variants[5::6])
    ]
    borderline = [
        random_text(num_shingles + width - 1, seed=3)
        for num_shingles in (100, 85, 68, 54)
    ]
    short_texts = ["a b", "A\tb", "a b b", "b a", "É", "é", "one", "ab " * 9]
    texts = (
        dict(
            enumerate(
                [*variants, *edited_variants, *edit_chain, *borderline, *short_texts]
            )
        )
        | edge_case_texts()
    )
    similarity = SimilarityConfig(width, float(threshold))
    result = near_duplicates(
        documents(no_broadcast, texts), similarity, block_documents=block
    )
    assert_same_rows(result, brute_force.find_near_duplicates(texts, width, threshold))


def test_tile_sizes_stay_bounded_for_large_duplicate_clusters(spark, monkeypatch):
    tile_sizes = []
    original_search = near_dedup._search

    def search_spy(tiles, *args):
        tile_sizes.extend(count for _, count in tiles.groupBy("tile").count().collect())
        return original_search(tiles, *args)

    monkeypatch.setattr(near_dedup, "_search", search_spy)
    base_text = random_text(200, seed=1)
    below_threshold_text = replace_random_words(base_text, 9, seed=1)
    texts = dict(
        enumerate(
            [
                *[below_threshold_text] * 1500,
                *(replace_random_words(base_text, 1, n) for n in range(1500)),
            ]
        )
    )
    result = near_duplicates(documents(spark, texts), SimilarityConfig(3, 0.85))
    assert_same_rows(result.groupBy("component_id").count(), [(0, 1500), (1500, 1500)])
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 10 * 1500


def test_dedup_handles_empty_input(spark):
    docs = documents(spark, {})
    assert (
        collect_rows(find_exact_duplicates(docs))
        == collect_rows(near_duplicates(docs))
        == []
    )


def test_dedup_queries_match_reference_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    result = queries.exact_copies(spark, sample_dir)
    expected = run_sql(EXACT_COPIES, sample_dir, documents=table)
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))
    expected = brute_force.find_near_duplicates(
        read_column(sample_dir, "documents", "text"), 3, "0.85"
    )
    assert_same_rows(queries.near_copies(spark, sample_dir), expected)
