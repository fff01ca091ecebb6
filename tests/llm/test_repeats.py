"""Tests for byte-level (suffix array) and word-level (count-min prefilter) deduplication."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import explode, map_keys

from tests.llm.brute_force import without_repeated_bytes, remove_repeated_words
from tests.llm.support import (
    digest,
    documents,
    replace_random_words,
    edge_case_texts,
    random_text,
    read_column,
)
from tests.support import assert_same_rows, physical_plan, collect_rows
from viewmill.llm import queries, suffix_array, suffix_dedup
from viewmill.llm.corpus import spread_join
from viewmill.llm.count_min import estimate_counts
from viewmill.llm.parcels import (
    ShardMessage,
    collect_messages,
    map_text_chunks,
    per_shard,
    store_messages,
)
from viewmill.llm.substring_dedup import remove_repeated_windows
from viewmill.llm.suffix_array import sort_suffixes
from viewmill.llm.suffix_dedup import remove_repeated_bytes
from viewmill.session import create_local_dataframe


def repetitive_texts() -> dict[int, str | None]:
    """Build texts with exact and near duplicates, a shared passage and an in-document repeat."""
    passage = random_text(60, seed=1)
    article = random_text(400, seed=2)
    texts = {
        n: f"{random_text(20, n)} {passage * (n % 3 == 0)} {random_text(25, 1000 + n)}"
        for n in range(10, 70)
    }
    texts |= {
        1: article,
        2: article,
        3: replace_random_words(article, 4, seed=3),
        4: article.replace(" ", "\n"),
    }
    return (
        texts
        | {5: f"{random_text(50, 5)} between {random_text(50, 5)}"}
        | edge_case_texts()
    )


def summarize_cleaned_rows(cleaned_df):
    return [
        (doc_id, size, len(starts), text)
        for doc_id, size, starts, _, text in collect_rows(cleaned_df)
    ]


@pytest.mark.parametrize("are_bytes", [False, True])
def test_suffixes_are_ranked_by_prefix(spark, are_bytes):
    rng, depth = np.random.default_rng(0), 25
    common_prefix = "".join(rng.choice(list("ab"), 200))
    texts = [
        common_prefix + "".join(rng.choice(list("abc"), 100 + n)) + "a" * 60
        for n in range(3)
    ]

    def build_blocks(chunk):
        for doc_id, text in zip(chunk["doc_id"].tolist(), chunk["text"]):
            symbols = np.frombuffer(text, np.uint8)
            starts = np.arange(len(text) - depth + 1)
            yield ShardMessage(doc_id, "block", {"symbols": symbols, "starts": starts})

    def emit_ranks(block_id, block, ranks):
        yield ShardMessage(
            block_id,
            "ranks",
            {name: column[block["starts"]] for name, column in ranks._asdict().items()},
        )

    docs_df = create_local_dataframe(
        spark, enumerate(map(str.encode, texts)), "doc_id long, text binary"
    )
    blocks = store_messages(map_text_chunks(docs_df, build_blocks))
    ranked_blocks = collect_messages(
        sort_suffixes(blocks, 1083, depth, 150, are_bytes).per_block(emit_ranks)
    )

    prefixes = [
        text[start : start + depth]
        for text in texts
        for start in range(len(text) - depth + 1)
    ]
    _, ranks, counts = np.unique(prefixes, return_inverse=True, return_counts=True)
    assert (
        np.concatenate([block["rank"] for block in ranked_blocks]).tolist()
        == ranks.tolist()
    )
    assert np.concatenate(
        [block["shared"] for block in ranked_blocks]
    ).tolist() == list(counts[ranks] > 1)


@pytest.mark.parametrize(
    ("min_bytes", "shard_records"), [(200, 4000), (9, 50_000), (1, 10**6)]
)
def test_byte_dedup_matches_brute_force(no_broadcast, min_bytes, shard_records):
    texts = repetitive_texts()
    at_threshold = random_text(99, 81)[:200]
    below_threshold = random_text(99, 82)[:199]
    texts |= {
        81: f"<{at_threshold}>",
        82: f"({at_threshold})",
        83: below_threshold,
        84: below_threshold,
    }
    texts |= {
        85: random_text(99, 85)[:150],
        86: random_text(99, 85)[150:300],
        87: random_text(99, 85),
    }
    docs_df = documents(no_broadcast, texts)
    cleaned_df = remove_repeated_bytes(docs_df, min_bytes, shard_records)
    assert_same_rows(
        summarize_cleaned_rows(cleaned_df), without_repeated_bytes(texts, min_bytes)
    )


def test_suffix_sort_shuffles_only_required_columns(spark, monkeypatch):
    shuffle_counts = Counter()

    def spy_per_shard(message_dfs, func):
        for df in message_dfs:
            names_df = df.select(explode(map_keys("columns")))
            shuffle_counts.update({name for (name,) in collect_rows(names_df)})
        return per_shard(message_dfs, func)

    monkeypatch.setattr(suffix_array, "per_shard", spy_per_shard)
    texts = repetitive_texts()
    cleaned_df = remove_repeated_bytes(documents(spark, texts), 30)
    assert_same_rows(
        summarize_cleaned_rows(cleaned_df), without_repeated_bytes(texts, 30)
    )
    # Depths 30, 9 and 2 require one sort of triples, one direct sort and two merges.
    assert (
        shuffle_counts["record_at"],
        shuffle_counts["symbols"],
        shuffle_counts["ranks"],
    ) == (4, 2, 0)


def test_unchanged_texts_bypass_final_join(no_broadcast):
    texts = {1: "abcdefgh", 2: "xxabcdefyy", 3: None, 4: "", 5: "nothing twice"}
    docs_df = create_local_dataframe(
        no_broadcast, texts.items(), "doc_id long, text string"
    )
    cleaned_df = remove_repeated_bytes(docs_df, 5)
    assert "Union" in physical_plan(cleaned_df).partition("SortMergeJoin")[0]
    assert_same_rows(
        summarize_cleaned_rows(cleaned_df), without_repeated_bytes(texts, 5)
    )


def test_only_skewed_landmarks_are_joined_and_split(spark, monkeypatch):
    joined_buckets = set()

    def spy_spread_join(pieces_df, *args):
        joined_buckets.update(collect_rows(pieces_df.select("bucket")))
        return spread_join(pieces_df, *args)

    monkeypatch.setattr(suffix_dedup, "spread_join", spy_spread_join)
    pieces_df = spark.range(400).selectExpr(
        "id AS doc_id", "0 AS start", "greatest(id, 200) AS landmark", "'abcde' AS text"
    )
    block_sizes = dict(
        collect_rows(
            suffix_dedup._assign_blocks(pieces_df, 8, 250).groupBy("block").count()
        )
    )
    assert len(joined_buckets) == 1
    assert sum(block_sizes.values()) == 400 and max(block_sizes.values()) <= 75


@pytest.mark.parametrize(
    ("window", "counters", "shard_records"),
    [(35, 8, 10**6), (35, 0.5, 2000), (2, 8, 2000)],
)
def test_word_dedup_matches_brute_force(no_broadcast, window, counters, shard_records):
    texts = repetitive_texts()
    texts |= {
        81: f"a {random_text(35, 81)} b",
        82: random_text(35, 81),
        83: random_text(34, 83),
        84: random_text(34, 83),
    }
    texts |= {85: random_text(40, 85), 86: random_text(40, 85).upper()}
    docs_df = documents(no_broadcast, texts)
    cleaned_df = remove_repeated_windows(docs_df, window, counters, shard_records)
    assert_same_rows(cleaned_df, remove_repeated_words(texts, window))


def test_windows_sharing_frequent_phrase_are_grouped_individually(spark):
    phrase = random_text(6, seed=0)
    prefixes = [random_text(2, n // 2 if n < 200 else n) for n in range(400)]
    texts = {
        n: f"{prefix} {phrase} {random_text(2, 1000 + n)}"
        for n, prefix in enumerate(prefixes)
    }
    cleaned_df = remove_repeated_windows(
        documents(spark, texts), 7, 0.1, shard_records=500
    )
    assert_same_rows(cleaned_df, remove_repeated_words(texts, 7))


def test_word_dedup_does_not_reshuffle_texts(no_broadcast):
    texts = repetitive_texts()
    docs_df = create_local_dataframe(
        no_broadcast, texts.items(), "doc_id long, text string"
    )
    cleaned_df = remove_repeated_windows(docs_df)
    # Only the spans are shuffled by doc_id.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(\w*doc_id", physical_plan(cleaned_df)
            )
        )
        == 1
    )
    assert_same_rows(cleaned_df, remove_repeated_words(texts, 35))


def test_word_dedup_preserves_corpus_without_duplicates(spark):
    texts = {1: random_text(50, 1), 2: None, 3: "", 4: random_text(50, 4)}
    cleaned_df = remove_repeated_windows(documents(spark, texts))
    assert_same_rows(cleaned_df, remove_repeated_words(texts, 35))


def test_count_min_never_underestimates():
    keys = np.random.default_rng(0).integers(10**5, size=20_000)
    exact_counts = np.bincount(keys)[keys]
    weights = np.ones_like(keys)
    narrow_estimates, wide_estimates = (
        estimate_counts(keys, weights, width, 4) for width in (5000, 160_000)
    )
    assert (narrow_estimates >= exact_counts).all() and (
        wide_estimates >= exact_counts
    ).all()
    assert (
        np.mean(wide_estimates > exact_counts)
        < 0.001
        < np.mean(narrow_estimates > exact_counts)
    )


def test_dedup_handles_empty_input(spark):
    docs_df = documents(spark, {})
    assert (
        collect_rows(remove_repeated_bytes(docs_df, 9))
        == collect_rows(remove_repeated_windows(docs_df))
        == []
    )


def test_queries_match_brute_force_on_sample_data(spark, sample_dir):
    texts = read_column(sample_dir, "documents", "text")
    byte_dedup_rows = without_repeated_bytes(texts, 200)
    word_dedup_rows = remove_repeated_words(texts, 35)
    assert_same_rows(
        queries.repeated_bytes(spark, sample_dir),
        [
            (doc_id, size, size - len(text), span_count, digest(text))
            for doc_id, size, span_count, text in byte_dedup_rows
        ],
    )
    assert_same_rows(
        queries.repeated_passages(spark, sample_dir),
        [(*counts, digest(text)) for *counts, text in word_dedup_rows],
    )
