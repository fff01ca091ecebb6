"""Tests for fuzzy matching of benchmark items. The items and their edits are synthetic."""

import random

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, edge_case_texts, random_text, read_column
from tests.support import collect_rows
from viewmill.llm import queries
from viewmill.llm.decontamination import best_distance, find_contamination
from viewmill.session import create_local_dataframe

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for diagonal, above, text_token in zip(prev_row, prev_row[1:], text):
            row.append(
                min(diagonal + (pattern_token != text_token), above + 1, row[-1] + 1)
            )
    return min(row)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["other"], ["added", words[pos]]])
    return " ".join(words)


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
@settings(deadline=None)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert best_distance(pattern, text) == reference_edit_distance(pattern, text)


def test_finds_all_matches_within_max_edit_distance(no_broadcast):
    rng = random.Random(0)
    items = {
        n: random_text(num_words, n, vocabulary=6)
        for n, num_words in enumerate([9, 10, 14, 25, 80])
    }
    texts = {
        n: f"{random_text(n % 9, n, 6)} {apply_random_edits(items[n % 5], n % 7, rng)} {random_text(n % 4, -n, 6)}"
        for n in range(10, 200)
    }
    distances = {
        (doc_id, item_id): reference_edit_distance(item.split(), text.split())
        for doc_id, text in texts.items()
        for item_id, item in items.items()
    }
    benchmark = create_local_dataframe(no_broadcast, items.items(), ITEMS_SCHEMA)
    docs = documents(no_broadcast, texts)
    result = find_contamination(docs, benchmark, block_bytes=200).collect()
    matches = {(row.doc_id, item_id): d for row in result for item_id, d in row.matches}
    assert matches == {
        key: d for key, d in distances.items() if 5 * d <= len(items[key[1]].split())
    }
    assert sorted(row.doc_id for row in result) == list(texts)


def test_handles_edge_case_texts_and_benchmark_items(spark):
    question = "Which planet is the largest one, and why?"
    texts = edge_case_texts() | {
        1: random_text(9000, 1) + " WHICH planet\nis the largest one - and why"
    }
    texts |= {2: "Which planet is the", 3: "largest one, and why?", 4: "b c d e f g"}
    items = [
        (7, question),
        (7, question),
        (8, None),
        (9, ""),
        (10, "one"),
        (None, "b c d e f g"),
    ]
    docs = documents(spark, texts)
    benchmark = create_local_dataframe(spark, items, ITEMS_SCHEMA)
    contaminated = find_contamination(docs, benchmark).filter("contaminated").collect()
    assert {row.doc_id: row.matches for row in contaminated} == {
        1: [(7, 0)],
        4: [(None, 0)],
    }
    assert (
        find_contamination(docs, benchmark.filter("false"))
        .filter("contaminated")
        .count()
        == 0
    )
    assert collect_rows(find_contamination(documents(spark, {}), benchmark)) == []


def test_benchmark_overlap_flags_all_exact_matches_and_few_others(spark, sample_dir):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    texts = read_column(sample_dir, "documents", "text")
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_overlap(spark, sample_dir).collect()
        if row[1]
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
