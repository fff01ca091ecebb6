"""Tests for the shared array, tokenization, compression and connected-components helpers."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from zstandard import ZstdCompressor, ZstdDecompressor

from tests.llm.brute_force import find_component_roots
from tests.llm.support import make_chunk, documents, split_words
from tests.support import assert_same_rows, collect_rows
from viewmill.llm.arrays import (
    dense_ranks,
    merge_spans,
    hash_rows,
    sliding_min,
    window_hashes,
)
from viewmill.llm.chunks import map_chunks, split_lowercase, split_on_whitespace
from viewmill.llm.components import connected_components
from viewmill.llm.corpus import deduplicate_by_id
from viewmill.llm.parcels import compress, decompress
from viewmill.session import create_local_dataframe

LONGS = st.integers(-(2**63), 2**63 - 1)


@given(st.lists(LONGS | st.integers(0, 300)), st.booleans())
@settings(deadline=None)
def test_compression_is_lossless(values, ascending):
    values = sorted(values) if ascending else values
    compressed = compress(np.array(values, np.int64), ZstdCompressor())
    assert decompress(compressed, ZstdDecompressor()).tolist() == values


@given(
    st.lists(
        st.tuples(*[st.integers(0, 2) | st.integers(0, 2**63 - 1)] * 3), min_size=1
    )
)
@settings(deadline=None)
def test_dense_ranks_order_rows_of_any_bit_width(rows):
    distinct = sorted(set(rows))
    assert dense_ranks(np.array(rows).T).tolist() == [
        distinct.index(row) for row in rows
    ]


@given(
    st.lists(
        st.tuples(st.integers(-2, 2), st.integers(0, 40), st.integers(1, 6)), min_size=1
    )
)
@settings(deadline=None)
def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spans):
    doc_ids, starts, lengths = np.array(spans).T
    merged = list(zip(*merge_spans(doc_ids, starts, starts + lengths)))
    covered = {
        (doc_id, pos)
        for doc_id, start, length in spans
        for pos in range(start, start + length)
    }
    assert [
        (doc_id, pos) for doc_id, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert all((doc_id, end) not in covered for doc_id, _, end in merged)


def test_sliding_windows():
    values = np.array([3, 1, 4, 3, 1, 4, 1, 3, 4])
    assert sliding_min(values + np.arange(9), 3).tolist() == [2, 2, 5, 5, 5, 7, 7]
    hashes = window_hashes(hash_rows(values), 3)
    assert hashes[0] == hashes[3] and len(set(hashes)) == 6


@given(st.lists(st.text("aB \t\n\x0b\x0c\r\x1cé\u00a0Ü数-7", max_size=12), min_size=1))
@settings(deadline=None, max_examples=50)
def test_tokenization_respects_document_boundaries(spark, texts):
    def to_token_lists(words):
        tokens = words.vocabulary.take(words.codes).to_pylist()
        return [
            tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ]

    chunk = make_chunk(texts)
    assert to_token_lists(split_on_whitespace(chunk.lower())) == [
        split_words(text, lower=True) for text in texts
    ]
    assert to_token_lists(split_lowercase(chunk, "L")) == [
        re.findall("[abéü数]+", t.lower()) for t in texts
    ]


def test_map_chunks_keeps_groups_together_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    df = session.range(0, 50, 1, 1).selectExpr("id div 7 AS run", "'abc' AS text")

    def summarize_chunk(chunk):
        yield {"run": chunk["run"][:1], "rows": [len(chunk)]}

    summaries = map_chunks(
        df, summarize_chunk, "run long, rows long", chunk_bytes=5, together="run"
    )
    assert collect_rows(summaries) == [*((run, 7) for run in range(7)), (7, 1)]


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs = documents(spark, {1: "a", 2: None, 3: "c"})
    deduplicated = deduplicate_by_id(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [(1, "a"), (2, None), (3, "c")]
    )


@pytest.mark.parametrize("links_per_task", [40, 10**6])
def test_connected_components_of_chain_and_star_graphs(spark, links_per_task):
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    roots = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), links_per_task
    )
    expected = find_component_roots([node for edge in edges for node in edge], edges)
    assert_same_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )
