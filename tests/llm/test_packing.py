"""Tests for document tokenization and sequence packing."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    make_chunk,
    documents,
    edge_case_texts,
    random_text,
    read_column,
)
from tests.support import assert_same_rows, collect_rows
from viewmill.llm import queries
from viewmill.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from viewmill.llm.tokens import encode_chunk, tokenize_into_pieces, vocabulary_path

PIECE_COLUMNS = "doc_id", "piece", "start", "length"


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(queries.PACKING_VOCABULARY)


def expected_pieces(texts, vocabulary, max_tokens):
    tokenizer = Tokenizer.from_file(vocabulary)
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            piece_ids = ids[start : start + max_tokens]
            yield doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()


def validate_packed_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return its piece lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert np.all(
            [sum(lengths), len(lengths), np.dot(lengths, lengths)] <= capacity.limits()
        )
    return list(sequences.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(spark, name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    cache = []
    edge_case_text = "It's ΟΔΟΣ e\u0301 \u0301x a<|endoftext|>b 's\x1c1,23\u00a0\u3000 İ \u2000 ' s\r\n"
    latin_chars = [chr(code_point) for code_point in range(32, 256)]
    edge_case_text += " ".join(
        f"{a}{b}{a}{end}" for a in latin_chars for b in "sÉ" for end in ("", ",", "?!")
    )
    for texts in [edge_case_text, "", random_text(50, 1)], [
        " ",
        random_text(80, 1) + edge_case_text[::-1],
        edge_case_text,
    ]:
        ids, offsets = encode_chunk(make_chunk(texts), tokenizer, cache)
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("room", [0, 3000, 2**20])
def test_cache_respects_size_limit_and_preserves_token_ids(
    spark, vocabulary, monkeypatch, room
):
    monkeypatch.setattr("viewmill.llm.tokens._MEMO_BYTES", room)
    tokenizer = Tokenizer.from_file(vocabulary)
    cache = []
    overlapping_texts = [
        random_text(60, seed, vocabulary=200) for seed in (1, 1, 2, 3, 2)
    ]
    for text in "", *overlapping_texts, " ", "nothing known", overlapping_texts[0]:
        ids, _ = encode_chunk(make_chunk([text]), tokenizer, cache)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(column.nbytes for block in cache for column in block) <= room
    assert bool(cache) == bool(room)


@pytest.mark.parametrize(
    ("capacity", "expected"),
    [
        (SequenceCapacity(10), [0, 1, 1, 1]),
        (SequenceCapacity(10, pieces=2), [0, 1, 1, 0]),
        (
            SequenceCapacity(10, pieces=3, attention=50, weights=(0.01, 0, 1)),
            [0, 1, 1, 0],
        ),
        (SequenceCapacity(20, attention=49), [0, 1, 1, 1]),
        (SequenceCapacity(20), [0, 0, 0, 0]),
    ],
)
def test_best_fit_minimizes_weighted_residual_within_capacity(capacity, expected):
    assert pack_best_fit(np.array([7, 5, 4, 1]), capacity)[0].tolist() == expected


def test_packs_edge_case_texts_across_groups_without_token_loss(
    no_broadcast, vocabulary
):
    texts = edge_case_texts() | {n: "a " * n for n in range(140)}
    capacity = SequenceCapacity(tokens=100, pieces=4, attention=4500)
    pieces_df = tokenize_into_pieces(
        documents(no_broadcast, texts), vocabulary, max_tokens=64
    )
    packed_df = pack_pieces(pieces_df, capacity, pieces_per_group=500)
    assert_same_rows(
        packed_df.select(*PIECE_COLUMNS, "ids"),
        list(expected_pieces(texts, vocabulary, 64)),
    )
    validate_packed_sequences(packed_df, capacity)

    ids_by_sequence = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for sequence_id, offset, ids in collect_rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert ids_by_sequence[sequence_id].startswith(ids, 4 * offset)


def test_rejects_oversized_pieces_and_handles_empty_input(spark, vocabulary):
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(
            tokenize_into_pieces(documents(spark, {1: "a b c"}), vocabulary),
            SequenceCapacity(tokens=3),
        )
    assert collect_rows(queries.packing_plan(documents(spark, {}))) == []


def test_packing_is_near_optimal_on_sample_data(spark, sample_dir, vocabulary):
    packed_df = queries.packed_sequences(spark, sample_dir)
    expected = expected_pieces(
        read_column(sample_dir, "documents", "text"), vocabulary, 2048
    )
    checksums = [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected]
    assert_same_rows(packed_df.select(*PIECE_COLUMNS, "ids_crc32"), checksums)
    sequences = validate_packed_sequences(packed_df, SequenceCapacity(2048))
    assert len(sequences) <= 1.005 * sum(map(sum, sequences)) / 2048 + 1
