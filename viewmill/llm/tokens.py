"""Tokenize documents and split the token ids into pieces of bounded length."""

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from viewmill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from viewmill.llm.chunks import (
    Chunk,
    Columns,
    binary_array,
    list_array,
    map_chunks,
    split_on_whitespace,
)
from viewmill.llm.corpus import select_texts

TOKEN_TYPE = np.dtype("<u4")

# Blocks of (distinct words, token ids for each word).
TokenCache = list[tuple[pa.Array, pa.Array]]

_MEMO_BYTES = 48 * 2**20

# Most words in Western text are Latin-1 letters followed by at most one punctuation mark.
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+[{_PUNCTUATION}]?")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of up to ``max_tokens`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text produces only ``eos_id``.
    The tokenizer is loaded on the driver and broadcast, so executors do not need the file.
    """
    # Each Python worker has its own copy of the broadcast, so its cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (Tokenizer.from_file(tokenizer_file), [])
    )

    def tokenize_and_split(chunk: Chunk) -> Iterator[Columns]:
        # Each task has one core, so tokenizer threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, offsets = encode_chunk(chunk, *broadcast_state.value)
        ids = np.insert(ids.astype(TOKEN_TYPE), offsets[1:], eos_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // max_tokens)
        doc_idx = lengths_to_segment_ids(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        lengths = np.minimum(token_counts[doc_idx] - piece_idx * max_tokens, max_tokens)
        yield {
            "doc_id": chunk["doc_id"][doc_idx],
            "piece": piece_idx,
            "start": piece_idx * max_tokens,
            "length": lengths,
            "ids": binary_array(ids, lengths_to_offsets(lengths) * TOKEN_TYPE.itemsize),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(select_texts(docs, repair=True), tokenize_and_split, schema)


def encode_chunk(
    chunk: Chunk, tokenizer: Tokenizer, cache: TokenCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of a chunk's texts and the offset of each text.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes words independently.
    In that case each word is encoded once and cached while space remains, which is much faster.
    """
    if not _encodes_word_by_word(tokenizer):
        encoded = _encode(tokenizer, chunk.rows["text"])
        return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(np.int64)

    words = split_on_whitespace(chunk)
    encoded = _encode_vocabulary(tokenizer, words.vocabulary, cache).take(words.codes)
    return encoded.values.to_numpy(), encoded.offsets.to_numpy()[words.offsets].astype(
        np.int64
    )


def _encode_vocabulary(
    tokenizer: Tokenizer, vocabulary: pa.Array, cache: TokenCache
) -> pa.Array:
    """Encode distinct words, searching the cache block by block to avoid copying it."""
    codes = []
    ids = []
    is_new = np.ones(len(vocabulary), bool)
    if cache:
        cached_words, cached_ids = map(pa.chunked_array, zip(*cache))
        # Build the hash table on the vocabulary because it is the smaller side.
        matches = pc.index_in(cached_words, vocabulary)
        codes.append(matches.drop_null().to_numpy())
        ids += cached_ids.filter(matches.is_valid()).chunks
        is_new[codes[0]] = False

    new_codes = np.flatnonzero(is_new)
    free_bytes = _MEMO_BYTES - sum(column.nbytes for block in cache for column in block)
    new_words = vocabulary.take(new_codes)
    new_ids = _encode(tokenizer, new_words)
    if len(new_words) and new_words.nbytes + new_ids.nbytes <= free_bytes:
        cache.append((new_words, new_ids))
    return pa.concat_arrays([*ids, new_ids]).take(
        np.argsort(np.concatenate([*codes, new_codes]))
    )


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    has_word_suffix = bool(getattr(tokenizer.model, "end_of_word_suffix", None))
    return (
        has_word_suffix
        and not tokenizer.encode(" \t\n\v\f\r", add_special_tokens=False).ids
    )


def _encode(tokenizer: Tokenizer, strings: pa.Array) -> pa.Array:
    """Encode each string. Plain words bypass the costly normalizer and pre-tokenizer."""
    normalization_table = _build_normalization_table(tokenizer)
    tokenize = tokenizer.model.tokenize
    ids, offsets = array("I"), array("q", [0])
    for string in strings.cast(pa.large_string()).to_numpy(zero_copy_only=False):
        if normalization_table and _PLAIN_WORD.fullmatch(string):
            for part in string.translate(normalization_table).split(" "):
                ids.fromlist([token.id for token in tokenize(part)])
        else:
            ids.fromlist(
                tokenizer.encode_batch_fast([string], add_special_tokens=False)[0].ids
            )
        offsets.append(len(ids))
    return list_array(np.array(ids, np.uint32), np.array(offsets))


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a translation table that normalizes characters and adds a space before punctuation.

    Returns None unless the tokenizer preprocesses plain words character by character and splits
    off only the trailing punctuation.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return None

    def preprocess(text: str) -> str:
        parts = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(text)
        )
        return " ".join(part for part, _ in parts)

    table = {
        ord(c): " " * (c in _PUNCTUATION) + preprocess(c)
        for c in _LETTERS + _PUNCTUATION
    }
    probes = [
        letters + mark
        for letters in (_LETTERS, _LETTERS[::-1])
        for mark in _PUNCTUATION
    ]
    added_charsets = (
        set(token.content) for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_equivalent = all(preprocess(probe) == probe.translate(table) for probe in probes)
    return (
        table
        if is_equivalent
        and not any(chars <= set(_LETTERS + _PUNCTUATION) for chars in added_charsets)
        else None
    )
