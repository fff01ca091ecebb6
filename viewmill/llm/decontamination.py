"""Detects benchmark contamination in documents using word-level approximate matching.

An item that allows ``k`` word edits is split into ``k + 1`` pieces. Any match within that distance
contains at least one piece unchanged, so only the windows around exact piece matches are verified,
using Myers' bit-parallel edit distance (JACM 46(3), 1999). There are no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array, struct

from viewmill.llm.arrays import (
    merge_spans,
    hash_rows,
    lengths_to_segment_ids,
    concat_ranges,
    batch_slices,
    window_hashes,
)
from viewmill.llm.chunks import Chunk, Columns, map_chunks, split_lowercase
from viewmill.llm.corpus import store, text_bytes, select_texts

_ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.binary()})
_MATCHES_SCHEMA = "doc_id long, item_id long, distance int"
_HITS_PER_BATCH = 2**20
_PREFILTER_BITS = 22


@dataclass(frozen=True)
class PieceIndex:
    """An index of the pieces in a block of benchmark items.

    Item ``i`` is ``words[offsets[i]:offsets[i + 1]]`` and allows up to ``budgets[i]`` word edits.
    Pieces are sorted by their hash ``keys``. ``items`` and ``starts`` hold each piece's item index
    and its offset within that item.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    budgets: np.ndarray
    widths: list[int]
    keys: np.ndarray
    items: np.ndarray
    starts: np.ndarray

    @classmethod
    def build(cls, items: pa.RecordBatch, error_rate: float, min_words: int) -> Self:
        """Index each item as ``k + 1`` near-equal pieces, where ``k`` is its edit budget."""
        tokens = split_lowercase(Chunk.of(items), "LMN")
        budgets = np.floor(tokens.counts * error_rate + 1e-9).astype(np.int64)
        piece_counts = np.where(tokens.counts >= min_words, budgets + 1, 0)
        item_idx = lengths_to_segment_ids(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        start, end = (
            n * tokens.counts[item_idx] // piece_counts[item_idx]
            for n in (piece_idx, piece_idx + 1)
        )
        widths = np.unique(end - start).tolist()
        keys = np.empty(len(item_idx), np.uint64)
        for width in widths:
            width_mask = end - start == width
            piece_offsets = (tokens.offsets[item_idx] + start)[width_mask]
            keys[width_mask] = window_hashes(hash_rows(tokens.codes), width)[
                piece_offsets
            ]
        order = np.argsort(keys)
        item_fields = (
            items["item_id"],
            tokens.vocabulary,
            tokens.codes,
            tokens.offsets,
            budgets,
        )
        return cls(*item_fields, widths, keys[order], item_idx[order], start[order])

    def matches(self, chunk: Chunk) -> Iterator[Columns]:
        """Yield the document-item matches in a chunk that are within the item's edit budget."""
        tokens = split_lowercase(chunk, "LMN")
        code_map = pc.index_in(tokens.vocabulary, self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        words = code_map.to_numpy()[tokens.codes]
        for doc_idx, item_idx, starts, ends in self._surroundings(
            words, tokens.offsets
        ):
            patterns = (
                self.words[self.offsets[i] : self.offsets[i + 1]].tolist()
                for i in item_idx
            )
            windows = (words[start:end].tolist() for start, end in zip(starts, ends))
            distances = np.array(list(map(best_distance, patterns, windows)))
            is_match = distances <= self.budgets[item_idx]
            yield {
                "doc_id": chunk["doc_id"][doc_idx[is_match]],
                "item_id": self.item_ids.take(item_idx[is_match]),
                "distance": distances[is_match],
            }

    def _surroundings(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield candidate windows around piece matches as (document, item, start, end) arrays."""
        positions, first_piece, hit_counts = self._hits(words)
        for batch in batch_slices(hit_counts, _HITS_PER_BATCH):
            pos = np.repeat(positions[batch], hit_counts[batch])
            piece_idx = concat_ranges(first_piece[batch], hit_counts[batch])
            doc_idx = np.searchsorted(offsets, pos, "right") - 1
            item_idx = self.items[piece_idx]
            item_start = pos - self.starts[piece_idx]
            budget = self.budgets[item_idx]
            start = np.maximum(item_start - budget, offsets[doc_idx])
            end = np.minimum(
                item_start + np.diff(self.offsets)[item_idx] + budget,
                offsets[doc_idx + 1],
            )
            pair_key, start, end = merge_spans(
                doc_idx * len(self.budgets) + item_idx, start, end
            )
            yield *np.divmod(pair_key, len(self.budgets)), start, end

    def _hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each exact hit's position, first matching piece and number of matching pieces."""
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self.keys >> 64 - _PREFILTER_BITS] = True
        hashes = hash_rows(words)
        hits = [np.empty((3, 0), np.int64)]
        for width in self.widths:
            keys = window_hashes(hashes, width)
            positions = np.flatnonzero(prefilter[keys >> 64 - _PREFILTER_BITS])
            lo, hi = (
                np.searchsorted(self.keys, keys[positions], s)
                for s in ("left", "right")
            )
            hits.append(np.stack([positions, lo, hi - lo])[:, hi > lo])
        return tuple(np.hstack(hits))


def best_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of ``text``.

    Each column of the distance matrix is encoded as two bit vectors, ``vp`` and ``vn``, marking its
    positive and negative vertical deltas. ``hp`` and ``hn`` mark the horizontal deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(diagonal_zero | hp << 1)) & full_mask
        vn = hp << 1 & diagonal_zero & full_mask
    return min_distance


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) contained in each document.

    Text is tokenized into lowercase runs of letters and digits, ignoring punctuation and spacing.
    An item matches if inserting, deleting or substituting at most ``error_rate`` of its words
    yields a span of the document. Items shorter than ``min_words``, including null and empty ones,
    are skipped because they would match by chance. Items with a null ID still flag documents.

    Returns ``doc_id``, ``contaminated``, ``matches`` (``item_id`` and ``distance``, once per ID)
    and the minimum ``distance``, which is null for clean documents. Null and empty texts are clean.

    Items are broadcast in blocks of at most ``block_bytes``, with one scan of the documents per
    block. Document texts are never shuffled.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must lie in [0, 1), and min_words must be positive"
        )
    texts = select_texts(docs, repair=True)
    block_matches = [
        _search(texts, PieceIndex.build(items, error_rate, min_words))
        for items in _iter_item_blocks(benchmark, block_bytes)
    ]
    doc_matches = (
        reduce(DataFrame.union, block_matches)
        .groupBy("doc_id", "item_id")
        .agg(F.min("distance").alias("distance"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("item_id", "distance"))).alias("matches"),
            F.min("distance").alias("distance"),
        )
    )
    return (
        texts.select("doc_id")
        .join(doc_matches, "doc_id", "left")
        .select(
            "doc_id",
            col("distance").isNotNull().alias("contaminated"),
            coalesce("matches", array()).alias("matches"),
            "distance",
        )
    )


def _iter_item_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield benchmark items in one or more blocks, holding only one in memory at a time."""
    items = benchmark.select(
        col("item_id").cast("long"), text_bytes(col("text"), repair=True)
    )
    block, buffered_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        if block and buffered_bytes + len(text) > block_bytes:
            yield pa.RecordBatch.from_pylist(block, _ITEMS_SCHEMA)
            block, buffered_bytes = [], 0
        if text:
            block.append({"item_id": item_id, "text": bytes(text)})
            buffered_bytes += len(text)
    yield pa.RecordBatch.from_pylist(block, _ITEMS_SCHEMA)


def _search(texts: DataFrame, index: PieceIndex) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(vars(index))
    matches = store(
        map_chunks(
            texts,
            lambda c: PieceIndex(**broadcast_index.value).matches(c),
            _MATCHES_SCHEMA,
        )
    )
    broadcast_index.destroy()
    return matches
