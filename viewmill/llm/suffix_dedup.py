"""Exact substring deduplication using adjacent entries in a suffix array.

Sorting a suffix is far more expensive than scanning a byte, so two lossless prefilters run first.
Identical documents are deduplicated before sorting, and a suffix is sorted only if its anchor may
occur twice. The anchor is a long, content-defined substring of the suffix's prefix, so equal
prefixes have equal anchors (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from viewmill.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    sliding_min,
)
from viewmill.llm.chunks import Chunk, Columns, binary_array, map_chunks
from viewmill.llm.corpus import spread_join, store, select_texts
from viewmill.llm.count_min import KeyedSpans, find_candidate_repeats
from viewmill.llm.parcels import (
    SHARD_RECORDS,
    ShardMessage,
    Records,
    map_text_groups,
    shard_count,
    store_messages,
)
from viewmill.llm.spans import (
    mask_outside_spans,
    send_spans,
    spans_by_document,
    flatten_spans,
)
from viewmill.llm.suffix_array import (
    SORT_COLUMNS,
    Ranks,
    sampling_period,
    sort_suffixes,
)
from viewmill.operators.membership import possibly_among, split_by_keys, anti_join_keys
from viewmill.scratch import release_tables

# Log2 of the batch size for anchor selection, chosen so that a batch fits in the CPU cache.
_SLICE_BITS = 16
_PIECES_PER_BLOCK = 16
_PIECES = "doc_id long, start int, landmark long, landmark_at int, text binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, shard_records: int = SHARD_RECORDS
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes`` bytes.

    Occurrences may be in the same document and may overlap, but never cross a document boundary.
    All occurrences are removed, including the first.

    Returns ``doc_id``, ``n_bytes``, the ``starts`` and ``ends`` of the maximal removed spans, and
    the ``kept`` bytes, which may be split within a multibyte character. Nothing is removed from
    texts that are null, empty or shorter than ``min_bytes``.
    """
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    texts = select_texts(docs)
    duplicate_flags = _flag_duplicate_documents(
        texts.filter(F.length("text") >= min_bytes)
    )
    deduplicated = anti_join_keys(
        texts, duplicate_flags.filter(~col("is_first")), "doc_id"
    )

    total_bytes = (
        duplicate_flags.filter("is_first").agg(F.sum("n_bytes")).first()[0] or 0
    )
    num_shards = shard_count(
        2 * total_bytes / (_num_anchor_positions(min_bytes) + 1), shard_records
    )
    candidates = store(
        find_candidate_repeats(
            deduplicated, partial(_select_anchors, min_bytes), num_shards
        )
    )
    duplicate_spans = _find_duplicate_spans(texts, candidates, min_bytes, shard_records)

    full_doc_spans = duplicate_flags.filter("has_copy").select(
        "doc_id", array(lit(0)).alias("starts"), array("n_bytes").alias("ends")
    )
    spans = store(
        duplicate_spans.join(full_doc_spans, "doc_id", "left_anti").unionByName(
            full_doc_spans
        )
    )
    release_tables(duplicate_flags, candidates, duplicate_spans)
    span_defaults = {name: coalesce(name, array()) for name in ("starts", "ends")}
    maybe_matched, unmatched = split_by_keys(texts, spans, "doc_id")
    with_spans = maybe_matched.join(spans, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return map_chunks(
        with_spans.withColumns(span_defaults),
        _remove_duplicate_spans,
        "doc_id long, n_bytes long, starts array<int>, ends array<int>, kept binary",
    )


def _flag_duplicate_documents(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and the duplicate flags ``has_copy`` and ``is_first``."""
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = store(texts.select("doc_id", F.length("text").alias("n_bytes"), digest))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    flags = spread_join(
        digests, groups.filter(col("n") > 1), "digest", "doc_id", "left"
    ).select(
        "doc_id",
        "n_bytes",
        col("first").isNotNull().alias("has_copy"),
        (coalesce("first", "doc_id") == col("doc_id")).alias("is_first"),
    )
    flags = store(flags)
    release_tables(digests)
    return flags


def _sliding_eight_byte_words(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded uint64 at each byte offset, including eight offsets past the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))


def _num_anchor_positions(min_bytes: int) -> int:
    """Return the number of positions in a prefix where its anchor may start."""
    return min(max(1, min_bytes // 3), 2**_SLICE_BITS // 2)


def _select_anchors(min_bytes: int, chunk: Chunk) -> KeyedSpans:
    """Return runs of suffixes that share an anchor, keyed by the anchor's hash.

    The anchor starts at the window position that minimises the hash of the next few bytes. Its
    length is the longest that still fits in the prefix from the last window position.
    """
    window_size = _num_anchor_positions(min_bytes)
    anchor_length = min_bytes - window_size + 1
    step = min(8, anchor_length)
    words = _sliding_eight_byte_words(chunk.data)
    unused_bits = 64 - 8 * step
    slice_size = 2**_SLICE_BITS - window_size

    batches = [np.empty((2, 0), np.int64)]
    num_suffixes = len(chunk.data) - min_bytes + 1
    for start in range(0, num_suffixes, slice_size):
        end = min(start + slice_size, num_suffixes)
        scores = (
            words[start : end + window_size - 1] << unused_bits
        ) * 0x9E3779B97F4A7C15
        scores = (scores >> 64 - _SLICE_BITS).astype(np.uint32) << _SLICE_BITS
        scores |= np.arange(len(scores), dtype=np.uint32)
        min_scores = sliding_min(scores, window_size)
        is_run_start = run_start_mask(min_scores)
        is_run_start[
            chunk.offsets[slice(*np.searchsorted(chunk.offsets, [start, end]))] - start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        batches.append(
            np.stack([run_starts, min_scores[run_starts] % 2**_SLICE_BITS]) + start
        )
    run_starts, anchors = np.hstack(batches)

    doc_idx = np.searchsorted(chunk.offsets, run_starts, "right") - 1
    lengths = np.diff(run_starts, append=num_suffixes)
    lengths = np.minimum(
        lengths, chunk.offsets[doc_idx + 1] - min_bytes + 1 - run_starts
    )
    doc_idx, run_starts, anchors, lengths = (
        c[lengths > 0] for c in (doc_idx, run_starts, anchors, lengths)
    )
    shifts = {*range(0, anchor_length - step, step), anchor_length - step}
    keys = hash_rows(
        *(words[anchors + shift] << unused_bits for shift in sorted(shifts))
    )
    return KeyedSpans(
        keys, chunk["doc_id"][doc_idx], run_starts - chunk.offsets[doc_idx], lengths
    )


def _find_duplicate_spans(
    texts: DataFrame, candidates: DataFrame, min_bytes: int, shard_records: int
) -> DataFrame:
    """Return the prefixes shared by adjacent sorted candidate suffixes as `SPANS_SCHEMA` rows."""
    candidate_texts = possibly_among(texts, candidates, ["doc_id"], candidates.count())
    extract_pieces = partial(
        _extract_candidate_pieces, min_bytes, max(1, shard_records // _PIECES_PER_BLOCK)
    )
    pieces = store(
        map_chunks(candidate_texts.join(candidates, "doc_id"), extract_pieces, _PIECES)
    )
    total_bytes = pieces.agg(F.sum(F.length("text"))).first()[0] or 0
    num_shards = shard_count(total_bytes, shard_records)
    assigned = _assign_blocks(pieces, num_shards, shard_records)
    blocks = store_messages(
        map_text_groups(assigned, "block", partial(_concat_pieces, min_bytes))
    )
    release_tables(pieces)

    def emit_duplicate_spans(
        _: int, block: Records, ranks: Ranks
    ) -> Iterator[ShardMessage]:
        positions = np.flatnonzero(ranks.shared)
        piece_idx = np.searchsorted(block["at"], positions, "right") - 1
        run_starts = np.flatnonzero(
            run_start_mask(piece_idx, positions - np.arange(len(positions)))
        )
        piece_idx = piece_idx[run_starts]
        start = (
            block["start"][piece_idx] + positions[run_starts] - block["at"][piece_idx]
        )
        end = start + np.diff(run_starts, append=len(positions)) + min_bytes - 1
        return send_spans(num_shards, block["doc_id"][piece_idx], start, end)

    suffixes = sort_suffixes(
        blocks, total_bytes, min_bytes, shard_records, are_bytes=True
    )
    spans = store(
        spans_by_document(suffixes.per_block(emit_duplicate_spans, unread=SORT_COLUMNS))
    )
    release_tables(suffixes.blocks, suffixes.outcome)
    return spans


def _extract_candidate_pieces(
    min_bytes: int, most_suffixes: int, chunk: Chunk
) -> Iterator[Columns]:
    """Extract the candidate spans, splitting long ones into overlapping pieces.

    ``landmark`` is the MinHash of a piece's 16-byte shingles, which similar pieces tend to share.
    """
    row, start, end = flatten_spans(chunk)
    piece_counts = -((start - end) // most_suffixes)
    row, start, end = (np.repeat(column, piece_counts) for column in (row, start, end))
    start += concat_ranges(0, piece_counts) * most_suffixes
    length = np.minimum(end - start, most_suffixes) + min_bytes - 1
    data = chunk.data[concat_ranges(chunk.offsets[row] + start, length)]
    offsets = lengths_to_offsets(length)
    words = _sliding_eight_byte_words(data)
    hashes = hash_rows(words[:-8], words[8:]).view(np.int64)
    min_hashes = np.minimum.reduceat(hashes, offsets[:-1])
    positions = np.flatnonzero(hashes == np.repeat(min_hashes, length))
    yield {
        "doc_id": chunk["doc_id"][row],
        "start": start,
        "landmark": min_hashes,
        "landmark_at": positions[np.searchsorted(positions, offsets[:-1])]
        - offsets[:-1],
        "text": binary_array(data, offsets),
    }


def _assign_blocks(pieces: DataFrame, num_buckets: int, block_bytes: int) -> DataFrame:
    """Assign each piece a ``block`` by hashing its ``landmark``, salting oversized buckets.

    Only pieces in oversized buckets are shuffled to look up their bucket's number of splits.
    """
    bucketed = pieces.withColumn("bucket", pmod(xxhash64("landmark"), lit(num_buckets)))
    num_splits = greatest(
        F.round(F.sum(F.length("text")) / block_bytes).cast("long"), lit(1)
    )
    split_counts = store(bucketed.groupBy("bucket").agg(num_splits.alias("parts")))
    skewed, non_skewed = split_by_keys(
        bucketed, split_counts.filter(col("parts") > 1), "bucket"
    )
    with_splits = spread_join(skewed, split_counts, "bucket", "doc_id")
    block = col("bucket") + num_buckets * pmod(xxhash64("doc_id", "start"), "parts")
    return with_splits.unionByName(non_skewed.withColumn("parts", lit(1))).withColumn(
        "block", block
    )


def _concat_pieces(
    min_bytes: int, number: int, pieces: Chunk
) -> Iterator[ShardMessage]:
    """Concatenate pieces into a block, starting a suffix wherever a piece has ``min_bytes`` left.

    Padding aligns each landmark to a multiple of the sort's sampling period. Pieces with the same
    landmark are adjacent, so their repeats compress well in all data derived from the block.
    """
    pieces = Chunk.of(pieces.rows.sort_by("landmark"))
    length = np.diff(pieces.offsets)
    landmark_offsets = pieces["landmark_at"]
    padding = -np.diff(
        pieces.offsets[:-1] + landmark_offsets, prepend=0
    ) % sampling_period(min_bytes)
    padded_offsets = pieces.offsets[:-1] + np.cumsum(padding)
    block = {
        "symbols": np.insert(pieces.data, np.repeat(pieces.offsets[:-1], padding), 0),
        "starts": concat_ranges(padded_offsets, length - min_bytes + 1),
        "doc_id": pieces["doc_id"],
        "start": pieces["start"],
        "at": padded_offsets,
    }
    yield ShardMessage(number, "block", block)


def _remove_duplicate_spans(chunk: Chunk) -> Iterator[Columns]:
    keep_mask, kept_lengths = mask_outside_spans(chunk, chunk.offsets)
    yield {
        "doc_id": chunk["doc_id"],
        "n_bytes": np.diff(chunk.offsets),
        "starts": chunk.rows["starts"],
        "ends": chunk.rows["ends"],
        "kept": binary_array(chunk.data[keep_mask], lengths_to_offsets(kept_lengths)),
    }
