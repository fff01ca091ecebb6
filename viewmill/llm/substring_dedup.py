"""Word-level substring deduplication with a count-min sketch prefilter.

The first pass estimates the frequency of every word window from merged sketches. The second groups
only the candidate duplicates by their actual words, so the result is exact.

Windows are partitioned by anchor (minimizer), the short n-gram in the window with the lowest hash.
Identical windows have the same anchor. So do most adjacent windows, which are shuffled as a single
excerpt to avoid sending their overlapping words repeatedly.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    decode,
    encode,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    split,
    when,
    xxhash64,
)

from viewmill.llm.arrays import (
    run_start_mask,
    concat_ranges,
    batch_slices,
    sliding_min,
    window_hashes,
)
from viewmill.llm.chunks import (
    Chunk,
    Columns,
    arrow_schema,
    binary_array,
    map_chunks,
    record_batch,
    split_on_whitespace,
)
from viewmill.llm.corpus import Corpus, store, store_partitioned
from viewmill.llm.count_min import KeyedSpans, find_candidate_repeats
from viewmill.llm.parcels import SHARD_RECORDS, shard_count
from viewmill.llm.spans import (
    SPANS_SCHEMA,
    mask_outside_spans,
    build_span_rows,
    flatten_spans,
)
from viewmill.operators.membership import split_by_keys
from viewmill.scratch import release_tables

_EXCERPTS_SCHEMA = "anchor long, text binary, windows int, doc_id long, start int"
_ANCHOR_WORDS = 5
_BYTES_PER_WORD = 6
_WORDS_PER_BATCH = 2**20
# Approximate memory cost of comparing a window exactly, relative to counting it in the sketch pass.
_RECORDS_PER_WINDOW = 16


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    counters_per_window: float = 8,
    shard_records: int = SHARD_RECORDS,
) -> DataFrame:
    """Remove every word covered by a duplicated sequence of ``window`` consecutive words.

    Words are split on ASCII whitespace and not normalized. Duplicates may be in the same document
    and may overlap. All occurrences are removed, including the first. Lowering
    ``counters_per_window`` slows down the second pass but does not change the result.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the remaining words joined by spaces as
    ``text``. No words are removed from texts that are null, empty or shorter than one window.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus.of(docs)
    num_shards = shard_count(corpus.size / _BYTES_PER_WORD, shard_records)
    candidate_spans = store(
        find_candidate_repeats(
            corpus.texts,
            partial(_hash_windows, window),
            num_shards,
            counters_per_window,
        )
    )
    # Only documents with candidate spans can lose words. Shuffle them once for both joins.
    candidate_docs, clean_docs = split_by_keys(corpus.texts, candidate_spans, "doc_id")
    candidate_docs = store_partitioned(
        candidate_docs.join(candidate_spans, "doc_id", "left")
    )
    matched_docs = candidate_docs.filter(col("starts").isNotNull())
    excerpts = map_chunks(
        matched_docs, partial(_extract_excerpts, window), _EXCERPTS_SCHEMA
    )
    excerpts = store(excerpts, compression="zstd")
    duplicate_spans = _find_duplicate_spans(
        excerpts, window, max(1, shard_records // _RECORDS_PER_WINDOW)
    )
    release_tables(excerpts)
    docs_with_spans = candidate_docs.select("doc_id", "text").join(
        duplicate_spans, "doc_id", "left"
    )
    deduplicated = map_chunks(
        docs_with_spans.unionByName(clean_docs, allowMissingColumns=True),
        _remove_duplicate_spans,
        "doc_id long, n_words long, n_removed long, text binary",
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _hash_windows(window: int, chunk: Chunk) -> KeyedSpans:
    words = split_on_whitespace(chunk)
    doc_idx, first_word = words.windows(window)
    keys = window_hashes(words.hashes(), window)[first_word]
    return KeyedSpans(
        keys,
        chunk["doc_id"][doc_idx],
        first_word - words.offsets[doc_idx],
        np.ones_like(first_word),
    )


def _extract_excerpts(window: int, chunk: Chunk) -> Iterator[Columns]:
    """Yield text excerpts for runs of consecutive candidate windows that share an anchor."""
    words, (row_idx, start, end) = split_on_whitespace(chunk), flatten_spans(chunk)
    doc_idx = np.repeat(row_idx, end - start)
    first_word = concat_ranges(words.offsets[row_idx] + start, end - start)
    ngram_size = min(_ANCHOR_WORDS, window)
    anchors = sliding_min(
        window_hashes(words.hashes(), ngram_size), window - ngram_size + 1
    )[first_word]
    run_starts = np.flatnonzero(
        run_start_mask(doc_idx, first_word - np.arange(len(first_word)), anchors)
    )
    # The anchor never changes in periodic text, so also split runs every `window` windows.
    excerpt_starts = np.flatnonzero(
        concat_ranges(0, np.diff(run_starts, append=len(first_word))) % window == 0
    )
    window_counts = np.diff(excerpt_starts, append=len(first_word))
    for batch in batch_slices(window_counts + window, _WORDS_PER_BATCH):
        batch_starts = excerpt_starts[batch]
        lengths = window_counts[batch] + window - 1
        yield {
            "anchor": anchors[batch_starts].view(np.int64),
            "text": words.joined(
                concat_ranges(first_word[batch_starts], lengths), lengths
            ),
            "windows": window_counts[batch],
            "doc_id": chunk["doc_id"][doc_idx[batch_starts]],
            "start": first_word[batch_starts] - words.offsets[doc_idx[batch_starts]],
        }


def _find_duplicate_spans(
    excerpts: DataFrame, window: int, windows_per_group: int
) -> DataFrame:
    """Return the word spans covered by confirmed duplicate windows, as `SPANS_SCHEMA` rows.

    Excerpts are deduplicated first, so a passage shared by many documents does not cause skew.
    Groups that are still too large for one task are exploded into individual windows.
    """
    num_groups = shard_count(
        excerpts.agg(F.sum("windows")).first()[0] or 0, windows_per_group
    )
    distinct = _deduplicate_excerpts(
        excerpts.withColumn("copies", lit(1)), "anchor", "windows"
    )
    distinct = distinct.withColumn("group", pmod(xxhash64("anchor"), lit(num_groups)))
    distinct = store(distinct, compression="zstd")
    span_dfs = [store(_locate_duplicate_excerpts(excerpts, distinct, window))]

    group_sizes = distinct.groupBy("group").agg(F.sum("windows").alias("size"))
    skewed_groups = group_sizes.filter(col("size") > 2 * windows_per_group).select(
        "group"
    )
    unskewed_excerpts = distinct
    if not skewed_groups.isEmpty():
        unskewed_excerpts = distinct.join(skewed_groups, "group", "left_anti")
        exploded = _explode_windows(
            distinct.join(skewed_groups, "group", "left_semi"), window
        )
        span_dfs.append(
            _locate_duplicate_excerpts(
                exploded, _deduplicate_excerpts(exploded), window
            )
        )
    spans_schema = arrow_schema(SPANS_SCHEMA)

    def compare_group(group: pa.Table) -> pa.Table:
        return pa.table(record_batch(_compare_windows(group, window), spans_schema))

    def merge_group(group: pa.Table) -> pa.Table:
        doc_id, start, end = (
            group[name].to_numpy() for name in ("doc_id", "start", "end")
        )
        return pa.table(record_batch(build_span_rows(doc_id, start, end), spans_schema))

    spans = unskewed_excerpts.groupBy("group").applyInArrow(compare_group, SPANS_SCHEMA)
    spans = spans.select(
        "doc_id", inline(arrays_zip("starts", "ends")).alias("start", "end")
    )
    for span_df in span_dfs:
        spans = spans.unionByName(span_df)
    spans = spans.withColumn("group", pmod(xxhash64("doc_id"), lit(num_groups)))
    merged_spans = store(spans.groupBy("group").applyInArrow(merge_group, SPANS_SCHEMA))
    release_tables(distinct, *span_dfs)
    return merged_spans


def _deduplicate_excerpts(excerpts: DataFrame, *dependent_cols: str) -> DataFrame:
    """Sum ``copies`` per distinct text. ``doc_id`` and ``start`` are null unless it occurs once."""
    is_unique = F.sum("copies") == 1
    return excerpts.groupBy("text", *dependent_cols).agg(
        F.sum("copies").alias("copies"),
        when(is_unique, F.min("doc_id")).alias("doc_id"),
        when(is_unique, F.min("start")).alias("start"),
    )


def _locate_duplicate_excerpts(
    excerpts: DataFrame, distinct: DataFrame, window: int
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for excerpts whose full text is duplicated.

    Anti-joining on the known locations of the unique excerpts avoids shuffling any text and keeps
    the join keys unique.
    """
    unique_locations = distinct.filter(col("copies") == 1).select("doc_id", "start")
    located_excerpts = excerpts.filter(col("doc_id").isNotNull())
    end = (col("start") + col("windows") + (window - 1)).alias("end")
    return located_excerpts.select("doc_id", "start", end).join(
        unique_locations, ["doc_id", "start"], "left_anti"
    )


def _explode_windows(excerpts: DataFrame, window: int) -> DataFrame:
    """Explode excerpts into one row per window, using Latin-1 to split arbitrary bytes safely."""
    words = split(decode("text", "ISO-8859-1"), " ")
    text = encode(
        array_join(F.slice("words", col("skip") + 1, window), " "), "ISO-8859-1"
    )
    return (
        excerpts.withColumn("words", words)
        .withColumn("skip", explode(sequence(lit(0), size("words") - window)))
        .withColumns(
            {"text": text, "start": col("start") + col("skip"), "windows": lit(1)}
        )
    )


def _compare_windows(excerpts: pa.Table, window: int) -> Columns:
    """Return `SPANS_SCHEMA` rows for a group's duplicate windows in excerpts that occur only once."""
    chunk = Chunk.of(pa.concat_batches(excerpts.to_batches()))
    words = split_on_whitespace(chunk)
    row_idx, first_word = words.windows(window)
    window_codes = np.lib.stride_tricks.sliding_window_view(words.codes, window)[
        first_word
    ]
    offsets = np.arange(len(first_word) + 1) * window * window_codes.itemsize
    window_ids = (
        binary_array(window_codes.ravel(), offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    mask = (np.bincount(window_ids)[window_ids] > 1) & (chunk["copies"][row_idx] == 1)
    row_idx, first_word = row_idx[mask], first_word[mask]
    doc_id, start = (
        chunk.rows[name].take(row_idx).to_numpy() for name in ("doc_id", "start")
    )
    start = start + first_word - words.offsets[row_idx]
    return build_span_rows(doc_id, start, start + window)


def _remove_duplicate_spans(chunk: Chunk) -> Iterator[Columns]:
    words = split_on_whitespace(chunk)
    keep_mask, kept_counts = mask_outside_spans(chunk, words.offsets)
    yield {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts,
        "n_removed": words.counts - kept_counts,
        "text": words.joined(keep_mask, kept_counts),
    }
