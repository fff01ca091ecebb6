"""Finds candidate repeated spans in a corpus using a count-min sketch.

Distinguishing one occurrence from two takes several counters per key, so the sketch grows with the
corpus and is too large to collect or broadcast. It is sharded by key instead. Each chunk of a
partition sends a sparse local sketch to the shards, and each shard merges the sketches it receives
and looks up their keys. Counts are never underestimated, so there are no false negatives.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from viewmill.llm.arrays import group_rows, merge_spans, hash_rows
from viewmill.llm.chunks import Chunk
from viewmill.llm.parcels import (
    Inbox,
    ShardMessage,
    partition_records,
    map_text_chunks,
    gather,
    per_shard,
)
from viewmill.llm.spans import send_spans, spans_by_document


class KeyedSpans(NamedTuple):
    """Document spans in a chunk, each representing one occurrence of an unsigned 64-bit key."""

    key: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    length: np.ndarray


def estimate_counts(
    keys: np.ndarray, counts: np.ndarray, width: int, depth: int
) -> np.ndarray:
    """Merge sparse sketches into a ``depth`` x ``width`` sketch and estimate each key's count."""
    counts = counts.astype(np.uint32)
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for row in range(depth):
        buckets = (hash_rows(keys * depth + row) % width).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def find_candidate_repeats(
    texts: DataFrame,
    extract_spans: Callable[[Chunk], KeyedSpans],
    num_shards: int,
    counters_per_key: float = 8,
    depth: int = 4,
) -> DataFrame:
    """Return each document's spans whose key has an estimated count above 1, as `SPANS_SCHEMA`.

    Each chunk sends a key only once, regardless of its frequency. With the defaults, the false
    positive rate for keys that occur once is about 0.02%.
    """

    def sketch_chunk(chunk: Chunk) -> Iterator[ShardMessage]:
        key, doc_id, start, length = extract_spans(chunk)
        shard = (key % 2**32 % num_shards).view(np.int64)
        key = (key >> 32).view(np.int64)
        first_idx, group_ids = group_rows([shard, key])
        counts = np.minimum(np.bincount(group_ids), 2).astype(np.uint8)[group_ids]
        columns = {
            "key": key,
            "count": counts,
            "doc_id": doc_id,
            "start": start,
            "length": length,
        }
        first_idx.sort()
        yield from partition_records(
            "sketch", shard[first_idx], **{n: c[first_idx] for n, c in columns.items()}
        )
        # Keys repeated within the chunk need no lookup, so a shard just forwards their spans.
        is_repeated = counts > 1
        spans = merge_spans(
            doc_id[is_repeated],
            start[is_repeated],
            start[is_repeated] + length[is_repeated],
        )
        if is_repeated.any():
            relay_shard = int(hash_rows(doc_id[:1])[0] % num_shards)
            yield ShardMessage(
                relay_shard, "repeated", dict(zip(("doc_id", "start", "end"), spans))
            )

    def find_shard_repeats(_: int, inbox: Inbox) -> Iterator[ShardMessage]:
        keys, counts = gather(inbox["sketch"], "key", "count")
        width = max(1, round(counters_per_key * len(keys)))
        is_candidate = estimate_counts(keys, counts, width, depth) > 1
        spans = gather(inbox["sketch"], "doc_id", "start", "length")
        doc_id, start, length = (column[is_candidate] for column in spans)
        candidates = {"doc_id": doc_id, "start": start, "end": start + length}
        return send_spans(
            num_shards, *gather([candidates, *inbox["repeated"]], *candidates)
        )

    return spans_by_document(
        per_shard([map_text_chunks(texts, sketch_chunk)], find_shard_repeats)
    )
