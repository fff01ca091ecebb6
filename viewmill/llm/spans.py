"""Aggregates document spans across partitions into one row per document."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from viewmill.llm.arrays import (
    merge_spans,
    hash_rows,
    run_start_mask,
    lengths_to_segment_ids,
)
from viewmill.llm.chunks import Chunk, Columns, list_array
from viewmill.llm.parcels import (
    Inbox,
    ShardMessage,
    partition_records,
    gather,
    per_shard,
)

SPANS_SCHEMA = "doc_id long, starts array<int>, ends array<int>"


def send_spans(
    num_shards: int, doc_id: np.ndarray, start: np.ndarray, end: np.ndarray
) -> Iterator[ShardMessage]:
    """Merge overlapping or adjacent half-open spans and partition them for `spans_by_document`."""
    doc_id, start, end = merge_spans(doc_id, start, end)
    return partition_records(
        "spans",
        hash_rows(doc_id) % num_shards,
        doc_id=doc_id,
        start=start,
        length=end - start,
    )


def spans_by_document(messages: DataFrame) -> DataFrame:
    """Return a `SPANS_SCHEMA` row of sorted, merged spans for each document that has any."""

    def merge_shard(_: int, inbox: Inbox) -> Iterator[Columns]:
        doc_id, start, length = gather(inbox["spans"], "doc_id", "start", "length")
        yield build_span_rows(doc_id, start, start + length)

    return per_shard([messages], merge_shard, SPANS_SCHEMA)


def build_span_rows(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> Columns:
    """Merge spans and group them by document into `SPANS_SCHEMA` rows."""
    doc_id, start, end = merge_spans(doc_id, start, end)
    first_idx = np.flatnonzero(run_start_mask(doc_id))
    offsets = np.append(first_idx, len(doc_id))
    starts, ends = (
        list_array(endpoints.astype(np.int32), offsets) for endpoints in (start, end)
    )
    return {"doc_id": doc_id[first_idx], "starts": starts, "ends": ends}


def flatten_spans(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a chunk's `SPANS_SCHEMA` columns to (row index, start, end) arrays, skipping nulls."""
    starts = chunk.rows["starts"]
    ends = chunk.rows["ends"]
    row_idx = lengths_to_segment_ids(starts.value_lengths().fill_null(0).to_numpy())
    return row_idx, *(
        endpoints.flatten().to_numpy().astype(np.int64) for endpoints in (starts, ends)
    )


def mask_outside_spans(
    chunk: Chunk, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask and per-row count of elements outside all spans. Rows start at ``offsets``."""
    row_idx, start, end = flatten_spans(chunk)
    deltas = np.zeros(offsets[-1] + 1, np.int8)
    deltas[offsets[row_idx] + start] += 1
    deltas[offsets[row_idx] + end] -= 1
    covered_counts = np.bincount(row_idx, end - start, len(chunk)).astype(np.int64)
    return np.cumsum(deltas[:-1], dtype=np.int8) == 0, np.diff(offsets) - covered_counts
