"""Shuffles large numbers of small records as compressed columns, thousands per Spark row.

Operators that emit a record per word or byte would spend most of their time and disk space on
per-row overhead. Their tasks instead batch records by destination shard, and Spark shuffles one
message per task and shard. The shard count scales with the data, so that each shard holds about
`SHARD_RECORDS` records regardless of input size.
"""

import math
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, map_filter
from zstandard import COMPRESSOBJ_FLUSH_BLOCK, ZstdCompressor, ZstdDecompressor

from viewmill.llm.arrays import lengths_to_offsets, run_start_mask
from viewmill.llm.chunks import Chunk, Columns, arrow_schema, map_chunks, record_batch
from viewmill.llm.corpus import store
from viewmill.llm.memory import reuse_freed_memory

SHARD_RECORDS = 2**20

_MESSAGE_SCHEMA = "shard long, kind string, columns map<string, binary>"
_HEADER_FORMAT = "<qq?"
_BATCH_BYTES = 4 * 2**20
_CHUNK_BYTES = 8 * 2**20

# Messages are large and already compressed. Small row groups keep writers and readers from
# buffering many of them at once.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(_BATCH_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}

Records = dict[str, np.ndarray]
Inbox = dict[str, list[Records]]


class ShardMessage(NamedTuple):
    """Named integer columns addressed to one shard; ``kind`` identifies the payload type."""

    shard: int
    kind: str
    records: Records


def shard_count(n_records: float, shard_records: int = SHARD_RECORDS) -> int:
    """Return the number of shards needed for ``n_records`` records."""
    return max(1, math.ceil(n_records / shard_records))


def partition_records(
    kind: str, shards: np.ndarray, **columns: np.ndarray | int
) -> Iterator[ShardMessage]:
    """Yield one message per shard, preserving record order. Scalars are copied to every message."""
    order = _argsort_by_shard(shards)
    for rows in np.split(order, np.flatnonzero(run_start_mask(shards[order])))[1:]:
        payload = {
            name: c[rows] if np.ndim(c) else np.array([c])
            for name, c in columns.items()
        }
        yield ShardMessage(int(shards[rows[0]]), kind, payload)


def gather(payloads: Sequence[Records], *names: str) -> list[np.ndarray]:
    """Concatenate each named column across message payloads."""
    empty = np.empty(0, np.int64)
    return [
        np.concatenate([empty, *(records[name] for records in payloads)])
        for name in names
    ]


def send_responses(
    kind: str,
    shard: int,
    requests: Sequence[Records],
    key_column: str,
    **results: np.ndarray
) -> Iterator[ShardMessage]:
    """Route ``results``, one per record of the gathered ``key_column``, back to each ``sender``."""
    offsets = lengths_to_offsets([len(request[key_column]) for request in requests])
    for request, start, end in zip(requests, offsets, offsets[1:]):
        payload = {name: column[start:end] for name, column in results.items()}
        yield ShardMessage(
            int(request["sender"][0]), kind, payload | {"sender": np.array([shard])}
        )


def gather_responses(responses: Sequence[Records], shards: np.ndarray) -> Records:
    """Merge results from `send_responses` in the original order of the requests to ``shards``."""
    ordered = sorted(responses, key=lambda records: records["sender"][0])
    names = [name for name in ordered[0] if name != "sender"]
    positions = np.empty(len(shards), np.int64)
    positions[_argsort_by_shard(shards)] = np.arange(len(shards))
    return {
        name: column[positions] for name, column in zip(names, gather(ordered, *names))
    }


def map_text_chunks(
    texts: DataFrame, function: Callable[[Chunk], Iterable[ShardMessage]]
) -> DataFrame:
    """Apply ``function`` to chunks of documents and return the resulting messages.

    Documents are sorted within partitions first, so a retried task forms the same chunks.
    """
    ordered = texts.sortWithinPartitions("doc_id")
    return map_chunks(
        ordered,
        lambda chunk: _serialize_messages(function(chunk)),
        _MESSAGE_SCHEMA,
        _CHUNK_BYTES,
    )


def map_text_groups(
    texts: DataFrame, key: str, function: Callable[[int, Chunk], Iterable[ShardMessage]]
) -> DataFrame:
    """Map each key's texts to messages with ``function``. The caller must bound the group size."""
    serialize = _make_batch_serializer(None)

    def process_group(
        keys: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from serialize(
            function(keys[0].as_py(), Chunk.of(pa.concat_batches(list(batches))))
        )

    return texts.groupBy(key).applyInArrow(process_group, _MESSAGE_SCHEMA)


def map_messages(
    messages: DataFrame,
    function: Callable[[int, Records], Iterable],
    schema: str | None = None,
) -> DataFrame:
    """Call ``function`` on each message without a shuffle; it yields messages or ``schema`` rows."""
    serialize = _make_batch_serializer(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for message in _deserialize_messages(batches):
            yield from serialize(function(message.shard, message.records))

    return messages.mapInArrow(process_partition, schema or _MESSAGE_SCHEMA)


def per_shard(
    message_dfs: Sequence[DataFrame],
    function: Callable[[int, Inbox], Iterable],
    schema: str | None = None,
) -> DataFrame:
    """Call ``function`` on each shard's messages by kind; it yields messages or ``schema`` rows.

    Message order is not guaranteed, so results must not depend on it.
    """
    serialize = _make_batch_serializer(schema)

    def process_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        inbox: Inbox = defaultdict(list)
        for message in _deserialize_messages(batches):
            inbox[message.kind].append(message.records)
        yield from serialize(function(key[0].as_py(), inbox))

    return (
        reduce(DataFrame.union, message_dfs)
        .groupBy("shard")
        .applyInArrow(process_shard, schema or _MESSAGE_SCHEMA)
    )


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Return the messages of the given kinds."""
    return messages.filter(col("kind").isin(*kinds))


def drop_payload_columns(messages: DataFrame, *names: str) -> DataFrame:
    """Drop the named columns from each message's payload to reduce shuffle size."""
    return messages.withColumn(
        "columns", map_filter("columns", lambda key, _: ~key.isin(*names))
    )


def store_messages(messages: DataFrame) -> DataFrame:
    """Materialize messages with `store`, using Parquet options suited to compressed payloads."""
    return store(messages, **_PARQUET_OPTIONS)


def collect_messages(messages: DataFrame) -> list[Records]:
    """Collect a few small payloads, such as per-shard totals, to the driver in shard order."""
    batches = messages.toArrow().sort_by("shard").to_batches()
    return [message.records for message in _deserialize_messages(batches)]


def compress(column: np.ndarray, codec: ZstdCompressor) -> bytes:
    """Compress integers one byte plane at a time, delta-encoding them if they are ascending."""
    values = np.asarray(column).astype(np.int64, copy=False)
    if not len(values):
        return b""
    base = values.min()
    ascending = bool((values[1:] >= values[:-1]).all())
    deltas = (np.diff(values, prepend=base) if ascending else values - base).view("<u8")
    byte_width = (int(deltas.max()).bit_length() + 7) // 8
    planes = deltas.view(np.uint8).reshape(-1, 8).T[:byte_width]
    writer = codec.compressobj(planes.size)
    blocks = [
        writer.compress(plane.tobytes()) + writer.flush(COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, len(values), base, ascending),
            *blocks,
            writer.flush(),
        ]
    )


def decompress(data: bytes, codec: ZstdDecompressor) -> np.ndarray:
    """Decode the output of `compress` into signed 64-bit integers."""
    if not data:
        return np.empty(0, np.int64)
    size, base, ascending = struct.unpack_from(_HEADER_FORMAT, data)
    planes = np.frombuffer(
        codec.decompress(data[struct.calcsize(_HEADER_FORMAT) :]), np.uint8
    )
    values = np.zeros(size, "<i8")
    for byte_idx, plane in enumerate(planes.reshape(-1, size)):
        values.view(np.uint8)[byte_idx::8] = plane
    if ascending:
        np.cumsum(values, out=values)
    values += base
    return values


def _argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return a stable argsort of shard ids, downcasting them so NumPy can use radix sort."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def _make_batch_serializer(
    schema: str | None,
) -> Callable[[Iterable], Iterator[pa.RecordBatch]]:
    result_schema = arrow_schema(schema or _MESSAGE_SCHEMA)

    def serialize(results: Iterable) -> Iterator[pa.RecordBatch]:
        for columns in results if schema else _serialize_messages(results):
            yield record_batch(columns, result_schema)

    return serialize


def _serialize_messages(messages: Iterable[ShardMessage]) -> Iterator[Columns]:
    rows = []
    buffered_bytes = 0
    codec = ZstdCompressor(level=1)
    for shard, kind, records in messages:
        compressed = [
            (name, compress(column, codec)) for name, column in records.items()
        ]
        rows.append((shard, kind, compressed))
        buffered_bytes += sum(len(column) for _, column in compressed)
        if buffered_bytes >= _BATCH_BYTES:
            yield dict(zip(("shard", "kind", "columns"), zip(*rows)))
            rows, buffered_bytes = [], 0
    if rows:
        yield dict(zip(("shard", "kind", "columns"), zip(*rows)))


def _deserialize_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[ShardMessage]:
    codec = ZstdDecompressor()
    for batch in batches:
        columns = batch["columns"]
        names, offsets = (
            columns.keys.to_numpy(zero_copy_only=False),
            columns.offsets.to_pylist(),
        )
        headers = zip(batch["shard"].to_pylist(), batch["kind"].to_pylist())
        compressed = columns.items
        for (shard, kind), start, end in zip(headers, offsets, offsets[1:]):
            records = {
                names[i]: decompress(compressed[i].as_py(), codec)
                for i in range(start, end)
            }
            yield ShardMessage(shard, kind, records)
