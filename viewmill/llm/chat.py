"""Pack conversations into prefix trees so that a model computes shared turns only once.

Conversations with a common prefix form a tree with one node per turn. A sequence stores the tree's
tokens in depth-first order. Each token keeps its position ID from its own conversation and attends
only to its ancestors, so training on the sequence is equivalent to training on each conversation.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby, takewhile
from operator import eq
from typing import Any

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from viewmill.llm.chat_template import encode_turn, load_encoding, parse_turns, unescape
from viewmill.llm.chunks import arrow_schema

SEQUENCES_SCHEMA = """
    sequence_id long,
    token_ids array<int>,
    position_ids array<int>,
    loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, parent: int, conversations: int,
        attends: array<struct<start: int, end: int>>
    >>,
    conversations array<struct<conv_id: long, last_node: int>>
"""
CONVERSATIONS_SCHEMA = """
    conv_id long,
    formatted string,
    turns array<struct<role: string, text: string>>,
    loss_text string
"""

_TOKENS_PER_BATCH = 2**18

Turn = tuple[str, str]


@dataclass
class _PrefixTree:
    """Builder for one `SEQUENCES_SCHEMA` row. Conversations must be added in depth-first order."""

    token_ids: list[int] = field(default_factory=list)
    position_ids: list[int] = field(default_factory=list)
    loss_mask: list[bool] = field(default_factory=list)
    nodes: list[dict[str, Any]] = field(default_factory=list)
    conversations: list[tuple[int, int]] = field(default_factory=list)
    path: list[int] = field(default_factory=list)

    def add(
        self, conv_id: int, shared: int, turns: Sequence[tuple[list[int], list[bool]]]
    ) -> None:
        """Add a conversation whose first ``shared`` turns match the previous conversation."""
        del self.path[shared:]
        for tokens, mask in turns[shared:]:
            start = len(self.token_ids)
            end = len(self.token_ids) + len(tokens)
            parent = self.path[-1] if self.path else None
            attn_spans = [] if parent is None else list(self.nodes[parent]["attends"])
            position = sum(span_end - span_start for span_start, span_end in attn_spans)
            follows_parent = bool(attn_spans) and attn_spans[-1][1] == start
            attn_spans.append((attn_spans.pop()[0] if follows_parent else start, end))
            self.path.append(len(self.nodes))
            node = {"start": start, "end": end, "parent": parent, "attends": attn_spans}
            self.nodes.append(node | {"conversations": 0})
            self.token_ids += tokens
            self.position_ids += range(position, position + len(tokens))
            self.loss_mask += mask
        for node in self.path:
            self.nodes[node]["conversations"] += 1
        self.conversations.append((conv_id, self.path[-1]))

    def row(self) -> dict[str, Any]:
        return vars(self) | {"sequence_id": self.conversations[0][0]}


def format_conversations(
    turns: DataFrame,
    ranks_file: str,
    max_tokens: int = 8192,
    max_conversations: int = 1024,
) -> DataFrame:
    """Pack ``conv_id``, ``turn``, ``role`` and ``text`` rows into `SEQUENCES_SCHEMA` rows.

    A node's ``attends`` field lists the half-open token spans it can attend to: its ancestors and,
    causally, itself. The loss mask selects assistant text. Weighting a node's loss by its
    ``conversations`` count reproduces the loss of training on each conversation separately.

    A tree that exceeds ``max_tokens`` or ``max_conversations`` is split into sequences that repeat
    the shared prefix, so a common system prompt does not cause task skew. Trees are also split at
    partition boundaries. A single conversation is never split or truncated.

    A null role or text is treated as an empty string. Turns with duplicate numbers are all kept,
    ordered by role and text, and null turn numbers sort last. Rows with a null ``conv_id`` are
    dropped, and extra columns are ignored. ``ranks_file`` contains a byte-level BPE vocabulary,
    which is loaded on the driver and broadcast.
    """
    encoding = turns.sparkSession.sparkContext.broadcast(load_encoding(ranks_file))
    schema = arrow_schema(SEQUENCES_SCHEMA)

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        tree, prev_turns, encoded = _PrefixTree(), [], []
        for conv_id, conv_turns in _iter_conversations(batches):
            shared = sum(takewhile(bool, map(eq, conv_turns, prev_turns)))
            encoded[shared:] = [
                encode_turn(encoding.value, *turn) for turn in conv_turns[shared:]
            ]
            num_new_tokens = sum(len(tokens) for tokens, _ in encoded[shared:])
            exceeds_max_tokens = (
                num_new_tokens > 0 and len(tree.token_ids) + num_new_tokens > max_tokens
            )
            is_full = exceeds_max_tokens or len(tree.conversations) >= max_conversations
            if prev_turns and (is_full or not shared):
                yield tree.row()
                tree, shared = _PrefixTree(), 0
            tree.add(conv_id, shared, encoded)
            prev_turns = conv_turns
        if prev_turns:
            yield tree.row()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_rows(build_sequences(batches), "token_ids", schema)

    return _sort_depth_first(turns).mapInArrow(encode_partition, SEQUENCES_SCHEMA)


def read_conversations(sequences: DataFrame, ranks_file: str) -> DataFrame:
    """Decode `CONVERSATIONS_SCHEMA` rows from the attention spans of each conversation's last node.

    ``formatted`` is the chat-templated text, and ``loss_text`` is the text the loss mask selects.
    """
    encoding = sequences.sparkSession.sparkContext.broadcast(load_encoding(ranks_file))
    schema = arrow_schema(CONVERSATIONS_SCHEMA)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = (
            conversation
            for batch in batches
            for sequence in zip(*batch.columns)
            for conversation in _read_sequence(encoding.value, *sequence)
        )
        return _batch_rows(conversations, "formatted", schema)

    projected = sequences.select(
        "token_ids", "loss_mask", "nodes.attends", "conversations"
    )
    return projected.mapInArrow(decode_partition, CONVERSATIONS_SCHEMA)


def _sort_depth_first(turns: DataFrame) -> DataFrame:
    """Return one row per conversation, sorted so that those with a common prefix are adjacent."""
    role, text = (
        make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)
        for name in ("role", "text")
    )
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))
    turn_hashes = transform("said", lambda turn: xxhash64(turn["role"], turn["text"]))
    return (
        turns.filter(col("conv_id").isNotNull())
        .groupBy(col("conv_id").cast("long").alias("conv_id"))
        .agg(sorted_turns.alias("said"))
        .withColumn("path", turn_hashes)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .select("conv_id", "said.role", "said.text")
    )


def _iter_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[Turn]]]:
    for batch in batches:
        for conv_id, roles, texts in zip(*batch.columns):
            yield conv_id.as_py(), list(zip(roles.as_py(), texts.as_py()))


def _read_sequence(
    encoding: tiktoken.Encoding,
    token_ids: pa.ListScalar,
    loss_mask: pa.ListScalar,
    attn_spans: pa.ListScalar,
    conversations: pa.ListScalar,
) -> Iterator[dict[str, Any]]:
    tokens = token_ids.values.to_numpy()
    mask = loss_mask.values.to_numpy(zero_copy_only=False)
    for last_node, entries in groupby(
        conversations.as_py(), lambda entry: entry["last_node"]
    ):
        indices = np.r_[
            tuple(slice(*span.values()) for span in attn_spans[last_node].as_py())
        ]
        formatted = encoding.decode(tokens[indices].tolist())
        # The loss mask is false at both ends of every turn, so odd-indexed runs are the loss tokens.
        loss_runs = np.split(
            tokens[indices], np.flatnonzero(np.diff(mask[indices])) + 1
        )[1::2]
        conversation = {
            "formatted": formatted,
            "turns": list(parse_turns(formatted)),
            "loss_text": "".join(
                unescape(encoding.decode(run.tolist())) for run in loss_runs
            ),
        }
        yield from (conversation | {"conv_id": entry["conv_id"]} for entry in entries)


def _batch_rows(
    rows: Iterator[dict[str, Any]], size_col: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield record batches, flushing when the total length of ``size_col`` reaches the limit."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row[size_col])
        if buffer_size >= _TOKENS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
