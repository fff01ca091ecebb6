"""Packs document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, pieces, and attention cost, which is the sum of squared
piece lengths when each piece attends only to itself. Pieces are placed longest first. Each goes to
the sequence where it fits all three limits and minimizes the weighted norm of remaining capacity
(Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from viewmill.llm.corpus import store

_PLACEMENT_SCHEMA = "doc_id long, piece int, sequence_id long, offset long"
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one training sequence.

    Attributes:
        tokens: Maximum number of tokens.
        pieces: Maximum number of pieces, set by the size of the trainer's boundary table.
        attention: Maximum sum of squared lengths; defaults to that of one full-length piece.
        weights: Penalty weights for the unused fraction of each of the three capacities.
    """

    tokens: int = 2048
    pieces: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-6)

    def limits(self) -> np.ndarray:
        """Return the token, piece and attention limits as a vector."""
        return np.array(
            [self.tokens, self.pieces, self.attention or self.tokens**2], float
        )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence and offset in input order; ties go to the earliest sequence."""
    limits = capacity.limits()
    scales = np.array(capacity.weights) / limits**2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for piece, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length**2])
        candidates = np.flatnonzero(remaining[0, :n_sequences] >= length)
        residual = remaining[:, candidates] - demand[:, None]
        norms = np.where(residual.min(axis=0) >= 0, scales @ residual**2, np.inf)
        if len(norms) and norms[best := norms.argmin()] < np.inf:
            target = candidates[best]
        else:
            target, n_sequences = n_sequences, n_sequences + 1
        sequence_ids[piece], offsets[piece] = target, limits[0] - remaining[0, target]
        remaining[:, target] -= demand
    return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pieces_per_group: int = 2**15,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to the output of `tokenize_into_pieces`.

    Pieces are hash-partitioned into groups of about ``pieces_per_group``, each a representative
    sample of the lengths, and the groups are packed in parallel. The result is deterministic for a
    given set of pieces. Raises ``ValueError`` if a single piece exceeds any capacity. Existing
    ``sequence_id`` and ``offset`` columns are replaced.
    """
    stored = store(pieces.drop("sequence_id", "offset"))
    n_pieces, max_length = stored.agg(
        count("*"), coalesce(F.max("length"), lit(0))
    ).first()
    if np.any(capacity.limits() < [max_length, 1, max_length**2]):
        raise ValueError(f"a piece of {max_length} tokens does not fit in {capacity}")
    n_groups = max(1, math.ceil(n_pieces / pieces_per_group))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        group = group.sort_by(sort_keys)
        sequence_ids, offsets = pack_best_fit(group["length"].to_numpy(), capacity)
        sequence_ids += key[0].as_py() << _SEQUENCE_BITS
        columns = [group["doc_id"], group["piece"], sequence_ids, offsets]
        return pa.table(columns, ["doc_id", "piece", "sequence_id", "offset"])

    group = pmod(xxhash64("doc_id", "piece"), lit(n_groups)).alias("group")
    lengths = stored.select("doc_id", "piece", "length", group)
    return stored.join(
        lengths.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA),
        ["doc_id", "piece"],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
