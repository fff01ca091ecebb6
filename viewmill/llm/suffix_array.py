"""Distributed suffix sorting with DC3, the difference cover modulo 3 (Kärkkäinen and Sanders, 2003).

1. Sort the triples at positions not divisible by 3 (the sample) and name each by its rank.
2. Recursively sort the suffixes of the string of names, which is two thirds as long.
3. Merge all suffixes. Any two reach sample positions after a common shift of 0, 1 or 2 symbols, so
   those symbols and the sample ranks are enough to compare them.

Suffixes are ordered by their first ``depth`` symbols, and ties get equal ranks. The recursion
therefore ends after about log3(depth) levels, regardless of the length of the text or its repeats.

The input is a table of blocks: messages of kind "block" with ``symbols`` and the ascending
``starts`` of the suffixes to sort, each at least ``depth`` symbols from the end of the block. Every
sort is a sample sort in which each block deduplicates its records, so equal suffixes cannot cause
skew. Repeats within a block are cheapest when their distance is a multiple of `sampling_period`.

Each block is sorted locally in the step that materializes it. Its position-to-record mapping is as
large as the block itself, so it is shuffled only once, to be joined with the rank responses.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from viewmill.llm.arrays import (
    dense_ranks,
    group_rows,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sort_rows,
)
from viewmill.llm.parcels import (
    SHARD_RECORDS,
    Inbox,
    ShardMessage,
    Records,
    collect_messages,
    partition_records,
    gather,
    filter_by_kind,
    map_messages,
    per_shard,
    gather_responses,
    send_responses,
    shard_count,
    store_messages,
    drop_payload_columns,
)
from viewmill.scratch import release_tables

# Limits the splitters and their source sample, which are collected to the driver, to about 100 MB.
# Beyond this limit, a sort uses larger shards instead of more shards.
MAX_SHARDS = 2**16
# Large columns of a sorted block that are not needed to read its ranks.
SORT_COLUMNS = ("symbols", "starts", "ranks")

_SAMPLES_PER_SHARD = 24
# Up to this depth, a prefix is no longer than a merge record and is sorted directly.
_DIRECT_DEPTH = 6
# For each position residue modulo 3, the two shifts that map it to a sample position.
_SHIFTS = np.array([[1, 2], [0, 1], [0, 2]])
# For each shift, the two residues that it maps to sample positions.
_RESIDUES = [(1, 2), (0, 1), (2, 0)]

Table = Sequence[np.ndarray]


class Ranks(NamedTuple):
    """The dense rank of the record at each block position, and whether that rank is tied."""

    rank: np.ndarray
    shared: np.ndarray


class SortSpec(NamedTuple):
    """Defines which positions to sort and how to compare them.

    Attributes:
        kinds: Returns a block's positions, split into one or more groups.
        keys: Returns the sort keys for positions within the group at a given index.
        records: Builds records that are comparable across groups and blocks.
        rank: Computes the dense ranks of those records.
    """

    kinds: Callable[[Records], list[np.ndarray]]
    keys: Callable[[Records, np.ndarray, int], Table]
    records: Callable[[Records, np.ndarray], Table]
    rank: Callable[[Table], np.ndarray]


@dataclass(frozen=True)
class SortedBlocks:
    """Materialized blocks, their materialized sort results, and each shard's first rank."""

    blocks: DataFrame
    outcome: DataFrame
    first_ranks: np.ndarray

    def per_block(
        self,
        func: Callable[[int, Records, Ranks], Iterable[ShardMessage]],
        unread: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``func`` to each block and its ranks, and return the resulting messages.

        Block columns listed in ``unread`` are dropped before the shuffle.
        """
        first_ranks = self.first_ranks

        def process_block(number: int, inbox: Inbox) -> Iterable[ShardMessage]:
            (block,) = inbox["block"]
            return func(number, block, _read_ranks(block, inbox, first_ranks))

        return per_shard(
            [drop_payload_columns(self.blocks, *unread), self.answers()], process_block
        )

    def answers(self) -> DataFrame:
        """Return the routing and response messages that blocks need to resolve their ranks."""
        return filter_by_kind(self.outcome, "ticket", "ranks")


def sampling_period(depth: int) -> int:
    """Return the distance at which positions are sampled identically at every recursion level."""
    return 1 if depth <= _DIRECT_DEPTH else 3 * sampling_period(_sample_depth(depth))


def sort_suffixes(
    blocks: DataFrame,
    size: int,
    depth: int,
    shard_records: int = SHARD_RECORDS,
    are_bytes: bool = False,
) -> SortedBlocks:
    """Sort the suffixes of materialized blocks totaling ``size`` symbols, releasing ``blocks``.

    If ``are_bytes`` is set, the first triple sort is skipped, as packed byte values preserve order.
    """
    if are_bytes and depth > _DIRECT_DEPTH:
        reduced_blocks = store_messages(
            map_messages(blocks, partial(_name_by_value, depth))
        )
        return _sort_by_sample(blocks, reduced_blocks, size, depth, shard_records)
    presorted = store_messages(
        map_messages(blocks, partial(_presort, _initial_sort_spec(depth)))
    )
    release_tables(blocks)
    return _sort_level(presorted, size, depth, shard_records)


def merge_ranks(records: Table) -> np.ndarray:
    """Compute dense ranks for the suffix records produced by `_build_merge_records`.

    Each pair of residue classes is sorted using the shift that maps both to sample positions. A
    suffix's merged position is the number of smaller suffixes summed over all residue classes.
    """
    first_symbol, second_symbol, residue, near_rank, far_rank, *tail = records
    residue_rows = [np.flatnonzero(residue == value) for value in range(3)]
    merged_pos = np.zeros(len(first_symbol), np.int64)
    for shift, (left, right) in enumerate(_RESIDUES):
        rows = np.concatenate([residue_rows[left], residue_rows[right]])
        sample_ranks = [
            (near_rank if _SHIFTS[r, 0] == shift else far_rank)[residue_rows[r]]
            for r in (left, right)
        ]
        prefix_keys = [column[rows] for column in (first_symbol, second_symbol)[:shift]]
        tail_keys = [column[rows] for column in tail[shift:]]
        order, is_run_start = sort_rows(
            [*prefix_keys, np.concatenate(sample_ranks), *tail_keys]
        )
        num_smaller = np.maximum.accumulate(np.arange(len(order)) * is_run_start)
        is_left = order < len(residue_rows[left])
        merged_pos[rows[order]] += np.where(
            is_left, num_smaller, lengths_to_offsets(is_left)[num_smaller]
        )
    occupied = np.zeros(len(merged_pos), bool)
    occupied[merged_pos] = True
    return np.cumsum(occupied)[merged_pos] - 1


def _sort_level(
    blocks: DataFrame, size: int, depth: int, shard_records: int
) -> SortedBlocks:
    """Sort the suffixes of blocks already presorted with `_initial_sort_spec` for this depth."""
    if depth <= _DIRECT_DEPTH:
        return _sort(blocks, size, _initial_sort_spec(depth), shard_records)

    triples = _sort(blocks, 2 * size // 3, _initial_sort_spec(depth), shard_records)
    reduced_blocks = store_messages(
        triples.per_block(partial(_name_by_rank, depth), unread=["symbols"])
    )
    release_tables(triples.outcome)
    return _sort_by_sample(blocks, reduced_blocks, size, depth, shard_records)


def _sort_by_sample(
    blocks: DataFrame,
    reduced_blocks: DataFrame,
    size: int,
    depth: int,
    shard_records: int,
) -> SortedBlocks:
    """Recursively sort ``reduced_blocks``, then use the sample ranks to merge all suffixes."""
    sample = _sort_level(
        reduced_blocks, 2 * size // 3, _sample_depth(depth), shard_records
    )
    keys = partial(_shifted_keys, depth)
    records = partial(_build_merge_records, depth)
    merge_spec = SortSpec(_split_sample_positions, keys, records, merge_ranks)

    record_mappings = drop_payload_columns(sample.blocks, *SORT_COLUMNS).withColumn(
        "kind", lit("links")
    )
    messages = [
        drop_payload_columns(blocks, "record_at"),
        record_mappings,
        sample.answers(),
    ]
    attach_ranks = partial(_with_sample_ranks, merge_spec, sample.first_ranks)
    ranked_blocks = store_messages(per_shard(messages, attach_ranks))
    release_tables(blocks, sample.blocks, sample.outcome)
    return _sort(ranked_blocks, size, merge_spec, shard_records)


def _sample_depth(depth: int) -> int:
    """Return the number of triples that fit in a prefix after the largest shift."""
    return (depth - 2) // 3


def _extract_prefixes(
    length: int, block: Records, positions: np.ndarray, skipped: int = 0
) -> Table:
    return [block["symbols"][shift:][positions] for shift in range(skipped, length)]


def _prefix_sort_spec(
    length: int, get_position_groups: Callable[[Records], list[np.ndarray]]
) -> SortSpec:
    records = partial(_extract_prefixes, length)
    return SortSpec(
        get_position_groups,
        lambda block, positions, _: records(block, positions),
        records,
        dense_ranks,
    )


def _initial_sort_spec(depth: int) -> SortSpec:
    """Return the spec for a level's first sort: full prefixes if short, otherwise sample triples."""
    if depth <= _DIRECT_DEPTH:
        return _prefix_sort_spec(depth, lambda block: [block["starts"]])
    return _prefix_sort_spec(3, _sampled_triples)


def _sampled_triples(block: Records) -> list[np.ndarray]:
    return [_to_sample_order(np.arange(len(block["symbols"]) - 2))]


def _split_sample_positions(block: Records) -> list[np.ndarray]:
    """Split suffix starts into sample positions (shift 0) and non-sample positions (shift 1)."""
    is_sampled = block["starts"] % 3 != 0
    return [block["starts"][is_sampled], block["starts"][~is_sampled]]


def _shifted_keys(
    depth: int, block: Records, positions: np.ndarray, shift: int
) -> Table:
    """Build sort keys: the symbols before a sample suffix, its rank, and the remaining symbols."""
    tail = _extract_prefixes(
        depth, block, positions, skipped=shift + 3 * _sample_depth(depth)
    )
    return [
        *_extract_prefixes(shift, block, positions),
        block["ranks"][shift:][positions],
        *tail,
    ]


def _build_merge_records(depth: int, block: Records, positions: np.ndarray) -> Table:
    """Build records of two symbols, the residue, both sample ranks, and the remaining symbols."""
    residue = (positions % 3).astype(np.int8)
    ranks = [block["ranks"][positions + shifts[residue]] for shifts in _SHIFTS.T]
    tail = _extract_prefixes(depth, block, positions, skipped=3 * _sample_depth(depth))
    return [*_extract_prefixes(2, block, positions), residue, *ranks, *tail]


def _to_sample_order(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[1::3], values[2::3]])


def _name_by_value(depth: int, number: int, block: Records) -> Iterator[ShardMessage]:
    padded = np.pad(block["symbols"].astype(np.int32), (0, 2))
    packed_triples = (padded[:-2] * 256 + padded[1:-1]) * 256 + padded[2:]
    return _build_reduced_block(depth, number, block, packed_triples)


def _name_by_rank(
    depth: int, number: int, block: Records, triples: Ranks
) -> Iterator[ShardMessage]:
    return _build_reduced_block(depth, number, block, triples.rank)


def _build_reduced_block(
    depth: int, number: int, block: Records, triple_names: np.ndarray
) -> Iterator[ShardMessage]:
    """Build the next recursion level's block, with a suffix wherever this level needs a rank."""
    needs_rank = np.zeros(len(triple_names), bool)
    for shift in range(3):
        needs_rank[block["starts"] + shift] = True
    triple_names = _to_sample_order(triple_names)
    starts = np.flatnonzero(_to_sample_order(needs_rank))
    ordering = _initial_sort_spec(_sample_depth(depth))
    return _presort(ordering, number, {"symbols": triple_names, "starts": starts})


def _with_sample_ranks(
    merging: SortSpec, first_ranks: np.ndarray, number: int, inbox: Inbox
) -> Iterator[ShardMessage]:
    (block,), (record_mapping,) = inbox["block"], inbox["links"]
    return _presort(
        merging,
        number,
        block | {"ranks": _read_ranks(record_mapping, inbox, first_ranks).rank},
    )


def _presort(ordering: SortSpec, number: int, block: Records) -> Iterator[ShardMessage]:
    """Assign 1-based IDs to a block's distinct records, in sort order within each position group.

    Adds ``record_at`` (record ID per position, or 0 if none) and ``kind_sizes`` (records per group).
    """
    unpacked = _unpack_block(block)
    record_at = np.zeros(len(block["symbols"]), np.int64)
    group_sizes = []
    for group_idx, positions in enumerate(ordering.kinds(block)):
        first_idx, ranks = group_rows(ordering.keys(unpacked, positions, group_idx))
        record_at[positions] = ranks + (1 + sum(group_sizes))
        group_sizes.append(len(first_idx))
    yield ShardMessage(
        number, "block", block | {"record_at": record_at, "kind_sizes": group_sizes}
    )


def _sort(
    blocks: DataFrame, size: int, ordering: SortSpec, shard_records: int
) -> SortedBlocks:
    """Globally sort the records of materialized blocks built by `_presort` with the same spec."""
    num_shards = min(shard_count(size, shard_records), MAX_SHARDS)
    splitters = (
        _compute_splitters(blocks, size, num_shards, ordering) if num_shards > 1 else []
    )
    requests = map_messages(
        blocks, partial(_range_partition_records, ordering, splitters)
    )
    results = store_messages(per_shard([requests], partial(_rank_shard, ordering)))
    shard, count = gather(
        collect_messages(filter_by_kind(results, "distinct")), "shard", "count"
    )
    return SortedBlocks(blocks, results, lengths_to_offsets(np.bincount(shard, count)))


def _table_to_records(records: Table) -> Records:
    return {str(i): column for i, column in enumerate(records)}


def _gather_records(payloads: Sequence[Records]) -> Table:
    """Concatenate record columns, popping them from ``payloads`` to avoid holding two copies."""
    names = [name for name in payloads[0] if name.isdigit()] if payloads else []
    return [
        _downcast_to_int32(np.concatenate([payload.pop(name) for payload in payloads]))
        for name in names
    ]


def _downcast_to_int32(column: np.ndarray) -> np.ndarray:
    return column.astype(np.int32) if column.max(initial=0) < 2**31 else column


def _unpack_block(block: Records) -> Records:
    """Return the block with symbols downcast and any sample ranks scattered to their positions."""
    block = block | {"symbols": _downcast_to_int32(block["symbols"])}
    if "ranks" in block:
        sample_ranks = _downcast_to_int32(block["ranks"])
        ranks = block["ranks"] = np.zeros(len(block["symbols"]), sample_ranks.dtype)
        ranks[1::3], ranks[2::3] = np.split(sample_ranks, [len(ranks[1::3])])
    return block


def _compute_splitters(
    blocks: DataFrame, size: int, shards: int, ordering: SortSpec
) -> Table:
    """Sample ascending boundaries that split the records into at most ``shards`` balanced ranges."""

    def sample_block(number: int, block: Records) -> Iterator[ShardMessage]:
        block = _unpack_block(block)
        rng = np.random.default_rng(number)
        positions = np.concatenate(ordering.kinds(block))
        sample_size = rng.binomial(
            len(positions), min(1, _SAMPLES_PER_SHARD * shards / size)
        )
        if sample_size:
            sampled_positions = rng.choice(positions, sample_size)
            yield ShardMessage(
                number,
                "sample",
                _table_to_records(ordering.records(block, sampled_positions)),
            )

    sample_messages = map_messages(
        drop_payload_columns(blocks, "record_at"), sample_block
    )
    sample = _gather_records(collect_messages(sample_messages))
    if not sample:
        return []
    distinct_idx = np.unique(ordering.rank(sample), return_index=True)[1]
    return [
        column[distinct_idx[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]]
        for column in sample
    ]


def _range_partition_records(
    ordering: SortSpec, splitters: Table, number: int, block: Records
) -> Iterator[ShardMessage]:
    """Range-partition a block's distinct records and emit a "ticket" listing each record's shard."""
    block = _unpack_block(block)
    is_duplicate = np.bincount(block["record_at"])[1:] > 1
    position_by_record = np.zeros(1 + len(is_duplicate), np.int64)
    position_by_record[block["record_at"]] = np.arange(len(block["record_at"]))
    record_positions = position_by_record[1:]
    shard_ids = []
    for sorted_positions in np.split(
        record_positions, np.cumsum(block["kind_sizes"])[:-1]
    ):
        offsets = _find_split_offsets(ordering, splitters, block, sorted_positions)
        shard_ids.append(
            lengths_to_segment_ids(
                np.diff(offsets, prepend=0, append=len(sorted_positions))
            )
        )
    records = _table_to_records(ordering.records(block, record_positions))
    shard_ids = np.hstack(shard_ids)
    yield from partition_records(
        "records", shard_ids, sender=number, twice=is_duplicate, **records
    )
    yield ShardMessage(number, "ticket", {"shards": shard_ids})


def _find_split_offsets(
    ordering: SortSpec, splitters: Table, block: Records, sorted_positions: np.ndarray
) -> np.ndarray:
    """Count the ``sorted_positions`` that sort before each splitter, using binary search."""
    offsets = np.zeros(len(splitters[0]) if splitters else 0, np.int64)
    for power in reversed(
        range(len(sorted_positions).bit_length() if len(offsets) else 0)
    ):
        probes = np.minimum(offsets + 2**power, len(sorted_positions))
        combined = map(
            np.concatenate,
            zip(ordering.records(block, sorted_positions[probes - 1]), splitters),
        )
        offsets = np.where(
            np.less(*np.split(ordering.rank(list(combined)), 2)), probes, offsets
        )
    return offsets


def _rank_shard(ordering: SortSpec, shard: int, inbox: Inbox) -> Iterator[ShardMessage]:
    """Rank one range partition, flag duplicate records, and respond to the source blocks."""
    for routing in inbox.pop("ticket", []):
        yield ShardMessage(shard, "ticket", routing)
    if requests := inbox["records"]:
        ranks, (is_local_duplicate,) = ordering.rank(_gather_records(requests)), gather(
            requests, "twice"
        )
        is_duplicate = (np.bincount(ranks) > 1)[ranks] | is_local_duplicate
        yield from send_responses(
            "ranks", shard, requests, "twice", rank=ranks, shared=is_duplicate
        )
        yield ShardMessage(
            shard, "distinct", {"shard": [shard], "count": [ranks.max() + 1]}
        )


def _read_ranks(block: Records, inbox: Inbox, first_ranks: np.ndarray) -> Ranks:
    """Resolve global ranks, popping the responses from ``inbox`` and ``record_at`` from ``block``."""
    (routing,), record_at = inbox.pop("ticket"), block.pop("record_at")
    responses = gather_responses(inbox.pop("ranks"), routing["shards"])
    rank = np.append(0, responses["rank"] + first_ranks[routing["shards"]])
    is_duplicate = np.append(False, responses["shared"] > 0)
    return Ranks(rank[record_at], is_duplicate[record_at])
