"""Clusters near-duplicate documents using HyperMinHash LSH and exact Jaccard verification.

Exact duplicates are collapsed to their first document before the search. Documents that share an
LSH band form a bucket, and buckets with the same leader form a candidate group. A group's pairs are
never materialized. Each member is compared with the leader, which finds nearly all connections.
Only groups that still span several components are searched exhaustively. Both passes work in tiles
of bounded size. A tile estimates the similarity of its unconnected pairs from the sketches,
verifies likely matches on the full shingle sets, and emits at most one edge per member.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from viewmill.llm.arrays import run_start_mask, concat_ranges, batch_slices
from viewmill.llm.chunks import Chunk, Columns, binary_array, list_array, map_chunks
from viewmill.llm.components import connected_components
from viewmill.llm.corpus import spread_join, store, select_texts
from viewmill.llm.hyperminhash import (
    BUCKETS,
    Shingles,
    compute_band_keys,
    choose_band_length,
    estimate_jaccard,
)
from viewmill.operators.membership import possibly_among
from viewmill.scratch import release_tables
from viewmill.session import get_shuffle_partitions

_SKETCHES = """
    doc_id long, n_shingles long, n_bytes long, digest binary, registers binary, bands array<long>
"""
_PAIRS_AT_ONCE = 2**15
# Skip verification if a pair's estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5
# When comparing many documents with a few, shrink the larger side's blocks by up to this factor.
_FINER_BLOCKS = 16
_SHARES_PER_PARTITION = 8

# A tile compares its left members with its right ones, or its inner members with each other.
_LEFT, _INNER, _RIGHT = -1, 0, 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their word shingles is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    def reached(self, shared: np.ndarray, union_size: np.ndarray) -> np.ndarray:
        """Check whether ``shared / union_size`` meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator()
        return shared * threshold.denominator >= union_size * threshold.numerator


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = 1024,
    block_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the
    shingle size yields one shingle. A null or blank text has no shingles and never matches. Every
    match is verified exactly; a pair right at the threshold is missed about once in 100,000 times.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, which is true for the first
    document of each component. A tile holds two blocks, each of about ``block_documents`` documents
    or ``block_bytes`` of text, whichever is less.
    """
    texts = select_texts(docs)
    sketches = store(
        map_chunks(texts, partial(_compute_sketches, similarity), _SKETCHES)
    )
    non_empty = sketches.filter(col("n_shingles") > 0)
    exact_duplicates = store(_find_exact_duplicates(non_empty))
    min_weight = lit(-(-block_bytes // block_documents))
    weight = least(greatest("n_bytes", min_weight), lit(block_bytes))
    groups = _build_candidate_groups(
        non_empty.join(exact_duplicates, "doc_id", "left_anti").withColumn(
            "weight", weight
        )
    )
    candidates = _load_candidate_docs(groups, texts, sketches.drop("n_bytes", "digest"))

    is_leader = col("doc_id") == col("leader")
    all_bands_mask = lit(-1).cast("long")
    initial_columns = {
        "party": is_leader,
        "component": col("doc_id"),
        "led_bands": all_bands_mask,
    }
    leader_edges = _search(
        _build_comparison_tiles(groups.withColumns(initial_columns), block_bytes),
        candidates,
        similarity,
    )
    initial_roots = connected_components(leader_edges)

    members = _with_component(groups.filter(~is_leader), initial_roots).withColumn(
        "party", col("component")
    )
    member_edges = _search(
        _build_comparison_tiles(members, block_bytes), candidates, similarity
    )
    roots = connected_components(
        initial_roots.union(member_edges).union(exact_duplicates)
    )

    result = _with_component(sketches, roots).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        (col("component") == col("doc_id")).alias("kept"),
    )
    result = store(result)
    release_tables(
        sketches,
        exact_duplicates,
        groups,
        candidates,
        leader_edges,
        initial_roots,
        member_edges,
        roots,
    )
    return result


def _compute_sketches(similarity: SimilarityConfig, chunk: Chunk) -> Iterator[Columns]:
    shingles = Shingles.of(chunk, similarity.shingle_words)
    registers = shingles.registers()
    bands = compute_band_keys(registers, choose_band_length(similarity.threshold))
    row_bounds = np.arange(len(chunk) + 1)
    yield {
        "doc_id": chunk["doc_id"],
        "n_shingles": shingles.sizes,
        "n_bytes": np.diff(chunk.offsets),
        "digest": [sha256(text).digest() for text in chunk["text"]],
        "registers": binary_array(
            registers.ravel(), row_bounds * BUCKETS * registers.itemsize
        ),
        "bands": list_array(bands.ravel(), row_bounds * bands.shape[1]),
    }


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return each exact duplicate's ``doc_id`` and the smallest id with that text as ``first``."""
    digests = sketches.select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicates = spread_join(digests, groups.filter(col("n") > 1), "digest", "doc_id")
    return duplicates.filter(col("doc_id") != col("first")).select("doc_id", "first")


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Materialize the members of each ``leader``'s group, itself included, with their ``weight``.

    Leaders are chosen by hash, so a bucket's leader is likely to belong to its largest cluster.
    ``led_bands`` is a bitmask of the bands, modulo 64, in which a document has this leader.
    """
    entries = sketches.select(
        "doc_id", "weight", posexplode("bands").alias("band", "bucket")
    )
    leader = min_by("doc_id", xxhash64("doc_id")).alias("leader")
    buckets = entries.groupBy("bucket").agg(leader, F.count("*").alias("size"))
    shared_buckets = store(buckets.filter(col("size") > 1).drop("size"))
    entries = possibly_among(
        entries, shared_buckets, ["bucket"], shared_buckets.count()
    )
    members = spread_join(entries, shared_buckets, "bucket", "doc_id").groupBy(
        "leader", "doc_id", "weight"
    )
    groups = store(
        members.agg(bit_or(expr("shiftleft(1L, band % 64)")).alias("led_bands"))
    )
    release_tables(shared_buckets)
    return groups


def _load_candidate_docs(
    groups: DataFrame, texts: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Materialize each candidate's text and sketch, prefiltering to reduce the shuffle."""
    count = groups.count()
    texts, sketches = (
        possibly_among(df, groups, ["doc_id"], count) for df in (texts, sketches)
    )
    return store(texts.join(sketches, "doc_id").join(groups, "doc_id", "left_semi"))


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id"))


def _build_comparison_tiles(groups: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles covering every pair in a candidate group whose ``party`` values differ.

    The party with the largest total weight and the remaining documents are split into blocks
    separately. Only the latter blocks are compared with all others, so the cost of a large cluster
    of near duplicates is linear in its size.
    """
    main_weight = F.max("weight")
    rest_weight = F.sum("weight") - F.max("weight")
    min_bytes = lit(block_bytes / _FINER_BLOCKS)
    max_bytes = lit(block_bytes)
    main_blocks = F.round(
        main_weight / least(greatest(rest_weight, min_bytes), max_bytes)
    )
    block_plans = (
        groups.groupBy("leader", "party")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(
            F.count("*").alias("parties"),
            max_by("party", struct("weight", "party")).alias("main"),
            greatest(main_blocks.cast("long"), lit(1)).alias("main_blocks"),
            ceil(rest_weight / block_bytes).alias("rest_blocks"),
        )
        .filter(col("parties") > 1)
    )
    is_main = col("party") == col("main")
    member_hash = xxhash64("leader", "doc_id")
    n_main = col("main_blocks")
    n_rest = col("rest_blocks")
    block = when(is_main, n_rest + pmod(member_hash, n_main)).otherwise(
        pmod(member_hash, n_rest)
    )
    first_partner = when(~is_main & (col("parties") == 2), n_rest).otherwise(0)
    last_partner = when(is_main, n_rest).otherwise(n_rest + n_main) - 1
    tile = xxhash64("leader", least("block", "partner"), greatest("block", "partner"))
    side = signum(col("block") - col("partner")).cast("int")
    return (
        spread_join(groups, block_plans, "leader", "doc_id")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(first_partner, last_partner)))
        .select(
            tile.alias("tile"), side.alias("side"), "doc_id", "led_bands", "component"
        )
    )


def _search(
    tiles: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the candidates in each tile and materialize the edges found between components.

    Tiles are hash-partitioned by ``share``, so a text is shuffled only once per share that uses it.
    """
    n_shares = _SHARES_PER_PARTITION * get_shuffle_partitions(tiles.sparkSession)
    sorted_members = (
        tiles.groupBy("doc_id", pmod("tile", lit(n_shares)).alias("share"))
        .agg(
            collect_list(struct("tile", "side", "led_bands", "component")).alias(
                "seats"
            )
        )
        .join(suspects, "doc_id")
        .repartition("share")
        .select(*suspects.columns, inline("seats"))
        .sortWithinPartitions("tile", "side", "doc_id")
    )
    verify_pairs = partial(_verify_candidate_pairs, similarity)
    return store(
        map_chunks(
            sorted_members, verify_pairs, "one long, other long", together="tile"
        )
    )


def _verify_candidate_pairs(
    similarity: SimilarityConfig, chunk: Chunk
) -> Iterator[Columns]:
    """Verify candidate pairs by exact Jaccard similarity, skipping those already connected."""
    _, first_rows, row_to_doc = np.unique(
        chunk["doc_id"], return_index=True, return_inverse=True
    )
    components, labels = np.unique(chunk["component"][first_rows], return_inverse=True)
    shingles = Shingles.of(
        Chunk.of(chunk.rows.take(first_rows)), similarity.shingle_words
    )
    shingle_ids = shingles.names()
    offsets = shingles.offsets
    sizes = shingles.sizes
    in_doc = np.zeros(len(shingle_ids), bool)
    edges = []

    for left, right in _generate_candidate_pairs(similarity, chunk):
        run_starts = np.flatnonzero(run_start_mask(left))
        for doc, candidates in zip(
            row_to_doc[left[run_starts]], np.split(row_to_doc[right], run_starts[1:])
        ):
            candidates = candidates[labels[candidates] != labels[doc]]
            if not len(candidates):
                continue
            doc_shingles = shingle_ids[offsets[doc] : offsets[doc + 1]]
            in_doc[doc_shingles] = True
            hits = in_doc[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_doc[doc_shingles] = False
            shared = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            matches = candidates[
                similarity.reached(shared, sizes[doc] + sizes[candidates] - shared)
            ]
            for match_label in set(labels[matches].tolist()):
                edges.append((labels[doc], match_label))
                labels[labels == match_label] = labels[doc]
    yield dict(
        zip(("one", "other"), components[np.array(edges, np.int64).reshape(-1, 2).T])
    )


def _generate_candidate_pairs(
    similarity: SimilarityConfig, chunk: Chunk
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs in each tile that pass the size and sketch filters.

    A pair that occurs in several groups is handled only by the group with its first matching band.
    """
    side = chunk["side"]
    led_bands = chunk["led_bands"]
    component = chunk["component"]
    sizes = chunk["n_shingles"]
    bands = chunk.rows["bands"].flatten().to_numpy().reshape(len(chunk), -1)
    registers = np.frombuffer(b"".join(chunk["registers"]), np.uint16).reshape(
        -1, BUCKETS
    )
    tile = np.cumsum(run_start_mask(chunk["tile"]))
    rows = np.arange(len(chunk))
    first_partner = np.maximum(
        np.searchsorted(3 * tile + side, 3 * tile + _INNER), rows + 1
    )
    pair_counts = np.where(
        side == _RIGHT, 0, np.searchsorted(tile, tile, "right") - first_partner
    )

    threshold = similarity.threshold
    for batch in batch_slices(pair_counts, _PAIRS_AT_ONCE):
        counts = pair_counts[batch]
        pairs = np.stack(
            [
                np.repeat(rows[batch], counts),
                concat_ranges(first_partner[batch], counts),
            ]
        )
        pairs = pairs[:, component[pairs[0]] != component[pairs[1]]]
        pairs = pairs[
            :, similarity.reached(sizes[pairs].min(axis=0), sizes[pairs].max(axis=0))
        ]
        band_matches = np.equal(*bands[pairs])
        owns_pair = (led_bands[pairs[0]] >> band_matches.argmax(axis=1) % 64) & 1 == 1
        pairs = pairs[:, band_matches.any(axis=1) & owns_pair]
        estimate, buckets = estimate_jaccard(*registers[pairs], *sizes[pairs])
        margin = (
            _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / buckets)
            + 1 / buckets
        )
        yield tuple(pairs[:, estimate >= threshold - margin])
