"""Distributed connected components for graphs of any size and topology."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from viewmill.llm.corpus import spread_join, store
from viewmill.llm.parcels import shard_count
from viewmill.scratch import release_tables


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 2**18
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum ID in its component.

    Root nodes have no output row. ``input_edges`` is evaluated multiple times. The algorithm
    alternates large-star and small-star steps (Kiveris et al., SoCC 2014) and converges in a
    logarithmic number of iterations, even for long chains. Each iteration first contracts the
    edges locally within each shard, which eliminates most iterations.
    """
    id_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    shard_id = pmod(
        xxhash64("node", "root"), lit(shard_count(input_edges.count(), edges_per_task))
    )
    previous_tables = []
    while True:
        shards = edges.distinct().withColumn("share", shard_id).groupBy("share")
        contracted = store(
            shards.applyInArrow(_contract, "node long, root long").distinct()
        )
        release_tables(*previous_tables)
        if _is_star_forest(contracted):
            return contracted
        edges = _small_star(_large_star(contracted))
        previous_tables = [contracted]


def _contract(edges: pa.Table) -> pa.Table:
    """Contract each local component into a star rooted at its minimum node ID."""
    endpoint_ids = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, endpoints = np.unique(endpoint_ids, return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = parent != np.arange(len(nodes))
    return pa.table(
        {"node": nodes[non_root_mask], "root": nodes[parent[non_root_mask]]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    sources = edges.select("node", lit(True).alias("points"))
    endpoints = sources.union(edges.select("root", lit(False)))
    is_inner = bool_or("points") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = spread_join(edges, min_neighbours, "root", "node", "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = spread_join(edges, _min_neighbours(edges), "node", "root")
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(source_node.alias("node"), col("least").alias("root"))
