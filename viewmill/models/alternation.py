"""Alternating least squares (ALS) using aggregations, so no id is confined to a single task.

Each id's factor vector solves normal equations whose entries are sums over its ratings. Every task
computes partial sums, so the vector of an asset with a billion viewers is as exact as any other,
regardless of partitioning. The user-asset pairs stay on a `PairGrid`, and each iteration's vectors
are sent to them directly between executors.
"""

from dataclasses import replace
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, xxhash64

from viewmill.operators.grid import PairGrid, pair_grid
from viewmill.operators.joins import LookupTable
from viewmill.scratch import release_tables


def fit_latent_vectors(
    ratings: DataFrame, rank: int, penalty: float, sweeps: int
) -> tuple[DataFrame, DataFrame]:
    """Fit user and asset factors to materialized ``user_id``, ``asset_id`` and ``rating`` rows.

    Both results have columns ``latent_0``, ``latent_1``, etc. and a rating ``count``, which scales
    the penalty. Asset factors are initialised from a hash of the asset id.
    """
    initial_factors = [
        (xxhash64("asset_id", lit(dim)) / 2.0**63 * (3 / rank) ** 0.5).alias(
            f"latent_{dim}"
        )
        for dim in range(rank)
    ]
    assets = LookupTable.store(
        ratings.groupBy("asset_id").count().select("*", *initial_factors), "asset_id"
    )
    with pair_grid(ratings, "user_id", "asset_id") as grid:
        users = _solve_least_squares(grid, assets, "user_id", rank, penalty)
        for _ in range(sweeps):
            release_tables(assets.rows)
            assets = _solve_least_squares(grid, users, "asset_id", rank, penalty)
            release_tables(users.rows)
            users = _solve_least_squares(grid, assets, "user_id", rank, penalty)
    return users.rows, assets.rows


def _solve_least_squares(
    ratings: PairGrid, fixed_factors: LookupTable, key: str, rank: int, penalty: float
) -> LookupTable:
    """Solve for one side's factors while holding the other side's fixed."""
    vectors = replace(fixed_factors, rows=fixed_factors.rows.drop("count"))
    terms = [*(f"latent_{dim}" for dim in range(rank)), "rating"]
    upper_indices = [
        index
        for index in combinations_with_replacement(range(rank + 1), 2)
        if index[0] < rank
    ]
    sums = [
        expr(f"sum({terms[i]} * {terms[j]} + {penalty * (i == j)}d) AS m_{i}_{j}")
        for i, j in upper_indices
    ]
    joined = ratings.lookup(ratings.rows, vectors)
    equations = joined.groupBy(key).agg(count("*").alias("count"), *sums)

    # Gaussian elimination on the upper triangle. A positive definite matrix needs no row swaps.
    for pivot in range(rank - 1):
        reduced = {
            f"m_{i}_{j}": expr(
                f"m_{i}_{j} - m_{pivot}_{i} * m_{pivot}_{j} / m_{pivot}_{pivot}"
            )
            for i, j in upper_indices
            if i > pivot
        }
        equations = equations.withColumns(reduced)
    for i in reversed(range(rank)):
        solved_terms = "".join(f" - m_{i}_{j} * latent_{j}" for j in range(i + 1, rank))
        equations = equations.withColumn(
            terms[i], expr(f"(m_{i}_{rank}{solved_terms}) / m_{i}_{i}")
        )
    return LookupTable.store(equations.select(key, "count", *terms[:rank]), key)
