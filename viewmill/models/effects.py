"""User and asset effects, estimated jointly by ridge regression.

Given the asset effects, each user's optimal effect is a smoothed mean, so the user terms can be
eliminated. The reduced system for the assets is solved by preconditioned conjugate gradients, using
the Chronopoulos and Gear (1989) variant that needs one pass per iteration. Alternating updates
would be simpler, but converge slowly when a bot and a viral asset account for most of each other's
views.

Every vector is a table with one row per asset; only dot products are collected. The user-asset
pairs stay on a `PairGrid`, and each iteration's vectors are sent to them directly between
executors.
"""

from collections.abc import Iterator
from dataclasses import replace
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from viewmill.operators.grid import PairGrid, pair_grid
from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.totals import group_totals, sum_columns, with_prior
from viewmill.scratch import materialize, release_tables
from viewmill.settings import SMOOTHING

MAX_STEPS = 200
TOLERANCE = 1e-5
RELATIVE_TOLERANCE = 5e-4

_ROUNDING_ERROR = 1e-12


def fit_joint_effects(
    views: DataFrame, penalty: float = SMOOTHING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the view count and ``adjusted_prob`` (prior plus effect) of each user and asset.

    Compared with the exact solution, each result has an absolute error of at most ``tolerance``
    and a relative error of at most `RELATIVE_TOLERANCE`.
    """
    pairs = with_prior(group_totals(views, "user_id", "asset_id"))
    users = _BipartiteSide(pairs, "user", penalty)
    assets = _BipartiteSide(pairs, "asset", penalty)
    edges = materialize(
        lookup(pairs, users.vector(users.totals, col("weight")))
        .withColumn("share", col("views") / col("value"))
        .select("user_id", "asset_id", "views", "share")
    )
    with pair_grid(edges, "user_id", "asset_id") as grid:
        for solution, error_bound in islice(
            _iterate_asset_effects(grid, users, assets), MAX_STEPS
        ):
            if error_bound <= tolerance:
                result = materialize(_build_effect_rows(grid, users, assets, solution))
                (min_abs_prob,) = result.agg(F.min(F.abs("adjusted_prob"))).first()
                tolerance = max(
                    RELATIVE_TOLERANCE * (min_abs_prob or 0), _ROUNDING_ERROR
                )
                if error_bound <= tolerance:
                    release_tables(edges, users.totals, assets.totals, solution)
                    return result
                release_tables(result)
    raise ArithmeticError(f"the effects had not converged after {MAX_STEPS} steps")


class _BipartiteSide:
    """One side of the user-asset graph, with scatter and gather operations over its edges."""

    def __init__(self, pairs: DataFrame, entity: str, penalty: float) -> None:
        self._entity, self._key = entity, f"{entity}_id"
        self.penalty = penalty
        self.totals = materialize(
            pairs.groupBy(self._key, "prior").agg(
                *sum_columns("views"),
                (F.sum("views") + float(penalty)).alias("weight"),
                (F.sum("positives") - F.sum("views") * col("prior")).alias("surplus"),
                count("*").alias("count"),
            )
        )
        # Every vector has the same size and hot keys, so compute these statistics once.
        vector = self.totals.select(self._key, "weight")
        self._shape = LookupTable.measure(vector, self._key, demand=self.totals)

    def vector(self, vertices: DataFrame, value: Column) -> LookupTable:
        """Build a lookup table with one ``value`` per id."""
        return replace(
            self._shape, rows=vertices.select(self._key, value.alias("value"))
        )

    def spread(self, edges: PairGrid, vertices: DataFrame, value: Column) -> DataFrame:
        """Join each id's ``value`` onto its edges."""
        return edges.lookup(edges.rows, self.vector(vertices, value))

    def gather(self, edges: DataFrame, weight_col: str) -> DataFrame:
        """Compute the weighted sum of ``value`` over each id's edges."""
        return edges.groupBy(self._key).agg(
            F.sum(col(weight_col) * col("value")).alias("value")
        )

    def report(self, vertices: DataFrame) -> DataFrame:
        """Project rows with a fitted ``effect`` to the output schema."""
        return vertices.select(
            lit(self._entity).alias("entity"),
            col(self._key).alias("entity_id"),
            "views",
            (col("prior") + col("effect")).alias("adjusted_prob"),
        )


def _iterate_asset_effects(
    edges: PairGrid, users: _BipartiteSide, assets: _BipartiteSide
) -> Iterator[tuple[DataFrame, float]]:
    """Yield the asset totals with their current ``effect`` and an error bound at each iteration.

    The system is diagonally dominant by at least the penalty, so the largest residual divided by
    the penalty bounds every error (Varah, 1975).
    """
    residual = col("residual")
    precond_residual = col("residual") / col("diagonal")
    state = materialized_state = _initial_state(edges, users, assets)
    alpha = prev_residual_dot = None
    while True:
        # Multiply the system matrix by the preconditioned residual: aggregate by user, then asset.
        user_sums = users.gather(assets.spread(edges, state, precond_residual), "share")
        asset_sums = assets.gather(
            users.spread(edges, user_sums, col("value")), "views"
        )
        matvec = col("weight") * precond_residual - col("value")
        joined = state.join(asset_sums.hint("merge"), "asset_id")
        state = materialize(joined.withColumn("image", matvec).drop("value"))
        release_tables(materialized_state)
        materialized_state = state
        max_residual, residual_dot, curvature = state.agg(
            F.max(F.abs(residual)),
            F.sum(residual * precond_residual),
            F.sum(col("image") * precond_residual),
        ).first()
        yield state, (max_residual or 0) / assets.penalty

        beta = residual_dot / prev_residual_dot if prev_residual_dot else 0.0
        alpha = residual_dot / (
            curvature - (beta * residual_dot / alpha if beta else 0.0)
        )
        prev_residual_dot = residual_dot
        direction = precond_residual + beta * col("direction")
        direction_matvec = col("image") + beta * col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "effect": col("effect") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        )


def _initial_state(
    edges: PairGrid, users: _BipartiteSide, assets: _BipartiteSide
) -> DataFrame:
    """Build the initial solver state, with user terms eliminated and asset effects set to zero."""
    user_terms = (
        users.spread(edges, users.totals, col("surplus"))
        .groupBy("asset_id")
        .agg(
            F.sum(col("share") * col("value")).alias("users_surplus"),
            F.sum(col("share") * col("views")).alias("users_weight"),
        )
    )
    return materialize(
        assets.totals.join(user_terms, "asset_id").select(
            *("asset_id", "views", "prior", "weight"),
            (col("weight") - col("users_weight")).alias("diagonal"),
            (col("surplus") - col("users_surplus")).alias("residual"),
            *(
                lit(0.0).alias(name)
                for name in ("effect", "direction", "direction_image")
            ),
        )
    )


def _build_effect_rows(
    edges: PairGrid, users: _BipartiteSide, assets: _BipartiteSide, solution: DataFrame
) -> DataFrame:
    """Derive the user effects from the solved asset effects and return output rows for both."""
    asset_terms = users.gather(assets.spread(edges, solution, col("effect")), "share")
    user_effect = col("surplus") / col("weight") - col("value")
    user_rows = users.totals.join(asset_terms, "user_id").withColumn(
        "effect", user_effect
    )
    return users.report(user_rows).unionByName(assets.report(solution))
