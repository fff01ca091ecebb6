"""User and asset factor vectors whose dot product models user preference.

Completions are modelled in three stages, each fitted to the residuals of the previous one:

1. Bias terms (``offset``) for asset quality and the user's tendency to complete videos.
2. One dimension per top category: the asset's share of views in it and the user's affinity for it.
   Most assets have too few viewers to learn a vector from, and this still personalises their scores.
3. Latent factors from alternating least squares, for preferences that span categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
    zeroifnull,
)

from viewmill.features.entities import most_viewed_categories
from viewmill.functions.smoothing import mean_label
from viewmill.models.alternation import fit_latent_vectors
from viewmill.operators.grid import CELL, pair_grid
from viewmill.operators.joins import Lookup, LookupTable, lookup
from viewmill.operators.totals import group_totals, sum_columns, with_prior
from viewmill.operators.views import CATEGORY_COLUMN, views_before, views_from
from viewmill.scratch import materialize, scratch_scope
from viewmill.settings import SMOOTHING
from viewmill.sinks.parquet import write_table


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters for the factor model.

    Attributes:
        categories: The number of most viewed categories that get their own dimension.
        rank: The number of latent factors.
        penalty: The regularisation strength for the latent factors.
        sweeps: The number of ALS iterations.
    """

    categories: int = 12
    rank: int = 4
    penalty: float = 0.15
    sweeps: int = 5


@dataclass(frozen=True)
class FactorModel:
    """User and asset tables, each with ``views``, ``positives``, ``offset`` and ``vector``."""

    users: DataFrame
    assets: DataFrame

    @classmethod
    def fit(cls, views: DataFrame, settings: FactorSettings) -> FactorModel | None:
        """Fit the model to labelled views, or return None if there are none."""
        totals = with_prior(group_totals(views, "user_id", "asset_id", CATEGORY_COLUMN))
        categories = most_viewed_categories(totals, settings.categories)
        if not categories:
            return None
        pairs = totals.withColumn(
            "surplus", col("positives") - col("views") * col("prior")
        )
        assets, pairs = _fit_asset_effects(pairs, categories)
        users, pairs = _fit_user_effects(pairs, categories)
        rating = (col("surplus") / col("views")).alias("rating")
        ratings = materialize(pairs.select("user_id", "asset_id", rating))
        latent = fit_latent_vectors(
            ratings, settings.rank, settings.penalty, settings.sweeps
        )
        return cls(
            *map(_with_vectors, (users, assets), latent, ("user_id", "asset_id"))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FactorModel:
        """Load a model written by `save`."""
        return cls(
            *(
                spark.read.parquet(f"{folder}/{entity}_vectors")
                for entity in ("user", "asset")
            )
        )

    def save(self, folder: str) -> None:
        """Write the ``user_vectors`` and ``asset_vectors`` tables, overwriting existing ones."""
        write_table(self.users, folder, "user_vectors")
        write_table(self.assets, folder, "asset_vectors")

    def score(self, pairs: DataFrame, join: Lookup = lookup) -> DataFrame:
        """Add a ``score`` column to user-asset pairs. Unseen ids contribute zero."""
        num_dims = len(self.users.first().vector)

        def build_lookup(table: DataFrame, entity: str) -> LookupTable:
            factor_cols = [
                f"vector[{dim}] AS {entity}_{dim}" for dim in range(num_dims)
            ]
            flattened = table.selectExpr(
                f"{entity}_id", f"`offset` AS {entity}_offset", *factor_cols
            )
            return LookupTable.measure(flattened, f"{entity}_id")

        dot_product = expr(
            " + ".join(f"user_{dim} * asset_{dim}" for dim in range(num_dims))
        )
        prior = self.assets.agg(mean_label()).scalar()
        score = sum(
            map(zeroifnull, ["user_offset", "asset_offset", dot_product]), prior
        )
        joined = join(
            pairs, build_lookup(self.users, "user"), build_lookup(self.assets, "asset")
        )
        return joined.select(*pairs.columns, score.alias("score"))


def predict_later_views(
    events: DataFrame, cutoff: datetime, model_folder: str, settings: FactorSettings
) -> DataFrame:
    """Train on views before the cutoff, save the model, and score the holdout views.

    If there is no training data, no model is saved and every score is 0.5.
    """
    columns = ["user_id", "asset_id", "target"]
    holdout = materialize(views_from(events, cutoff, "event_id", *columns))
    with scratch_scope(events.sparkSession):
        model = FactorModel.fit(
            views_before(events, cutoff, *columns, CATEGORY_COLUMN), settings
        )
        if model is None:
            return holdout.withColumn("score", lit(0.5))
        model.save(model_folder)
    saved_model = FactorModel.load(events.sparkSession, model_folder)
    with pair_grid(holdout, "user_id", "asset_id") as grid:
        return materialize(saved_model.score(grid.rows, grid.lookup).drop(CELL))


def _fit_asset_effects(
    pairs: DataFrame, categories: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return asset biases and category shares, and the pairs with the bias subtracted."""
    shares = [_sum_for_category(name, "views") / F.sum("views") for name in categories]
    assets = _aggregate_by_id(pairs, "asset_id", shares)
    return assets, materialize(
        _compute_residuals(pairs, assets, "asset_id", col("offset"))
    )


def _fit_user_effects(
    pairs: DataFrame, categories: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return user biases and category affinities, and the pairs with both subtracted."""
    affinities, affinity_cases = [], []
    for dim, name in enumerate(categories):
        views = _sum_for_category(name, "views")
        affinities.append(
            (_sum_for_category(name, "surplus") - views * _offset())
            / (views + SMOOTHING)
        )
        affinity_cases.append(when(col(CATEGORY_COLUMN) == name, col(f"axis_{dim}")))
    users = _aggregate_by_id(pairs, "user_id", affinities)
    fitted_effect = col("offset") + coalesce(*affinity_cases, lit(0.0))
    return users, _compute_residuals(pairs, users, "user_id", fitted_effect)


def _sum_for_category(category: str, value_col: str) -> Column:
    return F.sum(when(col(CATEGORY_COLUMN) == category, col(value_col)).otherwise(0))


def _offset() -> Column:
    return F.sum("surplus") / (F.sum("views") + SMOOTHING)


def _aggregate_by_id(
    pairs: DataFrame, key: str, factor_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate pairs by ``key`` into totals, a bias and category factors."""
    per_category = pairs.groupBy(key, CATEGORY_COLUMN).agg(
        *sum_columns("views", "positives", "surplus"), count("*").alias("count")
    )
    return materialize(
        per_category.groupBy(key).agg(
            *sum_columns("views", "positives", "count"),
            _offset().alias("offset"),
            *(value.alias(f"axis_{dim}") for dim, value in enumerate(factor_exprs)),
        )
    )


def _compute_residuals(
    pairs: DataFrame, ids: DataFrame, key: str, fitted_effect: Column
) -> DataFrame:
    """Subtract the fitted user or asset effect from each pair's ``surplus``, once per view."""
    table = LookupTable.measure(
        ids.drop("views", "positives", "count"), key, demand=ids
    )
    residual = col("surplus") - col("views") * fitted_effect
    return lookup(pairs, table).withColumn("surplus", residual).select(*pairs.columns)


def _with_vectors(ids: DataFrame, latent: DataFrame, key: str) -> DataFrame:
    joined = ids.join(latent.drop("count").hint("merge"), key)
    factor_cols = [
        name for name in joined.columns if name.startswith(("axis_", "latent_"))
    ]
    return joined.select(
        key, "views", "positives", "offset", array(*factor_cols).alias("vector")
    )
