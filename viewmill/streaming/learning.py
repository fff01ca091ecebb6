"""Online ranking model with prequential (test-then-train) evaluation on each refresh's new views.

To prevent data leakage, the features and weights used to score a view come only from earlier
refreshes. Each refresh then applies one Newton step using the Hessian accumulated over all earlier
refreshes, which is equivalent to an extended Kalman filter for logistic regression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    lit,
    log1p,
    try_divide,
    zeroifnull,
)

from viewmill.features.model_inputs import COUNTS, FEATURE_KEYS, FEATURES, PROBABILITIES
from viewmill.functions.smoothing import smoothed_mean
from viewmill.functions.times import refresh_time
from viewmill.models.logistic import LogisticModel, LossSums, Problem, loss_sums
from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.membership import possibly_among
from viewmill.operators.totals import ENTITY_KEY, entity_totals, sum_columns
from viewmill.operators.views import ALL_ENTITIES, ENTITY_COLUMNS, view_column
from viewmill.scratch import materialize
from viewmill.session import create_local_dataframe
from viewmill.sinks.versioned import summed_per
from viewmill.streaming.job import ViewJob

# Fraction of the accumulated Hessian retained at each refresh; the half-life is about a month.
FORGETTING_FACTOR = 0.996
# Tight enough that the scores do not depend on how refreshes are split into batches.
WEIGHT_TOLERANCE = 1e-10

_NUM_COEFFICIENTS = 1 + len(FEATURES)


@dataclass(frozen=True)
class Posterior:
    """Model weights (intercept first) and their precision matrix, ``curvature``."""

    weights: np.ndarray
    curvature: np.ndarray

    @classmethod
    def initial(cls) -> Posterior:
        """Return a weak prior that predicts a completion probability of 0.5 for every view."""
        return cls(np.zeros(_NUM_COEFFICIENTS), np.eye(_NUM_COEFFICIENTS))

    def learn(self, loss: LossSums, eval_weights: np.ndarray) -> Posterior:
        """Return the updated posterior, given a loss evaluated at or near the current weights."""
        curvature = (
            FORGETTING_FACTOR * self.curvature
            + (1 - FORGETTING_FACTOR) * np.eye(_NUM_COEFFICIENTS)
            + loss.hessian
        )
        gradient = loss.gradient + loss.hessian @ (self.weights - eval_weights)
        return Posterior(self.weights - np.linalg.solve(curvature, gradient), curvature)


class OnlineRanker(ViewJob):
    """Scores the views that arrive before each refresh, then trains on them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        next_refresh = (view_column("arrival_period") + 1).alias("refresh")
        super().__init__(spark, folder, [next_refresh, *FEATURE_KEYS, "target"])
        counts_schema = "views bigint, positives bigint"
        self._totals = self._table(
            "totals",
            f"entity string, entity_id string, {counts_schema}",
            summed_per(*ENTITY_KEY),
        )
        self._scores = self._table(
            "scores",
            f"refresh bigint, {counts_schema}, loss double, prior_loss double",
            summed_per("refresh"),
        )
        self._beliefs = self._table(
            "model", "weights array<double>, curvature array<array<double>>"
        )

    def read(self) -> DataFrame:
        """Return each refresh's out-of-sample log loss and that of a prior-only baseline."""
        return self._scores.read().select(
            refresh_time(col("refresh")).alias("refresh_time"),
            "views",
            "positives",
            (col("loss") / col("views")).alias("log_loss"),
            (col("prior_loss") / col("views")).alias("prior_log_loss"),
        )

    def model(self) -> LogisticModel:
        """Return the current model with its mean prequential loss over all views."""
        mean_loss = coalesce(try_divide(F.sum("loss"), F.sum("views")), lit(math.nan))
        (loss,) = self._scores.read().agg(mean_loss).first()
        return LogisticModel.of(FEATURES, self._belief().weights, loss)

    def _process(self, views: DataFrame, batch_id: int) -> None:
        totals = materialize(entity_totals(views, ALL_ENTITIES, ["refresh"]))
        refreshes = self._refreshes(totals, batch_id)
        if not refreshes:
            return
        training_df = materialize(self._encode(views, totals, refreshes, batch_id))
        refresh_numbers = [refresh.number for refresh in refreshes]
        posterior, losses = train_prequential(
            self._belief(batch_id), training_df, refresh_numbers
        )

        scores = [
            (refresh.number, refresh.views, refresh.positives, loss, refresh.prior_loss)
            for refresh, loss in zip(refreshes, losses)
        ]
        state = [(posterior.weights.tolist(), posterior.curvature.tolist())]
        self._totals.add(
            totals.groupBy(*ENTITY_KEY).agg(*sum_columns("views", "positives")),
            batch_id,
        )
        self._scores.add(
            create_local_dataframe(self.spark, scores, self._scores.schema), batch_id
        )
        self._beliefs.replace(
            create_local_dataframe(self.spark, state, self._beliefs.schema), batch_id
        )

    def _belief(self, before: int | None = None) -> Posterior:
        stored = self._beliefs.read(before).first()
        return Posterior(*map(np.array, stored)) if stored else Posterior.initial()

    def _refreshes(self, totals: DataFrame, batch_id: int) -> list[_RefreshStats]:
        """Return the batch's refresh stats in order: normally one, or six per day of backlog."""
        sum_exprs = sum_columns("views", "positives")
        previous_totals = self._scores.read(before=batch_id).agg(*sum_exprs).first()
        views = previous_totals.views or 0
        positives = previous_totals.positives or 0
        refresh_totals = (
            totals.filter(col("entity") == "category")
            .groupBy("refresh")
            .agg(*sum_exprs)
        )
        refreshes = []
        for row in sorted(refresh_totals.collect()):
            # Laplace smoothing: the prior starts at 0.5 and stays strictly between 0 and 1.
            refreshes.append(_RefreshStats(*row, prior=(positives + 1) / (views + 2)))
            views = views + row.views
            positives = positives + row.positives
        return refreshes

    def _encode(
        self,
        views: DataFrame,
        totals: DataFrame,
        refreshes: list[_RefreshStats],
        batch_id: int,
    ) -> DataFrame:
        """Build features from the totals of all earlier refreshes, stored or in this batch."""
        preceding_window = (
            Window.partitionBy(*ENTITY_KEY)
            .orderBy(asc_nulls_first("refresh"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        row_count = totals.count()
        batch_key_filter = partial(
            possibly_among, wanted=totals, keys=ENTITY_KEY, wanted_count=row_count
        )
        cumulative_totals = materialize(
            totals.unionByName(
                self._totals.read(batch_id, batch_key_filter), allowMissingColumns=True
            )
            .select(
                *ENTITY_KEY,
                "refresh",
                col("views").alias("count"),
                *(
                    zeroifnull(F.sum(name).over(preceding_window)).alias(name)
                    for name in ("views", "positives")
                ),
            )
            .dropna(subset="refresh")
        )
        prior_rows = [(refresh.number, refresh.prior) for refresh in refreshes]
        priors = create_local_dataframe(
            self.spark, prior_rows, "refresh long, prior double"
        )
        lookup_tables = [
            LookupTable.measure(priors, "refresh"),
            *(
                _build_entity_lookup(cumulative_totals, entity)
                for entity in ALL_ENTITIES
            ),
        ]
        prior = col("prior")
        probabilities = [
            smoothed_mean(col(f"{key}_positives"), col(f"{key}_views"), prior).alias(
                name
            )
            for name, key in PROBABILITIES.items()
        ]
        counts = [log1p(f"{key}_views").alias(name) for name, key in COUNTS.items()]
        return (
            lookup(views, *lookup_tables)
            .select(col("refresh").alias("group"), "target", *probabilities, *counts)
            .sortWithinPartitions("group")
        )


def train_prequential(
    initial_posterior: Posterior, training_df: DataFrame, groups: Sequence[int]
) -> tuple[Posterior, list[float]]:
    """Score, then train on, each group in order; return the final posterior and per-group losses.

    One scan per group would be slow on a backlog. Instead, a single scan evaluates all groups, each
    at the weights that preceded it in the previous iteration. Groups whose weights have changed are
    then re-evaluated. Weights depend only on earlier groups, so at least one more group converges
    per iteration. In practice a few iterations are enough, and a single group needs only one.
    """
    evaluations: dict[int, tuple[LossSums, np.ndarray]] = {}
    unconverged = dict.fromkeys(groups, initial_posterior.weights)
    posterior = initial_posterior
    while unconverged:
        trials = [
            (Problem(FEATURES, group), weights)
            for group, weights in unconverged.items()
        ]
        evaluations.update(
            zip(unconverged, zip(loss_sums(training_df, trials), unconverged.values()))
        )
        posterior, unconverged = initial_posterior, {}
        for group in groups:
            loss, weights = evaluations[group]
            if np.abs(posterior.weights - weights).max() > WEIGHT_TOLERANCE:
                unconverged[group] = posterior.weights
            posterior = posterior.learn(loss, weights)
    return posterior, [evaluations[group][0].loss for group in groups]


class _RefreshStats(NamedTuple):
    number: int
    views: int
    positives: int
    prior: float

    @property
    def prior_loss(self) -> float:
        negatives = self.views - self.positives
        return -self.positives * math.log(self.prior) - negatives * math.log1p(
            -self.prior
        )


def _build_entity_lookup(cumulative_totals: DataFrame, entity: str) -> LookupTable:
    key = ENTITY_COLUMNS[entity]
    column_mapping = {
        "entity_id": key,
        "views": f"{key}_views",
        "positives": f"{key}_positives",
    }
    entity_df = (
        cumulative_totals.filter(col("entity") == entity)
        .drop("entity")
        .withColumnsRenamed(column_mapping)
    )
    return LookupTable.measure(
        entity_df.drop("count"), key, "refresh", demand=entity_df
    )
