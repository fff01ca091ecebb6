"""Random forest model that predicts view completion.

A random forest trains all its trees together with one scan per level, whereas boosting would
rescan the data for every tree.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, hour, lit, weekday, when

from viewmill.features.model_inputs import (
    FEATURE_KEYS,
    FEATURES,
    add_features,
    out_of_fold_features,
    with_fold,
)
from viewmill.functions.labels import is_finite
from viewmill.operators.encoding import KeyStatistics
from viewmill.operators.views import views_before, views_from
from viewmill.scratch import materialize, scratch_scope
from viewmill.sinks.parquet import commit_staged_table, new_staging_path

FOREST_PARAMS = {
    "numTrees": 16,
    "maxDepth": 7,
    "minInstancesPerNode": 40,
    "featureSubsetStrategy": "0.6",
    "seed": 1,
}

# Sentinel for null or non-finite features, so that trees can split on missing values.
_MISSING_VALUE = -1.0


@dataclass(frozen=True)
class ForestModel:
    """A trained random forest and the key statistics used to compute its features."""

    forest: RandomForestRegressionModel
    statistics: KeyStatistics

    @classmethod
    def fit(cls, views: DataFrame) -> ForestModel:
        """Train on materialized `with_fold` output. Each leaf's mean label is a probability."""
        encoded, statistics = out_of_fold_features(views)
        vectors = encoded.select(
            array_to_vector(_build_feature_array()).alias("features"), "target"
        )
        regressor = RandomForestRegressor(
            labelCol="target", predictionCol="score", **FOREST_PARAMS
        )
        return cls(regressor.fit(vectors), statistics)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestModel:
        """Load a model written by `save`."""
        forest = RandomForestRegressionModel.load(f"{path}/forest")
        return cls(forest, KeyStatistics.load(spark, f"{path}/statistics"))

    def save(self, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        self.statistics.save(f"{path}/statistics")
        staging_path = new_staging_path(path)
        self.forest.save(staging_path)
        commit_staged_table(
            self.statistics.totals.sparkSession, staging_path, path, "forest"
        )

    def score(self, views: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1. No label column is required."""
        encoded = add_features(views, self.statistics)
        vectors = encoded.withColumn(
            "features", array_to_vector(_build_feature_array())
        )
        return self.forest.transform(vectors).select(*views.columns, "score")


def predict_later_views(
    events: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on the views before the cutoff, save the model, and score the holdout views.

    If there is no training data, no model is saved and every score is 0.5.
    """
    columns = ["event_id", *FEATURE_KEYS, "video_duration", "event_time", "target"]
    output_columns = ["event_id", "user_id", "asset_id", "target"]
    holdout = materialize(views_from(events, cutoff, *columns))
    with scratch_scope(events.sparkSession):
        history = materialize(
            with_fold(views_before(events, cutoff, *columns)).drop("event_id")
        )
        if history.isEmpty():
            return holdout.select(*output_columns, lit(0.5).alias("score"))
        ForestModel.fit(history).save(model_path)
    return (
        ForestModel.load(events.sparkSession, model_path)
        .score(holdout)
        .select(*output_columns, "score")
    )


def _build_feature_array() -> Column:
    context_features = [
        col("video_duration"),
        hour("event_time"),
        weekday("event_time"),
    ]
    features = [*map(col, FEATURES), *context_features]
    imputed = [
        when(is_finite(value), value).otherwise(_MISSING_VALUE) for value in features
    ]
    return array(*imputed)
