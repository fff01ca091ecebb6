"""Modelling jobs that run on a folder of input tables.

Jobs that save a model take a ``folder`` and overwrite any model in it. The default is a new folder
under ``spark.checkpoint.dir``. Views at or after ``cutoff`` are never used for training.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewmill.models import audiences, effects, factors, strength, trees
from viewmill.operators.views import select_views
from viewmill.scratch import new_scratch_path
from viewmill.settings import HOLDOUT_START
from viewmill.sinks.parquet import write_table
from viewmill.sources.tables import read_events, read_table


def fit_smoothing_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the optimal smoothing strength for users, assets and categories.

    The default of 20 is a heuristic. Returns the maximum-likelihood strength between 0.1 and 1000
    for each entity, or null if it cannot be identified from the data.
    """
    return strength.fit_strengths(read_events(spark, data_dir))


def user_asset_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate watch probabilities that separate asset quality from user bias.

    A view's label is modelled as the prior plus a user effect and an asset effect, fitted jointly
    by ridge regression. Returns one row per user and per asset, with the prior plus its effect.
    """
    views = select_views(read_events(spark, data_dir), "user_id", "asset_id", "target")
    return effects.fit_joint_effects(views)


def predict_completion_trees(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HOLDOUT_START,
    folder: str | None = None,
) -> DataFrame:
    """Train a tree ensemble on views before the cutoff, save it, and score the holdout views.

    Uses duration, hour and weekday in addition to the five features, and can capture interactions
    that the logistic model cannot. Returns one row per holdout view, with a score from 0 to 1.
    """
    folder = folder or new_scratch_path(spark, "forest")
    return trees.predict_later_views(read_events(spark, data_dir), cutoff, folder)


def completion_factor_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HOLDOUT_START,
    folder: str | None = None,
) -> DataFrame:
    """Train user and asset vectors on views before the cutoff and score the holdout views.

    Averages give every user the same asset ranking; the vectors personalise it and are saved as
    tables. Returns one row per holdout view.
    """
    events = read_events(spark, data_dir)
    folder = folder or new_scratch_path(spark, "factors")
    return factors.predict_later_views(events, cutoff, folder, factors.FactorSettings())


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of eight clusters by category preference.

    Users are clustered by their watch probabilities in the twelve most viewed categories.
    ``distance`` is measured to the cluster centroid, so larger values indicate less typical users.
    """
    return audiences.cluster_users(
        audiences.build_preference_vectors(read_events(spark, data_dir))
    )
