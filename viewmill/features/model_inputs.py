"""The five serving features, computed from unhashed ids in separate fit and transform steps."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewmill.operators.encoding import KeyStatistics
from viewmill.operators.hashing import with_hashes
from viewmill.operators.joins import Lookup, lookup
from viewmill.operators.views import (
    CATEGORY_COLUMN,
    select_views,
    views_before,
    views_from,
)
from viewmill.scratch import materialize
from viewmill.settings import SMOOTHING

# Map each feature name to the key column it encodes.
PROBABILITIES = {
    "prob_user_watch": "user_id",
    "prob_pc_1_watch": CATEGORY_COLUMN,
    "prob_asset_watch": "asset_id",
}
COUNTS = {"asset_vv": "asset_id", "user_vv": "user_id"}
FEATURES = (*PROBABILITIES, *COUNTS)
FEATURE_KEYS = tuple(PROBABILITIES.values())
FOLDS = 5


def fit_statistics(views: DataFrame, scope: Sequence[str] = ()) -> KeyStatistics:
    """Fit user, category and asset statistics on labelled views."""
    return KeyStatistics.fit(views, FEATURE_KEYS, scope=scope)


def add_features(
    df: DataFrame, statistics: KeyStatistics, smoothing: float = SMOOTHING
) -> DataFrame:
    """Add the five features. Unseen ids get the prior and a count of 0."""
    return statistics.encode(df, PROBABILITIES, COUNTS, smoothing)


def fit_transform_views(events: DataFrame) -> tuple[DataFrame, KeyStatistics]:
    """Fit on all views and return their features and label, along with the fitted statistics."""
    views = materialize(select_views(events, *FEATURE_KEYS, "target"))
    statistics = fit_statistics(views)
    return add_features(views, statistics).select(*FEATURES, "target"), statistics


def with_fold(views: DataFrame) -> DataFrame:
    """Assign each view a ``fold`` by hashing its event id.

    Versions of the same event usually share a label, so keeping them in one fold avoids leakage.
    """
    hashed = with_hashes(views, {"fold": "event_id"})
    return hashed.withColumn("fold", col("fold") % FOLDS)


def out_of_fold_features(
    views: DataFrame, smoothing: float = SMOOTHING, join: Lookup = lookup
) -> tuple[DataFrame, KeyStatistics]:
    """Compute out-of-fold training features for materialized `with_fold` output.

    Leaking a view's own label into its features would make the model overfit to them.
    Counts are rescaled to the size of the full dataset. Also returns the statistics over all
    folds, which should be used for serving.
    """
    fold_statistics = fit_statistics(views, ["fold"])
    encoded = add_features(
        views, replace(fold_statistics.out_of_fold("fold"), join=join), smoothing
    )
    scaled_counts = {name: col(name) * FOLDS / (FOLDS - 1) for name in COUNTS}
    return encoded.withColumns(scaled_counts), fold_statistics.without_scope()


def encode_after_cutoff(
    events: DataFrame, cutoff: datetime, statistics_path: str
) -> DataFrame:
    """Fit and save statistics on views before the cutoff, then use them to encode later views."""
    fit_statistics(views_before(events, cutoff, *FEATURE_KEYS, "target")).save(
        statistics_path
    )
    statistics = KeyStatistics.load(events.sparkSession, statistics_path)
    holdout = materialize(
        views_from(events, cutoff, "event_id", *FEATURE_KEYS, "target")
    )
    return add_features(holdout, statistics).select(
        "event_id", "user_id", "asset_id", *FEATURES, "target"
    )
