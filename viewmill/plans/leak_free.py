"""Training tables without target leakage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewmill.features.history import SERVED_FEATURES, add_served_features
from viewmill.features.model_inputs import (
    FEATURE_KEYS,
    FEATURES,
    out_of_fold_features,
    with_fold,
)
from viewmill.functions.categories import fill_unknown
from viewmill.functions.times import refresh_number
from viewmill.operators.views import select_views
from viewmill.scratch import materialize
from viewmill.serving.outcomes import STAGES


def build_out_of_fold_rows(events: DataFrame) -> DataFrame:
    """Return one row per view with its fold, five out-of-fold features and label."""
    views = materialize(
        with_fold(select_views(events, "event_id", *FEATURE_KEYS, "target"))
    )
    encoded, _ = out_of_fold_features(views)
    return encoded.select("event_id", *FEATURE_KEYS, "fold", *FEATURES, "target")


def with_served_features(impressions: DataFrame, events: DataFrame) -> DataFrame:
    """Add point-in-time features to the output of `compute_impression_outcomes`.

    Each impression gets the features from the last refresh before its request.
    """
    with_refresh_number = impressions.withColumns(
        {
            "user_id": fill_unknown("user_id"),
            "moment": refresh_number(col("requested_at")),
        }
    )
    materialized = materialize(with_refresh_number.drop("requested_at"))
    return add_served_features(materialized, events).select(
        "request_id", "position", "user_id", "asset_id", *SERVED_FEATURES, *STAGES
    )
