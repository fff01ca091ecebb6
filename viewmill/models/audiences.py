"""Audience segmentation: cluster users by completion probability in the top categories."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    when,
)

from viewmill.features.entities import most_viewed_categories
from viewmill.operators.totals import group_totals, watch_probability, with_prior
from viewmill.operators.views import CATEGORY_COLUMN, select_views
from viewmill.scratch import materialize

MAIN_CATEGORIES = 12
NUM_CLUSTERS = 8
# Minimum fraction of users that must be assigned to their nearest centroid.
CONVERGED_FRACTION = 0.99
_MAX_ATTEMPTS = 6
_INITIAL_ITERATIONS = 25


def build_preference_vectors(
    events: DataFrame, num_categories: int = MAIN_CATEGORIES
) -> DataFrame:
    """Pivot user watch probabilities into one column per top category, defaulting to the prior."""
    views = select_views(events, "user_id", CATEGORY_COLUMN, "target")
    pairs = with_prior(group_totals(views, "user_id", CATEGORY_COLUMN))
    preferences = [
        coalesce(F.max(when(col(CATEGORY_COLUMN) == name, col("prob"))), F.max("prior"))
        for name in most_viewed_categories(pairs, num_categories)
    ]
    if not preferences:
        return pairs.select("user_id")
    feature_cols = [
        preference.alias(f"taste_{i}") for i, preference in enumerate(preferences)
    ]
    return (
        pairs.withColumn("prob", watch_probability())
        .groupBy("user_id")
        .agg(*feature_cols)
    )


def cluster_users(
    preferences: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each user's k-means ``cluster_id`` and ``distance`` to that cluster's centroid.

    Retries with more initialisation steps and iterations until as many clusters as the data allows
    are non-empty and `CONVERGED_FRACTION` of users are assigned to their nearest centroid.

    Raises:
        ArithmeticError: No attempt met both criteria.
    """
    feature_cols = preferences.drop("user_id").columns
    if not feature_cols:
        return preferences.withColumns(
            {"cluster_id": lit(0).cast("long"), "distance": lit(0.0)}
        )
    preferences = materialize(preferences)
    vectors = preferences.withColumn("features", array_to_vector(array(*feature_cols)))
    kmeans = KMeans(k=num_clusters, tol=1e-5, predictionCol="cluster_id")
    for attempt in range(_MAX_ATTEMPTS):
        params = {
            "initSteps": 2 + attempt * num_clusters,
            "maxIter": _INITIAL_ITERATIONS * 2**attempt,
        }
        assigned = (
            kmeans.setParams(seed=attempt, **params).fit(vectors).transform(vectors)
        )
        distances = _distances_to_centroids(assigned, feature_cols)
        assigned_distance = coalesce(
            *(when(col("cluster_id") == n, d) for n, d in distances.items())
        )
        is_nearest = assigned_distance <= array_min(array(*distances.values()))
        (nearest_fraction,) = assigned.agg(avg(is_nearest.cast("double"))).first()
        num_nonempty = len(distances)
        has_all_clusters = (
            num_nonempty == num_clusters
            or num_nonempty == preferences.select(*feature_cols).distinct().count()
        )
        if has_all_clusters and nearest_fraction >= CONVERGED_FRACTION:
            cluster_id = col("cluster_id").cast("long")
            return assigned.select(
                "user_id", cluster_id, assigned_distance.alias("distance")
            )
    raise ArithmeticError(
        f"k-means found no {num_clusters} settled audiences in {_MAX_ATTEMPTS} attempts"
    )


def _distances_to_centroids(
    assigned: DataFrame, feature_cols: Sequence[str]
) -> dict[int, Column]:
    """Map each non-empty cluster to an expression for the Euclidean distance to its centroid."""
    distances = {}
    for cluster, *centroid in (
        assigned.groupBy("cluster_id").avg(*feature_cols).collect()
    ):
        squared_diffs = (
            f"pow({name} - double('{value!r}'), 2)"
            for name, value in zip(feature_cols, centroid)
        )
        distances[cluster] = sqrt(expr(" + ".join(squared_diffs)))
    return distances
