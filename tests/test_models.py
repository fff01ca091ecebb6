"""Validate models against NumPy reference solutions and holdout views."""

import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_event,
    run_checks_concurrently,
    run_sql,
    create_adversarial_session,
    write_tables,
)
from viewmill.catalog import get_package_queries
from viewmill.models import queries
from viewmill.models.alternation import fit_latent_vectors
from viewmill.models.effects import fit_joint_effects
from viewmill.models.factors import FactorModel, FactorSettings
from viewmill.operators.views import CATEGORY_COLUMN
from viewmill.session import create_local_dataframe
from viewmill.sql import HOLDOUT, VIEWS, smoothed_probability

PROBABILITIES = ["prob_user_watch", "prob_pc_1_watch", "prob_asset_watch"]
VIEW_KEY = ["event_id", "user_id", "asset_id", "target"]


def table(statement, data_dir):
    return run_sql(statement, data_dir).to_pandas()


def model_inputs(data_dir):
    statement = f"""WITH {VIEWS}
    SELECT 1.0::DOUBLE AS intercept, {smoothed_probability("user_id")} AS prob_user_watch,
           {smoothed_probability("category")} AS prob_pc_1_watch,
           {smoothed_probability("asset_id")} AS prob_asset_watch,
           ln(1 + count(*) OVER (PARTITION BY user_id)) AS user_vv,
           ln(1 + count(*) OVER (PARTITION BY asset_id)) AS asset_vv, target
    FROM views"""
    features = table(statement, data_dir)
    return features, features.pop("target").to_numpy()


def log_loss(logits, labels):
    return np.mean(np.logaddexp(0, logits) - labels * logits)


def min_log_loss(features, labels):
    """Return the minimum log loss, found by iteratively reweighted least squares."""
    x = features.to_numpy()
    logits = np.zeros(len(labels))
    for _ in range(20):
        p = 1 / (1 + np.exp(-logits))
        sqrt_w = np.sqrt(p * (1 - p))
        logits = (
            x
            @ np.linalg.lstsq(
                x * sqrt_w[:, None], logits * sqrt_w + (labels - p) / sqrt_w
            )[0]
        )
    return log_loss(logits, labels)


def auc(scores, labels):
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


def exact_effects(views):
    """Compute the exact ridge solution from the dense normal equations."""
    one_hot = {
        entity: pd.get_dummies(views[f"{entity}_id"]) for entity in ("user", "asset")
    }
    design = pd.concat(one_hot, axis=1)
    x = design.to_numpy(float)
    prior = views.target.mean()
    effects = np.linalg.solve(
        x.T @ x + 20 * np.eye(x.shape[1]), x.T @ (views.target - prior)
    )
    return dict(zip(design.columns, zip(x.sum(axis=0), prior + effects)))


def assert_effects(result_df, views):
    expected = exact_effects(views)
    for entity, entity_id, *values in result_df.collect():
        assert values == pytest.approx(
            expected.pop((entity, entity_id)), rel=0, abs=1e-5
        )
    assert not expected


def check_strengths_maximise_likelihood(spark, data_dir):
    statement = f"""WITH {VIEWS}
    SELECT entity, count(*) AS n, sum(target)::INT AS s
    FROM entity_views GROUP BY entity, entity_id"""
    groups = table(statement, data_dir)
    prior = groups.s.sum() / groups.n.sum()

    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(counts, m):
        a, b = m * prior, m * (1 - prior)
        return sum(
            log_beta(s + a, n - s + b) - log_beta(a, b)
            for n, s in zip(counts.n, counts.s)
        )

    fitted = queries.fit_smoothing_strength(spark, data_dir).collect()
    assert len(fitted) == 3
    for entity, group_count, strength in fitted:
        counts = groups[groups.entity == entity]
        neighbours = np.clip([strength * 0.99, strength * 1.01], 0.1, 1000)
        candidates = [*neighbours, *np.geomspace(0.1, 1000, 20)]
        assert group_count == len(counts)
        assert (
            log_likelihood(counts, strength)
            >= max(log_likelihood(counts, m) for m in candidates) - 1e-7
        )


def check_effects_match_ridge_solution(spark, data_dir):
    views = table(f"WITH {VIEWS} FROM views", data_dir)
    assert_effects(queries.user_asset_effects(spark, data_dir), views)


def score_holdout(query, spark, data_dir):
    scored_df, holdout = query(spark, data_dir), table(
        f"WITH {HOLDOUT} FROM holdout", data_dir
    )
    assert_same_rows(
        scored_df.select(VIEW_KEY), list(holdout[VIEW_KEY].itertuples(index=False))
    )
    return scored_df.toPandas(), holdout


def check_forest_beats_single_features(spark, data_dir):
    scored, holdout = score_holdout(queries.predict_completion_trees, spark, data_dir)
    assert scored.score.between(0, 1).all()
    if len(holdout) >= 2000:
        best_feature_auc = max(
            auc(holdout[name], holdout.target) for name in PROBABILITIES
        )
        assert auc(scored.score, scored.target) > best_feature_auc


def check_factors_beat_asset_probability(spark, data_dir):
    scored, holdout = score_holdout(queries.completion_factor_model, spark, data_dir)
    assert np.isfinite(scored.score).all()
    assert scored.groupby(["user_id", "asset_id"]).score.nunique().max() == 1
    if len(holdout) >= 2000:
        assert auc(scored.score, scored.target) > auc(
            holdout.prob_asset_watch, holdout.target
        )


def check_users_assigned_to_nearest_cluster(spark, data_dir):
    views = table(f"WITH {VIEWS} FROM views", data_dir)
    top_categories = views.groupby("category").size().nlargest(12).index
    user_category_stats = views.groupby(["user_id", "category"]).target.agg(
        ["sum", "size"]
    )
    totals = user_category_stats.unstack(fill_value=0)
    features = ((totals["sum"] + 20 * views.target.mean()) / (totals["size"] + 20))[
        top_categories
    ]
    result = (
        queries.user_taste_clusters(spark, data_dir).toPandas().set_index("user_id")
    )
    assert len(result) == len(features)

    cluster_ids = result.cluster_id[features.index]
    centroids = features.groupby(cluster_ids).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(8))
    assigned_distances = distances[np.arange(len(features)), cluster_ids]
    assert list(result.distance[features.index]) == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.97


@pytest.fixture(scope="module")
def run_check(request, spark, sample_dir, awkward_dir):
    def run(check, tables):
        if tables == "sample":
            check(spark.newSession(), sample_dir)
        else:
            check(create_adversarial_session(spark), awkward_dir)

    yield from run_checks_concurrently(request, run)


@pytest.fixture(scope="module")
def run_on_few_views(request, spark, tmp_path_factory):
    requests = generate_edge_case_tables()["ranking_requests"][:9]
    holdout_event = make_event(2, event_time="2024-05-02")
    scenarios = {
        "no_views": [],
        "no_history": [holdout_event],
        "one_label": [make_event(1), holdout_event],
    }
    root = tmp_path_factory.mktemp("few_views")
    data_dirs = {
        name: write_tables(root / name, watch_events=events, ranking_requests=requests)
        for name, events in scenarios.items()
    }

    def run(name, tables):
        return get_package_queries("models")[name](
            spark.newSession(), data_dirs[tables]
        ).toPandas()

    yield from run_checks_concurrently(request, run)


@pytest.mark.parametrize(
    "name", ["predict_completion_trees", "completion_factor_model"]
)
def test_holdout_labels_do_not_leak_into_scores(spark, awkward_dir, tmp_path, name):
    def relabel_holdout(row):
        is_holdout = row["event_time"] and row["event_time"] >= datetime(2024, 5, 1)
        return row | {"watch_time": 0.0} if is_holdout else row

    events = map(relabel_holdout, generate_edge_case_tables()["watch_events"])
    score_dfs = [
        get_package_queries("models")[name](spark, data_dir).drop("target").distinct()
        for data_dir in (awkward_dir, write_tables(tmp_path, watch_events=events))
    ]
    assert_same_rows(*score_dfs)


def test_effects_converge_with_bot_traffic_on_one_asset(spark):
    rng = random.Random(1)
    rows = [
        (f"u{rng.randrange(30)}", f"a{rng.randrange(20)}", n % 2) for n in range(600)
    ]
    rows += [("robot", "a0", 1)] * 50_000
    views_df = create_local_dataframe(
        spark, rows, "user_id string, asset_id string, target long"
    )
    assert_effects(
        fit_joint_effects(views_df), pd.DataFrame(rows, columns=views_df.columns)
    )


def test_factor_model_learns_preferences_not_explained_by_category(spark):
    rows = [
        (f"u{u}", f"a{a}", int(u % 2 == a % 2)) for u in range(40) for a in range(40)
    ]
    random.Random(1).shuffle(rows)
    train_df, test_df = (
        create_local_dataframe(
            spark, split, "user_id string, asset_id string, target long"
        )
        for split in (rows[300:], rows[:300])
    )
    single_category_df = train_df.withColumn(CATEGORY_COLUMN, lit("music"))
    model = FactorModel.fit(single_category_df, FactorSettings())
    scored = model.score(test_df).toPandas()
    assert auc(scored.score, scored.target) > 0.95


def test_latent_vector_matches_least_squares_regardless_of_partitioning(no_broadcast):
    rng = random.Random(1)
    pairs = [(f"u{u}", f"a{a}") for u in range(9) for a in range(300 if u == 0 else 20)]
    rows = [(*pair, rng.gauss(0, 1)) for pair in pairs]
    ratings_df = create_local_dataframe(
        no_broadcast, rows, "user_id string, asset_id string, rating double"
    )
    baseline, partitioned = (
        fit_latent_vectors(ratings_df.repartition(n), 3, 0.1, sweeps=1) for n in (1, 7)
    )
    assert_same_rows(baseline[0], partitioned[0])

    asset_vectors = (
        partitioned[1].toPandas().set_index("asset_id").filter(like="latent")
    )
    x = asset_vectors.loc[[asset for _, asset in pairs[:300]]].to_numpy()
    expected = np.linalg.solve(
        x.T @ x + 0.1 * 300 * np.eye(3), x.T @ [row[2] for row in rows[:300]]
    )
    assert partitioned[0].where("user_id = 'u0'").first()[2:] == pytest.approx(expected)


def test_factor_model_uses_category_for_single_view_assets(spark):
    def make_view(user, asset):
        return f"u{user}", f"a{asset}", f"c{asset % 2}", int(user % 2 == asset % 2)

    schema = f"user_id string, asset_id string, {CATEGORY_COLUMN} string, target long"
    train_df = create_local_dataframe(
        spark, [make_view(asset // 40, asset) for asset in range(400)], schema
    )
    test_df = create_local_dataframe(
        spark, [make_view(asset % 9, asset) for asset in range(360, 400)], schema
    )
    scored = (
        FactorModel.fit(train_df, FactorSettings())
        .score(test_df.drop(CATEGORY_COLUMN))
        .toPandas()
    )
    assert auc(scored.score, scored.target) > 0.95
