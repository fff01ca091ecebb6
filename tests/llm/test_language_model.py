"""Tests for the hierarchical Pitman-Yor language model and its Gibbs sampler."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    documents,
    edge_case_texts,
    random_text,
    read_column,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from viewmill.llm import queries
from viewmill.llm.pitman_yor import PitmanYor, score_documents
from viewmill.llm.seating import RestaurantParams

RESTAURANT = RestaurantParams(discount=0.7, strength=1.5)
FAST_MODEL = PitmanYor(RESTAURANT, RESTAURANT, burn_in=0, samples=2)
COUNT_COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"


def expected_counts(texts, is_training_doc):
    tokens_by_id = {
        doc_id: [*split_words(text, lower=True), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for n, tokens in tokens_by_id.items()
        if is_training_doc(n)
        for token in tokens
    )
    total = counts.total()

    def laplace_log_prob(tokens):
        return sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )

    return [
        (n, len(seq), sum(t in counts for t in seq), total, laplace_log_prob(seq))
        for n, seq in tokens_by_id.items()
    ]


def exact_table_count_distribution(dishes, base_probs):
    """Return the exact distribution of per-dish table counts in the Chinese restaurant process.

    Enumerates every customer's seating choices.
    """
    probs = Counter({(0,) * len(base_probs): 1.0})
    for num_seated, dish in enumerate(dishes):
        prev_probs, probs = probs, Counter()
        for table_counts, prob in prev_probs.items():
            new_counts = tuple(n + (i == dish) for i, n in enumerate(table_counts))
            new_table_weight = RESTAURANT.strength + RESTAURANT.discount * sum(
                table_counts
            )
            probs[new_counts] += prob * new_table_weight * base_probs[dish]
            existing_table_weight = (
                dishes[:num_seated].count(dish)
                - RESTAURANT.discount * table_counts[dish]
            )
            probs[table_counts] += prob * existing_table_weight
    return {table_counts: prob / probs.total() for table_counts, prob in probs.items()}


def test_gibbs_sampler_converges_to_exact_posterior():
    rng = np.random.default_rng(0)
    num_chains = 40_000
    base_probs = np.array([0.3, 0.1])
    table_counts = np.ones((num_chains, 2), np.int64)
    for _ in range(8):
        weights = np.outer(
            RESTAURANT.draw_openness(table_counts.sum(axis=1), rng), base_probs
        )
        table_counts = RESTAURANT.draw_tables(
            np.tile([5, 3], num_chains), weights.ravel(), rng
        )
        table_counts = table_counts.reshape(-1, 2)
    observed = Counter(map(tuple, table_counts.tolist()))
    for state, prob in exact_table_count_distribution(
        [0] * 5 + [1] * 3, base_probs
    ).items():
        assert observed[state] / num_chains == pytest.approx(prob, abs=0.01)


@pytest.mark.parametrize("weight", [0.01, 1, 30, 1000, 10**6])
def test_draw_tables_matches_exact_mean_and_std_for_large_counts(weight):
    table_counts = np.arange(301)
    log_weights = RESTAURANT.log_seatings(300)[300] + table_counts * math.log(weight)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    std = math.sqrt(probs @ (table_counts - mean) ** 2)
    rng = np.random.default_rng(0)
    samples = RESTAURANT.draw_tables(np.full(9999, 300), np.full(9999, weight), rng)
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.03)


def test_counts_and_base_scores_over_many_shards(no_broadcast):
    texts = {
        n: random_text(n, n, vocabulary=40).replace("w1", "W1") for n in range(60)
    } | edge_case_texts()
    scores = score_documents(
        documents(no_broadcast, texts), col("doc_id") % 4 != 0, FAST_MODEL, 3000
    )
    assert_same_rows(
        scores.select(*COUNT_COLUMNS),
        expected_counts(texts, lambda doc_id: doc_id % 4 != 0),
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scores.select("score"))
    )


def test_probabilities_sum_to_one_and_depend_on_word_order(spark):
    train_texts = ["a b"] * 30 + ["b"] * 5 + [""] * 200
    eval_texts = [
        " ".join(w) for n in range(8) for w in product(["a", "b", "unknown"], repeat=n)
    ]
    docs = documents(
        spark, dict(enumerate([*train_texts, *eval_texts], -len(train_texts)))
    )
    scores = score_documents(docs, col("doc_id") < 0, FAST_MODEL, shard_records=1500)
    scores_by_id = dict(collect_rows(scores.select("doc_id", "score")))
    probs = {text: 10 ** scores_by_id[doc_id] for doc_id, text in enumerate(eval_texts)}
    assert 0.999 < sum(probs.values()) <= 1
    assert probs["a b"] > 100 * probs["b a"]


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_documents(
        documents(spark, {1: "a b", 2: None}), lit(None), FAST_MODEL
    )
    assert_same_rows(
        untrained_scores, [(1, 3, 0, 0, 0.0, 0.0, 1.0), (2, 1, 0, 0, 0.0, 0.0, 1.0)]
    )
    assert collect_rows(score_documents(documents(spark, {}), model=FAST_MODEL)) == []


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir)
    texts = read_column(sample_dir, "documents", "text")
    expected = expected_counts(
        texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    assert_same_rows(scores.select(*COUNT_COLUMNS), expected)
    model_score, baseline_score = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert model_score > baseline_score
