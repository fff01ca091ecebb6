"""Tests for the quality classifier and the language identifier."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import documents, edge_case_texts, random_text, read_column
from tests.support import collect_rows
from viewmill.llm import queries
from viewmill.llm.attention import GatedAttention
from viewmill.llm.language import fit_language_model, identify_languages
from viewmill.llm.quality import fit_quality_model, score_quality
from viewmill.session import create_local_dataframe

LABELS_SCHEMA = "doc_id long, label int"
LABELLED_TEXTS_SCHEMA = "doc_id long, text string, lang string"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sizes = np.array([1, 4, 2])
    labels = np.array([1, 0, 1])
    vectors = rng.normal(size=(7, 5))
    model = GatedAttention.fit(vectors, sizes, labels, steps=40, hidden=6)

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.predict(vectors, sizes)[0])).mean()

    for name, gradient in model.gradients(vectors, sizes, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        base_loss = compute_loss()
        model.weights[name] += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-2, abs=1e-14
        ), name
        model.weights[name] -= step


def test_attention_detects_spam_at_end_of_long_text(spark):
    spam = " BUY!!! $$$" * 30
    texts = {
        n: random_text(150, n) + spam * (n % 2) + random_text(n, -n) for n in range(200)
    }
    labels = [(n, 1 - n % 2) for n in texts] + [(3, 0), (4, None), (None, 1), (999, 1)]
    model = fit_quality_model(
        documents(spark, texts), create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )

    held_out = edge_case_texts() | {
        1: random_text(1000, 777),
        2: random_text(1000, 777) + spam,
    }
    scored = {
        row.doc_id: row
        for row in score_quality(documents(spark, held_out), model).collect()
    }
    assert scored.keys() == held_out.keys() and all(
        0 <= row.score <= 1 for row in scored.values()
    )
    assert scored[1].score > 0.5 > scored[2].score
    assert np.argmax(scored[2].attention) == len(scored[2].attention) - 1


def test_quality_scoring_handles_empty_labels_and_empty_input(spark):
    docs = documents(spark, {1: "text", 2: None})
    model = fit_quality_model(docs, create_local_dataframe(spark, [], LABELS_SCHEMA))
    assert sorted(collect_rows(score_quality(docs, model).drop("attention"))) == [
        (1, 0.5),
        (2, 0.5),
    ]
    assert collect_rows(score_quality(documents(spark, {}), model)) == []


def test_quality_recall_on_held_out_documents(spark, sample_dir):
    true_labels = read_column(sample_dir, "labels", "quality")
    held_out = queries.quality_scores(spark, sample_dir).filter("held_out").collect()
    for label in 0, 1:
        predicted = [
            row.predicted for row in held_out if true_labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [
        (1, "the thing with the other thing, schön", "en"),
        (2, "schöne schönes Schönheit und Größe", "de"),
        (3, "unlabelled", None),
        (4, None, "fr"),
        (5, "1234", "es"),
    ]
    return fit_language_model(
        create_local_dataframe(spark, rows, LABELLED_TEXTS_SCHEMA)
    )


def test_word_gains_back_off_only_for_out_of_vocabulary_words(two_languages):
    assert two_languages.languages == ["de", "en"]
    gains = two_languages.word_gains(
        pa.array(["the", "schön", "schöner", "ßqß", "数据"])
    )
    assert gains[0] == pytest.approx([0, 7 + np.log10(2 / 7)])
    assert np.sign(gains[:, 1] - gains[:, 0]).tolist() == [1, 1, -1, -1, 0]


def test_language_id_handles_edge_case_texts(spark, two_languages):
    texts = edge_case_texts() | {
        1: "12 ?! \u0301",
        2: "数据",
        3: "THE OTHER!",
        4: "ö" * 10**5 + " größer",
    }
    predictions = identify_languages(documents(spark, texts), two_languages)
    predictions = {
        doc_id: (lang, round(score, 2))
        for doc_id, lang, score in collect_rows(predictions)
    }
    assert predictions.keys() == texts.keys()
    assert [predictions[doc_id] for doc_id in (-(2**63), -7, -6, 1)] == [("und", 0)] * 4
    assert [predictions[doc_id] for doc_id in (2, 3, 4)] == [
        ("de", 0.5),
        ("en", 1),
        ("de", 1),
    ]


def test_language_id_handles_untrained_model_and_empty_input(spark, two_languages):
    empty_docs = documents(spark, {}).withColumn("lang", lit("en"))
    predictions = identify_languages(
        documents(spark, {1: "text"}), fit_language_model(empty_docs)
    )
    assert collect_rows(predictions) == [(1, "und", 0)]
    assert collect_rows(identify_languages(empty_docs, two_languages)) == []


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = read_column(sample_dir, "documents", "lang")
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.98
    )
