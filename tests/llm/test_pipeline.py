"""Tests for the pipeline stages from raw documents to packed sequences, using synthetic text."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    replace_random_words,
    random_text,
)
from viewmill.llm.corpus import store
from viewmill.sources.tables import read_raw


def write_data_dir(data_dir, rows, lang="en"):
    columns = {
        "text": pa.array([text for _, text in rows], pa.string()),
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        **{
            name: pa.array([lang] * len(rows), pa.string())
            for name in ["lang", *CONFLICTING_COLUMN_NAMES]
        },
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [random_text(30, 9)]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_filters_expected_documents(spark, tmp_path):
    article = random_text(300, seed=1)
    rows = [
        (1, article),
        (1, article),
        (2, random_text(4000, 2)),
        (None, "no id"),
        (3, None),
        (4, "1 2"),
    ]
    rows += [
        (5, article.replace(" ", "\n")),
        (6, replace_random_words(article, 2, seed=0)),
    ]
    rows += [
        (
            7,
            f"{random_text(99, 7)} {replace_random_words(random_text(30, 9), 3, seed=0)}",
        )
    ]
    data_dir = write_data_dir(tmp_path, rows)
    docs_df = read_raw(spark, data_dir, "documents")
    expected_ids_by_stage = [[1, 2, 5, 6, 7], [1, 2, 6, 7], [1, 2, 7], [1, 2]]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        filtered_df = store(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert sorted(row.doc_id for row in filtered_df.collect()) == expected_ids, name
        docs_df = filtered_df
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert {row.doc_id for row in packed_df.collect()} == {1, 2}


@pytest.mark.parametrize(
    ("rows", "packed"), [([], []), ([(1, "word"), (2, ""), (3, "word")], [1])]
)
def test_pipeline_handles_empty_input_and_null_languages(spark, tmp_path, rows, packed):
    result_df = corpus_pipeline.run(spark, write_data_dir(tmp_path, rows, lang=None))
    assert [row.doc_id for row in result_df.collect()] == packed
