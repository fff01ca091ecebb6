"""Tests for target and count encoding."""

import random

import pytest
from pyspark.ml.feature import TargetEncoder

from tests.support import assert_same_rows
from viewmill.operators.columns import SchemaError
from viewmill.operators.encoding import (
    HELD_OUT,
    KeyStatistics,
    count_encode,
    target_encode,
)
from viewmill.session import create_local_dataframe


def test_target_encoding_matches_mllib(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(12), float(rng.random() < 0.3)) for _ in range(400)]
    df = create_local_dataframe(spark, rows, "key int, target double")
    encoder = TargetEncoder(
        inputCol="key", outputCol="code", labelCol="target", smoothing=20
    )
    assert_same_rows(target_encode(df, "key"), encoder.fit(df).transform(df))


def test_composite_keys_do_not_collide(spark):
    rows = [("a_b", "c", 1), ("a", "b_c", 0), ("a", None, 1), ("a_b", "c", None)]
    df = create_local_dataframe(spark, rows, "x string, y string, clicked int")
    encoded_df = target_encode(df, ("x", "y"), label="clicked", smoothing=0)
    assert encoded_df.columns == ["x", "y", "clicked", "TE_x_y"]
    assert_same_rows(
        encoded_df,
        [(*row, encoding) for row, encoding in zip(rows, [1.0, 0.0, None, 1.0])],
    )


def test_count_encoding_returns_zero_for_null_keys(spark):
    df = create_local_dataframe(spark, [("a",), ("a",), (None,), (None,)], "key string")
    assert_same_rows(
        count_encode(df, "key"), [("a", 2), ("a", 2), (None, 0), (None, 0)]
    )


def test_saved_statistics_encode_unseen_values(spark, tmp_path):
    train_df = create_local_dataframe(
        spark, [("a", 1), ("a", 1), ("b", 0), ("b", 1)], "key string, target int"
    )
    KeyStatistics.fit(train_df, ["key"]).save(f"{tmp_path}/statistics")
    loaded_stats = KeyStatistics.load(spark, f"{tmp_path}/statistics")

    inference_df = create_local_dataframe(spark, [("a",), ("new",)], "key string")
    encoded_df = loaded_stats.encode(inference_df, {"prob": "key"}, {"views": "key"})
    assert_same_rows(encoded_df, [("a", 17 / 22, 2), ("new", 0.75, 0)])
    with pytest.raises(KeyError):
        loaded_stats.encode(inference_df, {"prob": "other"}, {})


def test_out_of_fold_statistics_exclude_current_fold_and_holdout(spark):
    rows = [("a", 0, 1), ("a", 1, 0), ("b", 1, 0), ("a", HELD_OUT, 1)]
    df = create_local_dataframe(spark, rows, "key string, fold int, target int")
    stats = KeyStatistics.fit(df, ["key"], scope=["fold"]).out_of_fold("fold")
    encoded_df = stats.encode(df, {"prob": "key"}, {"views": "key"}, smoothing=0)
    expected = [(0.0, 1), (1.0, 1), (1.0, 0), (0.5, 2)]
    assert_same_rows(
        encoded_df, [row + encodings for row, encodings in zip(rows, expected)]
    )


def test_out_of_fold_prior_includes_keys_missing_from_current_fold(spark):
    rows = [("a", 0, 0), ("b", 1, 1), ("c", 1, 0), ("c", 2, 0), ("d", 2, 0)]
    df = create_local_dataframe(spark, rows, "key string, fold int, target int")
    fold_stats = KeyStatistics.fit(df, ["key"], scope=["fold"])
    encoded_df = fold_stats.out_of_fold("fold").encode(
        df.filter("fold = 0"), {"prob": "key"}, {}
    )
    assert encoded_df.first().prob == 0.25
    assert fold_stats.without_scope().prior == 0.2


def test_column_name_restrictions_apply_only_to_keys(spark):
    df = create_local_dataframe(
        spark, [("a", 5, 1)], "key string, views int, `device.os` int"
    )
    assert_same_rows(count_encode(df, "key"), [("a", 5, 1, 1)])
    with pytest.raises(SchemaError, match="views"):
        count_encode(df, "views")
