"""Tests for what the models write, shuffle and broadcast in their iterative steps."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import make_event, make_input_df, physical_plan
from viewmill.models.effects import fit_joint_effects
from viewmill.models.factors import FactorSettings, predict_later_views


@pytest.fixture
def writes(monkeypatch):
    """Capture the columns and physical plan of each Parquet write during a test."""
    captured_writes = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        captured_writes.append((writer._df.columns, physical_plan(writer._df)))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return captured_writes


def find_id_joins(writes, column):
    """Return the user or asset ID joins in the plans of written tables containing ``column``."""
    plans = "\n".join(plan for columns, plan in writes if column in columns)
    return re.findall(r"\w+Join \[[^\]]*(?:user_id|asset_id)", plans)


def test_factor_vectors_are_not_broadcast_when_solving_saving_or_scoring(
    spark, writes, tmp_path
):
    rows = [
        make_event(
            n,
            user_id=f"u{n % 7}",
            asset_id=f"a{n % 5}",
            event_time=datetime(2024, 1 + n % 2, 1),
        )
        for n in range(70)
    ]
    events_df = make_input_df(spark, "watch_events", rows)
    settings = FactorSettings(rank=1, sweeps=1)
    assert (
        predict_later_views(
            events_df, datetime(2024, 2, 1), str(tmp_path), settings
        ).count()
        == 35
    )
    for column in "latent_0", "vector", "score":
        joins = find_id_joins(writes, column)
        assert joins and not any("Broadcast" in join for join in joins)


def test_joint_effects_iterations_do_not_broadcast_vectors(spark, writes):
    views_df = spark.range(60).selectExpr(
        "id % 7 user_id", "id % 2 asset_id", "int(id > 20) target"
    )
    assert fit_joint_effects(views_df).count() == 7 + 2
    joins = find_id_joins(writes, "image")
    assert joins and not any("Broadcast" in join for join in joins)
