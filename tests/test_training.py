"""Tests for the training table and its feature settings."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests import golden
from tests.support import assert_same_rows, make_event, make_input_df, physical_plan
from viewmill.operators.columns import SchemaError
from viewmill.plans.training import build_training_table, prepare_views
from viewmill.settings import (
    DEFAULT_SETTINGS,
    FeatureSettings,
    SettingsError,
    load_settings,
)
from viewmill.sources.tables import read_events


@pytest.fixture(scope="module")
def events(spark):
    return make_input_df(spark, "watch_events", golden.EVENTS)


def test_training_table_matches_golden_rows(events):
    assert_same_rows(
        build_training_table(events).drop(*golden.HASH_COLUMNS), golden.TRAINING_ROWS
    )


def test_output_is_invariant_to_column_case_column_order_and_string_timestamps(events):
    string_time_df = events.withColumn("event_time", col("event_time").cast("string"))
    reordered_df = string_time_df.select(
        *(col(name).alias(name.title()) for name in events.columns[::-1])
    )
    training_df = build_training_table(reordered_df.repartition(5))
    assert_same_rows(training_df.drop(*golden.HASH_COLUMNS), golden.TRAINING_ROWS)


def test_ids_with_colliding_hashes_share_statistics(spark):
    rows = [
        make_event(1, user_id="u18551"),
        make_event(2, user_id="u86114"),
        make_event(3, user_id="other"),
    ]
    training_df = build_training_table(make_input_df(spark, "watch_events", rows))
    expected = [("u18551", 2), ("u86114", 2), ("other", 1)]
    assert_same_rows(training_df.select("user_id", "user_vv"), expected)


def test_integer_ids_are_cast_to_strings(events):
    int_ids_df, string_ids_df = (
        events.withColumn("user_id", lit(value)) for value in (42, "42")
    )
    assert_same_rows(prepare_views(int_ids_df), prepare_views(string_ids_df))


def test_schema_error_lists_invalid_columns(events):
    invalid_df = events.drop("asset_id").withColumn("watch_time", lit("long"))
    with pytest.raises(
        SchemaError, match="asset_id is missing; watch_time has type string"
    ):
        build_training_table(invalid_df)
    with pytest.raises(SchemaError, match="user_id"):
        build_training_table(events.select("*", lit("x").alias("USER_ID")))


def test_events_are_scanned_once_and_shuffled_once_without_category_lists(
    spark, sample_dir
):
    plan = physical_plan(prepare_views(read_events(spark, sample_dir)))
    (shuffle,) = [line for line in plan.splitlines() if "Exchange" in line]
    assert plan.count("FileScan") == 1
    assert "categories" not in shuffle.lower()
    assert "Python" not in plan


def test_five_encodings_use_three_broadcast_joins(spark, sample_dir):
    plan = physical_plan(build_training_table(read_events(spark, sample_dir)))
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 3


def test_hot_keys_do_not_cause_partition_skew(no_broadcast):
    no_broadcast.conf.set("spark.sql.adaptive.enabled", "false")

    def make_skewed_key(salt):
        bucket = F.abs(F.hash("id", lit(salt)) % 3000)
        return when(bucket < 1000, "hot").otherwise(bucket.cast("string"))

    constant_cols = {name: lit(value) for name, value in make_event(1).items()}
    key_cols = {
        name: make_skewed_key(name)
        for name in ("user_id", "asset_id", "primary_categories")
    }
    events_df = no_broadcast.range(60_000, numPartitions=8).withColumns(
        constant_cols | key_cols
    )
    for key in DEFAULT_SETTINGS.target_encoded:
        overrides = {
            "target_encoded": [key],
            "count_encoded": [],
            "output": [f"TE_{key}"],
        }
        training_df = build_training_table(
            events_df, FeatureSettings(**overrides, renames={})
        )
        partition_sizes = dict(
            training_df.groupBy(spark_partition_id()).count().collect()
        )
        assert sum(partition_sizes.values()) == 60_000
        assert max(partition_sizes.values()) < 0.25 * 60_000


def test_settings_file_overrides_defaults(events, tmp_path):
    path = tmp_path / "settings.yaml"
    path.write_text("""
        hashed: []
        kept: [USER_ID, PC_1, target]
        target_encoded: [[USER_ID, PC_1]]
        count_encoded: []
        output: [USER_ID, TE_USER_ID_PC_1]
        renames: {USER_ID: viewer, TE_USER_ID_PC_1: taste}
        threshold: 0.5
        smoothing: 0
        """)
    training_df = build_training_table(events, load_settings(path))
    assert training_df.columns == ["viewer", "taste"]
    assert_same_rows(
        training_df.distinct(),
        [("u1", 1.0), ("u2", 1.0), ("u3", 0.0), ("Unknown", 0.0)],
    )


def test_example_settings_match_defaults():
    example_path = Path(__file__).parents[1] / "examples" / "settings.yaml"
    assert load_settings(example_path) == DEFAULT_SETTINGS


def test_collision_free_example_counts_colliding_ids_separately(spark):
    settings = load_settings(
        Path(__file__).parents[1] / "examples" / "collision_free.json"
    )
    rows = [make_event(1, user_id="u18551"), make_event(2, user_id="u86114")]
    training_df = build_training_table(
        make_input_df(spark, "watch_events", rows), settings
    )
    assert_same_rows(
        training_df.select("user_id", "user_vv"), [("u18551", 1), ("u86114", 1)]
    )


@pytest.mark.parametrize("name", ["settings.json", "settings.yaml"])
@pytest.mark.parametrize("text", ["{unclosed", "[1, 2]"])
def test_malformed_settings_error_includes_file_name(tmp_path, name, text):
    (tmp_path / name).write_text(text)
    with pytest.raises(SettingsError, match=name):
        load_settings(tmp_path / name)


@pytest.mark.parametrize(
    "values",
    [
        {"target_encoded": ["SC_1"]},
        {"count_encoded": ["SC_1"]},
        {"output": ["TE_SC_1"]},
        {"output": ["target", "target"]},
        {"renames": {"SC_1": "tag"}},
        {"renames": {"USER_ID": "id", "ASSET_ID": "ID"}},
        {"renames": {"USER_ID": "target"}},
        {"smoothing": -1},
        {"smoothness": 5},
        {"user_record": {"entity": "user"}},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(SettingsError):
        FeatureSettings.from_mapping(values)


def test_rejects_settings_referencing_missing_column(events):
    settings = replace(DEFAULT_SETTINGS, kept=(*DEFAULT_SETTINGS.kept, "COUNTRY"))
    with pytest.raises(SettingsError, match="COUNTRY"):
        build_training_table(events, settings)


def test_loads_settings_with_legacy_key_names():
    examples_dir = Path(__file__).parents[1] / "examples"
    assert load_settings(examples_dir / "existing_settings.yaml") == DEFAULT_SETTINGS
    settings = FeatureSettings.from_mapping(
        {
            "s3_bucket_name": "made-up-bucket",
            "model_features": ["USER_ID", "ASSET_ID", "PC_1", "CE_ASSET_ID_H"],
            "col_rename": {
                "ASSET_ID": "clip",
                "PC_1": "genre",
                "CE_ASSET_ID_H": "plays",
            },
            "asset_feature_list": ["clip", "plays"],
        }
    )
    assert settings.final_columns == ["USER_ID", "clip", "genre", "plays"]
    assert settings.asset_record.columns == ["clip", "genre", "plays"]
    with pytest.raises(
        SettingsError, match="unknown settings .'req_cols'.*kept.*req_columns"
    ):
        FeatureSettings.from_mapping({"req_cols": []})
    with pytest.raises(SettingsError, match="two names"):
        FeatureSettings.from_mapping({"renames": {}, "col_rename": {}})
