"""Convert feature tables to records and publish them to the online store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    lit,
    map_concat,
    map_from_entries,
    struct,
    when,
)

from viewmill.features.entities import asset_table, user_table
from viewmill.files import literal_path
from viewmill.functions.records import store_key, format_store_value
from viewmill.operators.ordering import first_per_key
from viewmill.operators.views import CATEGORY_COLUMN, select_views
from viewmill.plans.health import RunSummary
from viewmill.scratch import scratch_scope
from viewmill.settings import (
    ASSET_RECORD,
    KEY_PREFIX,
    UNKNOWN,
    USER_RECORD,
    FeatureSettings,
    RecordLayout,
)
from viewmill.sinks.online import OnlineStore, explode_record_fields


def select_entity_rows(table: DataFrame, layout: RecordLayout) -> DataFrame:
    """Deduplicate a training table to the one row per entity used to build its online record."""
    unknown_last = [
        sort_key
        for name in layout.prefer
        for sort_key in (col(name).cast("string") == UNKNOWN, name)
    ]
    projected = table.select(*layout.columns)
    return first_per_key(projected, [layout.id_column], [*unknown_last, *layout.fields])


def cast_to_store_strings(df: DataFrame) -> DataFrame:
    """Cast every column to the online store's string format."""
    return df.withColumns(
        {
            field.name: format_store_value(col(field.name), field.dataType)
            for field in df.schema
        }
    )


def build_online_records(
    df: DataFrame, layout: RecordLayout, prefix: str = KEY_PREFIX
) -> DataFrame:
    """Convert each entity row to a ``store_key`` and a ``fields`` map, omitting null fields."""
    entries = [
        when(col(name).isNotNull(), create_map(lit(name), name)).otherwise(create_map())
        for name in layout.fields
    ]
    return cast_to_store_strings(df).select(
        store_key(layout.entity, col(layout.id_column), prefix).alias("store_key"),
        map_concat(*entries).alias("fields"),
    )


def publish_training_table(
    table: DataFrame,
    asset_store: OnlineStore,
    user_store: OnlineStore,
    settings: FeatureSettings,
) -> None:
    """Upsert the asset records and then the user records. The two stores may be the same."""
    for layout, store in (settings.asset_record, asset_store), (
        settings.user_record,
        user_store,
    ):
        store.upsert(
            build_online_records(
                select_entity_rows(table, layout), layout, settings.key_prefix
            )
        )


def republish(
    spark: SparkSession,
    table_path: str,
    asset_store: OnlineStore,
    user_store: OnlineStore,
) -> None:
    """Publish a saved training table using the settings it was built with."""
    table, settings = _load_training_table(spark, table_path)
    publish_training_table(table, asset_store, user_store, settings)


def roll_back(
    spark: SparkSession,
    good_table_path: str,
    bad_table_path: str,
    asset_store: OnlineStore,
    user_store: OnlineStore,
) -> None:
    """Roll back a refresh: republish an earlier table and delete fields only the bad table wrote.

    Other keys and fields are unchanged. Both steps are idempotent and depend only on the two tables.
    """
    republish(spark, good_table_path, asset_store, user_store)
    good_fields, bad_fields = (
        _get_published_fields(*_load_training_table(spark, path))
        for path in (good_table_path, bad_table_path)
    )
    # Each collected list is bounded by the number of fields in its record.
    tombstone = struct("field_name", lit(None).cast("string"))
    tombstones = map_from_entries(collect_list(tombstone)).alias("fields")
    for restored, reverted, store in zip(
        good_fields, bad_fields, (asset_store, user_store)
    ):
        fields_to_delete = reverted.join(
            restored, ["store_key", "field_name"], "left_anti"
        )
        store.upsert(fields_to_delete.groupBy("store_key").agg(tombstones))


def publish_assets(events: DataFrame, store: OnlineStore) -> None:
    """Upsert the same asset records as a refresh, without building a training table."""
    with scratch_scope(events.sparkSession):
        views = select_views(events, "asset_id", CATEGORY_COLUMN, "target")
        store.upsert(
            build_online_records(asset_table(views, pooled=True), ASSET_RECORD)
        )


def publish_users(events: DataFrame, store: OnlineStore) -> None:
    """Upsert the same user records as a refresh, without building a training table."""
    with scratch_scope(events.sparkSession):
        views = select_views(events, "user_id", "target")
        store.upsert(build_online_records(user_table(views, pooled=True), USER_RECORD))


def _load_training_table(
    spark: SparkSession, path: str
) -> tuple[DataFrame, FeatureSettings]:
    settings = FeatureSettings.from_mapping(RunSummary.load(spark, path).settings)
    return spark.read.parquet(literal_path(path)), settings


def _get_published_fields(
    table: DataFrame, settings: FeatureSettings
) -> list[DataFrame]:
    """Return the asset fields and user fields that a training table publishes, in that order."""
    return [
        explode_record_fields(
            build_online_records(
                select_entity_rows(table, layout), layout, settings.key_prefix
            )
        )
        for layout in (settings.asset_record, settings.user_record)
    ]
