"""Parse an online store dump into typed features.

The store holds strings and is shared with other services. Their keys are ignored, and values that
are missing or not plain numbers become null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, substr, when

from viewmill.functions.records import (
    entity_key_prefix,
    usable_count,
    usable_probability,
)
from viewmill.operators.joins import LookupTable
from viewmill.operators.totals import ENTITY_KEY
from viewmill.settings import KEY_PREFIX
from viewmill.sinks.parquet import write_table

# Maps typed column names to store field names for each entity type.
TYPED_FIELDS = {
    "user": {"vv": "user_vv", "prob": "prob_user_watch"},
    "asset": {
        "vv": "asset_vv",
        "prob": "prob_asset_watch",
        "prob_pc_1_watch": "prob_pc_1_watch",
    },
}


def select_entity_fields(dump: DataFrame, prefix: str = KEY_PREFIX) -> DataFrame:
    """Filter the dump to user and asset keys, adding ``entity`` and ``entity_id`` columns."""
    key = col("store_key")
    key_prefixes = {
        entity: entity_key_prefix(entity, prefix) for entity in TYPED_FIELDS
    }
    entities = [when(key.startswith(p), entity) for entity, p in key_prefixes.items()]
    ids = [
        when(key.startswith(p), _strip_prefix(key, p)) for p in key_prefixes.values()
    ]
    parsed = dump.withColumns(
        {"entity": coalesce(*entities), "entity_id": coalesce(*ids)}
    )
    return parsed.dropna(subset="entity")


def build_served_feature_lookup(
    dump: DataFrame, entity: str, fields: Sequence[str], prefix: str = KEY_PREFIX
) -> LookupTable:
    """Build a lookup of an entity's ``fields`` as numbers, keyed by ``user_id`` or ``asset_id``."""
    key = col("store_key")
    entity_prefix = entity_key_prefix(entity, prefix)
    records = (
        dump.filter(
            key.startswith(entity_prefix) & col("field_name").isin(list(fields))
        )
        .groupBy(_strip_prefix(key, entity_prefix).alias(f"{entity}_id"))
        .agg(*(F.max(_parse_field_value(name)).alias(name) for name in fields))
    )
    return LookupTable.store(records, f"{entity}_id")


def typed_records(dump: DataFrame) -> DataFrame:
    """Pivot to one row per user or asset, setting ``is_complete`` if all its features are valid."""
    parsed = select_entity_fields(dump).withColumns(_typed_value_columns())
    columns = list(_typed_value_columns())
    num_valid = sum((count(name) for name in columns), lit(0))
    num_expected = coalesce(
        *(
            when(col("entity") == entity, len(fields))
            for entity, fields in TYPED_FIELDS.items()
        )
    )
    return parsed.groupBy(*ENTITY_KEY).agg(
        *(F.max(name).alias(name) for name in columns),
        (num_valid == num_expected).alias("is_complete"),
    )


def find_invalid_values(dump: DataFrame) -> DataFrame:
    """Return the dump rows for feature fields whose values are invalid."""
    features = [
        f"{entity}:{name}"
        for entity, fields in TYPED_FIELDS.items()
        for name in fields.values()
    ]
    is_feature = concat_ws(":", "entity", "field_name").isin(features)
    is_invalid = coalesce(*_typed_value_columns().values()).isNull()
    return (
        select_entity_fields(dump).filter(is_feature & is_invalid).select(*dump.columns)
    )


def export_typed_records(
    dump: DataFrame, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the ``typed_records`` table and a ``quarantine`` table of invalid values."""
    return (
        write_table(typed_records(dump), output_folder, "typed_records"),
        write_table(find_invalid_values(dump), output_folder, "quarantine"),
    )


def _typed_value_columns() -> dict[str, Column]:
    """Build a parsing expression for each typed column over `select_entity_fields` rows.

    Each expression is null on rows that hold a different field.
    """
    exprs: dict[str, list[Column]] = {}
    for entity, fields in TYPED_FIELDS.items():
        for column, name in fields.items():
            exprs.setdefault(column, []).append(
                when(col("entity") == entity, _parse_field_value(name))
            )
    return {column: coalesce(*values) for column, values in exprs.items()}


def _parse_field_value(field_name: str) -> Column:
    parse = usable_count if field_name.endswith("_vv") else usable_probability
    return when(col("field_name") == field_name, parse(col("field_value")))


def _strip_prefix(key: Column, prefix: str) -> Column:
    return substr(key, lit(len(prefix) + 1))
