"""Serialization and parsing of online store keys and values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType

from viewmill.settings import KEY_PREFIX


def entity_key_prefix(entity_type: str, prefix: str = KEY_PREFIX) -> str:
    """Return the key prefix for an entity type."""
    return f"{prefix}_{entity_type}:"


def store_key(entity_type: str, entity_id: Column, prefix: str = KEY_PREFIX) -> Column:
    """Build an entity's store key. A null ID fails the job instead of producing an invalid key."""
    validated_id = coalesce(
        entity_id.cast("string"), raise_error(f"null {entity_type} id")
    )
    return concat(lit(entity_key_prefix(entity_type, prefix)), validated_id)


def format_store_value(value: Column, data_type: DataType) -> Column:
    """Serialize a value for the store. Floats use ten decimal places, never scientific notation."""
    if isinstance(data_type, DoubleType | FloatType):
        return when(value.isNotNull(), format_string("%.10f", value))
    return value.cast("string")


def usable_probability(text: Column) -> Column:
    """Parse a stored fixed-point string as a probability in [0, 1], or return null if invalid."""
    probability = text.try_cast("double")
    return when(text.rlike(r"\A[0-9]+\.[0-9]+\z") & (probability <= 1), probability)


def usable_count(text: Column) -> Column:
    """Parse a stored string of 1 to 18 digits as a count, or return null if invalid."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))
