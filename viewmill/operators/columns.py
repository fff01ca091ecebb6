"""Schema validation, column renaming and null filling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StringType

from viewmill.functions.categories import fill_unknown
from viewmill.settings import find_duplicate_names

Types = tuple[type[DataType], ...]


class SchemaError(ValueError):
    """Raised when an input column is missing, has the wrong type or has a conflicting name."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col(quoted(name))


def rename_columns(frame: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply all renames at once, so that two columns may swap names."""
    new_names = [mapping.get(name, name) for name in frame.columns]
    if duplicates := find_duplicate_names(new_names):
        raise SchemaError(f"several columns are named {duplicates}")
    return frame if new_names == frame.columns else frame.toDF(*new_names)


def uppercase_columns(frame: DataFrame) -> DataFrame:
    """Convert all column names to uppercase."""
    return rename_columns(frame, {name: name.upper() for name in frame.columns})


def bind_columns(frame: DataFrame, required: Mapping[str, Types]) -> DataFrame:
    """Lowercase all column names and validate the required columns and their types."""
    normalized = rename_columns(frame, {name: name.lower() for name in frame.columns})
    dtypes = {field.name: field.dataType for field in normalized.schema}
    errors = [
        (
            f"{name} has type {dtypes[name].simpleString()}"
            if name in dtypes
            else f"{name} is missing"
        )
        for name, allowed_types in required.items()
        if not isinstance(dtypes.get(name), allowed_types)
    ]
    if errors:
        raise SchemaError("unusable input: " + "; ".join(errors))
    return normalized


def fill_missing_text(frame: DataFrame) -> DataFrame:
    """Fill nulls in string columns with the placeholder, leaving other types unchanged."""
    return frame.withColumns(
        {
            field.name: fill_unknown(named(field.name))
            for field in frame.schema
            if isinstance(field.dataType, StringType)
        }
    )
