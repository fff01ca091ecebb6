"""Null counts that remain available after the raw columns have been filled or dropped."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    count_if,
    lit,
    map_filter,
    map_from_arrays,
    substring,
    when,
)

from viewmill.operators.columns import named

NULL_PATTERN = "_NULL_PATTERN"


def null_pattern(columns: Sequence[str]) -> Column:
    """Build a null mask string with one character per column: 1 if null, otherwise 0."""
    flags = [when(named(name).isNull(), "1").otherwise("0") for name in columns]
    return concat(*flags).alias(NULL_PATTERN)


def null_counts(columns: Sequence[str]) -> Column:
    """Aggregate a `null_pattern` into a map of uppercase column names to nonzero null counts."""
    names = lit([name.upper() for name in columns])
    counts = [
        count_if(substring(NULL_PATTERN, position, 1) == "1")
        for position in range(1, len(columns) + 1)
    ]
    return map_filter(
        map_from_arrays(names, array(*counts)), lambda _, count: count > 0
    )
