"""Column expressions for parsing and aggregating comma-separated category lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    min_by,
    nullif,
    split,
    struct,
    substring_index,
    trim,
)

from viewmill.settings import UNKNOWN

# The lookbehind avoids retrying the match at every position in a long run of spaces.
_COMMA_AND_SPACES = "(?:(?<! ) +)?, *"


def first_item(items: Column | str) -> Column:
    """Return the text before the first comma, untrimmed."""
    return substring_index(items, ",", 1)


def later_items(items: Column | str) -> Column:
    """Return everything after the first comma, or null if there is no comma."""
    return get(split(items, ",", 2), 1)


def distinct_items(items: Column | str) -> Column:
    """Split the list into an array of distinct, trimmed, non-empty items."""
    return array_remove(array_distinct(split(trim(items), _COMMA_AND_SPACES)), "")


def fill_unknown(text: Column | str) -> Column:
    """Replace nulls with the ``UNKNOWN`` placeholder."""
    return coalesce(text, lit(UNKNOWN))


def min_known_category(category_col: str) -> Column:
    """Aggregate to the minimum known category, falling back to ``UNKNOWN`` if there is none."""
    return fill_unknown(F.min(nullif(col(category_col), lit(UNKNOWN))))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate counts (one row per value) to the mode, breaking ties by the smallest value."""
    return min_by(value_col, struct(-col(count_col), value_col))
