"""Edge case tests for column expressions."""

import math
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.types import DoubleType, TimestampType

from tests.support import assert_same_rows, collect_rows
from viewmill.functions import categories, labels, records, times
from viewmill.session import create_local_dataframe


def evaluate(spark, schema, inputs, *expressions):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = collect_rows(
        create_local_dataframe(spark, rows, schema).select(*expressions)
    )
    return [row[0] if len(row) == 1 else row for row in results]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rate_and_label_follow_floating_point_division(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    cases = [
        (8.0, 10.0, 0.8, 1),
        (2.4, 3.0, 2.4 / 3.0, 0),
        (25.0, 10.0, 2.5, 1),
        (-9.0, -10.0, 0.9, 1),
        (5.0, 0.0, math.inf, 1),
        (-5.0, 0.0, -math.inf, 0),
        (5.0, -0.0, -math.inf, 0),
        (0.0, 0.0, math.nan, 0),
        (math.nan, 1.0, math.nan, 0),
        (1.0, math.inf, 0.0, 0),
        (None, 0.0, None, 0),
        (1.0, None, None, 0),
    ]
    rate = labels.completion_rate("w", "d")
    inputs = [case[:2] for case in cases]
    columns = ["w", "d", rate, labels.completion_label(rate)]
    assert_same_rows(evaluate(session, "w double, d double", inputs, *columns), cases)


def test_category_lists_split_on_first_comma_without_trimming(spark):
    cases = {
        "a, b,c": ("a", " b,c", ["a", "b", "c"]),
        "a": ("a", None, ["a"]),
        "a,": ("a", "", ["a"]),
        " ,b , b,\tb": (" ", "b , b,\tb", ["b", "\tb"]),
        "": ("", None, []),
        None: (None, None, None),
    }
    extractors = (
        categories.first_item,
        categories.later_items,
        categories.distinct_items,
    )
    assert evaluate(
        spark, "c string", cases, *(extract("c") for extract in extractors)
    ) == [*cases.values()]


def test_parse_time_accepts_only_valid_iso_timestamps(no_broadcast):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "2024-01-07T23:59:59.5Z": datetime(2024, 1, 7, 23, 59, 59, 500_000),
        "2024-01-07T01:00:00+08:00": datetime(2024, 1, 7, 1),
    }
    invalid_inputs = [
        "2023-02-29",
        "2024",
        "2024-01-01 10:00",
        "2024-01-01\n",
        "now",
        "1714003200",
        "",
        None,
    ]
    parsed = evaluate(
        no_broadcast, "t string", [*valid_cases, *invalid_inputs], times.parse_time("t")
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_weekdays_are_zero_indexed_from_monday(spark):
    timestamps = [datetime(2024, 1, 1), datetime(2024, 1, 7, 23, 59, 59), None]
    parts = evaluate(
        spark, "t timestamp_ntz", timestamps, *times.time_parts("t").values()
    )
    assert parts == [(0, 0, 0, 1, 1), (23, 59, 6, 7, 1), (None,) * 5]


def test_naive_timestamp_uses_utc_regardless_of_session_time_zone(no_broadcast):
    naive_timestamp = times.to_naive_timestamp(timestamp_seconds("s"), TimestampType())
    assert evaluate(no_broadcast, "s long", [1_714_003_200], naive_timestamp) == [
        datetime(2024, 4, 25)
    ]


@pytest.mark.parametrize("months", [1, 3])
def test_expiry_date_is_inverse_of_window_start(spark, months):
    calendar = [date(2022, 10, 1) + timedelta(offset) for offset in range(800)]
    window_starts = [(day - pd.DateOffset(months=months)).date() for day in calendar]
    days = calendar[:700]
    expected = [
        next(end for end, start in zip(calendar, window_starts) if start >= day)
        for day in days
    ]
    assert (
        evaluate(spark, "d date", days, times.expiry_date(col("d"), months)) == expected
    )


def test_window_excludes_start_and_includes_end(spark):
    start = datetime(2024, 2, 29, 10)
    end = datetime(2024, 5, 31, 10)
    epsilon = timedelta.resolution
    is_in_window = times.in_window(col("t"), times.moment(end))
    timestamps = [start, start + epsilon, end, end + epsilon, None]
    assert evaluate(spark, "t timestamp_ntz", timestamps, is_in_window) == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_stored_probabilities_have_ten_decimals(spark):
    cases = {
        0.0: "0.0000000000",
        1e-7: "0.0000001000",
        1 / 2048: "0.0004882813",
        None: None,
    }
    formatted = records.format_store_value(col("p"), DoubleType())
    assert evaluate(spark, "p double", cases, formatted) == [*cases.values()]


def test_store_value_parsers_accept_only_plain_numbers(spark):
    valid_cases = {"0.25": (0.25, None), "1.000": (1.0, None), "007": (None, 7)}
    invalid_inputs = [
        "1.5",
        ".5",
        "5e-1",
        "0,5",
        " 1",
        "-1",
        "1\n",
        "٣",
        "9" * 19,
        "nan",
        "",
    ]
    parsers = records.usable_probability(col("v")), records.usable_count(col("v"))
    parsed = evaluate(spark, "v string", [*valid_cases, *invalid_inputs], *parsers)
    assert parsed == [*valid_cases.values(), *[(None, None)] * len(invalid_inputs)]


def test_store_key_rejects_null_id(spark):
    with pytest.raises(Exception, match="null user id"):
        evaluate(spark, "id string", [None], records.store_key("user", col("id")))
