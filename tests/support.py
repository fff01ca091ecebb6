"""Test helpers for building small tables and comparing results."""

import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from viewmill.sources.tables import TABLES, build_schema


class UnreachableStore:
    """Online store stub that simulates an outage."""

    def upsert(self, records: DataFrame) -> None:
        raise ConnectionError("the store is down")


def create_adversarial_session(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast joins disabled and a time zone that observes DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., Any]
) -> Iterator[Callable[..., Any]]:
    """Run ``check`` concurrently on the parameters of each test using the calling module fixture.

    Small Spark jobs leave most cores idle, so this makes the suite several times faster. Yields a
    function that takes a test's parameters and returns the check's result or raises its exception.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            frozenset(item.callspec.params.items()): pool.submit(
                check, **item.callspec.params
            )
            for item in request.session.items
            if item.module is request.module
            and request.fixturename in item.fixturenames
        }
        yield lambda **params: futures[frozenset(params.items())].result()
        pool.shutdown(cancel_futures=True)


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain()`` as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def make_event(event_id: int, **overrides: Any) -> dict[str, Any]:
    """Build a completed watch event with optional overrides. Timestamps may be ISO strings."""
    row = {
        "event_id": event_id,
        "user_id": "u1",
        "asset_id": "a1",
        "watch_time": 9.0,
        "video_duration": 10.0,
        "primary_categories": "music,dance",
        "secondary_categories": "x,y",
        "event_time": "2024-04-01 10:00:00",
        "platform": "phone",
        **overrides,
    }
    row.setdefault("received_at", row["event_time"] or "2024-04-01 10:00:00")
    for column in "event_time", "received_at":
        if isinstance(row[column], str):
            row[column] = datetime.fromisoformat(row[column])
    return row


def make_arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table using the declared schema of an input table."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(build_schema(TABLES[table_name]))
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame using the declared schema of an input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), build_schema(TABLES[table_name])
    )


def write_tables(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_snapshot(path: Path, events: Iterable[Mapping[str, Any]], hour: int) -> None:
    """Write events to a single Parquet file and set its mtime to ``hour`` on a fixed date."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table("watch_events", events), path)
    mtime = datetime(2024, 6, 1, hour).timestamp()
    os.utime(path, (mtime, mtime))


def write_partitioned_events(
    folder: Path, rows: Iterable[Mapping[str, Any]], file_stem: str = "0"
) -> None:
    """Append events to a log partitioned by ``event_date`` and ``received_date``."""
    partitions = defaultdict(list)
    for row in rows:
        event_date = (
            row["event_time"].date()
            if row["event_time"]
            else "__HIVE_DEFAULT_PARTITION__"
        )
        partitions[
            f"event_date={event_date}/received_date={row['received_at'].date()}"
        ].append(row)
    for partition, partition_rows in partitions.items():
        path = folder / "watch_events.parquet" / partition / f"{file_stem}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table("watch_events", partition_rows), path)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map each file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def run_sql(query: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any extra Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
