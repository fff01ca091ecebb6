"""Tests for view deduplication in the drift report, including which rows are shuffled."""

from datetime import datetime

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_event,
    collect_rows,
    write_tables,
)
from viewmill.operators.views import select_views
from viewmill.reports import queries, snapshots
from viewmill.reports.sql import FEATURE_DRIFT
from viewmill.sources.archive import read_archive


def row(path, event_id, **overrides):
    return make_event(event_id, **overrides) | {
        "snapshot_path": path,
        "event_time": f"time {event_id}",
    }


@pytest.fixture
def data_dir(tmp_path):
    """Write two overlapping snapshots; the newer has duplicates, resent events and null IDs."""
    rows = [
        row(
            path,
            n,
            user_id=f"u{n % 3}",
            asset_id=f"a{n % 7}",
            watch_time=n % watch_time_limit,
        )
        for path, watch_time_limit in (("old", 11.0), ("new", 30.0))
        for n in range(200)
    ]
    rows += [rows[-1]] * 50 + [
        row("new", 5, secondary_categories=None),
        row("unlisted", 1),
    ]
    rows += [row("new", None, user_id=None, asset_id=None, primary_categories=None)] * 2
    rows += [row("new", None, watch_time=float("nan"))] * 2 + [row("old", None)]
    snapshot_files = [
        {"snapshot_path": path, "modified_at": datetime(2024, 6, day)}
        for day, path in enumerate(["old", "new", "empty"], 1)
    ]
    return write_tables(tmp_path, snapshot_files=snapshot_files, snapshot_rows=rows)


def test_full_row_comparison_is_limited_to_duplicate_ids(spark, data_dir, monkeypatch):
    compared_ids = set()

    def spy_select_views(df, *columns):
        compared_ids.update(
            event_id for (event_id,) in collect_rows(df.select("event_id"))
        )
        return select_views(df, *columns)

    monkeypatch.setattr(snapshots, "select_views", spy_select_views)
    assert_matches_sql(queries.feature_drift(spark, data_dir), FEATURE_DRIFT, data_dir)
    assert compared_ids == {5, 199, None}


def test_drift_does_not_require_event_id_column(spark, data_dir):
    files_df, rows_df = read_archive(spark, data_dir)
    drift_without_ids_df = snapshots.compute_probability_drift(
        files_df, rows_df.drop("event_id")
    )
    assert_same_rows(
        drift_without_ids_df, snapshots.compute_probability_drift(files_df, rows_df)
    )
