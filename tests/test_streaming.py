"""Streams give the batch answer however their input is cut, ordered and interrupted."""

import random
from datetime import datetime
from functools import partial
from itertools import count
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, date_add, lit, spark_partition_id

from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_event,
    make_input_df,
    collect_rows,
    run_checks_concurrently,
    run_sql,
    create_adversarial_session,
    write_tables,
)
from viewmill.catalog import get_package_queries
from viewmill.features.entities import user_table
from viewmill.features.sql import USER_FEATURES
from viewmill.sinks.versioned import VersionedTable
from viewmill.sources.tables import read_table, stream_table
from viewmill.sql import VIEWS
from viewmill.streaming import assets, queries, sql
from viewmill.streaming.aggregates import CategoryWindows, NullMonitor, UserTotals
from viewmill.streaming.assets import TrailingAssetFeatures, TrendingAssets
from viewmill.streaming.learning import FORGETTING_FACTOR, OnlineRanker
from viewmill.streaming.ledger import ViewLedger, to_ledger_entries
from viewmill.streaming.outcomes import RequestOutcomes
from viewmill.streaming.views import ViewEnrichment, ViewIngest

EXPECTED_SQL = {
    ViewIngest: sql.STREAM_INGEST_VIEWS,
    ViewEnrichment: sql.STREAM_ENRICH_VIEWS,
    UserTotals: sql.STREAM_USER_FEATURES,
    CategoryWindows: sql.STREAM_CATEGORY_WINDOWS,
    NullMonitor: sql.STREAM_NULL_MONITOR,
    TrailingAssetFeatures: sql.STREAM_TRAILING_ASSET_FEATURES,
    TrendingAssets: sql.STREAM_TRENDING_ASSETS,
    RequestOutcomes: sql.STREAM_REQUEST_OUTCOMES,
}


def split_into_batches(rows, order):
    """Three parts. By arrival, the window's start moves backward from the second to the third."""
    if order == "shuffled":
        shuffled = random.Random(1).sample(rows, len(rows))
        return [shuffled[:-100], shuffled[-100:-5], shuffled[-5:]]
    cuts = [datetime.min, datetime(2024, 3, 1), datetime(2024, 5, 31), datetime.max]
    return [
        [
            row
            for row in rows
            if start <= row.get("received_at", row.get("requested_at")) < end
        ]
        for start, end in zip(cuts, cuts[1:])
    ]


def write_input_batch(folder, name, number, rows):
    (folder / f"{name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), folder / f"{name}.parquet/{number}.parquet"
    )


def run_with_injected_failures(kind, arguments, streams):
    """Run a job that fails after each table it changes, restarting it until it gets through."""

    class StoppingTable(VersionedTable):
        def _write(self, rows, version, name, options):
            if not self.has(version):
                super()._write(rows, version, name, options)
                raise RuntimeError("stopped midway")

    class Stopping(kind):
        def _table(self, name, schema, merge=None):
            return StoppingTable(self.spark, f"{self.folder}/{name}", schema, merge)

    for stops in count():
        try:
            Stopping(*arguments).catch_up(*streams)
        except StreamingQueryException as error:
            if "RuntimeError: stopped midway" not in str(error):
                raise
        else:
            assert stops > 0
            return


@pytest.fixture(scope="module")
def replay(request, spark, awkward_dir, tmp_path_factory):
    tables = generate_edge_case_tables()
    root = tmp_path_factory.mktemp("streams")

    def check(kind, order):
        session = spark.newSession()
        folder = root / f"{kind.__name__}-{order}"
        folder.mkdir()
        arguments = [session, f"{folder}/job"]
        if kind is ViewEnrichment:
            arguments.append(partial(read_table, session, awkward_dir, "online_store"))
        for number in range(3):
            for name in kind.INPUTS:
                write_input_batch(
                    folder,
                    name,
                    number,
                    split_into_batches(tables[name], order)[number],
                )
            streams = [stream_table(session, str(folder), name) for name in kind.INPUTS]
            if number == 1:
                run_with_injected_failures(kind, arguments, streams)
            else:
                kind(*arguments).catch_up(*streams)
        with_nothing_new = kind(*arguments).catch_up(*streams)
        assert_matches_sql(with_nothing_new, EXPECTED_SQL[kind], awkward_dir)

    yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize("order", ["shuffled", "by_arrival"])
@pytest.mark.parametrize("kind", EXPECTED_SQL)
def test_batches_order_and_restarts_do_not_matter(replay, kind, order):
    replay(kind=kind, order=order)


@pytest.fixture(scope="module")
def run_on_each_layout(request, spark, tmp_path_factory):
    tables = generate_edge_case_tables()
    root = tmp_path_factory.mktemp("layouts")
    days = {
        day: [
            row
            for row in tables["watch_events"]
            if str(row["received_at"].date()) == day
        ]
        for day in ("2024-05-30", "2024-05-31")
    }
    others = {name: tables[name] for name in ("online_store", "ranking_requests")}
    one_file = write_tables(
        root / "file", watch_events=sum(days.values(), []), **others
    )

    def run(name):
        query = partial(get_package_queries("streaming")[name], spark.newSession())
        folder = root / name
        for number, (day, rows) in enumerate(days.items()):
            (folder / f"watch_events.parquet/received_date={day}").mkdir(parents=True)
            write_input_batch(folder, "watch_events", f"received_date={day}/0", rows)
            for table in others if number == 0 else ():
                write_input_batch(folder, table, 0, others[table])
            partitioned = query(str(folder), folder=f"{folder}/job")
        return collect_rows(partitioned), collect_rows(query(one_file))

    yield from run_checks_concurrently(request, run)


@pytest.mark.parametrize("name", get_package_queries("streaming"))
def test_a_log_partitioned_by_date_streams_like_one_file(run_on_each_layout, name):
    assert_same_rows(*run_on_each_layout(name=name))


def test_request_outcomes_read_each_input_once(spark, awkward_dir, tmp_path):
    streams = [
        stream_table(spark, awkward_dir, name) for name in RequestOutcomes.INPUTS
    ]
    query = RequestOutcomes(spark, str(tmp_path)).start(*streams)
    query.awaitTermination()
    rows = sum(
        len(generate_edge_case_tables()[name]) for name in RequestOutcomes.INPUTS
    )
    assert sum(progress.numInputRows for progress in query.recentProgress) == rows


def test_all_users_are_published_again_only_once_the_prior_has_moved(spark, tmp_path):
    sent = []
    store = SimpleNamespace(upsert=lambda records: sent.append(records.count()))
    half_finished = [
        make_event(n, user_id=f"u{n}", watch_time=n % 2 * 10.0) for n in range(42)
    ]
    for number, rows in enumerate(
        [half_finished[:40], half_finished[40:], [make_event(99)]]
    ):
        write_input_batch(tmp_path, "watch_events", number, rows)
        events = stream_table(spark, str(tmp_path), "watch_events")
        UserTotals(spark, f"{tmp_path}/job", store).catch_up(events)
    assert sent == [40, 2, 42]


def test_views_are_kept_in_plain_parquet_and_not_in_executor_state(
    spark, awkward_dir, tmp_path
):
    job = ViewIngest(spark, str(tmp_path))
    query = job.start(stream_table(spark, awkward_dir, "watch_events"))
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    views = spark.read.parquet(f"{tmp_path}/views")
    assert_matches_sql(user_table(views), USER_FEATURES, awkward_dir)


def test_the_null_monitor_keeps_little_state_without_changing_the_session(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    job = NullMonitor(session, str(tmp_path))
    query = job.start(stream_table(session, awkward_dir, "watch_events"))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numStateStoreInstances < 10
    assert session.conf.get("spark.sql.shuffle.partitions") == "2000"


@pytest.mark.parametrize("capacity", [0, 3, 1000])
def test_the_ledger_knows_copies_from_crowded_and_from_quiet_periods(
    spark, tmp_path, monkeypatch, capacity
):
    session = create_adversarial_session(spark)
    monkeypatch.setattr("viewmill.streaming.ledger.FILTER_CAPACITY", capacity)
    january = [make_event(number, event_time="2024-01-05") for number in range(3)]
    may = [make_event(number, event_time="2024-05-05") for number in range(10, 30)]
    may[0]["received_at"] = None
    first, second = (
        to_ledger_entries(make_input_df(session, "watch_events", rows), ["event_id"])
        for rows in ([*january[:2], *may[:18]], [*january[1:], *may, *may])
    )
    ledger = ViewLedger(VersionedTable(session, str(tmp_path), first.schema.toDDL()))

    assert ledger.admit(first, 0).count() == 20
    for _ in range(2):
        assert_same_rows(ledger.admit(second, 1), [(2,), (28,), (29,)])


def test_what_a_batch_shuffles_does_not_grow_with_the_history(no_broadcast, tmp_path):
    def entries(start, end):
        day = date_add(lit("2024-01-01"), (col("id") % 100).cast("int"))
        events = no_broadcast.range(start, end).withColumn(
            "received_at", day.cast("timestamp_ntz")
        )
        return to_ledger_entries(events, ["id"])

    batch = entries(-3000, 2000)
    for history in 20_000, 200_000:
        table = VersionedTable(
            no_broadcast, f"{tmp_path}/{history}", batch.schema.toDDL()
        )
        ledger = ViewLedger(table)
        ledger.admit(entries(0, history), 0)
        assert 2000 <= ledger._rivals_of(batch).count() < 2020
        assert ledger.admit(batch, 1).count() == 3000


def test_a_backlog_of_trending_counts_is_ranked_in_small_tasks(
    spark, tmp_path, monkeypatch
):
    def measured(windows, *args):
        shares.extend(
            size for _, size in windows.groupBy(spark_partition_id()).count().collect()
        )
        return rank(windows, *args)

    shares, rank = [], assets.top_per_group
    monkeypatch.setattr(assets, "top_per_group", measured)
    monkeypatch.setattr(assets, "_COUNTS_PER_TASK", 50, raising=False)
    events = [
        make_event(number, asset_id=f"a{number % 2000}") for number in range(2500)
    ]
    data_dir = write_tables(tmp_path, watch_events=events)
    top = queries.stream_trending_assets(spark, data_dir)
    assert_matches_sql(top, sql.STREAM_TRENDING_ASSETS, data_dir)
    assert sum(shares) == 6 * 2000
    assert max(shares) < 2 * 6 * 50


def train_reference_online_model(data_dir):
    """The online model by its definition: the mean loss of each refresh, and the last weights."""
    views = run_sql(f"WITH {VIEWS} FROM views", data_dir).to_pandas()
    refreshes = views.received_at.dt.floor("4h")
    weights = np.zeros(6)
    curvature = np.eye(6)
    losses = []
    for refresh, new in views.groupby(refreshes):
        seen = views[refreshes < refresh]
        prior = (seen.target.sum() + 1) / (len(seen) + 2)
        counts, probabilities = {}, []
        for key in "user_id", "category", "asset_id":
            counts[key] = new[key].map(seen.groupby(key).size()).fillna(0)
            positives = new[key].map(seen.groupby(key).target.sum()).fillna(0)
            probabilities.append((positives + 20 * prior) / (counts[key] + 20))
        logged = [np.log1p(counts["asset_id"]), np.log1p(counts["user_id"])]
        x = np.column_stack([np.ones(len(new)), *probabilities, *logged])
        y = new.target.to_numpy()
        p = 1 / (1 + np.exp(-x @ weights))
        losses.append(-np.mean(np.log(np.where(y == 1, p, 1 - p))))
        curvature = (
            FORGETTING_FACTOR * curvature
            + (1 - FORGETTING_FACTOR) * np.eye(6)
            + (x.T * p * (1 - p)) @ x
        )
        weights = weights - np.linalg.solve(curvature, (p - y) @ x)
    return losses, weights


def test_the_online_model_scores_before_learning_and_resumes(spark, tmp_path):
    session = create_adversarial_session(spark)
    events = generate_edge_case_tables()["watch_events"]
    for number, day in enumerate([30, 31]):
        rows = [
            row
            for row in events
            if row["received_at"].date() == datetime(2024, 5, day).date()
        ]
        early = [row for row in rows if row["received_at"].hour < 16]
        write_input_batch(tmp_path, "watch_events", number, early)
        stream = stream_table(session, str(tmp_path), "watch_events")
        if number == 1:
            run_with_injected_failures(
                OnlineRanker, [session, f"{tmp_path}/job"], [stream]
            )
        job = OnlineRanker(session, f"{tmp_path}/job")
        scores = job.catch_up(stream)

    losses, weights = train_reference_online_model(str(tmp_path))
    assert len(losses) == 8
    assert [
        row.log_loss for row in scores.sort("refresh_time").collect()
    ] == pytest.approx(losses)
    assert list(job.model().weights.values()) == pytest.approx(weights)


def test_a_long_backlog_is_learned_as_if_refresh_by_refresh(spark, sample_dir):
    scores = (
        queries.stream_model_update(spark, sample_dir).sort("refresh_time").toPandas()
    )
    assert list(scores.log_loss) == pytest.approx(
        train_reference_online_model(sample_dir)[0], abs=1e-3
    )
    may = scores[scores.refresh_time >= "2024-05-01"]
    assert may.log_loss @ may.views < 0.97 * (may.prior_log_loss @ may.views)
