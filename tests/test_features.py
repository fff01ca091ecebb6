"""Tests for feature tables, using inputs small enough to verify by hand."""

from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    make_event,
    make_input_df,
    collect_rows,
    write_partitioned_events,
)
from viewmill.features import corrections
from viewmill.features.history import features_as_served
from viewmill.features.recency import time_decayed_features
from viewmill.features.sessions import user_sessions
from viewmill.features.vocabulary import Vocabulary
from viewmill.operators.views import CATEGORY_COLUMN
from viewmill.plans.leak_free import build_out_of_fold_rows, with_served_features
from viewmill.serving.outcomes import (
    compute_impression_outcomes,
    aggregate_outcomes_by_position,
)
from viewmill.serving.related import find_related_assets
from viewmill.session import create_local_dataframe
from viewmill.sources.tables import read_events


def make_events_df(spark, *events):
    return make_input_df(spark, "watch_events", events)


def test_session_continues_after_gap_of_exactly_30_minutes(spark):
    times = ["09:59:00", "10:29:00", "10:59:00", "11:29:00.000001"]
    views = [
        make_event(n, event_time=f"2024-04-01 {time}") for n, time in enumerate(times)
    ]
    invalid_events = make_event(8, user_id=None), make_event(9, event_time=None)
    sessions_df = user_sessions(make_events_df(spark, *views, *invalid_events))
    expected = [
        (datetime(2024, 4, 1, 9, 59), 3),
        (datetime(2024, 4, 1, 11, 29, 0, 1), 1),
    ]
    assert_same_rows(sessions_df.select("session_start", "views"), expected)


def test_time_decay_applies_half_life_and_excludes_future_views(spark):
    days = ["2024-04-01", "2024-04-11", "2024-04-21", "2024-04-22"]
    events_df = make_events_df(
        spark,
        *(make_event(event_id, event_time=day) for event_id, day in enumerate(days)),
    )
    features_df = time_decayed_features(
        events_df, datetime(2024, 4, 21), half_life_days=10
    )
    assert collect_rows(features_df.select("decayed_vv").distinct()) == [(1.75,)]


def test_resent_event_is_deduplicated_to_one_completed_view(spark):
    resent_event = make_event(1, received_at="2024-04-02")
    features_df = corrections.deduplicated_playback_features(
        make_events_df(spark, make_event(1, watch_time=1.0), resent_event)
    )
    assert collect_rows(features_df.select("views", "positives").distinct()) == [(1, 1)]


def test_viewer_weighting_counts_bot_once_and_anonymous_views_separately(spark):
    bot_replays = [make_event(event_id, user_id="robot") for event_id in range(100)]
    anonymous_skips = [
        make_event(event_id, user_id=None, watch_time=0.0)
        for event_id in range(100, 103)
    ]
    assets_df = corrections.viewer_weighted_probabilities(
        make_events_df(spark, *bot_replays, *anonymous_skips)
    )
    assert_same_rows(assets_df, [("a1", 103, 4, 0.25)])


def test_duration_adjustment_corrects_short_video_bias(spark):
    short_events = [make_event(event_id, asset_id="short") for event_id in range(200)]
    long_events = [
        make_event(event_id, asset_id="long", video_duration=90.0)
        for event_id in range(200)
    ]
    adjusted_df = corrections.duration_adjusted_probabilities(
        make_events_df(spark, *short_events, *long_events)
    )
    assert [row.adjusted_prob for row in adjusted_df.collect()] == pytest.approx(
        [0.5] * 2, abs=0.05
    )


def test_vocabulary_preserves_existing_codes_and_appends_new_ids(spark, tmp_path):
    vocabulary = Vocabulary(spark, str(tmp_path))
    schema = f"user_id string, asset_id string, {CATEGORY_COLUMN} string"
    for users in "bba", "aaaaddc", "c":
        vocabulary.extend(
            create_local_dataframe(
                spark, [(user, "a", "music") for user in users], schema
            )
        )
    users = [("user", user, code) for code, user in enumerate("badc", start=1)]
    assert_same_rows(
        vocabulary.read(), [*users, ("asset", "a", 1), ("category", "music", 1)]
    )


def test_served_features_include_late_events_only_after_arrival(spark):
    late_event = make_event(
        1, event_time="2024-04-01 01:00", received_at="2024-04-01 08:00"
    )
    subsequent_events = make_event(2, event_time="2024-04-01 08:30"), make_event(
        3, event_time="2024-04-01 12:00"
    )
    served_df = features_as_served(
        make_events_df(spark, late_event, *subsequent_events)
    )
    assert_same_rows(served_df.select("event_id", "user_vv"), [(1, 0), (2, 0), (3, 2)])


def test_out_of_fold_features_do_not_leak_target(spark):
    other_events = [
        make_event(event_id, watch_time=float(event_id % 10))
        for event_id in range(1, 40)
    ]
    completed_df, skipped_df = (
        build_out_of_fold_rows(
            make_events_df(spark, make_event(0, watch_time=watch_time), *other_events)
        ).filter("event_id = 0")
        for watch_time in (10.0, 0.0)
    )
    assert_same_rows(completed_df.drop("target"), skipped_df.drop("target"))


def make_requests_df(spark, *user_ids):
    base_request = {
        "requested_at": datetime(2024, 4, 1, 9, 50),
        "candidates": ["a1", "a2"],
    }
    rows = [
        base_request | {"request_id": request_id, "user_id": user_id}
        for request_id, user_id in enumerate(user_ids)
    ]
    return make_input_df(spark, "ranking_requests", rows)


def test_anonymous_requests_are_unlabeled_and_excluded_from_rates(spark):
    impressions_df = compute_impression_outcomes(
        make_requests_df(spark, "u1", None), make_events_df(spark, make_event(1))
    )
    anonymous_df = impressions_df.filter("user_id IS NULL")
    assert (
        collect_rows(anonymous_df.select("started", "finished")) == [(None, None)] * 2
    )
    rates_df = aggregate_outcomes_by_position(impressions_df).select(
        "position", "offered", "unobserved", "start_rate"
    )
    assert_same_rows(rates_df, [(0, 1, 1, 1.0), (1, 1, 1, 0.0)])


def test_request_features_prune_out_of_range_date_partitions(spark, tmp_path):
    days = ["2024-02-01", "2023-12-20", "2024-04-02"]
    write_partitioned_events(
        tmp_path,
        [make_event(9), *(make_event(n, event_time=day) for n, day in enumerate(days))],
    )
    events_df = read_events(spark, str(tmp_path))
    # Corrupt the out-of-range partitions so the query fails unless they are pruned.
    for path in (
        next(tmp_path.glob(f"*/event_date={day}/*/*.parquet")) for day in days[1:]
    ):
        path.write_bytes(bytes(path.stat().st_size))
    features_df = with_served_features(
        compute_impression_outcomes(make_requests_df(spark, "u1"), events_df), events_df
    )
    assert_same_rows(
        features_df.select("asset_vv", "user_vv", "started"),
        [(1, 1, True), (0, 1, False)],
    )


@pytest.mark.parametrize("assets_per_slice", [1, 128])
def test_relates_assets_completed_by_same_user_within_30_minutes(
    spark, assets_per_slice
):
    views = (
        "u1 a 10:10",
        "u1 b 10:20",
        "u1 c 10:50",
        "u2 b 11:00",
        "u2 a 11:29",
        "u2 b 11:31",
    )
    rows = [
        make_event(
            0, user_id=user_id, asset_id=asset_id, event_time=f"2024-04-01 {time}"
        )
        for user_id, asset_id, time in map(str.split, views)
    ]
    related_df = find_related_assets(
        make_events_df(spark, *rows), assets_per_slice=assets_per_slice
    )
    shared_pairs = [("a", 1, "b", 2, 1.0), ("b", 1, "a", 2, 1.0)]
    assert_same_rows(
        related_df, [*shared_pairs, ("b", 2, "c", 1, 0.5), ("c", 1, "b", 1, 0.5)]
    )
