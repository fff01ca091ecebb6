"""Small synthetic input tables with a high density of edge cases."""

import math
import random
from datetime import datetime, timedelta
from typing import Any

from tests.support import make_event

# The last two ids collide under MurmurHash3.
IDS = [
    None,
    "",
    "Unknown",
    "a",
    "A",
    "a ",
    "x:y",
    "música",
    "🪄",
    "\uffff",
    "u18551",
    "u86114",
]
CATEGORY_LISTS = [
    None,
    "",
    ",",
    "a,",
    ",b",
    "a, b,c",
    "a,a , a",
    "Unknown,z",
    "zoo",
    "u18551",
    "u86114,🪄",
]
FLOAT_VALUES = [None, 0.0, -1.0, 2.4, 3.0, 8.0, 10.0, 10.0, 25.0, math.nan, math.inf]
DATES = [
    "1969-12-31",
    "2023-11-30",
    "2024-01-30",
    "2024-01-31",
    "2024-02-24",
    "2024-02-28",
    "2024-02-29",
    "2024-03-10",
    "2024-04-30",
    "2024-05-01",
    "2024-05-24",
    "2024-05-29",
    "2024-05-30",
    "2024-05-31",
]
TIMES_OF_DAY = [
    "00:00:00",
    "02:30:00",
    "03:59:59.999999",
    "04:00:00",
    "12:00:00",
    "12:00:00.000001",
]
DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (-5, 0, 0, 0.5, 1.999999, 14400, 9_000_000)
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "n/a",
    "2024-02-29",
    " 2024-03-10 02:30:00 ",
    "2024-01-07T23:59:59.123456-03:30",
    "2024-01-07T23:59:59.1234567",
    "2024-01-01T00:00:00Z",
    "2024-01-01 00:00:00\n",
    "2024-01-01Z",
    "2024-02-30 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-1-1",
    "0000-01-01",
    "0001-01-01",
]
STORED_VALUES = [
    "0.5",
    "0.25",
    "1.0",
    "1.01",
    "12",
    "12.0",
    "0,41",
    "nan",
    "",
    "0.5\n",
    "9" * 19,
]
SNAPSHOTS = {
    "raw/raw_ranking_data_b.parquet": "2024-06-01",
    "raw/raw_ranking_data_a[1].v2.parquet": "2024-06-01",
    "raw/old/raw_ranking_data_raw_ranking_data_b.parquet.gzip": "2024-04-01",
    "raw/manual export=1.parquet": "2024-03-01",
}
EMPTY_SNAPSHOTS = {
    "raw/": "2024-01-01",
    "raw/raw_ranking_data_failed.parquet": "2024-05-01",
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict[str, Any]]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "watch_events": _with_duplicates(rng, [_random_event(rng) for _ in range(600)]),
        "snapshot_files": [
            {"snapshot_path": path, "modified_at": datetime.fromisoformat(day)}
            for path, day in (SNAPSHOTS | EMPTY_SNAPSHOTS).items()
        ],
        "snapshot_rows": _random_snapshot_rows(rng),
        "online_store": _store(rng),
        "ranking_requests": _with_duplicates(
            rng, [_random_request(rng, request_id) for request_id in range(300)]
        ),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime.fromisoformat(f"{rng.choice(DATES)} {rng.choice(TIMES_OF_DAY)}")


def _random_event(rng: random.Random) -> dict[str, Any]:
    timestamp = _random_timestamp(rng)
    return make_event(
        rng.randrange(400),
        user_id=rng.choice(IDS),
        asset_id=rng.choice(IDS),
        watch_time=rng.choice(FLOAT_VALUES),
        video_duration=rng.choice(FLOAT_VALUES),
        primary_categories=rng.choice(CATEGORY_LISTS),
        secondary_categories=rng.choice(CATEGORY_LISTS),
        event_time=rng.choices([timestamp, None, datetime(2036, 1, 1)], [30, 2, 1])[0],
        received_at=min(
            timestamp + rng.choice(DELAYS), datetime(2024, 5, 31, 12, 0, 0, 1)
        ),
        platform=rng.choice([None, "web", "phone"]),
    )


def _random_snapshot_rows(rng: random.Random) -> list[dict[str, Any]]:
    events = [
        _random_event(rng) | {"event_time": rng.choice(TIMESTAMP_STRINGS)}
        for _ in range(90)
    ]
    row_counts = dict(zip([*SNAPSHOTS, "raw/unlisted.parquet"], (25, 20, 80, 5, 10)))
    rows = [
        row | {"snapshot_path": path}
        for path, row_count in row_counts.items()
        for row in rng.sample(events, row_count)
    ]
    return _with_duplicates(rng, rows)


def _store(rng: random.Random) -> list[dict[str, Any]]:
    fields = "prob_user_watch user_vv asset_id prob_asset_watch prob_pc_1_watch asset_vv note"
    keys = [
        f"recommendations_preprocessing_{entity_type}:{entity_id}"
        for entity_type in ("user", "asset", "assets_old")
        for entity_id in [*rng.sample(IDS[1:], 9), "departed"]
    ]
    return [
        {
            "store_key": key,
            "field_name": field,
            "field_value": rng.choice(STORED_VALUES),
        }
        for key in keys
        for field in rng.sample(fields.split(), 6)
    ]


def _random_request(rng: random.Random, request_id: int) -> dict[str, Any]:
    lead_time = timedelta(seconds=rng.choice([-0.000001, 0, 900, 1800, 1800.000001]))
    return {
        "request_id": request_id,
        "user_id": rng.choice(IDS),
        "requested_at": _random_timestamp(rng) - lead_time,
        "candidates": rng.choice(
            [None, [], [None], *[rng.choices([*IDS, "new"], k=30)] * 7]
        ),
    }


def _with_duplicates(
    rng: random.Random, rows: list[dict[str, Any]]
) -> list[dict[str, Any]]:
    return rows + rng.choices(rows, k=len(rows) // 5)
