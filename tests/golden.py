"""Golden dataset of nine synthetic events with hand-computed features.

Eight events are distinct and three of those are completed views, so every probability is
(positives + 7.5) / (views + 20).
"""

from tests.support import assert_same_rows, make_event

_COLUMNS = ("user_id", "asset_id", "watch_time", "video_duration", "primary_categories")
_ROWS = [
    (1, "u1", "a1", 8.0, 10.0, "music,dance"),
    (1, "u1", "a1", 8.0, 10.0, "music,dance"),
    (2, "u1", "a2", 7.9, 10.0, "comedy"),
    (3, "u2", "a1", 25.0, 10.0, "music,dance,pop"),
    (4, "u2", "a3", 5.0, 0.0, None),
    (5, "u3", "a3", 0.0, 0.0, None),
    (6, None, "a2", None, 10.0, "comedy, skit"),
    (7, "u1", "a1", 2.4, 3.0, "sport,"),
    (8, "u3", "a4", 0.0, 10.0, ""),
]
EVENTS = [
    make_event(event_id, **dict(zip(_COLUMNS, values))) for event_id, *values in _ROWS
]

# Expected training table, excluding the hash columns.
TRAINING_ROWS = [
    ("u1", "a1", "music", 17 / 46, 19 / 44, 19 / 46, 3, 3, 1),
    ("u1", "a2", "comedy", 17 / 46, 15 / 44, 15 / 44, 2, 3, 0),
    ("u2", "a1", "music", 19 / 44, 19 / 44, 19 / 46, 3, 2, 1),
    ("u2", "a3", "Unknown", 19 / 44, 17 / 44, 17 / 44, 2, 2, 1),
    ("u3", "a3", "Unknown", 15 / 44, 17 / 44, 17 / 44, 2, 2, 0),
    ("Unknown", "a2", "comedy", 5 / 14, 15 / 44, 15 / 44, 2, 1, 0),
    ("u1", "a1", "sport", 17 / 46, 5 / 14, 19 / 46, 3, 3, 0),
    ("u3", "a4", "", 15 / 44, 5 / 14, 5 / 14, 1, 2, 0),
]
HASH_COLUMNS = ("primary_category_1_hash", "asset_id_hash", "user_id_hash")

_ASSETS = [
    ("a1", "0.4318181818", "3", "0.4130434783"),
    ("a2", "0.3409090909", "2", "0.3409090909"),
    ("a3", "0.3863636364", "2", "0.3863636364"),
    ("a4", "0.3571428571", "1", "0.3571428571"),
]
_USERS = {
    "Unknown": ("0.3571428571", "1"),
    "u1": ("0.3695652174", "3"),
    "u2": ("0.4318181818", "2"),
    "u3": ("0.3409090909", "2"),
}
ASSET_FIELDS = [
    (f"recommendations_preprocessing_asset:{values[0]}", name, value)
    for values in _ASSETS
    for name, value in zip(
        ("asset_id", "prob_pc_1_watch", "asset_vv", "prob_asset_watch"), values
    )
]
USER_FIELDS = [
    (f"recommendations_preprocessing_user:{user}", name, value)
    for user, values in _USERS.items()
    for name, value in zip(("prob_user_watch", "user_vv"), values)
]
ALL_FIELDS = ASSET_FIELDS + USER_FIELDS


def assert_saved_table(spark, path):
    """Assert that the Parquet table at ``path`` matches the expected training rows for `EVENTS`."""
    assert_same_rows(spark.read.parquet(str(path)).drop(*HASH_COLUMNS), TRAINING_ROWS)
