"""DuckDB reference SQL for `viewmill.steps.queries`."""

from viewmill import sql
from viewmill.sql import (
    GROUP_PROBABILITY,
    PRIOR,
    VIEWS,
    first_item,
    remaining_items,
    smoothed_probability,
)

_TRAINING = f"WITH {VIEWS}, training AS ({sql.training('views')})"
_KEYS = "user_id, category AS primary_category_1, asset_id"
_TIMES = f"(SELECT event_id, {sql.PARSED_TIME} AS t FROM snapshot_rows)"
_WORKING_KEYS = """user_id AS USER_ID, asset_id AS ASSET_ID, category AS PC_1,
    primary_category_1_hash AS PC_1_H"""

NEWEST_IN_MANIFEST = """
SELECT *,
       (SELECT count(*) FROM snapshot_rows r WHERE r.snapshot_path = f.snapshot_path) AS row_count
FROM snapshot_files f ORDER BY modified_at DESC, snapshot_path LIMIT 1"""

SNAPSHOT_TAG = f"SELECT event_id, {sql.SNAPSHOT_TAG} AS snapshot_tag FROM snapshot_rows"

SCAN_PARQUET = "SELECT * FROM watch_events"

TRAILING_WINDOW = f"SELECT * FROM watch_events WHERE {sql.IN_WINDOW}"

DISTINCT_EVENTS = "SELECT DISTINCT * FROM watch_events"

UPPERCASE_COLUMNS = """
SELECT event_id AS EVENT_ID, user_id AS USER_ID, asset_id AS ASSET_ID, watch_time AS WATCH_TIME,
       video_duration AS VIDEO_DURATION, primary_categories AS PRIMARY_CATEGORIES,
       secondary_categories AS SECONDARY_CATEGORIES, event_time AS EVENT_TIME,
       received_at AS RECEIVED_AT, platform AS PLATFORM
FROM watch_events"""

COMPLETION_RATE = """
SELECT event_id, watch_time / video_duration AS completion_rate FROM watch_events"""

THRESHOLD_LABEL = f"SELECT event_id, {sql.TARGET} AS target FROM watch_events"

COMPLETION_LABELS = f"""
WITH {VIEWS}
SELECT event_id, watch_time, video_duration, watch_time / video_duration AS completion_rate, target
FROM views"""

DROP_SOURCE_COLUMNS = f"""
SELECT * EXCLUDE (PRIMARY_CATEGORIES, SECONDARY_CATEGORIES),
       {first_item("PRIMARY_CATEGORIES")} AS PC_1, {remaining_items("PRIMARY_CATEGORIES")} AS PC_2,
       {first_item("SECONDARY_CATEGORIES")} AS SC_1, {remaining_items("SECONDARY_CATEGORIES")} AS SC_2
FROM ({UPPERCASE_COLUMNS})"""

SPLIT_CATEGORIES = f"""
SELECT event_id, coalesce({first_item("primary_categories")}, 'Unknown') AS pc_1,
       coalesce({remaining_items("primary_categories")}, 'Unknown') AS pc_2,
       coalesce({first_item("secondary_categories")}, 'Unknown') AS sc_1,
       coalesce({remaining_items("secondary_categories")}, 'Unknown') AS sc_2
FROM ({DISTINCT_EVENTS})"""

PARSE_EVENT_TIME = f"SELECT event_id, t AS event_time FROM {_TIMES}"
TS_HOUR = f"SELECT event_id, hour(t) AS ts_hour FROM {_TIMES}"
TS_MINUTE = f"SELECT event_id, minute(t) AS ts_minute FROM {_TIMES}"
TS_WEEKDAY = f"SELECT event_id, isodow(t) - 1 AS ts_weekday FROM {_TIMES}"
TS_DAY = f"SELECT event_id, day(t) AS ts_day FROM {_TIMES}"
TS_MONTH = f"SELECT event_id, month(t) AS ts_month FROM {_TIMES}"

FILL_MISSING = """
SELECT * REPLACE (
    coalesce(user_id, 'Unknown') AS user_id, coalesce(asset_id, 'Unknown') AS asset_id,
    coalesce(primary_categories, 'Unknown') AS primary_categories,
    coalesce(secondary_categories, 'Unknown') AS secondary_categories,
    coalesce(platform, 'Unknown') AS platform)
FROM watch_events"""

HASH_ENCODE = f"""
SELECT {_KEYS}, {sql.murmur3("user_id")} AS user_id_hash,
       {sql.murmur3("category")} AS primary_category_1_hash,
       {sql.murmur3("asset_id")} AS asset_id_hash
FROM (SELECT *, {first_item("primary_categories")} AS category FROM ({FILL_MISSING}))"""

SELECT_REQUIRED = f"""{_TRAINING}
SELECT {_WORKING_KEYS}, asset_id_hash::BIGINT AS ASSET_ID_H, user_id_hash::BIGINT AS USER_ID_H,
       target
FROM training"""

GLOBAL_MEAN = f"WITH {VIEWS} SELECT {PRIOR} AS prior"

GROUP_MEAN_COUNT = f"""
WITH {VIEWS}
SELECT asset_id, count(*) AS views, sum(target)::BIGINT AS positives, avg(target) AS mean_target
FROM views GROUP BY asset_id"""

ATTACH_PRIOR = f"""
SELECT * EXCLUDE (mean_target), ({GLOBAL_MEAN}) AS prior FROM ({GROUP_MEAN_COUNT})"""

SMOOTHED_MEAN = (
    f"WITH {VIEWS} SELECT asset_id, {GROUP_PROBABILITY} AS prob FROM views GROUP BY 1"
)

JOIN_GROUP_STATS = f"""
WITH {VIEWS}
SELECT {_KEYS}, target, count(*) OVER pair AS views, (sum(target) OVER pair)::BIGINT AS positives
FROM views WINDOW pair AS (PARTITION BY user_id, category)"""

TARGET_ENCODE = f"""
WITH {VIEWS} SELECT {_KEYS}, target, {smoothed_probability("asset_id")} AS TE_asset_id FROM views"""

TARGET_ENCODE_MANY = f"""
WITH {VIEWS}
SELECT {_KEYS}, target, {smoothed_probability("user_id")} AS TE_user_id,
       {smoothed_probability("category")} AS TE_primary_category_1, {smoothed_probability("asset_id")} AS TE_asset_id
FROM views"""

VALUE_COUNTS = """
SELECT user_id, count(*) AS count FROM watch_events WHERE user_id IS NOT NULL GROUP BY user_id"""

JOIN_COUNTS = """
SELECT user_id, event_id, nullif(count(user_id) OVER (PARTITION BY user_id), 0) AS count
FROM watch_events"""

COUNT_ENCODE = f"""
WITH {VIEWS}
SELECT {_KEYS}, target, count(*) OVER (PARTITION BY asset_id) AS CE_asset_id FROM views"""

COUNT_ENCODE_MANY = f"""
SELECT *, count(*) OVER (PARTITION BY user_id) AS CE_user_id FROM ({COUNT_ENCODE})"""

SELECT_MODEL_FEATURES = f"""{_TRAINING}
SELECT {_WORKING_KEYS}, asset_id_hash AS ASSET_ID_H, user_id_hash AS USER_ID_H,
       prob_user_watch AS TE_USER_ID_H, prob_pc_1_watch AS TE_PC_1_H,
       prob_asset_watch AS TE_ASSET_ID_H, asset_vv AS CE_ASSET_ID_H, user_vv AS CE_USER_ID_H, target
FROM training"""

RENAME_COLUMNS = f"""{_TRAINING}
SELECT user_id, asset_id, primary_category_1, primary_category_1_hash,
       asset_id_hash::BIGINT AS asset_id_hash, user_id_hash::BIGINT AS user_id_hash, target
FROM training"""

SINK_PARQUET = f"{_TRAINING} SELECT {sql.TRAINING_COLUMNS} FROM training"

FIRST_PER_KEY = f"""
WITH {VIEWS}
SELECT DISTINCT ON (user_id) user_id, received_at, event_id, raw_asset_id AS asset_id
FROM views ORDER BY user_id, received_at, event_id, raw_asset_id NULLS LAST"""

STRINGIFY_FEATURES = f"""{_TRAINING}
SELECT DISTINCT user_id, {sql.serialize_probability("prob_user_watch")} AS prob_user_watch,
       user_vv::VARCHAR AS user_vv
FROM training"""

FEATURE_KEY = f"""
WITH {VIEWS} SELECT DISTINCT asset_id, {sql.ASSET_KEY} || asset_id AS store_key FROM views"""

FEATURE_PAYLOAD = f"{_TRAINING} {sql.user_records('training')}"
