"""DuckDB SQL that computes the final results of `viewmill.streaming.queries` without batching."""

from viewmill.sql import ASSET_KEY, GROUP_PROBABILITY, USER_KEY, VIEWS, served_value

_USER = f"{USER_KEY} || user_id"
_ASSET = f"{ASSET_KEY} || asset_id"

STREAM_INGEST_VIEWS = f"""
WITH {VIEWS}
SELECT event_id, user_id, asset_id, category AS primary_category_1, event_time, received_at, target
FROM views"""

STREAM_ENRICH_VIEWS = f"""
WITH {VIEWS}
SELECT event_id, user_id, asset_id, {served_value(_USER, "prob_user_watch")} AS prob_user_watch,
       {served_value(_ASSET, "prob_pc_1_watch")} AS prob_pc_1_watch,
       {served_value(_ASSET, "prob_asset_watch")} AS prob_asset_watch, target
FROM views"""

STREAM_USER_FEATURES = f"""
WITH {VIEWS}
SELECT user_id, count(*) AS user_vv, sum(target)::BIGINT AS positives,
       {GROUP_PROBABILITY} AS prob_user_watch, max(received_at) AS last_received
FROM views GROUP BY user_id"""

STREAM_TRAILING_ASSET_FEATURES = f"""
WITH {VIEWS},
recent AS (
    SELECT * FROM (SELECT *, max(received_at) OVER () AS as_of FROM views)
    WHERE event_time > as_of - INTERVAL 3 MONTH AND event_time <= as_of)
SELECT asset_id, as_of, count(*) AS asset_vv,
       (sum(target) + 20 * (SELECT avg(target) FROM recent)) / (count(*) + 20) AS prob_asset_watch
FROM recent GROUP BY asset_id, as_of"""

STREAM_CATEGORY_WINDOWS = f"""
WITH {VIEWS}, windowed AS (SELECT *, time_bucket(INTERVAL 4 HOUR, event_time) AS opens FROM views)
SELECT opens AS window_start, category AS primary_category_1, count(*) AS views,
       sum(target)::BIGINT AS positives, avg(target) AS positive_share,
       count(*) FILTER (received_at > opens + INTERVAL 4 HOUR) AS late_views
FROM windowed WHERE opens IS NOT NULL GROUP BY opens, category"""

STREAM_TRENDING_ASSETS = f"""
WITH {VIEWS},
spread AS (
    SELECT asset_id, time_bucket(INTERVAL 4 HOUR, event_time) + to_hours(unnest(range(4, 25, 4)))
                     AS window_end
    FROM views WHERE raw_asset_id IS NOT NULL AND event_time IS NOT NULL),
counts AS (SELECT window_end, asset_id, count(*) AS n FROM spread GROUP BY ALL)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, asset_id) AS place,
       asset_id, n AS views
FROM counts QUALIFY place <= 10"""

STREAM_NULL_MONITOR = """
WITH counts AS (
    SELECT time_bucket(INTERVAL 4 HOUR, received_at) AS window_start, count(*) AS row_count,
           count(COLUMNS(* EXCLUDE (event_id, received_at, platform)))
    FROM watch_events GROUP BY 1)
SELECT window_start, name AS column_name, row_count, row_count - value AS null_count,
       null_count / row_count AS null_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (window_start, row_count)))"""

STREAM_REQUEST_OUTCOMES = f"""
WITH {VIEWS},
matches AS (
    SELECT request_id, v.asset_id, target
    FROM (SELECT *, unnest(candidates) AS offer FROM ranking_requests) r
    JOIN views v ON v.raw_user_id = r.user_id AND v.raw_asset_id = r.offer
                AND v.event_time BETWEEN r.requested_at AND r.requested_at + INTERVAL 30 MINUTE)
SELECT request_id, coalesce(any_value(len(list_distinct(candidates))), 0) AS offered,
       count(DISTINCT asset_id) AS started, count(DISTINCT asset_id) FILTER (target = 1) AS finished
FROM ranking_requests LEFT JOIN matches USING (request_id) GROUP BY request_id"""
