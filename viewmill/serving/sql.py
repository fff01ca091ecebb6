"""DuckDB SQL equivalents of the queries in `viewmill.serving.queries`."""

from viewmill.features.sql import ASSET_FEATURES
from viewmill.sql import (
    ASSET_KEY,
    GROUP_PROBABILITY,
    IMPRESSIONS,
    STORE_RECORDS,
    TARGET,
    USER_KEY,
    VIEWS,
    served_value,
)

_USER = f"{USER_KEY} || user_id"
_ASSET = f"{ASSET_KEY} || asset_id"

STORE_TYPED_EXPORT = f"""
WITH {STORE_RECORDS},
typed AS (
    SELECT entity, entity_id, {served_value("r.store_key", "user_vv")} AS vv,
           {served_value("r.store_key", "prob_user_watch")} AS prob, NULL AS prob_pc_1_watch
    FROM records r WHERE entity = 'user'
    UNION ALL
    SELECT entity, entity_id, {served_value("r.store_key", "asset_vv")},
           {served_value("r.store_key", "prob_asset_watch")}, {served_value("r.store_key", "prob_pc_1_watch")}
    FROM records r WHERE entity = 'asset')
SELECT *, vv IS NOT NULL AND prob IS NOT NULL
          AND (entity = 'user' OR prob_pc_1_watch IS NOT NULL) AS is_complete
FROM typed"""

CANDIDATE_FEATURE_LOOKUP = f"""
WITH entries AS (
    SELECT request_id, unnest(range(len(candidates))) AS slot, user_id, unnest(candidates) AS id
    FROM (SELECT DISTINCT * FROM ranking_requests)),
slots AS (
    SELECT request_id, slot, coalesce(user_id, 'Unknown') AS user_id,
           coalesce(id, 'Unknown') AS asset_id
    FROM entries)
SELECT *, {served_value(_USER, "prob_user_watch")} AS prob_user_watch,
       {served_value(_ASSET, "prob_pc_1_watch")} AS prob_pc_1_watch,
       {served_value(_ASSET, "prob_asset_watch")} AS prob_asset_watch,
       {served_value(_ASSET, "asset_vv")} AS asset_vv, {served_value(_USER, "user_vv")} AS user_vv
FROM slots"""

RANK_CANDIDATES = f"""
WITH offers AS (SELECT DISTINCT request_id, unnest(candidates) AS asset_id FROM ranking_requests),
scored AS (
    SELECT *, {served_value(_ASSET, "prob_asset_watch")} AS prob FROM offers WHERE asset_id IS NOT NULL)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY prob DESC NULLS LAST, asset_id) AS place,
       asset_id, prob AS prob_asset_watch
FROM scored QUALIFY place <= 10"""

POSITION_BIAS_REPORT = f"""
WITH {VIEWS}, {IMPRESSIONS}
SELECT position, count(user_id) AS offered, count(*) - count(user_id) AS unobserved,
       count(*) FILTER (started) AS started,
       count(*) FILTER (finished) AS finished, avg(started::INT) AS start_rate,
       avg(finished::INT) FILTER (started) AS finish_rate
FROM offers GROUP BY position"""

TOP_ASSETS_PER_CATEGORY = f"""
SELECT primary_category_1,
       row_number() OVER (PARTITION BY primary_category_1
                          ORDER BY prob_asset_watch DESC, asset_vv DESC, asset_id) AS place,
       asset_id, asset_vv, prob_asset_watch
FROM ({ASSET_FEATURES}) WHERE asset_id <> 'Unknown' QUALIFY place <= 10"""

USER_CATEGORY_AFFINITY = f"""
WITH {VIEWS},
pairs AS (
    SELECT user_id, category, count(*) AS n, {GROUP_PROBABILITY} AS prob
    FROM views GROUP BY user_id, category)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY prob DESC, n DESC, category) AS place,
       category AS primary_category_1, n AS views, prob
FROM pairs QUALIFY place <= 3"""

CO_WATCHED_ASSETS = f"""
WITH finished AS (
    SELECT user_id, asset_id, event_time FROM watch_events
    WHERE {TARGET} = 1 AND user_id IS NOT NULL AND asset_id IS NOT NULL AND event_time IS NOT NULL),
audiences AS (SELECT asset_id, count(DISTINCT user_id) AS audience FROM finished GROUP BY asset_id),
pairs AS (
    SELECT a.asset_id, b.asset_id AS related_asset_id, count(DISTINCT a.user_id) AS shared_users
    FROM finished a JOIN finished b ON a.user_id = b.user_id AND a.asset_id <> b.asset_id
         AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 1800000000
    GROUP BY ALL),
scored AS (
    SELECT p.*, shared_users / (a.audience + b.audience - shared_users) AS similarity
    FROM pairs p
    JOIN audiences a USING (asset_id) JOIN audiences b ON b.asset_id = related_asset_id)
SELECT asset_id,
       row_number() OVER (PARTITION BY asset_id
                          ORDER BY similarity DESC, shared_users DESC, related_asset_id) AS place,
       related_asset_id, shared_users, similarity
FROM scored QUALIFY place <= 10"""
