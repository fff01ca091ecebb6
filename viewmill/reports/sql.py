"""DuckDB SQL equivalents of the reports in `viewmill.reports.queries`."""

from viewmill import sql
from viewmill.sql import ASSET_KEY, GROUP_PROBABILITY, PRIOR, SNAPSHOTS, USER_KEY, VIEWS

NULL_PROFILE = """
WITH views AS (SELECT DISTINCT * FROM watch_events),
counts AS (SELECT count(*) - count(COLUMNS('(.*)')) AS '\\1' FROM views)
SELECT upper(name) AS column_name, value AS null_count,
       value / (SELECT count(*) FROM views) AS null_share
FROM (UNPIVOT counts ON COLUMNS(*)) WHERE value > 0"""

EVENT_TIME_PARTS = f"""
WITH parsed AS (
    SELECT snapshot_path, event_id, event_time, {sql.PARSED_TIME} AS parsed_time
    FROM (SELECT DISTINCT * FROM snapshot_rows))
SELECT *, hour(parsed_time) AS ts_hour, minute(parsed_time) AS ts_minute,
       isodow(parsed_time) - 1 AS ts_weekday, day(parsed_time) AS ts_day,
       month(parsed_time) AS ts_month
FROM parsed"""

EVENT_VALIDATION = """
SELECT event_id, received_at, concat_ws(',',
    if(user_id IS NULL OR user_id = '', 'missing_user', NULL),
    if(asset_id IS NULL OR asset_id = '', 'missing_asset', NULL),
    if(watch_time IS NULL OR NOT isfinite(watch_time) OR watch_time < 0, 'bad_watch_time', NULL),
    if(video_duration IS NULL OR NOT isfinite(video_duration) OR video_duration <= 0,
       'bad_duration', NULL),
    if(event_time IS NULL OR event_time > received_at, 'bad_event_time', NULL)) AS reasons
FROM (SELECT DISTINCT * FROM watch_events) WHERE reasons <> ''"""

REPEAT_REPORT = f"""
SELECT event_id, count(*) AS row_count, count(DISTINCT e) AS distinct_rows,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT {sql.TARGET}) = 2 AS labels_differ
FROM watch_events e GROUP BY event_id HAVING count(*) > 1"""

LATE_ARRIVAL_REPORT = f"""
WITH {VIEWS},
days AS (
    SELECT received_at::DATE AS received_date, count(*) AS views,
           count(*) FILTER (event_time IS NULL) AS untimed_views,
           count(*) FILTER (event_time > received_at) AS early_views,
           count(*) FILTER (time_bucket(INTERVAL 4 HOUR, received_at - INTERVAL 1 MICROSECOND)
                            >= event_time) AS late_views,
           list_sort(list((epoch_us(received_at) - epoch_us(event_time)) // 1000000)
                     FILTER (event_time <= received_at)) AS delays
    FROM views GROUP BY 1)
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS p50_delay,
       delays[(99 * len(delays) + 99) // 100] AS p99_delay
FROM days"""

HASH_COLLISIONS = f"""
WITH {VIEWS},
own AS (
    SELECT entity, entity_id, count(*) AS n, sum(target) AS s, {GROUP_PROBABILITY} AS prob
    FROM entity_views GROUP BY entity, entity_id),
hashed AS (SELECT *, {sql.murmur3("entity_id")} AS hash_value FROM own)
SELECT entity, entity_id, hash_value, count(*) OVER pool AS sharing_values, n AS own_views,
       prob AS own_prob, CAST(sum(n) OVER pool AS BIGINT) AS pooled_views,
       (sum(s) OVER pool + 20 * {PRIOR}) / (sum(n) OVER pool + 20) AS pooled_prob
FROM hashed WINDOW pool AS (PARTITION BY entity, hash_value) QUALIFY sharing_values > 1"""

ID_VARIANTS = f"""
WITH {VIEWS}, spelled AS (SELECT entity, entity_id, count(*) AS n FROM entity_views GROUP BY ALL)
SELECT entity, lower(trim(entity_id, ' ')) AS normalized_id, count(*) AS spellings,
       first(entity_id ORDER BY n DESC, entity_id) AS commonest_spelling, sum(n)::BIGINT AS views,
       (sum(n) - max(n))::BIGINT AS stray_views
FROM spelled GROUP BY 1, 2 HAVING count(*) > 1"""

ASSET_CATEGORY_CONFLICTS = f"""
WITH {VIEWS},
categories AS (SELECT category, {GROUP_PROBABILITY} AS prob FROM views GROUP BY category),
pairs AS (SELECT asset_id, category, count(*) AS n FROM views GROUP BY ALL)
SELECT asset_id, count(*) AS category_count,
       first(category ORDER BY category = 'Unknown', category) AS published_category,
       first(category ORDER BY n DESC, category) AS commonest_category,
       min(prob) AS min_prob, max(prob) AS max_prob
FROM pairs JOIN categories USING (category) GROUP BY asset_id HAVING count(*) > 1"""

SNAPSHOT_CATALOG = f"""
WITH {SNAPSHOTS}
SELECT snapshot_path, modified_at, snapshot_tag, recency,
       (SELECT count(*) FROM snapshot_rows r WHERE r.snapshot_path = f.snapshot_path) AS row_count,
       (SELECT count(*) FROM snapshot_views v WHERE v.recency = f.recency) AS distinct_rows
FROM ranked f"""

SNAPSHOT_HEALTH = f"""
WITH {SNAPSHOTS},
sizes AS (
    SELECT ranked.recency, snapshot_path, count(target) AS views, avg(target) AS prior
    FROM ranked LEFT JOIN snapshot_views USING (snapshot_path) GROUP BY ALL),
compared AS (
    SELECT *, max({{'views': views, 'prior': prior}}) FILTER (views > 0)
                  OVER (ORDER BY recency ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS usual
    FROM sizes)
SELECT * EXCLUDE (usual), usual.views AS usual_views, usual.prior AS usual_prior,
       CASE WHEN views = 0 THEN 'empty' WHEN 2 * views < usual.views THEN 'truncated'
            WHEN abs(prior - usual.prior) > 0.1 THEN 'shifted' ELSE 'healthy' END AS verdict
FROM compared"""

SNAPSHOT_ROW_CHANGES = f"""
WITH {SNAPSHOTS},
listed AS (
    SELECT recency, event_id, user_id, asset_id, watch_time, video_duration, primary_categories,
           secondary_categories, event_time
    FROM snapshot_rows JOIN ranked USING (snapshot_path)),
newer AS (SELECT * EXCLUDE (recency) FROM listed WHERE recency = 1),
older AS (SELECT * EXCLUDE (recency) FROM listed WHERE recency = 2)
SELECT 'added' AS change_kind, * FROM (FROM newer EXCEPT FROM older)
UNION ALL SELECT 'removed', * FROM (FROM older EXCEPT FROM newer)"""

FEATURE_CHANGES = f"""
WITH {SNAPSHOTS}
SELECT entity, entity_id,
       CASE WHEN o.vv IS NULL THEN 'new' WHEN n.vv IS NULL THEN 'gone'
            WHEN o.vv <> n.vv OR abs(o.prob - n.prob) > 0.001 THEN 'changed' END AS change_kind,
       o.vv AS old_vv, n.vv AS new_vv, o.prob AS old_prob, n.prob AS new_prob
FROM (FROM published WHERE recency = 1) n
FULL JOIN (FROM published WHERE recency = 2) o USING (entity, entity_id)
WHERE change_kind IS NOT NULL"""

FEATURE_DRIFT = f"""
WITH {SNAPSHOTS},
binned AS (
    SELECT snapshot_path, recency, entity,
           least(floor(10 * ({sql.smoothed_probability("entity_id", "recency, entity")})), 9) AS view_bin
    FROM ({sql.expand_by_entity("snapshot_views")})),
shares AS (
    SELECT snapshot_path, recency, entity, bin, count(*) AS views,
           (count(*) FILTER (view_bin = bin) + 0.5::DOUBLE) / (count(*) + 5) AS a
    FROM (SELECT *, unnest(range(10)) AS bin FROM binned) GROUP BY ALL),
paired AS (SELECT *, first(a) OVER (PARTITION BY entity, bin ORDER BY recency) AS b FROM shares)
SELECT snapshot_path, entity, views, sum((a - b) * ln(a / b)) AS psi FROM paired GROUP BY ALL"""

STALE_STORE_RECORDS = f"""
WITH {SNAPSHOTS}, {sql.STORE_RECORDS},
last_held AS (
    SELECT entity, entity_id, min(recency) AS recency, arg_min(snapshot_path, recency) AS path
    FROM ({sql.expand_by_entity("snapshot_views")}) GROUP BY entity, entity_id)
SELECT records.*, path AS last_snapshot_path
FROM records LEFT JOIN last_held USING (entity, entity_id) WHERE recency IS DISTINCT FROM 1"""

STORE_OFFLINE_SKEW = f"""
WITH {SNAPSHOTS}
SELECT entity, entity_id, vv, prob,
       CASE WHEN {sql.IS_VALID_PROBABILITY} THEN TRY_CAST(field_value AS DOUBLE) END AS stored_prob,
       CASE WHEN field_value IS NULL THEN 'missing' WHEN stored_prob IS NULL THEN 'unusable'
            WHEN abs(stored_prob - prob) > 0.05 THEN 'skewed' ELSE 'close' END AS status
FROM published LEFT JOIN online_store
  ON store_key = 'recommendations_preprocessing_' || entity || ':' || entity_id
 AND field_name = 'prob_' || entity || '_watch'
WHERE recency = 1"""

STORE_COVERAGE = f"""
WITH requests AS (SELECT DISTINCT *, requested_at::DATE AS request_date FROM ranking_requests),
held AS (SELECT store_key FROM online_store),
users AS (
    SELECT request_date, count(*) AS requests,
           count(*) FILTER ({USER_KEY} || coalesce(user_id, 'Unknown') IN (FROM held))
               AS users_found
    FROM requests GROUP BY request_date),
entries AS (
    SELECT request_date, {ASSET_KEY} || coalesce(id, 'Unknown') AS asked
    FROM (SELECT request_date, unnest(candidates) AS id FROM requests))
SELECT request_date, requests, users_found, count(asked) AS lookups,
       count(asked) FILTER (asked IN (FROM held)) AS assets_found,
       count(DISTINCT asked) FILTER (asked NOT IN (FROM held)) AS missing_assets
FROM users LEFT JOIN entries USING (request_date) GROUP BY request_date, requests, users_found"""
