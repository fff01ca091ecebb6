"""DuckDB SQL equivalents of the jobs in `viewmill.features.queries`."""

from viewmill import sql
from viewmill.sql import (
    GROUP_PROBABILITY,
    IN_WINDOW,
    PRIOR,
    VIEWS,
    smoothed_probability,
)

USER_FEATURES = f"""
WITH {VIEWS}
SELECT user_id, count(*) AS user_vv, sum(target)::BIGINT AS positives,
       {GROUP_PROBABILITY} AS prob_user_watch
FROM views GROUP BY user_id"""

ASSET_FEATURES = f"""
WITH {VIEWS}
SELECT asset_id, category AS primary_category_1, {smoothed_probability("category")} AS prob_pc_1_watch,
       count(*) OVER (PARTITION BY asset_id) AS asset_vv,
       {smoothed_probability("asset_id")} AS prob_asset_watch
FROM views QUALIFY {sql.IS_FIRST_ASSET_ROW}"""

CATEGORY_FEATURES = f"""
WITH {VIEWS}
SELECT category AS primary_category_1, count(*) AS views, count(DISTINCT user_id) AS users,
       count(DISTINCT asset_id) AS assets, avg(target) AS mean_target, {PRIOR} AS prior,
       {GROUP_PROBABILITY} AS prob_pc_1_watch
FROM views GROUP BY category"""

TRAILING_WINDOW_FEATURES = f"""
WITH views AS ({sql.labelled(f"watch_events WHERE {IN_WINDOW}")})
SELECT entity, entity_id, count(*) AS views, sum(target)::BIGINT AS positives,
       {GROUP_PROBABILITY} AS prob
FROM ({sql.expand_by_entity("views")}) GROUP BY entity, entity_id"""

TIME_OF_WEEK_COMPLETION = f"""
WITH {VIEWS}
SELECT category AS primary_category_1, isodow(event_time) - 1 AS ts_weekday,
       hour(event_time) AS ts_hour, count(*) AS views, sum(target)::BIGINT AS positives,
       {GROUP_PROBABILITY} AS prob
FROM views WHERE event_time IS NOT NULL GROUP BY 1, 2, 3"""

CATEGORY_TAG_FEATURES = f"""
WITH {VIEWS},
lists AS (
    SELECT 'primary' AS list_name, primary_categories AS items, raw_asset_id, target FROM views
    UNION ALL SELECT 'secondary', secondary_categories, raw_asset_id, target FROM views),
tags AS (
    SELECT *, unnest(list_distinct([trim(item, ' ') FOR item IN string_split(items, ',')])) AS tag
    FROM lists)
SELECT list_name, tag, count(*) AS views, count(DISTINCT raw_asset_id) AS assets,
       {GROUP_PROBABILITY} AS prob
FROM tags WHERE tag <> '' GROUP BY list_name, tag"""

TARGET_ENCODE_COMPOSITE = f"""
WITH {VIEWS},
pairs AS (
    SELECT event_id, raw_user_id AS user_id, target,
           {sql.first_item("primary_categories")} AS primary_category_1
    FROM views)
SELECT event_id, user_id, primary_category_1,
       CASE WHEN user_id IS NOT NULL AND primary_category_1 IS NOT NULL
            THEN {smoothed_probability("user_id, primary_category_1")} END AS prob_user_pc_1_watch,
       target
FROM pairs"""

COUNT_ENCODE_ORDERED = """
SELECT row_number() OVER (ORDER BY received_at, event_id, asset_id NULLS LAST) - 1 AS row_position,
       event_id, received_at, asset_id, count(asset_id) OVER (PARTITION BY asset_id) AS asset_count
FROM watch_events ORDER BY row_position"""

FIRST_VIEW_PER_ASSET = """
SELECT coalesce(e.asset_id, 'Unknown') AS asset_id, received_at, event_id, user_id,
       primary_categories, event_time
FROM watch_events e
QUALIFY row_number() OVER (
    PARTITION BY coalesce(e.asset_id, 'Unknown')
    ORDER BY received_at, event_id, user_id NULLS LAST, primary_categories NULLS LAST,
             event_time NULLS LAST) = 1"""

INCREMENTAL_FEATURE_MERGE = f"""
WITH {VIEWS},
marked AS (
    SELECT entity, entity_id, target,
           event_time > '2024-02-24 12:00:00' AND event_time <= '2024-05-24 12:00:00'
               AND received_at <= '2024-05-24 12:00:00' AS was_in,
           {IN_WINDOW} AND received_at <= '2024-05-31 12:00:00' AS is_in
    FROM entity_views WHERE entity <> 'category'),
totals AS (
    SELECT entity, entity_id, count(*) FILTER (NOT was_in) AS added,
           count(*) FILTER (NOT is_in) AS expired, count(*) FILTER (is_in) AS views,
           count(*) FILTER (is_in AND target = 1) AS positives
    FROM marked WHERE was_in OR is_in GROUP BY entity, entity_id)
SELECT *, CASE WHEN views > 0
               THEN (positives + 20 * (SELECT avg(target) FROM marked WHERE is_in)) / (views + 20)
          END AS prob
FROM totals"""

SERVED_FEATURES_AS_OF = f"""
WITH {VIEWS},
timed AS (
    SELECT *, time_bucket(INTERVAL 4 HOUR, event_time) AS refresh_time
    FROM views WHERE event_time IS NOT NULL)
SELECT event_id, user_id, asset_id, refresh_time, user_vv, asset_vv, prob_user_watch,
       prob_asset_watch, target
FROM ({sql.point_in_time_features("timed")})"""

ROLLING_ASSET_HISTORY = f"""
WITH {VIEWS},
dated AS (SELECT *, event_time::DATE AS view_date FROM views WHERE event_time IS NOT NULL),
windows AS (
    SELECT d.view_date, v.asset_id, count(*) FILTER (v.view_date = d.view_date) AS day_views,
           count(*) AS n, sum(target) AS s
    FROM (SELECT DISTINCT view_date FROM dated) d
    JOIN dated v ON v.view_date <= d.view_date AND v.view_date > d.view_date - INTERVAL 3 MONTH
    GROUP BY d.view_date, v.asset_id)
SELECT asset_id, view_date, day_views, n AS asset_vv,
       (s + 20 * sum(s) OVER same_day / sum(n) OVER same_day) / (n + 20) AS prob_asset_watch
FROM windows WINDOW same_day AS (PARTITION BY view_date) QUALIFY day_views > 0"""

ENCODE_LATER_VIEWS = f"""
WITH {sql.HOLDOUT}
SELECT event_id, user_id, asset_id, prob_user_watch, prob_pc_1_watch, prob_asset_watch, asset_vv,
       user_vv, target
FROM holdout"""

RECENT_WINDOW_FEATURES = f"""
WITH {VIEWS},
spans AS (
    SELECT entity, entity_id, target, event_time, unnest([1, 7, 28]) AS span
    FROM entity_views
    WHERE entity <> 'category'
      AND event_time > '2024-05-03 12:00:00' AND event_time <= '2024-05-31 12:00:00'),
labels AS (
    SELECT *, if(event_time + to_days(span) > '2024-05-31 12:00:00', target, NULL) AS inside
    FROM spans),
priors AS (SELECT span, avg(inside) AS prior FROM labels GROUP BY span),
totals AS (
    SELECT entity, entity_id, span, count(inside) AS n,
           (coalesce(sum(inside), 0) + 20 * prior) / (count(inside) + 20) AS prob
    FROM labels JOIN priors USING (span) GROUP BY entity, entity_id, span, prior)
SELECT entity, entity_id,
       max(n) FILTER (span = 1) AS views_1d, max(prob) FILTER (span = 1) AS prob_1d,
       max(n) FILTER (span = 7) AS views_7d, max(prob) FILTER (span = 7) AS prob_7d,
       max(n) FILTER (span = 28) AS views_28d, max(prob) FILTER (span = 28) AS prob_28d
FROM totals GROUP BY entity, entity_id"""

DECAYED_FEATURES = f"""
WITH {VIEWS},
weighted AS (
    SELECT *, pow(0.5, epoch(TIMESTAMP '2024-05-31 12:00:00' - event_time) / 86400 / 14) AS weight
    FROM entity_views WHERE event_time <= '2024-05-31 12:00:00')
SELECT entity, entity_id, sum(weight) AS decayed_vv,
       (sum(weight * target) + 20 * (SELECT sum(weight * target) / sum(weight) FROM weighted))
           / (sum(weight) + 20) AS prob
FROM weighted GROUP BY entity, entity_id"""

RESEND_FREE_FEATURES = f"""
WITH views AS (
    SELECT * FROM ({sql.labelled("watch_events")})
    QUALIFY row_number() OVER (PARTITION BY event_id, user_id, asset_id ORDER BY target DESC) = 1)
SELECT entity, entity_id, count(*) AS views, sum(target)::BIGINT AS positives,
       {GROUP_PROBABILITY} AS prob
FROM ({sql.expand_by_entity("views")}) WHERE entity <> 'category' GROUP BY entity, entity_id"""

VIEWER_WEIGHTED_ASSETS = f"""
WITH {VIEWS},
votes AS (
    SELECT asset_id, avg(target) AS vote FROM views WHERE raw_user_id IS NOT NULL
    GROUP BY asset_id, raw_user_id
    UNION ALL SELECT asset_id, target FROM views WHERE raw_user_id IS NULL)
SELECT asset_id, (SELECT count(*) FROM views WHERE views.asset_id = votes.asset_id) AS asset_vv,
       count(*) AS votes, (sum(vote) + 20 * (SELECT avg(vote) FROM votes)) / (count(*) + 20) AS prob
FROM votes GROUP BY asset_id"""

CATEGORY_BACKED_ASSETS = f"""
WITH {VIEWS},
assets AS (
    SELECT asset_id, category AS primary_category_1, count(*) OVER own AS asset_vv,
           {smoothed_probability("category")} AS prob_pc_1_watch, sum(target) OVER own AS positives
    FROM views WINDOW own AS (PARTITION BY asset_id) QUALIFY {sql.IS_FIRST_ASSET_ROW})
SELECT * EXCLUDE (positives), (positives + 20 * prob_pc_1_watch) / (asset_vv + 20) AS prob
FROM assets"""

DURATION_ADJUSTED_ASSETS = f"""
WITH {VIEWS},
banded AS (
    SELECT *, if(isfinite(video_duration) AND video_duration > 0,
                 len([b FOR b IN [10, 15, 20, 30, 45, 60, 120] IF b <= video_duration]),
                 NULL) AS band
    FROM views),
rated AS (SELECT *, {smoothed_probability("band")} AS band_rate FROM banded)
SELECT asset_id, count(*) AS views, sum(target)::BIGINT AS positives,
       sum(band_rate) AS expected_positives,
       {PRIOR} + sum(target - band_rate) / (count(*) + 20) AS adjusted_prob
FROM rated GROUP BY asset_id"""

WATCH_SESSIONS = f"""
WITH {VIEWS},
pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM views WHERE raw_user_id IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY event_time) AS session_number
    FROM pauses)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS last_view, count(*) AS views,
       sum(target)::BIGINT AS positives
FROM numbered GROUP BY user_id, session_number"""

ENTITY_VOCABULARY = f"""
WITH {VIEWS}
SELECT entity, entity_id,
       row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, entity_id) AS code
FROM entity_views GROUP BY entity, entity_id"""
