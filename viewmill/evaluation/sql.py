"""DuckDB SQL equivalents of the queries in `viewmill.evaluation.queries`."""

from viewmill.plans.sql import REQUEST_TRAINING_TABLE
from viewmill.sql import (
    HOLDOUT,
    PRIOR,
    VIEWS,
    point_in_time_features,
    expand_by_entity,
    smoothed_probability,
)

_FEATURES = "prob_user_watch, prob_pc_1_watch, prob_asset_watch, user_vv, asset_vv"

LABEL_THRESHOLD_SWEEP = f"""
WITH {VIEWS},
trials AS (
    SELECT category, watch_time / video_duration AS rate,
           unnest(range(50, 101, 10)) AS threshold_pct
    FROM views)
SELECT category AS primary_category_1, threshold_pct, count(*) AS views,
       count(*) FILTER (rate >= threshold_pct / 100 AND NOT isnan(rate)) AS positives,
       positives / count(*) AS positive_share
FROM trials GROUP BY category, threshold_pct"""

LABEL_LEAKAGE_REPORT = f"""
WITH {VIEWS},
grouped AS (
    SELECT entity, target, count(*) OVER own AS n, sum(target) OVER own AS s, {PRIOR} AS prior
    FROM entity_views WINDOW own AS (PARTITION BY entity, entity_id))
SELECT entity, length(n::VARCHAR) AS size_digits, count(*) AS views,
       avg(pow(target - (s + 20 * prior) / (n + 20), 2)) AS error_with_own,
       avg(pow(target - (s - target + 20 * prior) / (n + 19), 2)) AS error_without_own
FROM grouped GROUP BY 1, 2"""

FEATURE_CORRELATION = f"""
WITH {VIEWS},
encoded AS MATERIALIZED (
    SELECT row_number() OVER () AS view_number, target,
           {smoothed_probability("user_id")} AS prob_user_watch,
           {smoothed_probability("category")} AS prob_pc_1_watch,
           {smoothed_probability("asset_id")} AS prob_asset_watch,
           count(*) OVER (PARTITION BY user_id) AS user_vv,
           count(*) OVER (PARTITION BY asset_id) AS asset_vv
    FROM views),
-- A view of nulls keeps every pair present when there is no other view.
cells AS (
    FROM (FROM encoded UNION ALL BY NAME SELECT 0 AS view_number)
    UNPIVOT INCLUDE NULLS (value FOR name IN ({_FEATURES}, target)))
SELECT a.name AS feature_a, b.name AS feature_b,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.view_number = b.view_number AND a.name < b.name GROUP BY 1, 2"""

SMOOTHING_SWEEP = f"""
WITH {HOLDOUT},
trials AS (
    SELECT entity, target, n, s, (FROM history_prior) AS prior,
           unnest([0, 1, 5, 10, 20, 50, 100, 200])::BIGINT AS strength
    FROM ({expand_by_entity("holdout")}) LEFT JOIN fitted USING (entity, entity_id))
SELECT entity, strength, count(*) AS holdout_views,
       avg(pow(coalesce((s + strength * prior) / (n + strength), prior) - target, 2))
           AS squared_error
FROM trials WHERE prior IS NOT NULL GROUP BY entity, strength"""

WINDOW_LENGTH_SWEEP = f"""
WITH {HOLDOUT},
windows AS (
    SELECT * FROM (SELECT *, unnest(range(1, 5)) AS span FROM history)
    WHERE event_time > TIMESTAMP '2024-05-01' - to_months(span)),
priors AS (SELECT span, avg(target) AS prior FROM windows GROUP BY span),
totals AS (
    SELECT span, entity, entity_id, count(*) AS n, sum(target) AS s FROM windows GROUP BY ALL)
SELECT entity, span AS "months", count(*) AS holdout_views, avg((n IS NULL)::INT) AS unseen_share,
       avg(pow(coalesce((s + 20 * prior) / (n + 20), prior) - target, 2)) AS squared_error
FROM (SELECT *, unnest(range(1, 5)) AS span FROM ({expand_by_entity("holdout")}))
JOIN priors USING (span) LEFT JOIN totals USING (span, entity, entity_id)
GROUP BY entity, span"""

REFRESH_INTERVAL_SWEEP = f"""
WITH {VIEWS},
paced AS (
    SELECT *, time_bucket(to_hours(pace), event_time, TIMESTAMP '1970-01-01') AS refresh_time
    FROM (SELECT *, unnest([4, 12, 24, 168])::BIGINT AS pace FROM views)
    WHERE event_time >= '2024-05-01'),
predicted AS (
    SELECT pace, target, unnest(['user', 'asset']) AS entity, unnest([user_vv, asset_vv]) AS n,
           unnest([prob_user_watch, prob_asset_watch]) AS p
    FROM ({point_in_time_features("paced")}))
SELECT entity, pace AS "hours", count(*) AS holdout_views, avg((n = 0)::INT) AS unseen_share,
       avg(pow(p - target, 2)) AS squared_error
FROM predicted WHERE p IS NOT NULL GROUP BY entity, pace"""

FEATURE_CALIBRATION = f"""
WITH {HOLDOUT},
predicted AS (
    SELECT entity, target, coalesce(prob, (FROM history_prior)) AS p
    FROM ({expand_by_entity("holdout")}) LEFT JOIN fitted USING (entity, entity_id))
SELECT entity, least(floor(10 * p), 9)::BIGINT AS prob_bin, count(*) AS views,
       avg(p) AS mean_prob, avg(target) AS mean_target
FROM predicted WHERE p IS NOT NULL GROUP BY 1, 2"""

FEATURE_AUC = f"""
WITH {HOLDOUT},
cells AS (FROM holdout UNPIVOT INCLUDE NULLS (value FOR feature IN ({_FEATURES}))),
ranks AS (
    SELECT feature, target, rank() OVER (PARTITION BY feature ORDER BY value)
                            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM cells),
totals AS (
    SELECT feature, count(*) FILTER (target = 1) AS positives,
           count(*) FILTER (target = 0) AS negatives, sum(mid_rank * target) AS rank_sum
    FROM (SELECT unnest(string_split('{_FEATURES}', ', ')) AS feature)
    LEFT JOIN ranks USING (feature) GROUP BY feature)
SELECT feature, positives, negatives,
       CASE WHEN positives * negatives > 0 AND EXISTS (FROM history)
            THEN (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) END AS auc
FROM totals"""

RANKING_QUALITY = f"""
WITH {HOLDOUT},
watched AS (
    SELECT user_id, asset_id, prob_asset_watch, max(target) AS relevant FROM holdout GROUP BY ALL),
placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY prob_asset_watch DESC, asset_id) AS got,
           row_number() OVER (PARTITION BY user_id ORDER BY relevant DESC) AS ideal
    FROM watched)
SELECT user_id, count(*) AS assets, sum(relevant)::BIGINT AS relevant_assets,
       sum(if(got <= 10, relevant / log2(got + 1), 0))
           / sum(if(ideal <= 10, relevant / log2(ideal + 1), 0)) AS ndcg
FROM placed GROUP BY user_id HAVING sum(relevant) > 0"""

RANKING_REPLAY = f"""
WITH picks AS (
    SELECT avg(finished::INT) AS by_chance, first(finished::INT ORDER BY position) AS by_log,
           first(finished::INT ORDER BY asset_vv DESC, position) AS by_count,
           first(finished::INT ORDER BY prob_asset_watch DESC, position) AS by_probability
    FROM ({REQUEST_TRAINING_TABLE}) WHERE started
    GROUP BY request_id HAVING bool_or(finished) AND NOT bool_and(finished))
SELECT unnest(['random', 'logged_order', 'asset_vv', 'prob_asset_watch']) AS ranking,
       count(*) AS requests,
       unnest([avg(by_chance), avg(by_log), avg(by_count), avg(by_probability)]) AS finished_share
FROM picks"""
