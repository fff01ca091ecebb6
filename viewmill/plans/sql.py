"""DuckDB SQL equivalents of the jobs in `viewmill.plans.queries`."""

from viewmill import sql
from viewmill.sql import IN_WINDOW, SNAPSHOTS, VIEWS, smoothed_probability

_TRAINING = f"{VIEWS}, training AS ({sql.training('views')})"

TRAINING_TABLE = f"WITH {_TRAINING} SELECT {sql.TRAINING_COLUMNS} FROM training"

CONFIGURED_TRAINING_TABLE = f"""
WITH {VIEWS},
context AS (
    SELECT event_id, coalesce({sql.remaining_items("primary_categories")}, 'Unknown') AS pc_2,
           coalesce({sql.first_item("secondary_categories")}, 'Unknown') AS sc_1,
           coalesce(platform, 'Unknown') AS platform, hour(event_time) AS ts_hour, target
    FROM views)
SELECT event_id, pc_2, sc_1, platform, ts_hour,
       {smoothed_probability("pc_2")} AS prob_pc_2_watch,
       {smoothed_probability("sc_1")} AS prob_sc_1_watch,
       CASE WHEN ts_hour IS NOT NULL THEN {smoothed_probability("ts_hour")} END AS prob_hour_watch,
       count(*) OVER (PARTITION BY sc_1) AS sc_1_vv,
       count(*) OVER (PARTITION BY platform) AS platform_vv, target
FROM context"""

OUT_OF_FOLD_TRAINING_TABLE = f"""
WITH {VIEWS},
folded AS MATERIALIZED (SELECT *, {sql.murmur3("event_id::VARCHAR")} % 5 AS fold FROM views),
others AS (
    SELECT *, ({sql.out_of_fold_aggregate("sum(target)", "0")})
              / nullif({sql.out_of_fold_aggregate("count(*)", "0")}, 0) AS prior
    FROM folded)
SELECT event_id, user_id, category AS primary_category_1, asset_id, fold,
       ({sql.out_of_fold_aggregate("sum(target)", "user_id")} + 20 * prior)
           / ({sql.out_of_fold_aggregate("count(*)", "user_id")} + 20) AS prob_user_watch,
       ({sql.out_of_fold_aggregate("sum(target)", "category")} + 20 * prior)
           / ({sql.out_of_fold_aggregate("count(*)", "category")} + 20) AS prob_pc_1_watch,
       ({sql.out_of_fold_aggregate("sum(target)", "asset_id")} + 20 * prior)
           / ({sql.out_of_fold_aggregate("count(*)", "asset_id")} + 20) AS prob_asset_watch,
       ({sql.out_of_fold_aggregate("count(*)", "asset_id")}) * 5 / 4 AS asset_vv,
       ({sql.out_of_fold_aggregate("count(*)", "user_id")}) * 5 / 4 AS user_vv, target
FROM others"""

REQUEST_TRAINING_TABLE = f"""
WITH {VIEWS}, {sql.IMPRESSIONS},
timed AS (
    SELECT * REPLACE (coalesce(user_id, 'Unknown') AS user_id),
           time_bucket(INTERVAL 4 HOUR, requested_at) AS refresh_time
    FROM offers)
SELECT request_id, position, user_id, asset_id, user_vv, asset_vv, prob_user_watch,
       prob_asset_watch, started, finished
FROM ({sql.point_in_time_features("timed")})"""

PUBLISH_ASSET_FEATURES = f"""
WITH {_TRAINING} {sql.store_after_upsert(sql.asset_records("training"))}
WHERE starts_with(store_key, {sql.ASSET_KEY})"""

PUBLISH_USER_FEATURES = f"""
WITH {_TRAINING} {sql.store_after_upsert(sql.user_records("training"))}
WHERE starts_with(store_key, {sql.USER_KEY})"""

PUBLISH_CHANGED_FIELDS = f"""
WITH {SNAPSHOTS},
fresh AS ({sql.asset_records("newest_training")} UNION ALL {sql.user_records("newest_training")}),
held AS (
    SELECT store_key, field_name, field_value AS text,
           if(starts_with(field_name, 'prob_') AND {sql.IS_VALID_PROBABILITY},
              TRY_CAST(field_value AS DOUBLE), NULL) AS number
    FROM online_store)
SELECT fresh.* FROM fresh LEFT JOIN held USING (store_key, field_name)
WHERE (text = field_value OR abs(number - TRY_CAST(field_value AS DOUBLE)) <= 0.001) IS NOT TRUE"""

_RECORDS = f"{sql.asset_records('training')} UNION ALL {sql.user_records('training')}"

INCREMENTAL_REFRESH = f"""
WITH arrived AS (
    SELECT * EXCLUDE (received_at, platform) FROM watch_events
    WHERE {IN_WINDOW} AND received_at <= '2024-05-31 12:00:00'),
views AS ({sql.labelled("arrived")}), training AS ({sql.training("views")})
{_RECORDS}"""

INGESTED_VIEWS_REFRESH = f"""
WITH arrived AS (FROM watch_events WHERE {IN_WINDOW} AND received_at <= '2024-05-31 12:00:00'),
views AS ({sql.labelled("arrived")}), training AS ({sql.training("views")})
{sql.store_after_upsert(_RECORDS)}"""

STORE_ROLLBACK = f"""
WITH {SNAPSHOTS},
filled AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY recency) AS age FROM snapshot_training),
bad_training AS (FROM filled WHERE age = 1), good_training AS (FROM filled WHERE age = 2),
bad AS ({sql.asset_records("bad_training")} UNION ALL {sql.user_records("bad_training")}),
good AS ({sql.asset_records("good_training")} UNION ALL {sql.user_records("good_training")})
SELECT store_key, field_name,
       coalesce(bad.field_value, good.field_value, held.field_value) AS old_value,
       CASE WHEN bad.field_value IS NOT NULL AND EXISTS (FROM good_training) THEN good.field_value
            ELSE old_value END AS field_value
FROM online_store held
FULL JOIN good USING (store_key, field_name) FULL JOIN bad USING (store_key, field_name)"""

EXPORT_RAW_SNAPSHOT = f"""
SELECT '31_05_2024_12_00_00' AS snapshot_tag, event_id, user_id, asset_id, watch_time,
       video_duration, primary_categories, secondary_categories, event_time
FROM watch_events WHERE {IN_WINDOW} AND received_at <= '2024-05-31 12:00:00'"""

SNAPSHOT_BACKFILL = f"""
WITH {SNAPSHOTS}
SELECT snapshot_path, user_id, asset_id, primary_category_1, prob_user_watch, prob_pc_1_watch,
       prob_asset_watch, asset_vv, user_vv, target
FROM snapshot_training"""

STORE_REBUILD = f"""
WITH {SNAPSHOTS}
SELECT entity, entity_id, snapshot_path, vv, prob FROM published
QUALIFY recency = min(recency) OVER (PARTITION BY entity, entity_id)"""
