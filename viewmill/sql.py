"""Shared fragments for the ``sql`` modules, which define each query's expected result in DuckDB.

The statements favour readability over speed, and share no code or constants with the Spark jobs, so
that the tests compare two independent implementations. They read the input tables as SQL views.
"""

TARGET = (
    "CAST(coalesce(watch_time / video_duration >= 0.8::DOUBLE"
    " AND NOT isnan(watch_time / video_duration), false) AS BIGINT)"
)
USER_KEY = "'recommendations_preprocessing_user:'"
ASSET_KEY = "'recommendations_preprocessing_asset:'"
IN_WINDOW = "event_time > '2024-02-29 12:00:00' AND event_time <= '2024-05-31 12:00:00'"
SNAPSHOT_TAG = """string_split(
    string_split(string_split(snapshot_path, '/')[-1], 'raw_ranking_data_')[-1], '.')[1]"""
PARSED_TIME = r"""
    CASE WHEN regexp_full_match(event_time, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                            || '(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)? *')
              AND NOT starts_with(trim(event_time), '0000')
         THEN TRY_CAST(regexp_replace(trim(event_time), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    END"""


def first_item(items: str) -> str:
    """Build an expression for the first item of a comma-separated list."""
    return f"string_split({items}, ',')[1]"


def remaining_items(items: str) -> str:
    """Build an expression for the text after a list's first comma, or NULL if there is no comma."""
    return f"CASE WHEN contains({items}, ',') THEN substr({items}, strpos({items}, ',') + 1) END"


def labelled(table: str) -> str:
    """Build a query that deduplicates rows, fills null ids and adds ``category`` and ``target``."""
    return f"""
    SELECT * REPLACE (coalesce(user_id, 'Unknown') AS user_id,
                      coalesce(asset_id, 'Unknown') AS asset_id),
           user_id AS raw_user_id, asset_id AS raw_asset_id,
           coalesce({first_item("primary_categories")}, 'Unknown') AS category,
           {TARGET} AS target
    FROM (SELECT DISTINCT * FROM {table})"""


def expand_by_entity(views: str) -> str:
    """Build a query that expands each labelled view into a user, an asset and a category row."""
    return f"""
    SELECT 'user' AS entity, user_id AS entity_id, * FROM {views}
    UNION ALL SELECT 'asset', asset_id, * FROM {views}
    UNION ALL SELECT 'category', category, * FROM {views}"""


def smoothed_probability(key: str, scope: str = "0") -> str:
    """Build a window expression for the smoothed probability per ``key`` within ``scope``."""
    group_window = f"OVER (PARTITION BY {scope}, {key})"
    prior = f"sum(target) OVER (PARTITION BY {scope}) / count(*) OVER (PARTITION BY {scope})"
    return f"(sum(target) {group_window} + 20 * ({prior})) / (count(*) {group_window} + 20)"


def out_of_fold_aggregate(aggregate: str, key: str) -> str:
    """Build a window expression that aggregates per ``key``, excluding the row's own fold."""
    return f"{aggregate} OVER (PARTITION BY {key}) - {aggregate} OVER (PARTITION BY {key}, fold)"


def murmur3(text: str) -> str:
    """Build an expression for the unsigned MurmurHash3 (x86, 32 bits, seed 0) of UTF-8 text."""

    def bind_uint32(value: str, body: str) -> str:
        return f"list_transform([({value}) % 4294967296], lambda x: {body})[1]"

    def rotate_left(value: str, bits: int) -> str:
        return bind_uint32(value, f"((x << {bits}) | (x >> {32 - bits})) % 4294967296")

    def mix_block(index: str) -> str:
        padded = f"hex(encode({text})) || '00000000'"
        digits = " || ".join(
            f"substr({padded}, {index} * 8 + {pos}, 2)" for pos in (7, 5, 3, 1)
        )
        mixed = rotate_left(
            f"CAST('0x' || {digits} AS UBIGINT) * 3432918353::UBIGINT", 15
        )
        return f"({mixed} * 461845907::UBIGINT % 4294967296)"

    length = f"CAST(strlen({text}) AS UBIGINT)"
    step = rotate_left(f"xor(state, {mix_block('CAST(number AS BIGINT)')})", 13)
    body = (
        f"list_reduce(list_prepend(0, range(strlen({text}) // 4))::UBIGINT[],"
        f" lambda state, number: ({step} * 5 + 3864292196) % 4294967296)"
    )
    state = f"xor(xor({body}, {mix_block(f'(strlen({text}) // 4)')}), {length})"
    state = bind_uint32(state, "xor(x, x >> 16) * 2246822507::UBIGINT")
    state = bind_uint32(state, "xor(x, x >> 13) * 3266489909::UBIGINT")
    return f"CAST({bind_uint32(state, 'xor(x, x >> 16)')} AS BIGINT)"


def training(views: str, scope: str = "0") -> str:
    """Build a query that adds the training table's columns to the labelled views."""
    return f"""
    WITH hashes AS MATERIALIZED (
        SELECT id, {murmur3("id")} AS hash
        FROM (SELECT DISTINCT unnest([user_id, asset_id, category]) AS id FROM {views}))
    SELECT v.*, category AS primary_category_1, c.hash AS primary_category_1_hash,
           CAST(a.hash AS VARCHAR) AS asset_id_hash, CAST(u.hash AS VARCHAR) AS user_id_hash,
           {smoothed_probability("u.hash", scope)} AS prob_user_watch,
           {smoothed_probability("c.hash", scope)} AS prob_pc_1_watch,
           {smoothed_probability("a.hash", scope)} AS prob_asset_watch,
           count(*) OVER (PARTITION BY {scope}, a.hash) AS asset_vv,
           count(*) OVER (PARTITION BY {scope}, u.hash) AS user_vv
    FROM {views} v
    JOIN hashes u ON u.id = v.user_id
    JOIN hashes a ON a.id = v.asset_id
    JOIN hashes c ON c.id = v.category"""


def point_in_time_features(table: str) -> str:
    """Build a query that adds features computed from ``views`` as of each ``refresh_time``."""
    return f"""
    WITH known AS (
        SELECT r.refresh_time, h.user_id, h.asset_id, h.target
        FROM (SELECT DISTINCT refresh_time FROM {table}) r
        JOIN views h ON h.received_at < r.refresh_time AND h.event_time < r.refresh_time
                    AND h.event_time > r.refresh_time - INTERVAL 3 MONTH),
    priors AS (SELECT refresh_time, avg(target) AS prior FROM known GROUP BY ALL),
    u AS (SELECT refresh_time, user_id, count(*) AS n, sum(target) AS s FROM known GROUP BY ALL),
    a AS (SELECT refresh_time, asset_id, count(*) AS n, sum(target) AS s FROM known GROUP BY ALL)
    SELECT {table}.*, coalesce(u.n, 0) AS user_vv, coalesce(a.n, 0) AS asset_vv,
           (coalesce(u.s, 0) + 20 * prior) / (user_vv + 20) AS prob_user_watch,
           (coalesce(a.s, 0) + 20 * prior) / (asset_vv + 20) AS prob_asset_watch
    FROM {table}
    LEFT JOIN priors USING (refresh_time)
    LEFT JOIN u USING (refresh_time, user_id)
    LEFT JOIN a USING (refresh_time, asset_id)"""


def serialize_probability(probability: str) -> str:
    """Build an expression that formats a probability as a string for the online store."""
    return f"CAST(CAST(CAST({probability} AS VARCHAR) AS DECIMAL(18, 10)) AS VARCHAR)"


def user_records(table: str) -> str:
    """Build a query for the user rows published to the online store from a training table."""
    return f"""
    SELECT {USER_KEY} || user_id AS store_key,
           unnest(['prob_user_watch', 'user_vv']) AS field_name,
           unnest([{serialize_probability("prob_user_watch")}, CAST(user_vv AS VARCHAR)]) AS field_value
    FROM (SELECT DISTINCT user_id, prob_user_watch, user_vv FROM {table})"""


def asset_records(table: str) -> str:
    """Build a query for the asset rows published to the online store from a training table."""
    return f"""
    SELECT {ASSET_KEY} || asset_id AS store_key,
           unnest(['asset_id', 'asset_vv', 'prob_asset_watch', 'prob_pc_1_watch']) AS field_name,
           unnest([asset_id, CAST(asset_vv AS VARCHAR), {serialize_probability("prob_asset_watch")},
                   {serialize_probability("prob_pc_1_watch")}]) AS field_value
    FROM (SELECT * FROM {table} QUALIFY {IS_FIRST_ASSET_ROW})"""


def store_after_upsert(records: str) -> str:
    """Build a query for the contents of the online store after upserting ``records``."""
    return f"""
    SELECT store_key, field_name, coalesce(fresh.field_value, held.field_value) AS field_value
    FROM online_store held FULL JOIN ({records}) fresh USING (store_key, field_name)"""


def served_value(key: str, field: str) -> str:
    """Build a subquery that looks up an online store field, or NULL if it is missing or invalid."""
    if field.endswith("_vv"):
        sql_type = "BIGINT"
        is_valid = "regexp_full_match(field_value, '[0-9]{1,18}')"
    else:
        sql_type = "DOUBLE"
        is_valid = IS_VALID_PROBABILITY
    return f"""(
        SELECT TRY_CAST(field_value AS {sql_type}) FROM online_store s
        WHERE s.store_key = {key} AND s.field_name = '{field}' AND {is_valid})"""


IS_VALID_PROBABILITY = "regexp_full_match(field_value, '[0-9]+[.][0-9]+') AND TRY_CAST(field_value AS DOUBLE) <= 1"
IS_FIRST_ASSET_ROW = "row_number() OVER (PARTITION BY asset_id ORDER BY category = 'Unknown', category) = 1"

# Common table expressions (CTEs) over the event log, and the aggregates that depend on them.
VIEWS = f"views AS ({labelled('watch_events')}), entity_views AS ({expand_by_entity('views')})"
PRIOR = "(SELECT sum(target) / count(*) FROM views)"
GROUP_PROBABILITY = f"(sum(target) + 20 * {PRIOR}) / (count(*) + 20)"

# Time-based split: features are fitted on views before May 2024 and joined to the later views.
HOLDOUT = f"""{VIEWS},
history AS (SELECT * FROM entity_views WHERE event_time < TIMESTAMP '2024-05-01'),
history_prior AS (SELECT sum(target) / count(*) AS prior FROM history),
fitted AS (
    SELECT entity, entity_id, count(*) AS n, sum(target) AS s,
           (sum(target) + 20 * (FROM history_prior)) / (count(*) + 20) AS prob
    FROM history GROUP BY entity, entity_id),
holdout AS (
    SELECT v.*, coalesce(u.prob, (FROM history_prior)) AS prob_user_watch,
           coalesce(c.prob, (FROM history_prior)) AS prob_pc_1_watch,
           coalesce(a.prob, (FROM history_prior)) AS prob_asset_watch,
           coalesce(a.n, 0) AS asset_vv, coalesce(u.n, 0) AS user_vv
    FROM views v
    LEFT JOIN fitted u ON u.entity = 'user' AND u.entity_id = v.user_id
    LEFT JOIN fitted a ON a.entity = 'asset' AND a.entity_id = v.asset_id
    LEFT JOIN fitted c ON c.entity = 'category' AND c.entity_id = v.category
    WHERE event_time >= TIMESTAMP '2024-05-01')"""

# CTEs for the manifest's snapshots ranked by recency, their training tables and values to publish.
SNAPSHOTS = f"""
ranked AS (
    SELECT *, row_number() OVER (ORDER BY modified_at DESC, snapshot_path) AS recency,
           {SNAPSHOT_TAG} AS snapshot_tag
    FROM snapshot_files),
snapshot_views AS (SELECT * FROM ({labelled("snapshot_rows")}) JOIN ranked USING (snapshot_path)),
snapshot_training AS ({training("snapshot_views", "recency")}),
newest_training AS (SELECT * FROM snapshot_training WHERE recency = 1),
published AS (
    SELECT snapshot_path, recency, 'user' AS entity, user_id AS entity_id, user_vv AS vv,
           prob_user_watch AS prob
    FROM snapshot_training
    UNION SELECT snapshot_path, recency, 'asset', asset_id, asset_vv, prob_asset_watch
    FROM snapshot_training)"""

TRAINING_COLUMNS = """user_id, asset_id, primary_category_1, primary_category_1_hash, asset_id_hash,
    user_id_hash, prob_user_watch, prob_pc_1_watch, prob_asset_watch, asset_vv, user_vv, target"""

# CTE with one row per user or asset key in the online store.
STORE_RECORDS = f"""records AS (
    SELECT store_key, if(starts_with(store_key, {USER_KEY}), 'user', 'asset') AS entity,
           substr(store_key, strpos(store_key, ':') + 1) AS entity_id, count(*) AS field_count
    FROM online_store
    WHERE starts_with(store_key, {USER_KEY}) OR starts_with(store_key, {ASSET_KEY})
    GROUP BY store_key)"""

# CTEs for each request's distinct candidates, with outcomes attributed from ``views``.
IMPRESSIONS = """
entries AS (
    SELECT request_id, user_id, requested_at, unnest(candidates) AS asset_id,
           generate_subscripts(candidates, 1) AS slot
    FROM ranking_requests),
offered AS (
    SELECT request_id, user_id, requested_at, asset_id,
           row_number() OVER (PARTITION BY request_id ORDER BY min(slot)) - 1 AS position
    FROM entries WHERE asset_id IS NOT NULL GROUP BY request_id, user_id, requested_at, asset_id),
offers AS (
    SELECT o.*, if(count(o.user_id) > 0, count(target) > 0, NULL) AS started,
           if(count(o.user_id) > 0, coalesce(max(target) = 1, false), NULL) AS finished
    FROM offered o
    LEFT JOIN views v ON v.raw_user_id = o.user_id AND v.raw_asset_id = o.asset_id
         AND v.event_time BETWEEN o.requested_at AND o.requested_at + INTERVAL 30 MINUTE
    GROUP BY ALL)"""
