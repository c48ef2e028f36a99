"""DuckDB reference SQL for the queries in ``plans.ingest``."""

from quotelake.plans.shared_sql import RESPONSES_CTE, excerpt, json_field, redact_url

# Omits the message value because its exact JSON formatting is unspecified.
PUBLISHED_QUOTES = f"""
WITH {RESPONSES_CTE}
SELECT response_id, position, {json_field("id")} AS msg_key, {json_field("current_price")} AS current_price,
       {json_field("market_cap")} AS market_cap, epoch_ms(date_trunc('millisecond', fetched_at)) AS ingest_timestamp,
       {redact_url("request_url")} AS source_url
FROM quotes
"""

SNAPSHOT_EXPLODE = f"""
WITH {RESPONSES_CTE}
SELECT response_id, position, {json_field("id")} AS coin_id, {json_field("symbol")} AS symbol,
       {json_field("name")} AS name, {json_field("current_price")} AS current_price,
       {json_field("market_cap")} AS market_cap, {json_field("market_cap_rank")} AS market_cap_rank,
       {json_field("total_volume")} AS total_volume, {json_field("last_updated")} AS last_updated
FROM quotes
"""

RESPONSE_OUTCOMES = f"""
WITH {RESPONSES_CTE}
SELECT response_id,
       CASE WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code = 429 THEN 'rate_limited'
            WHEN status_code = 401 THEN 'unauthorized'
            WHEN status_code <> 200 THEN 'http_error'
            WHEN len(elements) = 0 OR regexp_full_match(body, '\\s*null\\s*') THEN 'empty'
            WHEN elements IS NULL THEN 'unreadable'
            ELSE 'ok' END AS outcome,
       coalesce(n_objects, 0) AS n_ticks,
       coalesce(len(elements) - n_objects, 0) AS n_skipped,
       CASE WHEN outcome NOT IN ('ok', 'empty') THEN {excerpt("body")} END AS excerpt
FROM responses
"""

POLL_HEALTH_HOURLY = f"""
WITH {RESPONSES_CTE},
attempts AS (
    SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY poll_id, attempt ORDER BY response_id) = 1
),
polls AS (
    SELECT date_trunc('hour', min(fetched_at)) AS hour_ts, count(*) AS attempts,
           count(*) FILTER (status_code = 429) AS limited,
           arg_min(n_objects, attempt) FILTER (n_objects IS NOT NULL) AS objects
    FROM attempts GROUP BY poll_id
)
SELECT hour_ts, count(*) AS n_polls, count(objects) AS n_succeeded, count(*) FILTER (attempts > 1) AS n_retried,
       sum(attempts)::BIGINT AS n_attempts, sum(limited)::BIGINT AS n_rate_limited,
       coalesce(sum(objects), 0)::BIGINT AS n_ticks
FROM polls GROUP BY hour_ts
"""

# Omits the partition and offset because the topic assigns them.
ORDERED_QUOTES = f"""
WITH {RESPONSES_CTE}
SELECT response_id, position, {json_field("id")} AS msg_key,
       CASE WHEN msg_key IS NOT NULL
            THEN row_number() OVER (PARTITION BY msg_key ORDER BY fetched_at, response_id, position) END AS key_seq
FROM quotes
"""
