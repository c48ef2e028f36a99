"""DuckDB reference SQL for the queries in ``plans.quality``."""

from quotelake.plans.shared_sql import (
    BARS_CTE,
    EVENT_TIME,
    IS_VALID,
    TICK_ORDER_DESC,
    POLL_TIME,
    TICK_ORDER,
    TICKS_CTE,
    latest_tick_per_hour,
    parse_zoned_timestamp,
)
from quotelake.schemas import TICK_PAYLOAD

_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT kafka_timestamp::DATE AS arrival_date, '{name}' AS column_name, count(*) AS n_rows,
               count(*) - count({name}) AS n_null
        FROM stored GROUP BY 1"""
    for name in TICK_PAYLOAD.names
)

EVENT_TIME_PARTITIONS = f"""
WITH {TICKS_CTE}
SELECT DISTINCT kafka_partition, kafka_offset, {EVENT_TIME} AS event_ts,
       CASE WHEN {parse_zoned_timestamp("last_updated")} IS NOT NULL THEN 'last_updated'
            WHEN {POLL_TIME} IS NOT NULL THEN 'ingest_timestamp'
            ELSE 'kafka_timestamp' END AS time_source,
       year(event_ts)::INT AS year, month(event_ts)::INT AS month, day(event_ts)::INT AS day,
       hour(event_ts)::INT AS hour
FROM stored
"""

TICK_VALIDATION = f"""
SELECT kafka_partition, kafka_offset, coin_id, {IS_VALID} AS is_valid,
       nullif(concat_ws(',', if(coin_id <> '', NULL, 'coin_id'), if(symbol <> '', NULL, 'symbol'),
                        if(name <> '', NULL, 'name'), if(current_price IS NULL, 'current_price', NULL)),
              '') AS failed_rules
FROM market_ticks
"""

NULL_RATE_GATE = f"""
WITH {TICKS_CTE}, counts AS ({_NULL_COUNTS})
SELECT *, 100 * n_null / n_rows AS null_percentage, 10 * n_null <= n_rows AS passed,
       bool_and(10 * n_null <= n_rows) OVER (PARTITION BY arrival_date) AS date_passed
FROM counts
"""

TICK_DEDUP = f"""
WITH {TICKS_CTE}
SELECT coin_id, event_ts, kafka_partition, kafka_offset, current_price, market_cap, total_volume,
       count(*) OVER quote AS n_messages, count(DISTINCT current_price) OVER quote AS n_prices
FROM ticks
WINDOW quote AS (PARTITION BY coin_id, event_ts)
QUALIFY row_number() OVER (quote ORDER BY {TICK_ORDER_DESC}) = 1
"""

STALE_QUOTES = f"""
WITH {TICKS_CTE},
polled AS (
    SELECT coin_id, {parse_zoned_timestamp("last_updated")} AS quote_ts, min(ingest_timestamp) AS first_poll_ms,
           max(ingest_timestamp) AS last_poll_ms, count(DISTINCT ingest_timestamp) AS n_polls
    FROM ticks WHERE ingest_timestamp IS NOT NULL AND quote_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, lead(quote_ts) OVER (PARTITION BY coin_id ORDER BY quote_ts) AS next_quote_ts
FROM polled QUALIFY last_poll_ms::HUGEINT - first_poll_ms >= 3600000
"""

PRICE_SPIKE_TICKS = f"""
WITH {TICKS_CTE}
SELECT kafka_partition, kafka_offset, coin_id, event_ts, current_price,
       median(current_price) OVER (
           PARTITION BY coin_id ORDER BY {TICK_ORDER} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
       ) AS local_median
FROM ticks
QUALIFY local_median > 0 AND (current_price > 2 * local_median OR current_price < local_median / 2)
"""

OFFSET_GAP_AUDIT = """
WITH offsets AS (
    SELECT kafka_partition, kafka_offset, count(*) - 1 AS extra,
           lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS previous
    FROM market_ticks GROUP BY 1, 2
),
replayed AS (
    SELECT *, kafka_offset - row_number() OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS run
    FROM offsets WHERE extra > 0
)
SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       'replayed' AS finding, count(*) AS n_offsets, sum(extra)::BIGINT AS extra_rows
FROM replayed GROUP BY kafka_partition, run
UNION ALL
SELECT kafka_partition, previous + 1, kafka_offset - 1, 'lost', kafka_offset - previous - 1, 0
FROM offsets WHERE kafka_offset - previous > 1
"""

CONSUMER_LAG = """
WITH positions AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, kafka_partition ORDER BY committed_at DESC, commit_id DESC
    ) = 1
),
offered AS (
    SELECT unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group,
           kafka_partition, kafka_offset, timezone('UTC', kafka_timestamp) AS sent_at
    FROM topic_messages
)
SELECT consumer_group, kafka_partition, next_offset,
       count(*) FILTER (next_offset IS NULL OR kafka_offset >= next_offset) AS n_unread,
       min(sent_at) FILTER (next_offset IS NULL OR kafka_offset >= next_offset) AS oldest_unread,
       coalesce(next_offset < min(kafka_offset), false) AS data_lost
FROM offered LEFT JOIN positions USING (consumer_group, kafka_partition)
GROUP BY 1, 2, 3
"""

TICK_ORDER_AUDIT = f"""
WITH {TICKS_CTE},
arrivals AS (
    SELECT *, max(epoch_us(event_ts)) OVER (
               PARTITION BY coin_id, kafka_partition ORDER BY kafka_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - epoch_us(event_ts) AS behind
    FROM ticks
)
SELECT coin_id, kafka_partition, count(*) AS n_ticks, count(*) FILTER (behind > 0) AS n_out_of_order,
       coalesce(max(behind) FILTER (behind > 0) // 1000, 0) AS max_behind_ms,
       count(*) OVER (PARTITION BY coin_id) AS n_partitions
FROM arrivals GROUP BY 1, 2
"""

SILVER_RECONCILIATION = f"""
WITH {TICKS_CTE}, {BARS_CTE}, fresh AS ({latest_tick_per_hour("ticks")})
SELECT coin_id, ts, if(bars.price IS NULL, 'missing', 'stale') AS finding, bars.price AS stored_price,
       fresh.price AS tick_price
FROM fresh LEFT JOIN bars USING (coin_id, ts)
WHERE bars.price IS DISTINCT FROM fresh.price OR bars.market_cap IS DISTINCT FROM fresh.market_cap
   OR bars.volume IS DISTINCT FROM fresh.volume
UNION ALL
SELECT coin_id, ts, 'unbacked', price, NULL FROM bars ANTI JOIN fresh USING (coin_id, ts)
WHERE ts >= (SELECT date_trunc('hour', min(kafka_timestamp)) FROM stored)
"""

WATCHLIST_FRESHNESS = f"""
WITH {TICKS_CTE}, overdue AS (SELECT max(kafka_timestamp) - INTERVAL 1 HOUR FROM stored)
SELECT coin_id, max(kafka_timestamp) AS last_sent_at, max(event_ts) AS last_quote_ts,
       CASE WHEN max(kafka_timestamp) IS NULL THEN 'never_seen'
            WHEN max(kafka_timestamp) < (FROM overdue) THEN 'silent'
            WHEN max(event_ts) < (FROM overdue) THEN 'stuck'
            ELSE 'live' END AS status
FROM coin_watchlist LEFT JOIN ticks USING (coin_id)
WHERE coin_id IS NOT NULL GROUP BY coin_id
"""
