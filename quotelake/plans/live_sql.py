"""DuckDB reference SQL for the final state of each streaming query in ``plans.live``."""

from quotelake.plans.shared_sql import (
    BARS_CTE,
    FEATURES_CTE,
    IS_VALID,
    TICK_ORDER_DESC,
    MESSAGES_CTE,
    TICK_ORDER,
    TICKS_CTE,
    latest_tick_per_hour,
)

STREAM_QUALITY_METRICS = f"""
WITH {MESSAGES_CTE}, judged AS (SELECT *, {IS_VALID} AS is_valid FROM messages)
SELECT date_trunc('minute', kafka_timestamp) AS window_start, count(*) AS n_messages,
       count(*) FILTER (is_valid) AS n_valid, count(*) FILTER (doc IS NULL) AS n_malformed,
       n_messages - n_valid - n_malformed AS n_invalid,
       count(*) FILTER (is_valid AND market_cap IS NULL) AS n_null_market_cap,
       count(*) FILTER (is_valid AND total_volume IS NULL) AS n_null_volume,
       10 * greatest(n_null_market_cap, n_null_volume) > n_valid AS over_limit
FROM judged GROUP BY 1
"""

STREAM_FEED_SESSIONS = f"""
WITH {TICKS_CTE},
pauses AS (
    SELECT *, lag(kafka_timestamp) OVER (PARTITION BY coin_id ORDER BY kafka_timestamp) AS previous FROM ticks
),
spells AS (
    SELECT *, count(*) FILTER (kafka_timestamp > previous + INTERVAL 2 HOUR)
               OVER (PARTITION BY coin_id ORDER BY kafka_timestamp) AS spell
    FROM pauses
)
SELECT coin_id, min(kafka_timestamp) AS session_start, max(kafka_timestamp) AS session_end, count(*) AS n_ticks,
       lag(max(kafka_timestamp)) OVER (PARTITION BY coin_id ORDER BY spell) AS silent_since
FROM spells GROUP BY coin_id, spell
"""

# All candidate ticks for each (coin_id, event_ts) key; streaming deduplication keeps exactly one of them.
QUOTE_COPIES = f"WITH {TICKS_CTE} SELECT coin_id, event_ts, kafka_partition, kafka_offset, current_price FROM ticks"

STREAM_PRICES_HOURLY = f"WITH {MESSAGES_CTE} SELECT * EXCLUDE (sent_at) FROM ({latest_tick_per_hour('accepted')})"

STREAM_LATE_TICK_ROUTING = f"""
WITH {TICKS_CTE},
routed AS (
    SELECT *, date_trunc('hour', event_ts) AS ts, kafka_timestamp > ts + INTERVAL 70 MINUTE AS is_late FROM ticks
)
SELECT coin_id, ts, last(current_price ORDER BY {TICK_ORDER}) FILTER (NOT is_late) AS price,
       count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late
FROM routed GROUP BY 1, 2
"""

LATE_TICK_REPAIR = f"""
WITH {TICKS_CTE}, fresh AS ({latest_tick_per_hour("ticks")}), closed AS ({STREAM_LATE_TICK_ROUTING})
SELECT coin_id, ts, closed.price AS closed_price, fresh.price, n_late,
       fresh.price IS DISTINCT FROM closed.price AS is_revised
FROM closed JOIN fresh USING (coin_id, ts) WHERE n_late > 0
"""

STREAM_FEATURES_HOURLY = f"WITH {BARS_CTE}, {FEATURES_CTE} SELECT * EXCLUDE (market_cap, volume) FROM features"

STREAM_SLIDING_MOVERS = f"""
WITH {TICKS_CTE},
placed AS (SELECT *, date_trunc('hour', event_ts) + to_hours(unnest(range(1, 25))) AS window_end FROM positive_ticks)
SELECT coin_id, window_end, first(current_price ORDER BY {TICK_ORDER}) AS first_price,
       last(current_price ORDER BY {TICK_ORDER}) AS last_price, max(current_price) AS high,
       min(current_price) AS low, last_price / first_price - 1 AS ret_24h
FROM placed GROUP BY 1, 2
"""

STREAM_LATEST_QUOTE = f"""
WITH {TICKS_CTE}
SELECT coin_id, event_ts, ticks.symbol, current_price, market_cap, category,
       if(isfinite(ath) AND ath > 0, 100 * (current_price - ath) / ath, NULL) AS ath_change_percentage
FROM ticks LEFT JOIN coin_catalog USING (coin_id)
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY {TICK_ORDER_DESC}) = 1
"""
