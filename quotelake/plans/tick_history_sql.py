"""DuckDB SQL equivalents of the queries in ``plans.tick_history``."""

from quotelake.plans.shared_sql import (
    TICK_ORDER_DESC,
    TICK_ORDER,
    TICKS_CTE,
    finite_or_null,
)

MARKET_LISTING_PAGES = f"""
WITH {TICKS_CTE},
latest AS (
    SELECT coin_id, symbol, current_price, {finite_or_null("market_cap")} AS market_cap, event_ts FROM ticks
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY {TICK_ORDER_DESC}) = 1
),
listed AS (SELECT *, row_number() OVER (ORDER BY market_cap DESC NULLS LAST, coin_id) - 1 AS place FROM latest)
SELECT coin_id, (place // 100 + 1)::INT AS page, (place % 100 + 1)::INT AS position, symbol, current_price,
       market_cap, event_ts
FROM listed
"""

CHANGE_24H = f"""
WITH {TICKS_CTE},
bases AS (
    SELECT coin_id, event_ts AS base_ts, current_price AS price, {finite_or_null("market_cap")} AS cap FROM ticks
    QUALIFY row_number() OVER (PARTITION BY coin_id, event_ts ORDER BY {TICK_ORDER_DESC}) = 1
)
SELECT kafka_partition, kafka_offset, ticks.coin_id, event_ts, base_ts,
       current_price - price AS price_change, 100 * price_change / nullif(price, 0) AS price_change_percentage,
       {finite_or_null("market_cap")} - cap AS market_cap_change,
       100 * market_cap_change / nullif(cap, 0) AS market_cap_change_percentage
FROM ticks ASOF LEFT JOIN bases ON ticks.coin_id = bases.coin_id AND event_ts - INTERVAL 24 HOUR >= base_ts
"""

ROLLING_HIGH_LOW_24H = f"""
WITH {TICKS_CTE}
SELECT kafka_partition, kafka_offset, coin_id, event_ts, current_price,
       max(current_price) OVER last_day AS high_24h, min(current_price) OVER last_day AS low_24h
FROM positive_ticks
WINDOW last_day AS (PARTITION BY coin_id ORDER BY epoch_us(event_ts) RANGE 86399999999 PRECEDING)
"""

RUNNING_ATH_ATL = f"""
WITH {TICKS_CTE},
records AS (
    SELECT *, max(current_price) OVER so_far AS ath, min(current_price) OVER so_far AS atl
    FROM positive_ticks WINDOW so_far AS (PARTITION BY coin_id ORDER BY event_ts)
)
SELECT kafka_partition, kafka_offset, coin_id, event_ts,
       ath, min(event_ts) OVER (PARTITION BY coin_id, ath) AS ath_date,
       100 * (current_price - ath) / ath AS ath_change_percentage,
       atl, min(event_ts) OVER (PARTITION BY coin_id, atl) AS atl_date,
       100 * (current_price - atl) / atl AS atl_change_percentage
FROM records
"""

OHLC_CANDLES = f"""
WITH {TICKS_CTE},
placed AS (SELECT *, unnest(['15m', '1h', '1d']) AS resolution, unnest([15, 60, 1440]) AS width FROM positive_ticks)
SELECT resolution, coin_id, time_bucket(to_minutes(width), event_ts) AS ts,
       first(current_price ORDER BY {TICK_ORDER}) AS open, max(current_price) AS high, min(current_price) AS low,
       last(current_price ORDER BY {TICK_ORDER}) AS close, count(*) AS n_ticks
FROM placed GROUP BY 1, 2, 3
"""

COIN_IDENTITY_HISTORY = f"""
WITH {TICKS_CTE},
counted AS (
    SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY coin_id, event_ts ORDER BY {TICK_ORDER_DESC}) = 1
),
changes AS (
    SELECT *, symbol IS DISTINCT FROM lag(symbol) OVER coin OR name IS DISTINCT FROM lag(name) OVER coin AS changed
    FROM counted WINDOW coin AS (PARTITION BY coin_id ORDER BY event_ts)
),
versions AS (SELECT *, (sum(changed::INT) OVER (PARTITION BY coin_id ORDER BY event_ts))::INT AS version FROM changes)
SELECT coin_id, version, symbol, name, min(event_ts) AS valid_from,
       lead(min(event_ts)) OVER (PARTITION BY coin_id ORDER BY version) AS valid_to, count(*) AS n_ticks
FROM versions GROUP BY 1, 2, 3, 4
"""
