"""DuckDB SQL equivalents of the queries in ``plans.silver``."""

from quotelake.plans.shared_sql import (
    BARS_CTE,
    TICK_ORDER,
    TICKS_CTE,
    latest_tick_per_hour,
)


def _load_number(ts_column: str) -> str:
    return f"CASE WHEN {ts_column} < '2024-12-30' THEN 1 WHEN {ts_column} < '2025-01-01' THEN 2 ELSE 3 END"


SILVER_PRICES_HOURLY = f"""
WITH {TICKS_CTE}, fresh AS ({latest_tick_per_hour("ticks")})
SELECT coin_id, ts, price, market_cap, volume FROM fresh
"""

SILVER_UPSERT = f"""
WITH {TICKS_CTE}, {BARS_CTE}, fresh AS ({latest_tick_per_hour("ticks")})
SELECT coin_id, ts, fresh.price, fresh.market_cap, fresh.volume,
       CASE WHEN archive.price IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM fresh LEFT JOIN archive USING (coin_id, ts)
UNION ALL
SELECT coin_id, ts, price, market_cap, volume, 'kept' FROM archive ANTI JOIN fresh USING (coin_id, ts)
"""

SILVER_INCREMENTAL_LOADS = f"""
WITH {TICKS_CTE}, fresh AS ({latest_tick_per_hour("ticks")}),
created AS (SELECT coin_id, date_trunc('hour', event_ts) AS ts, min(kafka_timestamp) AS since FROM ticks GROUP BY ALL)
SELECT coin_id, ts, price, market_cap, volume, {_load_number("since")} AS first_load, {_load_number("sent_at")} AS last_load
FROM fresh JOIN created USING (coin_id, ts)
"""

SILVER_REBUILD_COINS = f"""
WITH {TICKS_CTE}, {BARS_CTE}, fresh AS ({latest_tick_per_hour("ticks")})
SELECT * FROM (
    SELECT coin_id, ts, price, market_cap, volume, true AS rebuilt FROM fresh
    UNION ALL
    SELECT coin_id, ts, price, market_cap, volume, false FROM archive
) bar
WHERE rebuilt = (ts::DATE = '2024-12-28' AND EXISTS (FROM coin_watchlist w WHERE w.coin_id = bar.coin_id))
"""

CATALOG_UPSERT = f"""
WITH {TICKS_CTE},
seen AS (
    SELECT coin_id, last(symbol ORDER BY {TICK_ORDER}) AS symbol, last(name ORDER BY {TICK_ORDER}) AS name,
           max(current_price) AS high, first(event_ts ORDER BY current_price DESC, event_ts) AS high_at,
           min(current_price) AS low, first(event_ts ORDER BY current_price, event_ts) AS low_at
    FROM positive_ticks GROUP BY coin_id
),
paired AS (
    SELECT coin_id, coalesce(seen.symbol, listed.symbol) AS symbol, coalesce(seen.name, listed.name) AS name,
           category, ath, ath_date, atl, atl_date, high, high_at, low, low_at, listed.coin_id IS NULL AS is_new,
           high IS NOT NULL AND NOT coalesce(isfinite(ath) AND ath >= high, false) AS new_high,
           low IS NOT NULL AND NOT coalesce(isfinite(atl) AND atl <= low, false) AS new_low
    FROM coin_catalog listed FULL JOIN seen USING (coin_id)
)
SELECT coin_id, symbol, name, category,
       if(new_high, high, ath) AS ath, if(new_high, high_at, timezone('UTC', ath_date)) AS ath_date,
       if(new_low, low, atl) AS atl, if(new_low, low_at, timezone('UTC', atl_date)) AS atl_date, is_new
FROM paired
"""
