"""DuckDB reference queries for ``plans.bar_history``."""

from quotelake.plans.shared_sql import BARS_CTE, FEATURES_CTE

FEATURES_GAP_AWARE = f"""
WITH {BARS_CTE},
steps AS (
    SELECT b.coin_id, b.ts, b.price, b.price / nullif(a.price, 0) - 1 AS ret_1h
    FROM bars b LEFT JOIN bars a ON a.coin_id = b.coin_id AND a.ts = b.ts - INTERVAL 1 HOUR
)
SELECT *, count(*) OVER short AS n_bars_24, avg(price) OVER short AS ma_24, avg(price) OVER long AS ma_72,
       list_stddev_samp(list(ret_1h) OVER short) AS vol_24h,
       (ret_1h - avg(ret_1h) OVER short) / nullif(list_stddev_samp(list(ret_1h) OVER short), 0) AS zscore_1h
FROM steps
WINDOW short AS (PARTITION BY coin_id ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING),
       long AS (PARTITION BY coin_id ORDER BY epoch_us(ts) RANGE 259199999999 PRECEDING)
"""

EWMA_FEATURES = f"""
WITH RECURSIVE {BARS_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY ts) AS n FROM positive_bars),
smoothed AS (
    SELECT coin_id, n, ts, price, price AS ema_24, price AS ema_72, NULL::DOUBLE AS variance
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.coin_id, b.n, b.ts, b.price,
           2 / 25 * b.price + 23 / 25 * ema_24, 2 / 73 * b.price + 71 / 73 * ema_72,
           coalesce(0.94 * variance + 0.06 * (b.price / a.price - 1) ^ 2, (b.price / a.price - 1) ^ 2)
    FROM smoothed a JOIN numbered b ON b.coin_id = a.coin_id AND b.n = a.n + 1
)
SELECT coin_id, ts, ema_24, ema_72, sqrt(variance) AS ewma_vol FROM smoothed
"""

HOURLY_GAP_FILL = f"""
WITH {BARS_CTE},
hours AS (SELECT coin_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM bars GROUP BY 1)
SELECT hours.coin_id, hours.ts, price, market_cap, volume, hours.ts > bars.ts AS is_filled,
       date_sub('hour', bars.ts, hours.ts)::INT AS age_hours
FROM hours ASOF JOIN bars ON hours.coin_id = bars.coin_id AND hours.ts >= bars.ts
"""

ZSCORE_ANOMALY_EPISODES = f"""
WITH {BARS_CTE}, {FEATURES_CTE},
unusual AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY coin_id ORDER BY ts) + INTERVAL 24 HOUR, true) AS opens
    FROM features WHERE abs(zscore_1h) >= 3
),
episodes AS (SELECT *, sum(opens::INT) OVER (PARTITION BY coin_id ORDER BY ts) AS episode FROM unusual)
SELECT coin_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_unusual,
       count(*) FILTER (zscore_1h > 0) AS n_up, max(abs(zscore_1h)) AS peak_zscore
FROM episodes GROUP BY coin_id, episode
"""

MA_CROSSOVERS = f"""
WITH {BARS_CTE}, {FEATURES_CTE},
crossings AS (
    SELECT coin_id, ts, if(ma_24 > ma_72, 'up', 'down') AS direction, price, ma_24, ma_72
    FROM features WHERE abs(ma_24 - ma_72) > 1e-9 * abs(ma_72)
    QUALIFY (ma_24 > ma_72) <> lag(ma_24 > ma_72) OVER (PARTITION BY coin_id ORDER BY ts)
)
SELECT *, lag(ts) OVER (PARTITION BY coin_id ORDER BY ts) AS previous_cross_ts FROM crossings
"""

MAX_DRAWDOWN = f"""
WITH {BARS_CTE},
falls AS (SELECT *, max(price) OVER (PARTITION BY coin_id ORDER BY ts) AS peak FROM positive_bars),
troughs AS (
    SELECT coin_id, 1 - price / peak AS depth, if(1 - price / peak > 0, ts, NULL) AS trough_ts, peak FROM falls
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY 1 - price / peak DESC, ts) = 1
)
SELECT coin_id, depth AS max_drawdown, min(ts) FILTER (price = peak AND ts < trough_ts) AS peak_ts, trough_ts,
       min(ts) FILTER (price >= peak AND ts > trough_ts) AS recovered_ts
FROM troughs JOIN positive_bars USING (coin_id)
GROUP BY coin_id, depth, trough_ts
"""
