"""DuckDB reference queries for the exact values, labels and model inputs behind ``plans.estimates``."""

from quotelake.plans.shared_sql import BARS_CTE, POLL_TIME, TICKS_CTE

_LAST_DAY_FILTER = "b.ts > (SELECT max(ts) FROM positive_bars) - INTERVAL 24 HOUR"

DAILY_COIN_ROWS = f"""
WITH {TICKS_CTE}
SELECT kafka_timestamp::DATE AS day, coin_id, count(*) AS n, (sum(count(*)) OVER (PARTITION BY day))::BIGINT AS total
FROM stored WHERE coin_id IS NOT NULL GROUP BY 1, 2
"""

DISTINCT_COUNTS = f"""
WITH {TICKS_CTE}
SELECT kafka_timestamp::DATE AS day, count(*) AS n, count(DISTINCT coin_id) AS coins,
       count(DISTINCT (coin_id, last_updated)) FILTER (coin_id || last_updated IS NOT NULL) AS quotes
FROM stored GROUP BY ROLLUP (1)
"""

SORTED_DELAYS = f"""
WITH {TICKS_CTE}
SELECT list_sort(list(epoch_us(kafka_timestamp) // 1000 - ingest_timestamp)) AS delays
FROM (SELECT DISTINCT * FROM stored WHERE {POLL_TIME} IS NOT NULL)
GROUP BY kafka_timestamp::DATE, kafka_partition ORDER BY kafka_timestamp::DATE, kafka_partition
"""

HOURLY_RETURNS = f"WITH {BARS_CTE} SELECT coin_id, ts, ret FROM returns"

SORTED_RETURNS = f"WITH {BARS_CTE} SELECT list_sort(list(ret)) FROM returns GROUP BY ts::DATE ORDER BY ts::DATE"

FORWARD_MEAN_ABS_RETURNS = f"""
WITH {BARS_CTE}
SELECT b.coin_id, b.ts, if(count(ret) = 6, avg(abs(ret)), NULL) AS actual
FROM positive_bars b LEFT JOIN returns r ON r.coin_id = b.coin_id AND r.ts > b.ts AND r.ts <= b.ts + INTERVAL 6 HOUR
WHERE {_LAST_DAY_FILTER} GROUP BY 1, 2
"""

LARGE_MOVE_LABELS = f"""
WITH {BARS_CTE}
SELECT b.coin_id, b.ts, n.price > 1.02 * b.price OR n.price < 0.98 * b.price AS moved
FROM positive_bars b LEFT JOIN positive_bars n ON n.coin_id = b.coin_id AND n.ts = b.ts + INTERVAL 1 HOUR
WHERE {_LAST_DAY_FILTER}
"""

COIN_PROFILES = f"""
WITH {BARS_CTE}
SELECT coin_id, stddev_samp(ret) AS volatility,
       avg(volume / market_cap) FILTER (isfinite(volume) AND isfinite(market_cap) AND market_cap > 0) AS turnover
FROM positive_bars LEFT JOIN returns USING (coin_id, ts)
GROUP BY coin_id HAVING count(ret) >= 24 AND turnover IS NOT NULL
"""

SCORED_TICKS = f"WITH {TICKS_CTE} SELECT kafka_partition, kafka_offset, coin_id, event_ts, current_price FROM ticks"
