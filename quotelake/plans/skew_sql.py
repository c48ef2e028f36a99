"""DuckDB SQL equivalents of the queries in ``plans.skew``."""

from quotelake.plans.shared_sql import TICKS_CTE

KEY_SKEW_PROFILE = """
WITH counts AS (
    SELECT 'coin_id' AS key_name, coin_id AS key_value, count(*) AS n_rows FROM market_ticks GROUP BY 2
    UNION ALL
    SELECT 'kafka_partition', kafka_partition::VARCHAR, count(*) FROM market_ticks GROUP BY 2
)
SELECT *, n_rows / sum(n_rows) OVER one_key AS share, n_rows / avg(n_rows) OVER one_key AS times_mean,
       rank() OVER (one_key ORDER BY n_rows DESC) AS size_rank
FROM counts WINDOW one_key AS (PARTITION BY key_name)
"""

SKEW_JOIN_ENRICH = """
SELECT kafka_partition, kafka_offset, tick.coin_id, current_price, listed.coin_id IS NOT NULL AS is_listed,
       category, max_supply, current_price * coalesce(max_supply, total_supply) AS diluted_value
FROM market_ticks tick LEFT JOIN coin_catalog listed ON tick.coin_id = listed.coin_id
"""

SKEW_COIN_TOTALS = f"""
WITH {TICKS_CTE}
SELECT coin_id, count(*) AS n_ticks, count(DISTINCT current_price) AS n_prices, min(current_price) AS min_price,
       max(current_price) AS max_price, avg(current_price) AS mean_price, median(current_price) AS median_price,
       avg(total_volume) FILTER (isfinite(total_volume)) AS mean_volume
FROM ticks GROUP BY coin_id
"""

SKEW_LAB_JOIN = """
SELECT unnest(['naive', 'salted', 'adaptive']) AS strategy, * FROM (
    SELECT category, count(*) AS n_rows, count(DISTINCT coin_id) AS n_coins,
           avg(total_volume) FILTER (isfinite(total_volume)) AS mean_volume
    FROM market_ticks JOIN coin_catalog USING (coin_id) GROUP BY category
)
"""
