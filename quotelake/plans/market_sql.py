"""DuckDB reference SQL for the queries in ``plans.market``."""

from quotelake.plans.shared_sql import BARS_CTE, finite_or_null

TOP_100_BY_MARKET_CAP = f"""
WITH {BARS_CTE},
boards AS (
    SELECT *, (row_number() OVER (PARTITION BY ts ORDER BY market_cap DESC, coin_id))::INT AS position,
           dense_rank() OVER (ORDER BY ts) AS snapshot
    FROM bars WHERE isfinite(market_cap) QUALIFY position <= 100
)
SELECT b.ts, b.position, b.coin_id, b.market_cap, b.price, if(b.snapshot > 1, a.coin_id IS NULL, NULL) AS is_new
FROM boards b LEFT JOIN boards a ON a.coin_id = b.coin_id AND a.snapshot = b.snapshot - 1
"""

MARKET_CAP_RANK_HOURLY = f"""
WITH {BARS_CTE},
ranked AS (
    SELECT *, CASE WHEN isfinite(market_cap) THEN
               rank() OVER (PARTITION BY ts ORDER BY {finite_or_null("market_cap")} DESC NULLS LAST)
           END::INT AS cap_rank
    FROM bars
)
SELECT b.coin_id, b.ts, b.market_cap, b.cap_rank, a.cap_rank AS rank_24h_ago, a.cap_rank - b.cap_rank AS places_gained
FROM ranked b LEFT JOIN ranked a ON a.coin_id = b.coin_id AND a.ts = b.ts - INTERVAL 24 HOUR
"""

_COIN_DAYS_CTE = """
coin_days AS (
    SELECT ts::DATE AS trade_date, coin_id, arg_min(price, ts) AS first_price, arg_max(price, ts) AS last_price,
           count(*) AS n_bars, last_price / first_price - 1 AS day_return,
           last(market_cap ORDER BY ts) AS cap, last(volume ORDER BY ts) AS traded
    FROM positive_bars GROUP BY 1, 2
)"""

DAILY_TOP_MOVERS = f"""
WITH {BARS_CTE}, {_COIN_DAYS_CTE}
SELECT trade_date, if(day_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (
           PARTITION BY trade_date, day_return > 0 ORDER BY abs(day_return) DESC, coin_id
       ))::INT AS position,
       coin_id, first_price, last_price, n_bars, day_return
FROM coin_days WHERE day_return <> 0 QUALIFY position <= 10
"""

CATEGORY_PERFORMANCE_DAILY = f"""
WITH {BARS_CTE}, {_COIN_DAYS_CTE},
labelled AS (
    SELECT coin_days.*, coalesce(nullif(lower(trim(category, ' ')), ''), 'unknown') AS category
    FROM coin_days LEFT JOIN coin_catalog USING (coin_id)
)
SELECT trade_date, category, count(*) AS n_coins, sum(cap) FILTER (isfinite(cap)) AS market_cap,
       sum(traded) FILTER (isfinite(traded)) AS volume, avg(day_return) AS mean_return,
       median(day_return) AS median_return
FROM labelled GROUP BY GROUPING SETS ((trade_date, category), (trade_date))
"""

MARKET_OVERVIEW_HOURLY = f"""
WITH {BARS_CTE},
moves AS (
    SELECT ts, ret, if(isfinite(market_cap) AND market_cap > 0, market_cap, NULL) AS cap,
           if(isfinite(cap_before) AND cap_before > 0, cap_before, NULL) AS weight
    FROM positive_bars LEFT JOIN returns USING (coin_id, ts)
),
hours AS (
    SELECT ts, count(*) AS n_coins, sum(cap) AS total_market_cap, max(cap) / sum(cap) AS top_share,
           count(*) FILTER (ret > 0) AS n_up, count(*) FILTER (ret < 0) AS n_down,
           sum(ret * weight) / sum(weight) AS market_return
    FROM moves GROUP BY ts
)
SELECT *, 100 * product(1 + coalesce(market_return, 0)) OVER (ORDER BY ts) AS index_level FROM hours
"""

COIN_MARKET_BETA = f"""
WITH {BARS_CTE},
paired AS (SELECT *, avg(ret) OVER (PARTITION BY ts) AS market FROM returns),
lines AS (
    SELECT coin_id, count(*) AS n_returns, min(market) < max(market) AS market_moves,
           min(ret) < max(ret) AS coin_moves, regr_slope(ret, market) AS slope,
           regr_intercept(ret, market) AS intercept, corr(ret, market) ^ 2 AS fit, min(ret) AS lowest
    FROM paired GROUP BY coin_id HAVING count(*) >= 24
)
SELECT coin_id, n_returns, if(market_moves, if(coin_moves, slope, 0), NULL) AS beta,
       if(market_moves, if(coin_moves, intercept, lowest), NULL) AS alpha,
       if(market_moves AND coin_moves, fit, NULL) AS r_squared
FROM lines
"""

RETURN_CORRELATION_TOP_100 = f"""
WITH {BARS_CTE},
largest AS (
    SELECT coin_id FROM positive_bars WHERE isfinite(market_cap)
    GROUP BY coin_id ORDER BY arg_max(market_cap, ts) DESC, coin_id LIMIT 100
),
chosen AS (SELECT * FROM returns SEMI JOIN largest USING (coin_id))
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS n_hours,
       if(min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret), corr(a.ret, b.ret), NULL) AS correlation
FROM chosen a JOIN chosen b ON a.ts = b.ts AND a.coin_id < b.coin_id
GROUP BY 1, 2 HAVING count(*) >= 24
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {BARS_CTE},
labelled AS (
    SELECT coin_id, ts, ret, lower(trim(category, ' ')) AS label
    FROM returns JOIN coin_catalog USING (coin_id) WHERE label <> ''
),
links AS (
    SELECT a.coin_id, b.coin_id AS partner
    FROM labelled a JOIN labelled b ON a.label = b.label AND a.ts = b.ts AND a.coin_id <> b.coin_id
    GROUP BY 1, 2
    HAVING count(*) >= 48 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) AND corr(a.ret, b.ret) >= 0.9
),
reached AS (
    SELECT coin_id, coin_id AS member FROM positive_bars
    UNION
    SELECT reached.coin_id, partner FROM reached JOIN links ON links.coin_id = member
)
SELECT coin_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.coin_id = reached.coin_id) AS n_links
FROM reached GROUP BY coin_id
"""
