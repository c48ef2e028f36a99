"""DuckDB reference SQL for the queries in ``plans.gold``."""

from quotelake.plans.shared_sql import (
    BARS_CTE,
    FEATURES_CTE,
    IS_VALID,
    MESSAGES_CTE,
    RESPONSES_CTE,
    TICKS_CTE,
    json_field,
    latest_tick_per_hour,
    parse_zoned_timestamp,
)

_MOVERS_CTE = """
movers AS (
    SELECT coin_id, arg_min(price, ts) AS first_price, arg_max(price, ts) AS last_price, max(price) AS high,
           min(price) AS low, count(*) AS n_bars, sum(volume) FILTER (isfinite(volume)) AS volume_sum,
           last_price / nullif(first_price, 0) - 1 AS ret_24h, stddev_samp(ret_1h) AS vol_24h
    FROM steps WHERE ts > (SELECT max(ts) FROM bars) - INTERVAL 24 HOUR
    GROUP BY coin_id
)"""
_MOVER_RANK = (
    "row_number() OVER (ORDER BY abs(ret_24h) DESC NULLS LAST, coin_id) AS mover_rank"
)


def _movers_run_sql(run: int, cutoff: str) -> str:
    return f"""(
    WITH bars AS (FROM all_bars WHERE ts < TIMESTAMP '{cutoff}'), {FEATURES_CTE}, {_MOVERS_CTE}
    SELECT {run} AS run, *, {_MOVER_RANK} FROM movers
)"""


def _refresh_run_sql(run: int, cutoff: str) -> str:
    return f"""(
    WITH loaded AS ({latest_tick_per_hour(f"(FROM ticks WHERE kafka_timestamp < TIMESTAMP '{cutoff}')")}),
    bars AS (FROM loaded UNION ALL BY NAME FROM all_bars ANTI JOIN loaded USING (coin_id, ts)), {FEATURES_CTE}
    SELECT {run} AS run, * EXCLUDE (market_cap, volume) FROM features
)"""


GOLD_FEATURES_HOURLY = f"WITH {BARS_CTE}, {FEATURES_CTE} SELECT * FROM features"

GOLD_FEATURES_INCREMENTAL = f"{GOLD_FEATURES_HOURLY} WHERE ts >= '2024-12-27 12:00:00'"

GOLD_TOP_MOVERS_24H = f"WITH {BARS_CTE}, {FEATURES_CTE}, {_MOVERS_CTE} SELECT *, {_MOVER_RANK} FROM movers"

GOLD_MOVERS_INCREMENTAL = f"""
WITH {BARS_CTE}, all_bars AS (FROM bars)
{_movers_run_sql(1, "2024-12-26")} UNION ALL {_movers_run_sql(2, "2024-12-27 14:00:00")} UNION ALL {_movers_run_sql(3, "infinity")}
"""

MEDALLION_INCREMENTAL_REFRESH = f"""
WITH {BARS_CTE}, {TICKS_CTE}, all_bars AS (FROM bars)
{_refresh_run_sql(1, "2024-12-30 12:30:00")} UNION ALL {_refresh_run_sql(2, "infinity")}
"""

GOLD_COMPACT_EXPORT = f"""
WITH {BARS_CTE}, {FEATURES_CTE}, {_MOVERS_CTE}
SELECT coin_id, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts, arg_max(price, ts) AS last_price,
       arg_max(ma_24, ts) AS ma_24, arg_max(ma_72, ts) AS ma_72, any_value(ret_24h) AS ret_24h
FROM features LEFT JOIN movers USING (coin_id)
GROUP BY coin_id
"""

MEDALLION_END_TO_END = f"""
WITH {MESSAGES_CTE}, bars AS ({latest_tick_per_hour("accepted")}), {FEATURES_CTE}
SELECT * FROM features
"""

SNAPSHOTS_TO_TOP_MOVERS = f"""
WITH {RESPONSES_CTE},
decoded AS (
    SELECT response_id, position, fetched_at AS kafka_timestamp, {json_field("id")} AS coin_id,
           {json_field("symbol")} AS symbol, {json_field("name")} AS name,
           {json_field("current_price")} AS current_price, NULL::DOUBLE AS market_cap, NULL::DOUBLE AS total_volume,
           coalesce({parse_zoned_timestamp(json_field("last_updated"))}, date_trunc('millisecond', fetched_at)) AS event_ts
    FROM quotes
),
accepted AS (SELECT * FROM decoded WHERE {IS_VALID}),
bars AS ({latest_tick_per_hour("accepted", "event_ts DESC, kafka_timestamp DESC, response_id DESC, position DESC")}),
{FEATURES_CTE}, {_MOVERS_CTE}
SELECT coin_id, n_bars, first_price, last_price, high, low, ret_24h FROM movers
"""
