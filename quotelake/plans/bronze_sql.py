"""DuckDB reference queries for ``plans.bronze``."""

from quotelake.plans.shared_sql import (
    EVENT_TIME,
    IS_VALID,
    MESSAGES_CTE,
    TICKS_CTE,
    excerpt,
    finite_or_null,
    json_field,
    number_text,
)


def _lenient_double(field: str) -> str:
    return finite_or_null(f"try_cast({number_text(field)} AS DOUBLE)")


def _millis_to_timestamp(millis: str) -> str:
    return f"CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms({millis}) END"


def _name_if_over_null_limit(column: str) -> str:
    return f"CASE WHEN 10 * count(*) FILTER ({IS_VALID} AND {column} IS NULL) > n_stored THEN '{column}' END"


BRONZE_STREAM_INGEST = f"""
WITH {MESSAGES_CTE}
SELECT kafka_partition, kafka_offset, kafka_timestamp, coin_id, symbol, name, current_price, market_cap,
       market_cap_rank, total_volume, price_change_percentage_24h, last_updated, ingest_timestamp,
       year(event_ts)::INT AS year, month(event_ts)::INT AS month, day(event_ts)::INT AS day,
       hour(event_ts)::INT AS hour
FROM accepted
"""

BRONZE_MONITORED_INGEST = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('minute', kafka_timestamp) AS window_start, count(*) AS n_messages,
       count(*) FILTER (NOT {IS_VALID}) AS n_rejected, count(*) FILTER ({IS_VALID}) AS n_stored,
       nullif(concat_ws(',', {_name_if_over_null_limit("market_cap")}, {_name_if_over_null_limit("total_volume")},
                        {_name_if_over_null_limit("price_change_percentage_24h")}), '') AS columns_over_limit
FROM messages GROUP BY window_start
"""

BRONZE_CAMEL_CASE_IMPORT = f"""
WITH timed AS (
    SELECT *, {_millis_to_timestamp("kafkaTimestamp")} AS sent, {_millis_to_timestamp("processingTimestamp")} AS processed,
           coalesce({_millis_to_timestamp("ingestTimestamp")}, sent, processed) AS ts
    FROM legacy_ticks WHERE coinId <> '' AND symbol <> '' AND name <> '' AND currentPrice IS NOT NULL
)
SELECT kafkaPartition AS kafka_partition, kafkaOffset AS kafka_offset, sent AS kafka_timestamp, coinId AS coin_id,
       symbol, name, currentPrice AS current_price, marketCap AS market_cap, marketCapRank AS market_cap_rank,
       totalVolume AS total_volume, priceChangePercentage24h AS price_change_percentage_24h,
       ingestTimestamp AS ingest_timestamp, processed AS processing_timestamp,
       coalesce(year(ts), year)::INT AS year, coalesce(month(ts), month)::INT AS month,
       coalesce(day(ts), day)::INT AS day, coalesce(hour(ts), hour)::INT AS hour
FROM timed
"""

BRONZE_RESUME_FROM_OFFSETS = f"""
WITH {MESSAGES_CTE},
positions AS (
    SELECT * FROM offset_commits WHERE consumer_group = 'bronze'
    QUALIFY row_number() OVER (PARTITION BY kafka_partition ORDER BY committed_at DESC, commit_id DESC) = 1
)
SELECT kafka_partition, kafka_offset, coin_id, current_price, next_offset AS resumed_from
FROM accepted LEFT JOIN positions USING (kafka_partition)
WHERE next_offset IS NULL OR kafka_offset >= next_offset
"""

BRONZE_RAW_BACKFILL = f"""
WITH {MESSAGES_CTE}
SELECT kafka_partition, kafka_offset, kafka_timestamp, topic, try(decode(msg_key)) AS raw_key,
       text AS raw_value, octet_length(msg_value) AS value_bytes
FROM texts
"""

# Covers all output columns except the file count and file size.
APPENDED_DAYS = f"""
WITH {TICKS_CTE}
SELECT year(event_ts)::INT AS year, month(event_ts)::INT AS month, day(event_ts)::INT AS day,
       count(*) AS n_rows, count(DISTINCT coin_id) AS n_coins
FROM (SELECT coin_id, {EVENT_TIME} AS event_ts FROM stored)
GROUP BY ALL
"""

BRONZE_PARTITION_SCAN = f"""
WITH {MESSAGES_CTE}
SELECT kafka_partition, kafka_offset, coin_id, event_ts, current_price
FROM accepted
WHERE event_ts >= '2025-01-02 22:00:00' AND event_ts < '2025-01-03 02:00:00'
  AND coin_id IN (SELECT coin_id FROM coin_watchlist)
"""

BRONZE_SCHEMA_EVOLUTION = f"""
WITH {MESSAGES_CTE}
SELECT 2 AS schema_version, kafka_partition, kafka_offset, coin_id, current_price,
       {json_field("market_cap")} AS market_cap, {json_field("high_24h")} AS high_24h,
       {json_field("low_24h")} AS low_24h, {json_field("circulating_supply")} AS circulating_supply
FROM accepted
UNION
SELECT 1, kafka_partition, kafka_offset, coin_id, current_price, try_cast(trunc(market_cap) AS BIGINT),
       NULL, NULL, NULL
FROM market_ticks WHERE {IS_VALID}
"""

MESSAGE_QUARANTINE = f"""
WITH {MESSAGES_CTE}
SELECT kafka_partition, kafka_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(coin_id, '') = '' THEN 'no_id'
            WHEN coalesce(symbol, '') = '' THEN 'no_symbol'
            WHEN coalesce(name, '') = '' THEN 'no_name'
            ELSE 'no_price' END AS reason,
       nullif({excerpt("text")}, '') AS excerpt
FROM messages WHERE NOT {IS_VALID}
"""

QUARANTINE_RECOVERY = f"""
WITH {MESSAGES_CTE},
reread AS (
    SELECT kafka_partition, kafka_offset, coin_id, symbol, name, {_lenient_double("current_price")} AS current_price,
           {_lenient_double("market_cap")} AS market_cap, {_lenient_double("total_volume")} AS total_volume
    FROM messages WHERE messages.current_price IS NULL
)
SELECT * EXCLUDE (symbol, name) FROM reread WHERE {IS_VALID}
"""

STRICT_LOAD_GATE = f"""
WITH {MESSAGES_CTE}
SELECT kafka_partition, date_trunc('hour', kafka_timestamp) AS hour_ts, count(*) AS n_messages,
       count(*) FILTER (doc IS NULL) AS n_malformed, min(kafka_offset) FILTER (doc IS NULL) AS first_bad_offset,
       n_malformed = 0 AS committed,
       CASE WHEN n_malformed = 0 THEN count(*) FILTER ({IS_VALID}) ELSE 0 END AS n_written
FROM messages GROUP BY 1, 2
"""
