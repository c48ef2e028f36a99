"""DuckDB reference SQL for the queries in ``plans.messages``."""

from quotelake.plans.shared_sql import (
    MESSAGES_CTE,
    finite_or_null,
    json_field,
    number_text,
    redact_url,
    truncate_to_integer,
    parse_zoned_timestamp,
)
from quotelake.schemas import MARKET_FIELDS, WIRE_FIELDS


def _was_quoted(field: str) -> str:
    return f"({field} IS NOT NULL AND json_type(doc, '$.{field}') = 'VARCHAR')::INT"


WIRE_DECODE_FULL = f"""
WITH {MESSAGES_CTE},
fields AS (
    SELECT kafka_partition, kafka_offset, coin_id,
           {", ".join(f"{json_field(name)} AS {name}" for name in MARKET_FIELDS.names[1:])},
           ingest_timestamp, {json_field("sourceUrl")} AS source_url
    FROM messages WHERE doc IS NOT NULL
)
SELECT * REPLACE (
    {parse_zoned_timestamp("ath_date")} AS ath_date, {parse_zoned_timestamp("atl_date")} AS atl_date,
    {parse_zoned_timestamp("last_updated")} AS last_updated, {redact_url("source_url")} AS source_url
) FROM fields
"""

WIRE_DECODE_LENIENT = f"""
WITH {MESSAGES_CTE},
numbers AS (
    SELECT kafka_partition, kafka_offset, doc, {number_text("current_price")} AS price,
           {number_text("market_cap")} AS cap, {number_text("total_volume")} AS volume
    FROM documents WHERE doc IS NOT NULL
)
SELECT kafka_partition, kafka_offset, {finite_or_null("try_cast(price AS DOUBLE)")} AS current_price,
       {truncate_to_integer("cap")} AS market_cap, {truncate_to_integer("volume")} AS total_volume,
       {_was_quoted("current_price")} + {_was_quoted("market_cap")} + {_was_quoted("total_volume")} AS n_recovered
FROM numbers
"""

# Omits the message value because its exact JSON formatting is unspecified.
REPLAYED_TICKS = f"""
WITH sent AS (
    SELECT DISTINCT * REPLACE (
        {finite_or_null("current_price")} AS current_price,
        {finite_or_null("price_change_percentage_24h")} AS price_change_percentage_24h,
        try_cast(trunc(market_cap) AS BIGINT) AS market_cap, try_cast(trunc(total_volume) AS BIGINT) AS total_volume
    ) FROM market_ticks
)
SELECT kafka_partition, kafka_offset, coin_id AS msg_key, name, current_price, market_cap,
       (coin_id IS NULL)::INT + (symbol IS NULL)::INT + (name IS NULL)::INT + (current_price IS NULL)::INT
       + (market_cap IS NULL)::INT + (market_cap_rank IS NULL)::INT + (total_volume IS NULL)::INT
       + (price_change_percentage_24h IS NULL)::INT + (last_updated IS NULL)::INT
       + (ingest_timestamp IS NULL)::INT AS n_null_fields
FROM sent
"""

MESSAGE_REKEY = f"""
WITH {MESSAGES_CTE}
SELECT kafka_partition, kafka_offset, coin_id AS new_key, msg_value,
       CASE WHEN coin_id IS NULL THEN 'unkeyable' WHEN msg_key IS NULL THEN 'missing'
            WHEN msg_key = encode(coin_id) THEN 'same' ELSE 'different' END AS key_state
FROM messages
"""

SOURCE_URL_REDACT = f"""
WITH {MESSAGES_CTE},
urls AS (
    SELECT kafka_timestamp, CASE WHEN json_type(doc, '$.sourceUrl') = 'VARCHAR' THEN doc ->> '$.sourceUrl' END AS url,
           {redact_url("url")} AS source_url
    FROM documents WHERE doc IS NOT NULL
)
SELECT source_url, count(*) AS n_messages, count(*) FILTER (url <> source_url) AS n_redacted,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM urls GROUP BY source_url
"""

WIRE_SCHEMA_DRIFT = f"""
WITH {MESSAGES_CTE}
SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(field.type)
            ELSE 'number' END AS json_type,
       count(*) AS n_messages, count(*) / (SELECT count(doc) FROM documents) AS share,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
       field.key IN {tuple(WIRE_FIELDS.names)} AS is_known
FROM documents, json_each(doc) AS field
GROUP BY 1, 2
"""
