"""Shared DuckDB SQL fragments for the queries. All timestamps are timezone-naive UTC."""

from __future__ import annotations

from quotelake.schemas import DOUBLE, STRING, WIRE_FIELDS

NUMBER_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"
TICK_ORDER = "event_ts, kafka_partition, kafka_offset"
TICK_ORDER_DESC = "event_ts DESC, kafka_partition DESC, kafka_offset DESC"


def parse_zoned_timestamp(expr: str) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN timezone('UTC', try_cast({expr} AS TIMESTAMPTZ)) END"


def excerpt(expr: str) -> str:
    return f"CASE WHEN length({expr}) > 200 THEN substring({expr}, 1, 200) || '...' ELSE {expr} END"


def redact_url(url: str) -> str:
    return f"""
        regexp_extract({url}, '^[^?]*[?]?')
        || regexp_replace(regexp_extract({url}, '[?]([^#]*)', 1), '(^|&)([^&=]*(key|token)[^&=]*)=[^&]*',
                          '\\1\\2=***', 'gi')
        || regexp_extract({url}, '(?s)[?][^#]*(#.*)', 1)"""


def json_number(field: str) -> str:
    number = f"try_cast(doc ->> '$.{field}' AS DOUBLE)"
    return f"CASE WHEN json_type(doc, '$.{field}') IN ({NUMBER_TYPES}) AND isfinite({number}) THEN {number} END"


def number_text(field: str) -> str:
    """Return SQL that extracts a quoted or unquoted number from a top-level field of ``doc`` as a string."""
    expr = f"trim(doc ->> '$.{field}', ' ')"
    return f"CASE WHEN regexp_full_match({expr}, '-?(0|[1-9]\\d*)(\\.\\d+)?([eE][+-]?\\d+)?') THEN {expr} END"


def truncate_to_integer(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that truncates a numeric string toward zero. Only exponent notation is cast via DOUBLE."""
    return f"""
        CASE WHEN contains(lower({expr}), 'e') THEN try_cast(trunc(try_cast({expr} AS DOUBLE)) AS {sql_type})
             ELSE try_cast(split_part({expr}, '.', 1) AS {sql_type}) END"""


def json_field(field: str) -> str:
    """Return SQL that extracts a top-level field of ``doc`` as its type in the wire schema."""
    data_type = WIRE_FIELDS[field].dataType
    expr = f"(doc ->> '$.{field}')"
    if data_type == DOUBLE:
        return json_number(field)
    if data_type == STRING:
        return f"CASE WHEN json_type(doc, '$.{field}') IN ('VARCHAR', {NUMBER_TYPES}) THEN {expr} END"
    integer_expr = truncate_to_integer(expr, data_type.simpleString())
    return f"CASE WHEN json_type(doc, '$.{field}') IN ({NUMBER_TYPES}) THEN {integer_expr} END"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


POLL_TIME = """
    CASE WHEN ingest_timestamp BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(ingest_timestamp) END"""
EVENT_TIME = (
    f"coalesce({parse_zoned_timestamp('last_updated')}, {POLL_TIME}, kafka_timestamp)"
)
IS_VALID = "coalesce(coin_id <> '' AND symbol <> '' AND name <> '' AND current_price IS NOT NULL, false)"

# ``stored``: all bronze rows. ``ticks``: deduplicated valid ticks. ``positive_ticks``: those with a positive price.
TICKS_CTE = f"""
stored AS (SELECT * REPLACE (timezone('UTC', kafka_timestamp) AS kafka_timestamp) FROM market_ticks),
ticks AS (SELECT DISTINCT *, {EVENT_TIME} AS event_ts FROM stored WHERE {IS_VALID} AND isfinite(current_price)),
positive_ticks AS (SELECT * FROM ticks WHERE current_price > 0)"""

# ``messages``: all topic messages, with ``doc`` set for JSON object payloads. ``accepted``: the valid messages.
MESSAGES_CTE = f"""
texts AS (
    SELECT * REPLACE (timezone('UTC', kafka_timestamp) AS kafka_timestamp), try(decode(msg_value)) AS text
    FROM topic_messages
),
documents AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS doc FROM texts
),
messages AS (
    SELECT *, {json_field("id")} AS coin_id, {json_field("symbol")} AS symbol, {json_field("name")} AS name,
           {json_number("current_price")} AS current_price, {json_number("market_cap")} AS market_cap,
           {json_field("market_cap_rank")} AS market_cap_rank, {json_number("total_volume")} AS total_volume,
           {json_number("price_change_percentage_24h")} AS price_change_percentage_24h,
           {json_field("last_updated")} AS last_updated, {json_field("ingestTimestamp")} AS ingest_timestamp
    FROM documents
),
accepted AS (SELECT *, {EVENT_TIME} AS event_ts FROM messages WHERE {IS_VALID})"""

# ``responses``: all API responses, with ``elements`` set for HTTP 200 responses whose body is a valid JSON array.
# ``quotes``: one row per object in those arrays, as ``doc``.
RESPONSES_CTE = """
responses AS (
    SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at),
           CASE WHEN status_code = 200 AND json_valid(body) AND regexp_matches(body, '^\\s*\\[')
                THEN json_extract(body, '$[*]') END AS elements,
           len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) AS n_objects
    FROM api_responses
),
quotes AS (
    SELECT * FROM (
        SELECT response_id, fetched_at, request_url, unnest(elements) AS doc,
               (generate_subscripts(elements, 1) - 1)::INT AS position
        FROM responses
    ) WHERE json_type(doc) = 'OBJECT'
)"""

# ``bars``: deduplicated valid hourly bars. ``returns``: returns between bars exactly one hour apart.
BARS_CTE = """
archive AS (SELECT DISTINCT * REPLACE (timezone('UTC', ts) AS ts) FROM price_archive WHERE coin_id <> ''),
bars AS (SELECT * FROM archive WHERE isfinite(price)),
positive_bars AS (SELECT * FROM bars WHERE price > 0),
returns AS (
    SELECT b.coin_id, b.ts, b.price / a.price - 1 AS ret, a.market_cap AS cap_before
    FROM positive_bars b JOIN positive_bars a ON a.coin_id = b.coin_id AND a.ts = b.ts - INTERVAL 1 HOUR
)"""

# ``features``: returns and rolling statistics per coin. Requires a relation named ``bars``.
FEATURES_CTE = """
steps AS (
    SELECT *, price / nullif(lag(price) OVER (PARTITION BY coin_id ORDER BY ts), 0) - 1 AS ret_1h FROM bars
),
features AS (
    SELECT coin_id, ts, price, market_cap, volume, ret_1h,
           avg(price) OVER short AS ma_24, avg(price) OVER long AS ma_72,
           list_stddev_samp(list(ret_1h) OVER short) AS vol_24h,
           (ret_1h - avg(ret_1h) OVER short) / nullif(list_stddev_samp(list(ret_1h) OVER short), 0) AS zscore_1h
    FROM steps
    WINDOW short AS (PARTITION BY coin_id ORDER BY ts ROWS 23 PRECEDING),
           long AS (PARTITION BY coin_id ORDER BY ts ROWS 71 PRECEDING)
)"""


def latest_tick_per_hour(relation: str, order_by: str = TICK_ORDER_DESC) -> str:
    return f"""
        SELECT coin_id, date_trunc('hour', event_ts) AS ts, current_price AS price, market_cap,
               total_volume AS volume, event_ts AS quote_ts, kafka_timestamp AS sent_at
        FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY coin_id, date_trunc('hour', event_ts) ORDER BY {order_by}) = 1"""
