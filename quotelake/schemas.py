"""Explicit schemas for the wire format and all tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Quote schema, using the provider's field names.
MARKET_FIELDS = schema(
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    market_cap=BIGINT,
    market_cap_rank=INT,
    fully_diluted_valuation=BIGINT,
    total_volume=BIGINT,
    high_24h=DOUBLE,
    low_24h=DOUBLE,
    price_change_24h=DOUBLE,
    price_change_percentage_24h=DOUBLE,
    market_cap_change_24h=BIGINT,
    market_cap_change_percentage_24h=DOUBLE,
    circulating_supply=DOUBLE,
    total_supply=DOUBLE,
    max_supply=DOUBLE,
    ath=DOUBLE,
    ath_change_percentage=DOUBLE,
    ath_date=STRING,
    atl=DOUBLE,
    atl_change_percentage=DOUBLE,
    atl_date=STRING,
    last_updated=STRING,
)

# Message payload schema: a quote plus its ingestion timestamp and source URL.
WIRE_FIELDS = schema(MARKET_FIELDS, ingestTimestamp=BIGINT, sourceUrl=STRING)

RESPONSES = schema(
    response_id=BIGINT,
    poll_id=BIGINT,
    attempt=INT,
    fetched_at=TIMESTAMP,
    request_url=STRING,
    status_code=INT,
    body=STRING,
)

MESSAGE_ID_COLUMNS = ("kafka_partition", "kafka_offset")
LINEAGE = schema(kafka_partition=BIGINT, kafka_offset=BIGINT, kafka_timestamp=TIMESTAMP)
MESSAGES = schema(LINEAGE, topic=STRING, msg_key=BINARY, msg_value=BINARY)

TICK_PAYLOAD = schema(
    coin_id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    market_cap_rank=INT,
    total_volume=DOUBLE,
    price_change_percentage_24h=DOUBLE,
    last_updated=STRING,
    ingest_timestamp=BIGINT,
)
TICKS = schema(LINEAGE, TICK_PAYLOAD)

# Bronze schema used by JVM writers: camelCase column names and timestamps in epoch milliseconds.
CAMEL_CASE_TICKS = schema(
    coinId=STRING,
    symbol=STRING,
    name=STRING,
    currentPrice=DOUBLE,
    marketCap=DOUBLE,
    marketCapRank=INT,
    totalVolume=DOUBLE,
    priceChangePercentage24h=DOUBLE,
    kafkaPartition=BIGINT,
    kafkaOffset=BIGINT,
    kafkaTimestamp=BIGINT,
    ingestTimestamp=BIGINT,
    processingTimestamp=BIGINT,
    year=INT,
    month=INT,
    day=INT,
    hour=INT,
)

# The sort keys precede the price so that comparing these structs orders ticks from earliest to latest.
PRICED_TICK = schema(
    event_ts=TIMESTAMP,
    kafka_partition=BIGINT,
    kafka_offset=BIGINT,
    current_price=DOUBLE,
)

BARS = schema(
    coin_id=STRING, ts=TIMESTAMP, price=DOUBLE, market_cap=DOUBLE, volume=DOUBLE
)
FEATURES = schema(
    BARS, ret_1h=DOUBLE, ma_24=DOUBLE, ma_72=DOUBLE, vol_24h=DOUBLE, zscore_1h=DOUBLE
)
MOVERS = schema(
    coin_id=STRING,
    first_price=DOUBLE,
    last_price=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    n_bars=BIGINT,
    volume_sum=DOUBLE,
    ret_24h=DOUBLE,
    vol_24h=DOUBLE,
    mover_rank=BIGINT,
)

CATALOG = schema(
    coin_id=STRING,
    symbol=STRING,
    name=STRING,
    category=STRING,
    total_supply=DOUBLE,
    max_supply=DOUBLE,
    ath=DOUBLE,
    ath_date=TIMESTAMP,
    atl=DOUBLE,
    atl_date=TIMESTAMP,
    blurb=STRING,
)
COMMITS = schema(
    commit_id=BIGINT,
    consumer_group=STRING,
    kafka_partition=BIGINT,
    next_offset=BIGINT,
    committed_at=TIMESTAMP,
)
WATCHLIST = schema(coin_id=STRING, added_at=TIMESTAMP)
