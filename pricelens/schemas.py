"""Declared schemas of every input and stored table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ASSET_CATALOG = _struct(
    ("asset_symbol", StringType()),
    ("asset_name", StringType()),
    ("asset_type", StringType()),
    ("currency", StringType()),
    ("pair", StringType()),
)

PAYLOADS = _struct(
    ("payload_id", LongType()),
    ("symbol", StringType()),
    ("kind", StringType()),
    ("fetched_at", TimestampType()),
    ("range_start", DateType()),
    ("range_end", DateType()),
    ("body", StringType()),
)

RAW_PRICES = _struct(
    ("seq", LongType()),
    ("date", DateType()),
    ("asset_symbol", StringType()),
    ("price", DoubleType()),
    ("source", StringType()),
    ("landed_at", TimestampType()),
)

PRICE_TICKS = _struct(
    ("tick_id", LongType()),
    ("asset_symbol", StringType()),
    ("ts", TimestampType()),
    ("price", DoubleType()),
    ("received_at", TimestampType()),
)

SCENARIOS = _struct(
    ("scenario_id", LongType()),
    ("asset_symbol", StringType()),
    ("amount", DoubleType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
)

INPUTS = {
    "asset_catalog": ASSET_CATALOG,
    "payloads": PAYLOADS,
    "raw_prices": RAW_PRICES,
    "price_ticks": PRICE_TICKS,
    "scenarios": SCENARIOS,
    "feed_closes": RAW_PRICES,
}

# Bars body: only the results array is read; each bar keeps its raw JSON values
# as text so that numbers, numeric strings, nulls and junk can be told apart.
BARS_BODY = "results array<string>"
BAR = "map<string,string>"
# Chart body: each prices element is [epoch_ms, price], again as raw text.
CHART_BODY = "prices array<string>"
POINT = "array<string>"

PRICE_BATCH = _struct(
    ("date", DateType()),
    ("asset_symbol", StringType()),
    ("price", DoubleType()),
    ("source", StringType()),
    ("payload_id", LongType()),
    ("pos", IntegerType()),
)

PANEL = _struct(("date", DateType()), ("asset_symbol", StringType()), ("price", DoubleType()))

DIM_DATE = _struct(
    ("date_key", IntegerType()),
    ("date", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("iso_week", IntegerType()),
    ("quarter", IntegerType()),
)

DIM_ASSET = _struct(
    ("asset_key", IntegerType()),
    ("asset_symbol", StringType()),
    ("asset_name", StringType()),
    ("asset_type", StringType()),
    ("currency", StringType()),
)

FACT_DAILY_PRICE = _struct(
    ("date_key", IntegerType()),
    ("asset_key", IntegerType()),
    ("price", DoubleType()),
    ("source", StringType()),
    ("ingested_at", TimestampType()),
)

METRIC_MEASURES = (
    "daily_return",
    "vol_30d",
    "vol_90d",
    "vol_365d",
    "corr_btc_30d",
    "corr_btc_90d",
    "corr_btc_365d",
    "r7d",
    "r30d",
    "r90d",
    "r180d",
    "r365d",
    "rel_r7d",
    "rel_r30d",
    "rel_r90d",
    "rel_r180d",
    "rel_r365d",
)

FACT_DAILY_METRICS = _struct(
    ("date_key", IntegerType()),
    ("asset_key", IntegerType()),
    *[(m, DoubleType()) for m in METRIC_MEASURES],
)

METRICS_COLUMNS = (
    "date",
    "asset_symbol",
    "price",
    "daily_return",
    "r7d",
    "r30d",
    "r90d",
    "r180d",
    "r365d",
    "vol_30d",
    "vol_90d",
    "vol_365d",
    "btc_return",
    "corr_btc_30d",
    "corr_btc_90d",
    "corr_btc_365d",
    "rel_r7d",
    "rel_r30d",
    "rel_r90d",
    "rel_r180d",
    "rel_r365d",
)
