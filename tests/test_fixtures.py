"""Small inputs with answers worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.functions.dates import calendar_attributes
from pricelens.operators import cleaning
from pricelens.warehouse import Warehouse

D = dt.date


def _payloads(spark, rows):
    data = [(i, sym, kind, None, D(2024, 1, 1), D(2024, 1, 5), body) for i, sym, kind, body in rows]
    return spark.createDataFrame(data, schemas.PAYLOADS)


def _dirty(spark):
    rows = [
        (1, D(2024, 1, 1), "BTC", 100.0),
        (2, D(2024, 1, 1), "BTC", 101.0),
        (3, D(2024, 1, 2), "BTC", 102.0),
        (4, D(2024, 1, 2), "BTC", -1.0),
        (5, D(2024, 1, 5), "BTC", 105.0),
        (6, D(2024, 1, 1), "EUR", None),
        (7, D(2024, 1, 3), "EUR", 0.0),
        (8, D(2024, 1, 4), "EUR", 1.1),
        (9, D(2024, 1, 1), "XYZ", 5.0),
    ]
    data = [(s, d, a, p, "src", dt.datetime(2024, 2, 1)) for s, d, a, p in rows]
    return spark.createDataFrame(data, schemas.RAW_PRICES)


def _calendar_panel(spark):
    series = {
        "BTC": [100, 102, 101, 105, 104, 108, 110, 107, 111, 115],
        "AAPL": [50, 51, 50, 52, 53, None, None, 52, 54, 55],
        "EUR": [1.10, 1.11, 1.09, 1.10, 1.12, None, 1.12, 1.11, 1.13, 1.12],
        "USD": [1.0] * 10,
    }
    rows = [(D(2024, 1, i + 1), a, float(p)) for a, ps in series.items() for i, p in enumerate(ps) if p is not None]
    return spark.createDataFrame(rows, schemas.PANEL)


def _btc_investments(spark):
    rows = [(D(2024, 1, 15), 100.0), (D(2024, 1, 31), 150.0), (D(2024, 2, 2), 200.0), (D(2024, 4, 1), 50.0), (D(2024, 4, 20), 80.0)]
    return spark.createDataFrame([(d, "BTC", p) for d, p in rows], schemas.PANEL)


def test_warehouse_keys_and_upserts(spark, scratch_dir):
    catalog = spark.createDataFrame(
        [(s, None, "stock", "USD", None) for s in ["USD", "SPY", "MSFT", "GOOGL", "GBP", "EUR", "BTC", "AAPL"]], schemas.ASSET_CATALOG
    )
    wh = Warehouse(spark, scratch_dir)
    wh.init_schema()
    wh.upsert_dim_asset(catalog)
    keys = {r.asset_symbol: r.asset_key for r in wh.read("dim_asset").collect()}
    assert keys == {"AAPL": 1, "BTC": 2, "EUR": 3, "GBP": 4, "GOOGL": 5, "MSFT": 6, "SPY": 7, "USD": 8}
    wh.upsert_dim_asset(catalog.unionByName(spark.createDataFrame([("ADA", None, "crypto", None, None)], schemas.ASSET_CATALOG)))
    assert {r.asset_symbol: r.asset_key for r in wh.read("dim_asset").collect()}["ADA"] == 9

    t1, t2 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    wh.load_prices(cleaning.clean_prices(_dirty(spark)), t1)
    facts = {(r.date_key, r.asset_key): r.price for r in wh.read("fact_daily_price").collect()}
    assert facts == {(20240101, 2): 101.0, (20240104, 3): 1.1, (20240105, 2): 105.0}
    assert wh.read("dim_date").count() == 3
    later = spark.createDataFrame([(D(2024, 1, 5), "BTC", 106.0, "src"), (D(2024, 1, 6), "BTC", 107.0, "src")], "date date, asset_symbol string, price double, source string")
    wh.load_prices(later, t2)
    first = sorted(wh.read("fact_daily_price").collect())
    assert {(r.date_key, r.asset_key): r.price for r in first} == {
        (20240101, 2): 101.0, (20240104, 3): 1.1, (20240105, 2): 106.0, (20240106, 2): 107.0,
    }
    wh.load_prices(later, t2)
    assert sorted(wh.read("fact_daily_price").collect()) == first
    wh.load_prices(later.limit(0), t2)
    assert sorted(wh.read("fact_daily_price").collect()) == first


def test_calendar_edges(spark):
    dates = spark.createDataFrame([(D(2024, 12, 30),), (D(2021, 1, 3),), (D(2024, 2, 29),)], "date date")
    got = {r.date: (r.date_key, r.year, r.iso_week, r.quarter) for r in calendar_attributes(dates).collect()}
    assert got == {
        D(2024, 12, 30): (20241230, 2024, 1, 4),
        D(2021, 1, 3): (20210103, 2021, 53, 1),
        D(2024, 2, 29): (20240229, 2024, 9, 1),
    }


def test_shortest_float_text_matches_python(spark):
    from pricelens.functions.numbers import with_shortest_float_text

    shortest = [1e-05, 1.0000000000000002, 1.0, 0.0001, -0.00016732403402674618, 123456789.0, 1e16, 1.5e-7, -0.5,
                0.9999999999999998, 12345678.9, 0.00123, 2.5e-300, float("nan"), None]
    # Values whose text may be longer than shortest on older JVMs; they must still read back exactly.
    round_trip_only = [-7e22]
    df = spark.createDataFrame([(v,) for v in shortest + round_trip_only], "x double")
    for r in with_shortest_float_text(df, "x", "t").collect():
        expected = "nan" if r.x is None or r.x != r.x else repr(r.x)
        if r.x in round_trip_only:
            assert float(r.t) == r.x
            continue
        assert r.t == expected
        if expected != "nan":
            assert float(r.t) == r.x


def test_report_number_formats(spark):
    from pricelens.functions.numbers import fixed_text, money_text

    df = spark.createDataFrame([(1333.333,), (0.125,), (2.675,), (-0.00001,), (-1234567.891,), (None,)], "x double")
    got = [(r.m, r.f4, r.f6) for r in df.select(money_text(F.col("x")).alias("m"), fixed_text(F.col("x"), 4).alias("f4"), fixed_text(F.col("x"), 6).alias("f6")).collect()]
    expected = [(f"{x:,.2f}", f"{x:.4f}", f"{x:.6f}") if x is not None else ("nan", "nan", "nan") for x in [1333.333, 0.125, 2.675, -0.00001, -1234567.891, None]]
    assert got == expected
