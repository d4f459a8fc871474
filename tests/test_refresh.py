"""Incremental metrics: late, added and withdrawn prices against a full recomputation, on prices made up for the test."""

import datetime as dt
import random

import pytest

from pricelens.operators import metrics
from pricelens.operators.cleaning import clean_prices
from pricelens.warehouse import KeyedTable, Warehouse

START, LOADED = dt.date(2024, 1, 1), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
PANEL = "date date, asset_symbol string, price double"


def _prices(days: int) -> dict:
    """BTC and X trade daily, Y on two days of three."""
    rng = random.Random(4)
    dates = [START + dt.timedelta(days=i) for i in range(days)]
    return {(d, a): 10 + rng.random() for a in ("BTC", "X", "Y") for i, d in enumerate(dates) if a != "Y" or i % 3}


@pytest.mark.parametrize("asset", ["BTC", "X", "Y"])
def test_rebuilt_rows_are_exactly_those_in_reach(spark, asset):
    before = _prices(60)
    after = dict(before)
    changed, added, removed = (START + dt.timedelta(days=i) for i in (10, 70, 31))
    after[changed, asset], after[added, asset] = 50.0, 11.0
    del after[removed, asset]
    old, new = (spark.createDataFrame([(*k, v) for k, v in p.items()], PANEL) for p in (before, after))
    keys = spark.createDataFrame([(d, asset) for d in (changed, added, removed)], "date date, asset_symbol string")
    windows = ("BTC", (2, 4), (5,))
    full = {r[:2]: r for r in metrics.build_metrics(new, *windows).collect()}
    rebuilt = {r[:2]: r for r in metrics.rebuild_metrics(new, keys, *windows).collect()}
    stale = {r[:2]: r for r in metrics.build_metrics(old, *windows).collect()}
    differing = {k for k, r in full.items() if r != stale.get(k)}
    assert all(r == full[k] for k, r in rebuilt.items())
    assert differing <= rebuilt.keys() and len(rebuilt) < len(full)
    if asset != "BTC":
        assert {a for _, a in rebuilt} == {asset}


def _stored(warehouse):
    return sorted(tuple(r) for r in warehouse.read("fact_daily_metrics").collect())


def test_refresh_after_a_late_benchmark_price(spark, scratch_dir, monkeypatch):
    catalog = spark.createDataFrame([(a, a, "crypto", "USD") for a in ("BTC", "X", "Y")], "asset_symbol string, asset_name string, asset_type string, currency string")
    prices, late = _prices(150), {(START + dt.timedelta(days=100), "BTC"): 99.0}
    rows = "date date, asset_symbol string, price double, source string"
    refreshed, anew = (Warehouse(spark, f"{scratch_dir}/{name}") for name in ("refreshed", "anew"))
    for warehouse in (refreshed, anew):
        warehouse.init_schema()
        warehouse.upsert_dim_asset(catalog)
        warehouse.load_prices(spark.createDataFrame([(*k, v, "s") for k, v in prices.items()], rows), LOADED)
    refreshed.refresh_metrics()
    for warehouse in (refreshed, anew):
        warehouse.load_prices(spark.createDataFrame([(*k, v, "s") for k, v in late.items()], rows), LOADED)
    anew.refresh_metrics()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "_log", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refreshed.refresh_metrics()
    written = refreshed._fact("fact_daily_metrics")
    version = written.version()
    again = Warehouse(spark, refreshed.root)
    again.refresh_metrics()
    assert _stored(again) == _stored(anew)
    months = {r.partition for r in written._entries().where(f"version > {version}").collect()}
    assert months == {202404, 202405}  # the late price is of 10 April


def test_withdrawn_runs_bring_back_what_they_replaced(spark, scratch_dir):
    day, other = START, START + dt.timedelta(days=1)
    early, faulty, later = (dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc) for m in (1, 2, 3))
    rows = [
        (1, day, "BTC", 10.0, "a", early),
        (2, day, "BTC", 99.0, "b", faulty),  # replaced a good price
        (3, other, "BTC", 11.0, "a", early),
        (4, other, "BTC", -1.0, "b", faulty),  # hid one
        (5, day, "X", 5.0, "b", faulty),  # has no other
        (5, day, "X", 5.0, "b", faulty),
        (6, other, "X", 6.0, "b", faulty),
        (7, other, "X", 7.0, "a", later),
        (8, None, "X", 7.0, "b", faulty),
    ]
    raw = spark.createDataFrame(rows, "seq long, date date, asset_symbol string, price double, source string, landed_at timestamp")
    catalog = spark.createDataFrame([("BTC", "", "crypto", "USD"), ("X", "", "stock", "USD")], "asset_symbol string, asset_name string, asset_type string, currency string")
    warehouse = Warehouse(spark, scratch_dir)
    warehouse.init_schema()
    warehouse.upsert_dim_asset(catalog)
    warehouse.load_prices(clean_prices(raw), LOADED)
    warehouse.refresh_metrics()
    for _ in range(2):
        warehouse.withdraw_runs(raw, faulty, later, LOADED)
        found = {(r.date, r.asset_symbol): r.price for r in warehouse.star_prices().collect()}
        assert found == {(day, "BTC"): 10.0, (other, "BTC"): 11.0, (other, "X"): 7.0}
        assert [(r[0], r[1], r[2]) for r in _stored(warehouse)] == [(20240101, 1, None), (20240102, 1, 11 / 10 - 1), (20240102, 2, None)]
    assert {r.seq for r in warehouse.accepted(raw).collect()} == {1, 3, 7}
