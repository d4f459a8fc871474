"""Properties: order and partitioning independence, scale invariance, benchmark identity, accuracy after spikes."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.operators import cleaning, metrics
from pricelens.sources.tables import read_table
from tests.support import compare_rows, data_dir


@pytest.fixture(scope="module")
def panel(spark):
    return cleaning.panel(read_table(spark, data_dir("sf0.001"), "raw_prices")).checkpoint(eager=True)


def test_metrics_ignore_input_order_and_partitioning(spark, panel):
    base = [tuple(r) for r in metrics.build_metrics(panel).collect()]
    shuffled = panel.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    other = [tuple(r) for r in metrics.build_metrics(shuffled).collect()]
    assert not compare_rows(other, base, rel=1e-12)


def test_scaling_prices_leaves_returns_unchanged(spark, panel):
    scaled = panel.withColumn("price", F.col("price") * F.lit(1000.0))
    a = metrics.rolling_returns(metrics.daily_returns(panel)).drop("price")
    b = metrics.rolling_returns(metrics.daily_returns(scaled)).drop("price")
    assert not compare_rows([tuple(r) for r in b.collect()], [tuple(r) for r in a.collect()], rel=1e-9, abs_tol=1e-12)


def test_benchmark_relative_return_is_zero(spark, panel):
    btc = metrics.build_metrics(panel).where(F.col("asset_symbol") == "BTC")
    for c in ["rel_r7d", "rel_r30d", "rel_r90d", "rel_r180d", "rel_r365d"]:
        assert btc.where(F.col(c).isNotNull() & (F.col(c) != 0)).count() == 0
    corr = btc.where(F.col("corr_btc_30d").isNotNull()).select(F.max(F.abs(F.col("corr_btc_30d") - 1))).first()[0]
    assert corr < 1e-9


def test_a_wrong_price_leaves_no_trace_after_its_window(spark):
    # Made-up prices: a quiet series with one price landed 100 times too large.
    days, rng = 500, np.random.default_rng(7)
    quiet = 1.0 + np.cumsum(rng.normal(0, 1e-6, days))
    quiet[40] *= 100
    bench = 100 * np.exp(np.cumsum(rng.normal(0, 0.02, days)))
    start = dt.date(2023, 1, 1)
    rows = [(start + dt.timedelta(i), s, float(p[i])) for s, p in (("EUR", quiet), ("BTC", bench)) for i in range(days)]
    got = metrics.build_metrics(spark.createDataFrame(rows, schemas.PANEL)).where("asset_symbol = 'EUR'").orderBy("date").collect()
    x = np.array([np.nan, *(quiet[1:] / quiet[:-1] - 1)])
    y = np.array([np.nan, *(bench[1:] / bench[:-1] - 1)])
    for n in (30, 90, 365):
        for i in range(max(5, n // 6), days):
            frame = slice(max(1, i - n + 1), i + 1)
            assert got[i][f"vol_{n}d"] == pytest.approx(np.std(x[frame], ddof=1), rel=1e-9)
            assert got[i][f"corr_btc_{n}d"] == pytest.approx(np.corrcoef(x[frame], y[frame])[0, 1], rel=1e-9, abs=1e-9)


def test_constant_series_has_zero_volatility_and_no_correlation(spark, panel):
    usd = metrics.build_metrics(panel).where(F.col("asset_symbol") == "USD")
    assert usd.where(F.col("vol_30d").isNotNull() & (F.col("vol_30d") != 0)).count() == 0
    assert usd.where(F.col("corr_btc_30d").isNotNull()).count() == 0


def test_upsert_rerun_changes_only_load_time(spark, scratch_dir):
    from pricelens.warehouse import Warehouse

    folder = data_dir("sf0.001")
    wh = Warehouse(spark, scratch_dir)
    wh.init_schema()
    wh.upsert_dim_asset(read_table(spark, folder, "asset_catalog"))
    clean = cleaning.clean_prices(read_table(spark, folder, "raw_prices"))
    wh.load_prices(clean, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    first = sorted(tuple(r)[:4] for r in wh.read("fact_daily_price").collect())
    dims = sorted(tuple(r) for r in wh.read("dim_asset").collect()), wh.read("dim_date").count()
    wh.init_schema()
    wh.upsert_dim_asset(read_table(spark, folder, "asset_catalog"))
    wh.load_prices(clean, dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc))
    again = wh.read("fact_daily_price")
    assert sorted(tuple(r)[:4] for r in again.collect()) == first
    assert {r[0] for r in again.select("ingested_at").distinct().collect()} == {dt.datetime(2026, 1, 2)}
    assert (sorted(tuple(r) for r in wh.read("dim_asset").collect()), wh.read("dim_date").count()) == dims
