"""Physical-plan checks: JVM-only operators, no cartesian products, pushed filters, partitioned windows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.plans import jobs
from pricelens.operators import cleaning, metrics
from pricelens.sources.tables import read_table
from pricelens.warehouse import Warehouse
from tests.support import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["build_metrics", "quality_report", "clean_prices", "chart_normalize", "investment_value", "best_worst_vs_benchmark", "daily_close"],
)
def test_no_python_or_cartesian_operators(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_benchmark_filter_reaches_the_scan(spark):
    panel = cleaning.panel(read_table(spark, data_dir("sf0.001"), "raw_prices"))
    bench = metrics.benchmark_series(panel)
    text = bench._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("EqualTo(asset_symbol,BTC)" in line.split("PushedFilters")[1] for line in pushed)


def test_windows_are_partitioned_by_asset(spark):
    df = jobs.build_metrics(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "Window [" in text
    assert "SinglePartition" not in text


def test_star_read_prunes_partitions(spark, scratch_dir):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, scratch_dir)
    wh.init_schema()
    wh.upsert_dim_asset(read_table(spark, folder, "asset_catalog"))
    wh.load_prices(cleaning.clean_prices(read_table(spark, folder, "raw_prices")), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    df = wh.star_prices(dt.date(2025, 1, 1), dt.date(2025, 3, 31))
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(month_key" in text and "202501" in text
    assert df.where(F.col("date") < dt.date(2025, 1, 1)).count() == 0
