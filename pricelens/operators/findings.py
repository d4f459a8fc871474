"""Findings on landed closes: outliers, stuck feeds, sources that disagree, and the fate of every landed row.

A finding warns; it removes nothing from the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens import config
from pricelens.operators import metrics
from pricelens.operators.cleaning import clean_prices, dedup_keep_last, judged_rows, valid_price
from pricelens.operators.joins import sized_broadcast

def _by_date():
    return Window.partitionBy("asset_symbol").orderBy("date")


def return_outliers(raw: DataFrame, deviations: float = config.OUTLIER_DEVIATIONS) -> DataFrame:
    """Closes whose daily return exceeds ``deviations`` times the 30-row volatility of the row before.

    The volatility ends one row earlier, so that a return never widens its own
    limit.  ``seq`` names the landed row to look at.
    """
    closes = dedup_keep_last(raw).where(valid_price()).select("seq", "date", "asset_symbol", "price")
    risk = metrics.rolling_volatility(metrics.daily_returns(closes), windows=[30])
    limited = risk.withColumn("trailing_vol", F.lag("vol_30d").over(_by_date()))
    beyond = F.abs("daily_return") > F.lit(deviations) * F.col("trailing_vol")
    return limited.where(beyond).select("date", "asset_symbol", "seq", "price", "daily_return", "trailing_vol")


def stale_prices(raw: DataFrame, longest: int = config.STALE_ROWS) -> DataFrame:
    """Runs of more than ``longest`` equal closes in a row, per asset; days without a close do not end a run.

    Takes any landed closes, of the raw layer or of another feed.
    """
    closes = clean_prices(raw).select("date", "asset_symbol", "price")
    changed = closes.withColumn("_changed", F.coalesce(F.col("price") != F.lag("price").over(_by_date()), F.lit(True)))
    runs = changed.withColumn("_run", F.count_if("_changed").over(_by_date())).groupBy("asset_symbol", "_run")
    found = runs.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("rows"), F.first("price").alias("price")
    )
    return found.where(F.col("rows") > longest).drop("_run")


def close_reconciliation(sources: dict[str, DataFrame], tolerance: float = config.CLOSE_TOLERANCE) -> DataFrame:
    """Days and assets whose closes differ between sources by more than ``tolerance``, as a share of the smallest.

    ``sources`` maps a column name to a panel of (date, asset_symbol, price)
    with positive prices.  All panels meet in one aggregation; a source without
    a close that day has a null and does not count as a difference.
    """
    names = list(sources)
    landed = None
    for name, panel in sources.items():
        rows = panel.select("date", "asset_symbol", "price", F.lit(name).alias("_from"))
        landed = rows if landed is None else landed.unionByName(rows)
    closes = landed.groupBy("date", "asset_symbol").agg(*[F.max(F.when(F.col("_from") == n, F.col("price"))).alias(n) for n in names])
    spread = F.greatest(*names) / F.least(*names) - 1
    return closes.withColumn("spread", spread).where(F.col("spread") > tolerance)


def landing_audit(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per landing run: its rows, their replays, and how many of them had each fate.

    Fates are the reasons of ``rejected_price_rows``, ``unmapped`` for clean
    rows whose symbol the catalog lacks, and ``stored`` for the rest.
    """
    known = sized_broadcast(catalog.select("asset_symbol", F.lit(True).alias("_known")).distinct())
    rows = judged_rows(raw, carried="landed_at").join(known, "asset_symbol", "left")
    fate = F.coalesce("reason", F.when(F.col("_known"), F.lit("stored")).otherwise(F.lit("unmapped")))
    fates = ("null_date", "superseded", "null_price", "non_positive", "unmapped", "stored")
    return (
        rows.withColumn("_fate", fate)
        .groupBy("landed_at")
        .agg(
            F.count("*").alias("landed"),
            F.sum(F.col("copies") - 1).alias("replays"),
            *[F.count_if(F.col("_fate") == name).alias(name) for name in fates],
        )
    )
