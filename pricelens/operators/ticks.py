"""Intraday ticks reduced to daily closes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions.dates import utc_date


def daily_close(ticks: DataFrame, source: str = config.CHART_SOURCE) -> DataFrame:
    """The last valid tick of each asset and UTC day: largest ts, ties to the larger tick_id.

    Null and NaN prices are ignored, zero prices kept.  Re-delivered ticks repeat
    their values, so they cannot change the result; arrival time plays no part.
    The arg-max aggregates partially before the shuffle, which also collapses
    the ticks of a busy asset map-side.
    """
    valid = ticks.where(F.col("price").isNotNull() & ~F.isnan("price"))
    days = valid.groupBy("asset_symbol", utc_date(F.col("ts")).alias("date")).agg(
        F.max_by("price", F.struct("ts", "tick_id")).alias("price")
    )
    return days.select("date", "asset_symbol", "price", F.lit(source).alias("source"))
