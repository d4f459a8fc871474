"""Cleaning the raw landing layer into one valid price per day and asset.

Order matters: the last-landed row of each (date, asset_symbol) is chosen
first and only then checked, so a day whose last landing is invalid is lost
even when an earlier landing was valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.numbers import nan_to_null
from pricelens.operators.joins import sized_broadcast, spread_by

KEY = ("date", "asset_symbol")


def valid_price():
    """A positive number: null, NaN, zero and negative prices fail."""
    return F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") > 0)


def dedup_keep_last(raw: DataFrame, order_col: str = "seq") -> DataFrame:
    """The row with the largest ``order_col`` per (date, asset_symbol); null dates dropped.

    ``order_col`` may be any orderable column, such as the arrival key of an
    ingested batch.  Rows sharing it are identical replays.  The aggregate runs
    partially before the shuffle, so replays and re-landings collapse map-side.
    NaN prices become null; other prices are kept as landed.
    """
    last = (
        raw.where(F.col("date").isNotNull())
        .groupBy(*KEY)
        .agg(F.max_by(F.struct(F.col(order_col).alias("o"), nan_to_null(F.col("price")).alias("p"), F.col("source").alias("s")), F.col(order_col)).alias("_last"))
    )
    return last.select(
        F.col("_last.o").alias(order_col), "date", "asset_symbol", F.col("_last.p").alias("price"), F.col("_last.s").alias("source")
    )


def clean_prices(raw: DataFrame, order_col: str = "seq") -> DataFrame:
    """Keep-last per (date, asset_symbol), then only positive prices: (date, asset_symbol, price, source)."""
    return dedup_keep_last(raw, order_col).where(valid_price()).select("date", "asset_symbol", "price", "source")


def panel(raw: DataFrame, order_col: str = "seq") -> DataFrame:
    """The (date, asset_symbol, price) panel that the metrics and investment operators read."""
    return clean_prices(raw, order_col).select("date", "asset_symbol", "price")


def judged_rows(raw: DataFrame, carried: str = "source") -> DataFrame:
    """Every landed row (one per seq) with its ``copies`` and the first matching reason for its removal.

    ``reason`` is null for rows that cleaning keeps; one more column is ``carried`` along.

    Reasons in order: null_date, superseded (a larger seq exists for the same
    key), null_price (null or NaN), non_positive.  One shuffle by key serves
    both the superseded test and the replay collapse.  Rows without a date need
    no comparison with others, so they stay out of it: a feed that loses its
    dates would put them all under one key.
    """
    by_key = Window.partitionBy(*KEY)
    rows = raw.select("seq", "date", "asset_symbol", nan_to_null(F.col("price")).alias("price"), carried)
    dated, undated = (
        part.groupBy("date", "asset_symbol", "seq").agg(F.first("price").alias("price"), F.first(carried).alias(carried), F.count("*").alias("copies"))
        for part in (rows.where(F.col("date").isNotNull()).repartition(*KEY), rows.where(F.col("date").isNull()))
    )
    dated = dated.withColumn("_max_seq", F.max("seq").over(by_key))
    reason = (
        F.when(F.col("seq") < F.col("_max_seq"), F.lit("superseded"))
        .when(F.col("price").isNull(), F.lit("null_price"))
        .when(F.col("price") <= 0, F.lit("non_positive"))
    )
    return dated.withColumn("reason", reason).drop("_max_seq").unionByName(undated.withColumn("reason", F.lit("null_date")))


def rejected_price_rows(raw: DataFrame) -> DataFrame:
    """Raw rows (one per seq) that cleaning removes, with the first matching reason."""
    return judged_rows(raw).where(F.col("reason").isNotNull()).select("seq", "date", "asset_symbol", "price", "source", "reason")


def price_revisions(raw: DataFrame) -> DataFrame:
    """Days landed with two or more distinct prices: landings, distinct prices, first and last price.

    Rows sharing a seq count once; null dates and null or NaN prices are
    ignored.  The raw rows are shuffled by key once and both aggregation steps
    (collapse replays, then summarise the key) reuse that partitioning.
    """
    rows = raw.where(F.col("date").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
    spread = spread_by(rows, KEY, counted=raw)
    rows = rows.repartition(*KEY) if spread is rows else spread
    landings = rows.groupBy("date", "asset_symbol", "seq").agg(F.first("price").alias("price"))
    per_key = landings.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_distinct("price").alias("distinct_prices"),
        F.min_by("price", "seq").alias("first_price"),
        F.max_by("price", "seq").alias("last_price"),
    )
    return per_key.where(F.col("distinct_prices") >= 2)


def unmapped_symbols(panel_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Panel symbols with no catalog row of exactly the same symbol: rows, first and last date."""
    known = sized_broadcast(catalog.select("asset_symbol").distinct())
    missing = panel_df.join(known, "asset_symbol", "left_anti")
    return missing.groupBy("asset_symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
