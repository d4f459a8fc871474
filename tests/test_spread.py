"""Large tables get partitions by their number of rows, and the same results as small ones; all rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from pricelens.operators import cleaning
from pricelens.operators.joins import spread_by


def test_partitions_follow_the_number_of_rows(spark):
    rows = spark.range(1000).select((F.col("id") % 100).alias("k"), "id")
    assert spread_by(rows, ["k"], large=1000) is rows
    spread = spread_by(rows, ["k"], large=999, per_task=90)
    places = spread.select("k", F.spark_partition_id().alias("place")).distinct()
    assert spread.rdd.getNumPartitions() == 12 and places.count() == 100 and spread.count() == 1000


def test_revisions_of_a_large_table(spark, monkeypatch):
    day = dt.date(2024, 1, 1)
    raw = spark.createDataFrame(
        [(1, day, "A", 1.0), (1, day, "A", 1.0), (2, day, "A", 2.0), (3, day, "B", 1.0), (4, None, "A", 9.0)],
        "seq long, date date, asset_symbol string, price double",
    )
    small = cleaning.price_revisions(raw).collect()
    monkeypatch.setattr(cleaning, "spread_by", lambda *a, **b: spread_by(*a, **b, large=1, per_task=2))
    assert cleaning.price_revisions(raw).collect() == small == [(day, "A", 2, 2, 1.0, 2.0)]
