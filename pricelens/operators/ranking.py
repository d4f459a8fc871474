"""Consecutive 1-based positions in a global order, computed without one big task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    A window without a partition would put every row in one task.  Instead the
    rows are range-partitioned on the order, sorted inside each partition and
    numbered locally; the per-partition counts (one row per partition) give each
    partition's offset.  The numbered rows are checkpointed first so that the
    sampled range bounds cannot change between the two passes.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    by_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(by_part), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return numbered.withColumn(name, position.cast("long")).drop("_part", "_mid", "_first", "_offset")
