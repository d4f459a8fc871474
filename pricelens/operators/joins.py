"""Join helpers: broadcast only behind a size check, partitions by size, null-safe key matching."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens import config
from pricelens.session import materialize


def sized_broadcast(small: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS, keep: bool = False) -> DataFrame:
    """Mark ``small`` for broadcast only after counting it; beyond ``max_rows`` it is joined by shuffle.

    With ``keep`` the side is stored first, in the shared checkpoint folder, so
    that the join reads it instead of computing it again; use it where the side
    is costly to compute.
    """
    side = materialize(small) if keep else small
    if side.count() <= max_rows:
        return F.broadcast(side)
    # Without the hint Spark may still broadcast it: it judges stored rows by their compressed size.
    return side.hint("merge")


def spread_by(
    rows: DataFrame,
    keys: Sequence[str],
    counted: DataFrame | None = None,
    large: int = config.LARGE_TABLE_ROWS,
    per_task: int = config.ROWS_PER_TASK,
) -> DataFrame:
    """Partition ``rows`` by ``keys``, about ``per_task`` rows each, if there are more than ``large``.

    Spark sizes partitions by compressed bytes, and narrow sorted rows compress so
    well that a task would hold millions of them.  ``counted`` is a stored table
    with at least as many rows, which is cheaper to count.
    """
    size = (rows if counted is None else counted).count()
    return rows if size <= large else rows.repartition(-(-size // per_task), *keys)


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equality of every key, with null equal to null."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _keep_left_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.select(*keys).alias("_r")
    l = left.alias("_l")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    return l.join(r, cond, how).select([F.col(f"_l.{c}").alias(c) for c in left.columns])


def anti_join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key (nulls matching nulls) does not occur in ``right``."""
    return _keep_left_null_safe(left, right, keys, "left_anti")


def semi_join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key (nulls matching nulls) occurs in ``right``."""
    return _keep_left_null_safe(left, right, keys, "left_semi")
