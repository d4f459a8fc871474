"""Keyed upserts: rows replaced by key, and no row lost when a load stops before it takes effect."""

import datetime as dt
import glob

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from pricelens import config
from pricelens.operators.joins import sized_broadcast
from pricelens.warehouse import KeyedTable

SCHEMA = StructType(
    [StructField("day", IntegerType()), StructField("asset", StringType()), StructField("price", DoubleType()), StructField("month", IntegerType())]
)


def _table(spark, folder):
    return KeyedTable(spark, folder, SCHEMA, ["day", "asset"], "month")


def _rows(table):
    return sorted((tuple(r) for r in table.read().collect()), key=str)


def test_upsert_replaces_by_key_and_keeps_the_rest(spark, scratch_dir):
    table = _table(spark, scratch_dir)
    table.create()
    assert _rows(table) == []
    table.upsert(spark.createDataFrame([(1, "A", 1.0, 1), (2, None, 2.0, 1), (None, "A", 3.0, None), (40, "A", 4.0, 2)], SCHEMA))
    before = table.read()
    table.upsert(spark.createDataFrame([(2, None, 20.0, 1), (None, "A", 30.0, None)], SCHEMA))
    table.upsert(spark.createDataFrame([], SCHEMA))
    table.create()
    assert _rows(table) == sorted([(1, "A", 1.0, 1), (2, None, 20.0, 1), (None, "A", 30.0, None), (40, "A", 4.0, 2)], key=str)
    # A reader that started before the second load still sees the first one whole.
    assert sorted(r.price for r in before.collect()) == [1.0, 2.0, 3.0, 4.0]


def test_stopped_load_loses_nothing_and_can_be_repeated(spark, scratch_dir, monkeypatch):
    table = _table(spark, scratch_dir)
    table.create()
    stored = [(1, "A", 1.0, 1), (40, "A", 4.0, 2)]
    table.upsert(spark.createDataFrame(stored, SCHEMA))
    late = spark.createDataFrame([(2, "A", 2.0, 1), (41, "A", 5.0, 2)], SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "_log", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            table.upsert(late)
    assert _rows(table) == sorted(stored, key=str)
    _table(spark, scratch_dir).upsert(late)
    assert _rows(table) == sorted([*stored, (2, "A", 2.0, 1), (41, "A", 5.0, 2)], key=str)


def test_changes_and_deletions(spark, scratch_dir):
    table = _table(spark, scratch_dir)
    table.create()
    table.upsert(spark.createDataFrame([(1, "A", 1.0, 1), (2, "A", 2.0, 1), (3, None, 3.0, 1), (40, "A", 4.0, 2), (70, "A", 5.0, 3)], SCHEMA))
    first = table.version()
    gone = spark.createDataFrame([(2, "A", 1), (40, "A", 2), (99, "A", 3)], "day int, asset string, month int")
    table.upsert(spark.createDataFrame([(1, "A", 1.0, 1), (3, None, 30.0, 1), (41, "B", 6.0, 4)], SCHEMA), deleted=gone, basis=7)
    assert _rows(table) == sorted([(1, "A", 1.0, 1), (3, None, 30.0, 1), (41, "B", 6.0, 4), (70, "A", 5.0, 3)], key=str)
    changed = {(r.day, r.asset) for r in table.changes(first, ["price"]).collect()}
    assert changed == {(2, "A"), (3, None), (40, "A"), (41, "B")}
    assert {(r.day, r.asset) for r in table.changes(first, ["price"]).where("removed").collect()} == {(2, "A"), (40, "A")}
    assert table.changes(table.version(), ["price"]).count() == 0 and table.basis() == 7


def test_replaced_partitions_are_deleted_in_time(spark, scratch_dir):
    keeping, deleting = (
        KeyedTable(spark, f"{scratch_dir}/{hours}", SCHEMA, ["day", "asset"], "month", dt.timedelta(hours=hours)) for hours in (1, 0)
    )
    for table, folders in ((keeping, 11), (deleting, 2)):
        table.create()
        table.upsert(spark.createDataFrame([(40, "A", 4.0, 2)], SCHEMA))
        for n in range(10):
            table.upsert(spark.createDataFrame([(1, "A", float(n), 1)], SCHEMA))
        assert _rows(table) == [(1, "A", 9.0, 1), (40, "A", 4.0, 2)]
        assert len(glob.glob(f"{table.path}/data/*/month=*")) == len(glob.glob(f"{table.path}/data/*")) == folders
    # What an earlier run wrote is not touched, and its changes can't be told once a store has expired it.
    again = KeyedTable(spark, deleting.path, SCHEMA, ["day", "asset"], "month", dt.timedelta(0))
    again.upsert(spark.createDataFrame([(1, "A", 10.0, 1)], SCHEMA))
    assert len(glob.glob(f"{again.path}/data/*/month=*")) == 3
    assert again.changes(5, ["price"]) is None


def test_long_key_lists_are_not_broadcast(spark, scratch_dir, monkeypatch):
    table = _table(spark, scratch_dir)
    table.create()
    table.upsert(spark.createDataFrame([(1, "A", 1.0, 1), (2, None, 2.0, 1), (3, "A", 3.0, 1), (40, "A", 4.0, 2)], SCHEMA))
    monkeypatch.setattr(config, "BROADCAST_MAX_ROWS", 1)
    gone = spark.createDataFrame([(40, "A", 2)], "day int, asset string, month int")
    table.upsert(spark.createDataFrame([(1, "A", 10.0, 1), (2, None, 20.0, 1)], SCHEMA), deleted=gone)
    assert _rows(table) == sorted([(1, "A", 10.0, 1), (2, None, 20.0, 1), (3, "A", 3.0, 1)], key=str)
    # Stored keys compress well, so Spark's own estimate would let it broadcast them.
    joined = table.read().join(sized_broadcast(table.read().select("day"), max_rows=1), "day", "left_anti")
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
