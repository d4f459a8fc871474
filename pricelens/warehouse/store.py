"""Star schema on Parquet with keyed upserts.

Tables live under one root folder:

* ``dim_date`` and ``dim_asset``: small dimensions, appended to, never rewritten;
  their keys depend on load history, so a key once given never changes.
* ``fact_daily_price`` and ``fact_daily_metrics``: keyed by (date_key,
  asset_key) and partitioned by ``month_key`` (YYYYMM), as ``KeyedTable``.
* ``withdrawn_prices``: raw rows of landing runs that turned out faulty, keyed by ``seq``.

One writer per table is assumed; a run stopped at any moment leaves the facts
as they were, and re-running the same batch gives the same rows (only
``ingested_at`` can change).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pricelens import config, schemas
from pricelens.functions.dates import calendar_attributes, month_key
from pricelens.operators import cleaning, metrics
from pricelens.operators.joins import sized_broadcast, spread_by
from pricelens.operators.ranking import global_row_number
from pricelens.session import scratch
from pricelens.warehouse.keyed_table import KEEP_REPLACED, KeyedTable

FACT_KEYS = ["date_key", "asset_key"]
PARTITION = "month_key"


def _with_partition(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(PARTITION, IntegerType(), True)])


DIMENSIONS = {"dim_date": schemas.DIM_DATE, "dim_asset": schemas.DIM_ASSET}
FACTS = {"fact_daily_price": schemas.FACT_DAILY_PRICE, "fact_daily_metrics": schemas.FACT_DAILY_METRICS}

# Facts with so many measures that regrouping a batch by month costs more than additional files.
WIDE = {"fact_daily_metrics"}


def instant(ts: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session time zone."""
    micros = int(ts.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


class Warehouse:
    """The four star-schema tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, keep_replaced: dt.timedelta = KEEP_REPLACED):
        self.spark = spark
        self.root = root.rstrip("/")
        self._facts = {
            table: KeyedTable(spark, self.path(table), _with_partition(schema), FACT_KEYS, PARTITION, keep_replaced, table not in WIDE)
            for table, schema in FACTS.items()
        }
        withdrawn = _with_partition(schemas.RAW_PRICES)
        self._withdrawn = KeyedTable(spark, self.path("withdrawn_prices"), withdrawn, ["seq"], PARTITION, keep_replaced)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fact(self, table: str) -> KeyedTable:
        return self._facts[table]

    def init_schema(self) -> None:
        """Create the four tables with their declared schemas if absent; repeat runs are harmless."""
        for table, schema in DIMENSIONS.items():
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(table))
        for table in (*self._facts.values(), self._withdrawn):
            table.create()

    def read(self, table: str) -> DataFrame:
        """Scan a table with its declared schema; facts come back without the partition column."""
        if table in FACTS:
            return self._fact(table).read().drop(PARTITION)
        return self.spark.read.schema(DIMENSIONS[table]).parquet(self.path(table))

    # ------------------------------------------------------------ dimensions

    def upsert_dim_asset(self, catalog: DataFrame) -> None:
        """Insert catalog symbols not yet present, keyed after the current maximum in byte order.

        Existing rows and keys never change.  New keys are consecutive, numbered
        without a single-task window.
        """
        existing = self.read("dim_asset")
        new = (
            catalog.select("asset_symbol", "asset_name", "asset_type", "currency")
            .where(F.col("asset_symbol").isNotNull())
            .dropDuplicates(["asset_symbol"])
            .join(existing.select("asset_symbol"), "asset_symbol", "left_anti")
        )
        top = existing.select(F.coalesce(F.max("asset_key"), F.lit(0))).scalar()
        numbered = global_row_number(new, [F.col("asset_symbol").asc()], "_n")
        rows = numbered.select(
            (top + F.col("_n")).cast("int").alias("asset_key"), "asset_symbol", "asset_name", "asset_type", "currency"
        )
        rows.write.mode("append").parquet(self.path("dim_asset"))

    def upsert_dim_date(self, dates: DataFrame) -> None:
        """Insert distinct, non-null, unseen dates with their calendar attributes."""
        existing = self.read("dim_date").select("date")
        new = dates.select("date").where(F.col("date").isNotNull()).distinct().join(existing, "date", "left_anti")
        calendar_attributes(new).write.mode("append").parquet(self.path("dim_date"))

    def _date_keys(self) -> DataFrame:
        # One row per calendar day: bounded by the calendar, checked before broadcast.
        return sized_broadcast(self.read("dim_date").select("date_key", "date"))

    def _asset_keys(self) -> DataFrame:
        return sized_broadcast(self.read("dim_asset").select("asset_key", "asset_symbol"))

    # ------------------------------------------------------------ facts

    def load_prices(self, prices: DataFrame, load_time: dt.datetime, removed: DataFrame | None = None) -> None:
        """Load (date, asset_symbol, price, source) rows, one per key, replacing facts by key.

        Every date enters ``dim_date``, even of symbols the catalog lacks; those
        symbols' rows are then lost in the inner join to ``dim_asset``.  The
        (date, asset_symbol) rows in ``removed`` lose their facts.
        """
        self.init_schema()
        with scratch(self.spark) as keep:
            prices = keep(prices)
            self.upsert_dim_date(prices)
            facts = self._keyed(prices).select(*FACT_KEYS, "price", "source", instant(load_time).alias("ingested_at"), PARTITION)
            deleted = None if removed is None else self._keyed(removed)
            self._fact("fact_daily_price").upsert(facts, deleted=deleted)

    def _keyed(self, rows: DataFrame) -> DataFrame:
        """Rows with the keys of their ``date`` and ``asset_symbol``; those without either are left out."""
        keyed = rows.join(self._date_keys(), "date").join(self._asset_keys(), "asset_symbol")
        return keyed.withColumn(PARTITION, (F.col("date_key") / 100).cast("int"))

    def star_prices(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """The (date, asset_symbol, price) panel of the facts in [start, end], both inclusive; by default of all.

        The range prunes month partitions and pushes a key filter into the scan.
        A large panel comes partitioned by asset, as its readers need it.
        """
        facts = self._fact("fact_daily_price").read()
        for day, inside in ((start, Column.__ge__), (end, Column.__le__)):
            if day:
                key = day.year * 10000 + day.month * 100 + day.day
                facts = facts.where(inside(F.col(PARTITION), F.lit(key // 100)) & inside(F.col("date_key"), F.lit(key)))
        return spread_by(self._named(facts).select("date", "asset_symbol", "price"), ["asset_symbol"], counted=facts)

    def _named(self, keyed: DataFrame) -> DataFrame:
        """Facts with the date and symbol of their keys."""
        return keyed.join(self._date_keys(), "date_key").join(self._asset_keys(), "asset_key")

    def store_metrics(self, metrics_df: DataFrame, deleted: DataFrame | None = None, basis: int | None = None) -> None:
        """Upsert the 17 stored measures of a metrics table by (date_key, asset_key), nulls included.

        ``deleted`` and ``basis`` are those of ``KeyedTable.upsert``.
        """
        self.init_schema()
        facts = self._keyed(metrics_df).select(*FACT_KEYS, *schemas.METRIC_MEASURES, PARTITION)
        self._fact("fact_daily_metrics").upsert(facts, deleted, basis)

    def refresh_metrics(self, benchmark: str = config.BENCHMARK) -> None:
        """Bring the stored metrics up to date with all stored prices, every window with its full history.

        The first call computes everything.  Later ones compare the prices with
        those that the metrics were made from, and compute only the rows that a
        changed, new or removed price can reach.  The metrics and the version of
        the prices behind them take effect together, so a refresh that stopped can
        be run again.  It doesn't look for rows that ``store_metrics`` replaced.
        """
        self.init_schema()
        prices, stored = self._fact("fact_daily_price"), self._fact("fact_daily_metrics")
        version, basis = prices.version(), stored.basis()
        changed = None if basis is None else prices.changes(basis, ["price"])
        panel = self.star_prices()
        if changed is None:
            self.store_metrics(metrics.build_metrics(panel, benchmark), basis=version)
            return
        with scratch(self.spark) as keep:
            changed = keep(changed)
            if changed.isEmpty():
                return
            days = keep(self._named(changed).select("date", "asset_symbol"))
            altered = metrics.rebuild_metrics(panel, days, benchmark)
            self.store_metrics(altered, deleted=changed.where("removed"), basis=version)

    # ------------------------------------------------------------ faulty landing runs

    def accepted(self, raw: DataFrame) -> DataFrame:
        """The raw rows that no withdrawal covers; loads after a withdrawal start from these."""
        return raw.join(sized_broadcast(self._withdrawn.read().select("seq")), "seq", "left_anti").select(raw.columns)

    def withdraw_runs(self, raw: DataFrame, landed_from: dt.datetime, landed_to: dt.datetime, load_time: dt.datetime) -> None:
        """Withdraw every raw row landed from ``landed_from`` to before ``landed_to``, and refresh the metrics.

        Each day and asset with such a row gets the price that cleaning the
        remaining rows gives, or loses its facts.  The withdrawn rows are set apart
        first and the rest follows from them, so a withdrawal that stopped can be
        run again, and a repeated one changes nothing.
        """
        self.init_schema()
        faulty = raw.where((F.col("landed_at") >= instant(landed_from)) & (F.col("landed_at") < instant(landed_to)))
        self._withdrawn.upsert(faulty.dropDuplicates(["seq"]).withColumn(PARTITION, month_key(F.col("date"))))
        with scratch(self.spark) as keep:
            days = keep(faulty.select("date", "asset_symbol").dropna().distinct())
            key = ["date", "asset_symbol"]
            restored = keep(cleaning.clean_prices(self.accepted(raw).join(sized_broadcast(days), key, "left_semi")))
            self.load_prices(restored, load_time, removed=days.join(sized_broadcast(restored), key, "left_anti"))
        self.refresh_metrics()
