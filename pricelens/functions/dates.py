"""Date conversions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MS = 86_400_000
DAY_US = 86_400_000_000


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond value (number or numeric text); null if unparseable."""
    days = F.floor(ms.try_cast("double") / F.lit(float(DAY_MS)))
    return F.date_from_unix_date(days.try_cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(float(DAY_US))).try_cast("int"))


def date_key(d: Column) -> Column:
    """Integer key YYYYMMDD of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(d: Column) -> Column:
    """Integer YYYYMM of a date, used to partition the fact tables."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def calendar_attributes(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Date-dimension rows: key, calendar year, month, day, ISO-8601 week and quarter.

    The year stays the calendar year even when the ISO week belongs to a
    neighbouring year (2024-12-30 is year 2024, week 1).
    """
    d = F.col(date_col)
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        F.quarter(d).cast("int").alias("quarter"),
    )
