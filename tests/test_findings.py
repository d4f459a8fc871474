"""Findings on closes, with answers worked out by hand."""

import datetime as dt

import pytest

from pricelens import schemas
from pricelens.operators import findings

DAY = dt.date(2024, 1, 1)


def _raw(spark, prices, symbol="A"):
    rows = [(i, DAY + dt.timedelta(days=i), symbol, p, "feed", dt.datetime(2024, 3, 1)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, schemas.RAW_PRICES)


def test_stale_runs_end_with_another_price_but_not_with_a_gap(spark):
    raw = _raw(spark, [1.0, 2.0, 2.0, None, 2.0, 3.0, 3.0, 2.0])
    (run,) = findings.stale_prices(raw, longest=2).collect()
    assert run.asDict() == {"asset_symbol": "A", "first_date": DAY + dt.timedelta(days=1), "last_date": DAY + dt.timedelta(days=4), "rows": 3, "price": 2.0}


def test_break_of_a_peg_is_an_outlier(spark):
    raw = _raw(spark, [1.0] * 8 + [1.01])
    (found,) = findings.return_outliers(raw).collect()
    assert (found.seq, found.trailing_vol) == (8, 0.0)
    assert found.daily_return == pytest.approx(0.01)


def test_a_missing_source_is_no_disagreement(spark):
    panels = {"x": _raw(spark, [1.0, 1.0, 1.0]), "y": _raw(spark, [1.0, 1.1])}
    (found,) = findings.close_reconciliation(panels).collect()
    assert (found.date, found.x, found.y) == (DAY + dt.timedelta(days=1), 1.0, 1.1)
