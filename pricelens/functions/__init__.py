"""Scalar column functions: epoch and calendar conversions, number parsing and report formatting."""

from pricelens.functions.dates import calendar_attributes, date_key, epoch_ms_to_date, month_key, utc_date
from pricelens.functions.numbers import coerce_price, fixed_text, money_text, nan_to_null, with_shortest_float_text

__all__ = [
    "calendar_attributes",
    "coerce_price",
    "date_key",
    "epoch_ms_to_date",
    "fixed_text",
    "money_text",
    "month_key",
    "nan_to_null",
    "with_shortest_float_text",
    "utc_date",
]
