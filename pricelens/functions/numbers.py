"""Number parsing and the text forms used in reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; Spark orders NaN above every number, so it must not reach comparisons."""
    return F.when(~F.isnan(c), c)


def coerce_price(text: Column) -> Column:
    """A finite double from a JSON number or numeric string; null for null, junk, NaN or infinity."""
    # A cast alone would accept Java's suffixes, as in "12d".
    number = text.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$")
    d = F.when(number, text.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def _nan_text(x: Column, formatted: Column) -> Column:
    return F.when(x.isNull() | F.isnan(x), F.lit("nan")).otherwise(formatted)


def money_text(x: Column) -> Column:
    """Two decimals with thousands separators, correctly rounded (1,333.33); 'nan' for null."""
    return _nan_text(x, F.format_number(x, 2))


def fixed_text(x: Column, decimals: int) -> Column:
    """Fixed decimals without separators, correctly rounded; 'nan' for null."""
    return _nan_text(x, F.regexp_replace(F.format_number(x, decimals), ",", ""))


def with_shortest_float_text(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst``: the shortest decimal text that reads back as the double ``src``, in Python's notation.

    Spark renders a double the Java way (``1.0E-5``); this rewrites it to the
    Python form (``1e-05``): plain notation for exponents -5 < e < 16, otherwise
    ``d.ddde±XX``.  Null and NaN give 'nan'.  The digits are those of the JVM's
    double-to-text, which before Java 19 is longer than shortest for a few
    values (-7e+22 prints as -7.0000000000000004e+22) but always reads back as
    the same double.  The rewrite runs in a few staged projections so that each
    generated expression stays small.
    """
    t = f"_{dst}"
    s, mant, exp, digits = f"{t}_s", f"{t}_mant", f"{t}_exp", f"{t}_digits"
    staged = df.withColumn(s, F.col(src).cast("string"))
    staged = staged.withColumns(
        {
            mant: F.regexp_replace(F.substring_index(F.col(s), "E", 1), "^-", ""),
            exp: F.when(F.col(s).contains("E"), F.substring_index(F.col(s), "E", -1).try_cast("int")),
        }
    )
    raw_digits = F.regexp_replace(F.regexp_replace(F.col(mant), "\\.", ""), "0+$", "")
    staged = staged.withColumn(digits, F.when(raw_digits == "", F.lit("0")).otherwise(raw_digits))
    d, e = F.col(digits), F.col(exp)
    ndig, int_len = F.length(d), e + 1
    sci_mant = F.when(ndig == 1, d).otherwise(F.concat(F.substring(d, 1, 1), F.lit("."), F.substring(d, 2, 10_000)))
    # At least two exponent digits, as Python writes them (lpad alone would cut 300 to 30).
    exp_digits = F.when(F.abs(e) < 10, F.concat(F.lit("0"), F.abs(e).cast("string"))).otherwise(F.abs(e).cast("string"))
    sci = F.concat(sci_mant, F.lit("e"), F.when(e < 0, F.lit("-")).otherwise(F.lit("+")), exp_digits)
    plain = (
        F.when(int_len <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -int_len), d))
        .when(int_len >= ndig, F.concat(d, F.repeat(F.lit("0"), int_len - ndig), F.lit(".0")))
        .otherwise(F.concat(F.substring(d, 1, int_len), F.lit("."), F.substring(d, int_len + 1, 10_000)))
    )
    sign = F.when(F.col(s).startswith("-"), F.lit("-")).otherwise(F.lit(""))
    rewritten = F.concat(sign, F.when((e < -4) | (e >= 16), sci).otherwise(plain))
    text = (
        F.when(F.col(src).isNull() | F.isnan(F.col(src)), F.lit("nan"))
        .when(F.col(s) == "Infinity", F.lit("inf"))
        .when(F.col(s) == "-Infinity", F.lit("-inf"))
        .when(e.isNotNull(), rewritten)
        .otherwise(F.col(s))
    )
    return staged.withColumn(dst, text).drop(s, mant, exp, digits)
