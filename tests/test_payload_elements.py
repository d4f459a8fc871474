"""Single bad elements and number texts in provider payloads, made up for the test."""

from pyspark.sql import functions as F

from pricelens.functions.numbers import coerce_price


def _reasons(parsed):
    return [r.reject_reason for r in parsed.orderBy("payload_id").collect()]


def test_only_number_texts_are_prices(spark):
    texts = ["12", "12d", "1.5f", "-.5", "1e3", "NaN", "n/a", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(coerce_price(F.col("t")).alias("p")).collect()
    assert [r.p for r in rows] == [12.0, None, None, -0.5, 1000.0, None, None, None, None]
