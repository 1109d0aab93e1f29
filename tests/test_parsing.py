"""Parsers and the row classifier on hand-made edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_double, parse_int, parse_int_truncating, parse_timestamp
from tidemark.operators.quality import classify, clean_rows, rejected_rows
from tidemark.specs import ORDER_ITEMS
from tidemark.operators.quality import spec_parsers


def _parse(spark, parser, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(parser(F.col("s"))).collect()]


def test_integer_text(spark):
    assert _parse(spark, parse_int, [" 2 ", "+4", None, "-7", "0042"]) == [2, 4, None, -7, 42]
    assert _parse(spark, parse_int, ["3.7", "1e2", "abc", "", "2147483648", "10.0", " "]) == [None] * 7


def test_decimal_text(spark):
    assert _parse(spark, parse_double, ["1e2", ".5", " 35.00 ", "-1.25", "5."]) == [100.0, 0.5, 35.0, -1.25, 5.0]
    assert _parse(spark, parse_double, ["1,5", "NaN", "Infinity", "1.299,90", "n/a", "", "1e400", "."]) == [None] * 8


def test_timestamp_text(spark):
    ok = _parse(spark, parse_timestamp, ["2018-01-02 03:04:05", "2016-02-29 23:59:59"])
    assert ok == [dt.datetime(2018, 1, 2, 3, 4, 5), dt.datetime(2016, 2, 29, 23, 59, 59)]
    bad = [
        "2018-01-02",
        "2018-1-2 3:4:5",
        "2018-02-30 00:00:00",
        "2018-01-02T03:04:05",
        "2018-01-02 03:04:05.123",
        " 2018-01-02 03:04:05",
        "2018-01-02 24:00:00",
        "2018-01-02 23:59:60",
        "0000-00-00 00:00:00",
        "05/11/2017 14:22",
    ]
    assert _parse(spark, parse_timestamp, bad) == [None] * len(bad)


def test_timestamp_type_is_wall_clock(spark):
    df = spark.createDataFrame([("2018-03-11 02:30:00",)], "s string").select(parse_timestamp(F.col("s")).alias("t"))
    assert df.schema["t"].dataType.typeName() == "timestamp_ntz"


def test_truncating_parser(spark):
    values = ["10.0", "2.5", "-3.7", " 12 ", "1e2", "n/a", "NaN", "", "1,2kg", "99999999999.5"]
    assert _parse(spark, parse_int_truncating, values) == [10, 2, -3, 12, None, None, None, None, None, None]


def _items(spark, rows):
    # Made-up item rows for the test.
    schema = "order_id string, order_item_id string, product_id string, seller_id string, " \
             "shipping_limit_date string, price string, freight_value string"
    return spark.createDataFrame(rows, schema)


def test_classify_stages_and_sorted_reasons(spark):
    rows = [
        ("o1", "1", "p", "s", "2018-01-01 00:00:00", "10.0", "1.0"),   # clean
        ("o2", "x", "p", "s", "2018-01-01 00:00:00", "n/a", "1.0"),    # two unparsable columns
        ("o3", "1", None, "s", "2018-01-01 00:00:00", "0", "-1"),      # three rule failures
        (None, "1", None, "s", "bad", "0", "1.0"),                     # cast wins; rules not evaluated
        ("o5", None, "p", None, None, "10", "0"),                       # nulls are never unparsable
    ]
    classified = classify(_items(spark, rows), spec_parsers(ORDER_ITEMS), ORDER_ITEMS.rules)
    got = {r.order_id: (r.stage, list(r.reasons) if r.reasons is not None else None)
           for r in classified.select("order_id", "stage", "reasons").collect()}
    assert got["o1"] == (None, None)
    assert got["o2"] == ("cast", ["order_item_id:unparsable", "price:unparsable"])
    assert got["o3"] == ("rule", ["freight_value:bounds", "price:bounds", "product_id:null"])
    assert got[None] == ("cast", ["shipping_limit_date:unparsable"])
    assert got["o5"] == (None, None)
    clean = clean_rows(classified)
    assert clean.count() == 2 and dict(clean.dtypes)["price"] == "double"
    rejected = rejected_rows(classified).filter(F.col("order_id") == "o2").first()
    assert rejected.price == "n/a" and rejected.order_item_id == "x"


@pytest.mark.parametrize(
    "price,freight,kept",
    [("0", "1", False), ("1", "0", True), ("1", None, False), (None, "1", False), ("0.01", "0.00", True)],
)
def test_amount_bounds(spark, price, freight, kept):
    df = _items(spark, [("o", "1", "p", "s", None, price, freight)])
    classified = classify(df, spec_parsers(ORDER_ITEMS), ORDER_ITEMS.rules)
    assert (clean_rows(classified).count() == 1) is kept
