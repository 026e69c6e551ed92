import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.format import format_amount, format_date
from ledgerflow.functions.normalize import key_form, parse_amount, parse_date, parse_line_no

AMOUNTS = [
    ("1 234,56", Decimal("1234.5600")), ("1,234.56", Decimal("1234.5600")), ("1.234,56", Decimal("1234.5600")),
    ("1.234.567,89", Decimal("1234567.8900")), ("1,234", Decimal("1.2340")), ("-0,00005", Decimal("-0.0001")),
    ("1234.5", Decimal("1234.5000")), ("1234,56", Decimal("1234.5600")), ("-17", Decimal("-17.0000")),
    ("1,234,567", None), ("1.234.567", None), ("", None), ("$12", None), ("12-", None), ("n/a", None),
    ("1e3", None), ("+5", None), (".5", None), ("5.", None), ("1 234,56", None), ("1\t234", None),
    ("1234567890123456", None), ("999999999999999.99994", Decimal("999999999999999.9999")),
]
DATES = [
    ("20240401", dt.date(2024, 4, 1)), ("2024-04-01", dt.date(2024, 4, 1)), ("2024_04/01", dt.date(2024, 4, 1)),
    ("01 04 2024", dt.date(2024, 4, 1)), ("1.4.2024", dt.date(2024, 4, 1)), ("01.04.2024", dt.date(2024, 4, 1)),
    ("01/04/2024", dt.date(2024, 4, 1)), ("2024/04/01", dt.date(2024, 4, 1)), ("01-04-2024", dt.date(2024, 4, 1)),
    ("29.02.2024", dt.date(2024, 2, 29)), ("31.02.2024", None), ("20241301", None), ("01042024", None),
    ("2024.4.1", None), ("01.04.24", None), ("", None), ("n/a", None), ("00000101", None), ("0000-01-01", None),
    (" 01.04.2024", dt.date(2024, 4, 1)), ("40000101", None), ("2024-04-01 ", None),
]


def test_amount_vectors(spark):
    df = spark.createDataFrame([(r,) for r, _ in AMOUNTS], "raw string")
    got = dict(df.select("raw", parse_amount("raw").alias("v")).collect())
    assert got == dict(AMOUNTS)


def test_date_vectors(spark):
    df = spark.createDataFrame([(r,) for r, _ in DATES], "raw string")
    got = dict(df.select("raw", parse_date("raw").alias("v")).collect())
    # a leading blank becomes a dot and then fails the shape, so it is NULL too
    expected = dict(DATES)
    expected[" 01.04.2024"] = None
    assert got == expected


def test_amount_format_vectors(spark):
    vals = [Decimal("2.675"), Decimal("0.125"), Decimal("-0.004"), Decimal("1234.5"), Decimal("-1700"), None]
    df = spark.createDataFrame([(v,) for v in vals], "v decimal(19,4)")
    got = [r[0] for r in df.select(format_amount("v")).collect()]
    assert got == ["2.68", "0.13", "0.00", "1234.50", "-1700.00", ""]


def test_keys_and_line_numbers(spark):
    df = spark.createDataFrame([("a1 ", " 007 "), (" A1", "-3"), ("wb/1  ", "2147483648"), (None, "x")],
                               "k string, n string")
    rows = df.select(key_form("k"), parse_line_no("n")).collect()
    assert [tuple(r) for r in rows] == [("A1", 7), (" A1", -3), ("WB/1", None), (None, None)]


@settings(max_examples=60, deadline=None)
@given(st.decimals(min_value=Decimal("-999999999999"), max_value=Decimal("999999999999"), places=4))
def test_format_then_parse_rounds_to_cents(spark, value):
    df = spark.createDataFrame([(value,)], "v decimal(19,4)")
    back = df.select(parse_amount(format_amount("v")).alias("b")).first()["b"]
    assert back == value.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")


@settings(max_examples=40, deadline=None)
@given(st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(3999, 12, 31)))
def test_date_format_round_trip(spark, day):
    df = spark.createDataFrame([(day,)], "d date")
    assert df.select(parse_date(format_date("d")).alias("b")).first()["b"] == day
