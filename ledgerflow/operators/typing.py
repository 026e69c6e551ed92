"""Typed headers and lines, and the distinct-value parse and format tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.format import format_amount, format_date
from ledgerflow.functions.normalize import key_form, parse_amount, parse_date, parse_line_no

HEADER_DATES = ["created_date", "period_from", "period_to"]
HEADER_AMOUNTS = ["opening_balance", "closing_balance"]
LINE_DATES = ["op_date"]
LINE_AMOUNTS = ["amount", "balance_after"]


def type_headers(raw_headers: DataFrame) -> DataFrame:
    """One typed header per raw header row; unparsable values become NULL."""
    return raw_headers.select(
        "delivery_id",
        key_form("statement_no").alias("statement_no"),
        parse_date("created_date").alias("created_date"),
        key_form("account_no").alias("account_no"),
        key_form("currency").alias("currency"),
        parse_date("period_from").alias("period_from"),
        parse_date("period_to").alias("period_to"),
        parse_amount("opening_balance").alias("opening_balance"),
        parse_amount("closing_balance").alias("closing_balance"),
    )


def type_lines(raw_lines: DataFrame) -> DataFrame:
    """One typed line per raw line row; amount and balance parse the same way."""
    return raw_lines.select(
        "delivery_id",
        key_form("statement_no").alias("statement_no"),
        parse_line_no("line_no").alias("line_no"),
        parse_date("op_date").alias("op_date"),
        parse_amount("amount").alias("amount"),
        parse_amount("balance_after").alias("balance_after"),
        "counterparty",
        "description",
    )


def _distinct_raw(raw_headers: DataFrame, raw_lines: DataFrame,
                  header_cols: list[str], line_cols: list[str]) -> DataFrame:
    parts = [raw_headers.select(F.col(c).alias("raw")) for c in header_cols]
    parts += [raw_lines.select(F.col(c).alias("raw")) for c in line_cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("raw").isNotNull()).distinct()


def normalize_amounts(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Every distinct raw amount or balance text with its exact decimal value."""
    raw = _distinct_raw(raw_headers, raw_lines, HEADER_AMOUNTS, LINE_AMOUNTS)
    return raw.select("raw", parse_amount("raw").alias("value"))


def normalize_dates(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Every distinct raw date text with the calendar day it names."""
    raw = _distinct_raw(raw_headers, raw_lines, HEADER_DATES, LINE_DATES)
    return raw.select("raw", parse_date("raw").alias("value"))


def format_amounts(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Every distinct parsed amount (NULL included) with its report text."""
    values = normalize_amounts(raw_headers, raw_lines).select("value").distinct()
    return values.select("value", format_amount("value").alias("text"))


def format_dates(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Every distinct parsed date (NULL included) with its ISO text."""
    values = normalize_dates(raw_headers, raw_lines).select("value").distinct()
    return values.select("value", format_date("value").alias("text"))
