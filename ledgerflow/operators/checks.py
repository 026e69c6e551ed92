"""Feed checks on raw rows: declared widths and typed conversions.

Both checks emit one row per raw row and failing column in a single pass:
each row builds an array of per-column findings, nulls are dropped and the
rest exploded, so the lines are read once whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key_form, parse_amount, parse_date, parse_line_no
from ledgerflow.schemas import HEADER_WIDTHS, LINE_WIDTHS


def _findings(checks: list[tuple[str, Column, Column]], value_name: str) -> Column:
    """``explode`` of the (column, value) pairs whose condition holds."""
    items = [F.when(cond, F.struct(F.lit(name).alias("column"), value.alias(value_name)))
             for name, cond, value in checks]
    return F.explode(F.array_compact(F.array(*items))).alias("finding")


def _width_findings(df: DataFrame, widths: dict[str, int]) -> Column:
    return _findings(
        [(c, F.length(c) > w, F.length(c).cast("int")) for c, w in widths.items()], "length"
    )


def header_width_violations(raw_headers: DataFrame) -> DataFrame:
    return raw_headers.select(
        F.lit("headers").alias("source"), "delivery_id", "statement_no",
        F.lit(None).cast("string").alias("line_no"), _width_findings(raw_headers, HEADER_WIDTHS),
    ).select("source", "delivery_id", "statement_no", "line_no", "finding.column", "finding.length")


def line_width_violations(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        F.lit("lines").alias("source"), "delivery_id", "statement_no", "line_no",
        _width_findings(raw_lines, LINE_WIDTHS),
    ).select("source", "delivery_id", "statement_no", "line_no", "finding.column", "finding.length")


def check_feed_widths(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Every raw header or line field longer than its declared width (S3).

    Lengths are counted in characters; NULL never fails.
    """
    return header_width_violations(raw_headers).unionByName(line_width_violations(raw_lines))


def _empty_key(c: str) -> Column:
    k = key_form(c)
    return k.isNull() | (k == "")


def header_column_violations(raw_headers: DataFrame) -> DataFrame:
    checks = [(c, _empty_key(c), F.col(c)) for c in ("statement_no", "account_no", "currency")]
    checks += [(c, parse_date(c).isNull(), F.col(c)) for c in ("created_date", "period_from", "period_to")]
    checks += [(c, parse_amount(c).isNull(), F.col(c)) for c in ("opening_balance", "closing_balance")]
    return raw_headers.select(
        F.lit("headers").alias("source"), "delivery_id", key_form("statement_no").alias("statement_no"),
        F.lit(None).cast("string").alias("line_no"), _findings(checks, "raw"),
    ).select("source", "delivery_id", "statement_no", "line_no", "finding.column", "finding.raw")


def line_column_violations(raw_lines: DataFrame) -> DataFrame:
    checks = [
        ("statement_no", _empty_key("statement_no"), F.col("statement_no")),
        ("line_no", parse_line_no("line_no").isNull(), F.col("line_no")),
        ("op_date", parse_date("op_date").isNull(), F.col("op_date")),
        ("amount", parse_amount("amount").isNull(), F.col("amount")),
        ("balance_after", parse_amount("balance_after").isNull(), F.col("balance_after")),
        ("description", F.col("description").isNull(), F.col("description")),
    ]
    return raw_lines.select(
        F.lit("lines").alias("source"), "delivery_id", key_form("statement_no").alias("statement_no"),
        "line_no", _findings(checks, "raw"),
    ).select("source", "delivery_id", "statement_no", "line_no", "finding.column", "finding.raw")


def column_violations(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Every raw field that cannot become a valid typed value (L3).

    Headers need non-empty statement, account and currency keys, three
    readable dates and two readable balances.  Lines need a non-empty
    statement key, a readable line number, date, amount and balance, and a
    description.  The counterparty may be anything.
    """
    return header_column_violations(raw_headers).unionByName(line_column_violations(raw_lines))
