"""Account years: all loaded statements of an account, currency and year as one long statement.

A year is named by its first statement, so the document operators render it
like any other statement.  Its lines follow statement by statement and are
numbered through.  Windows run over an account's statements, never its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.reports import reportable_lines
from ledgerflow.operators.sequence import ordered_prefix

STMT = "statement_no"
YEAR = ["account_no", "currency", "year"]
ORDER = ["period_from", "period_to", STMT]
TOTALS = ["line_count", "debit_total", "credit_total"]


def placed_statements(enriched: DataFrame, totals: DataFrame) -> DataFrame:
    """Each statement with its totals, its year's first statement and the number of lines before its own."""
    in_order = Window.partitionBy(*YEAR).orderBy(*ORDER)
    before = F.sum("line_count").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (enriched.join(totals, STMT).withColumn("year", F.year("period_from"))
            .withColumn("first_statement", F.first(STMT).over(in_order))
            .withColumn("lines_before", F.coalesce(before, F.lit(0))))


def account_years(placed: DataFrame) -> DataFrame:
    """One row per account, currency and year with the columns of an enriched statement.

    The period reaches from the earliest to the latest day.  The opening
    balance is the first statement's; the closing balance is that of the
    statement that ends last.
    """
    merged = {
        "period_from": F.min("period_from"), "period_to": F.max("period_to"),
        "closing_balance": F.max_by("closing_balance", F.struct("period_to", "period_from", STMT)),
        **{name: F.sum(name) for name in TOTALS},
    }
    firsts = [c for c in placed.columns if c not in {*YEAR, *merged, STMT, "first_statement", "lines_before"}]
    return (placed.groupBy(*YEAR, F.col("first_statement"))
            .agg(F.count(F.lit(1)).alias("statements"), *[column.alias(name) for name, column in merged.items()],
                 F.min_by(F.struct(*firsts), F.struct(*ORDER)).alias("_first"))
            .withColumnRenamed("first_statement", STMT).select("*", "_first.*").drop("_first"))


def renumbered_lines(lines: DataFrame, placed: DataFrame) -> DataFrame:
    """Lines under their year's first statement, numbered from 1 through the whole year."""
    ranked = ordered_prefix(reportable_lines(lines, placed, "first_statement", "lines_before"), STMT, "line_no")
    return (ranked.withColumn("line_no", F.col("position") + F.col("lines_before"))
            .withColumn(STMT, F.col("first_statement")).drop("position", "first_statement", "lines_before"))
