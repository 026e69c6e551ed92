"""Why a statement's closing balance doesn't follow from its lines: lines whose amounts explain the gap.

The gap is the declared closing balance less the opening balance and all
amounts.  Lines that add up to the amount ``x`` explain it as

* ``extra`` if ``x = -gap``: without them the balance would be right,
* ``missing`` if ``x = gap``: they should be there a second time,
* ``flipped`` if ``-2x = gap``: they have the wrong sign.

Single lines are looked up by statement and amount.  Where none explains a gap,
each line looks up the one amount that would complete it to a pair, so the work
grows with the lines and not with their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.reports import line_totals
from ledgerflow.schemas import MONEY_SUM
from ledgerflow.session import materialize

STMT = "statement_no"
EXACT = "decimal(34,5)"  # half a gap may need one more decimal than an amount


def closing_gaps(statements: DataFrame, lines: DataFrame) -> DataFrame:
    """``(statement_no, gap)`` of the statements whose closing balance doesn't reconcile."""
    zero = F.lit(0).cast(MONEY_SUM)
    total = F.coalesce("debit_total", zero) + F.coalesce("credit_total", zero)
    gap = (F.col("closing_balance") - F.col("opening_balance") - total).cast(MONEY_SUM)
    return statements.join(line_totals(lines), STMT, "left").select(STMT, gap.alias("gap")).where("gap <> 0")


def explain_closing_gaps(statements: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per explanation, ``first_line < second_line``; one without cause for a gap that has none."""
    gaps = materialize(closing_gaps(statements, lines))
    sought = {"extra": -F.col("gap").cast(EXACT), "missing": F.col("gap").cast(EXACT),
              "flipped": -(F.col("gap").cast(EXACT) / 2).cast(EXACT)}
    causes = gaps.select(STMT, "gap", F.explode(F.array(*[
        F.struct(F.lit(cause).alias("cause"), x.alias("sum")) for cause, x in sought.items()])).alias("c")).select(STMT, "gap", "c.*")
    amounts = lines.join(gaps, STMT, "left_semi").select(STMT, "line_no", F.col("amount").cast(EXACT).alias("amount"))
    first, second = F.col("line_no").alias("first_line"), F.col("line_no").alias("second_line")
    single = materialize(causes.join(amounts.withColumnRenamed("amount", "sum"), [STMT, "sum"])
                         .select(STMT, "gap", "cause", first, F.lit(None).cast("int").alias("second_line")))
    rest = causes.join(single, STMT, "left_anti")
    begun = rest.join(amounts, STMT).select(STMT, "gap", "cause", first, (F.col("sum") - F.col("amount")).cast(EXACT).alias("amount"))
    pairs = (begun.join(amounts.select(STMT, "amount", second), [STMT, "amount"]).where("first_line < second_line")
             .select(STMT, "gap", "cause", "first_line", "second_line"))
    found = single.unionByName(pairs).drop("gap")
    return gaps.join(found, STMT, "left").select(STMT, "gap", "cause", "first_line", "second_line")
