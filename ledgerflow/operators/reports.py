"""Reports over the typed store: enrichment, control totals and views.

The store is ``(statements, lines)``: one typed header per loaded statement
and its typed lines.  Dimensions are the loaded ones (``load_accounts``,
``load_entities``), whose keys are unique, so the enrichment joins never
multiply rows.  Line-level work is aggregated once per statement with
map-side partial aggregation before it meets the statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.format import format_amount, format_date
from ledgerflow.operators.sequence import dealt_out, ordered_prefix
from ledgerflow.schemas import MONEY_SUM

STMT = "statement_no"


def statements_with_entity(statements: DataFrame, accounts: DataFrame, entities: DataFrame) -> DataFrame:
    """Each store statement with its account's owning entity (inner joins)."""
    return (statements.join(accounts.select("account_no", "entity_id"), "account_no")
            .join(entities, "entity_id"))


def reportable_lines(lines: DataFrame, enriched: DataFrame, *carried: str) -> DataFrame:
    """Lines of the statements in ``enriched``; line columns and the ``carried`` ones of their statement.

    Statements are found by delivery and number, so ``lines`` may be all typed
    lines of a feed and need not be reduced to the loaded ones first.
    """
    how = "inner" if carried else "left_semi"
    return lines.join(enriched.select("delivery_id", STMT, *carried), ["delivery_id", STMT], how).select(
        STMT, "line_no", "op_date", "amount", "balance_after", "counterparty", "description", *carried)


def line_totals(lines: DataFrame) -> DataFrame:
    """Per statement that has lines: count, debit and credit totals."""
    amount = F.col("amount")
    return lines.groupBy(STMT).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.when(amount < 0, amount)).alias("debit_total"),
        F.sum(F.when(amount > 0, amount)).alias("credit_total"),
    )


def control_totals(statements: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, debits (negative) and credits per store statement; zeros when none."""
    zero = F.lit(0).cast(MONEY_SUM)
    return statements.select(STMT).join(line_totals(lines), STMT, "left").select(
        STMT,
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("debit_total", zero).cast(MONEY_SUM).alias("debit_total"),
        F.coalesce("credit_total", zero).cast(MONEY_SUM).alias("credit_total"),
    )


def headers_view(enriched: DataFrame, totals: DataFrame) -> DataFrame:
    """One formatted summary row per statement with its control totals."""
    return enriched.join(totals, STMT, "left").select(
        STMT, "account_no",
        format_amount("opening_balance").alias("opening_balance"),
        format_amount("closing_balance").alias("closing_balance"),
        "currency",
        format_date("created_date").alias("created_date"),
        format_date("period_from").alias("period_from"),
        format_date("period_to").alias("period_to"),
        format_amount("debit_total").alias("debit_total"),
        format_amount("credit_total").alias("credit_total"),
        F.coalesce("line_count", F.lit(0)).cast("int").alias("line_count"),
    )


def details_view(reportable: DataFrame) -> DataFrame:
    """One formatted row per reportable line."""
    return reportable.select(
        STMT, "line_no",
        format_date("op_date").alias("op_date"),
        format_amount("amount").alias("amount"),
        format_amount("balance_after").alias("balance_after"),
        "counterparty", "description",
    )


def entity_period_totals(enriched: DataFrame, totals: DataFrame) -> DataFrame:
    """Statements, lines, debits and credits per entity, currency and month."""
    return (enriched.join(totals, STMT)
            .groupBy("entity_id", "currency", F.trunc("period_from", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("statements"),
                 F.sum("line_count").cast("bigint").alias("lines"),
                 F.sum("debit_total").cast(MONEY_SUM).alias("debit_total"),
                 F.sum("credit_total").cast(MONEY_SUM).alias("credit_total")))


def balance_reconciliation(statements: DataFrame, lines: DataFrame) -> DataFrame:
    """Running and closing balances against opening balance plus amounts.

    The running sum per statement uses ``ordered_prefix``, so a statement
    with a very large number of lines is spread over many tasks.
    """
    running = ordered_prefix(lines.select(STMT, "line_no", "amount", "balance_after"),
                             STMT, "line_no", value="amount",
                             start=statements.select(STMT, F.col("opening_balance").alias("start")))
    checked = running.select(STMT, "line_no", "amount", (F.col("balance_after") != F.col("running")).alias("bad"))
    per = checked.groupBy(STMT).agg(
        F.sum("amount").alias("line_total"),
        F.count(F.when(F.col("bad"), 1)).alias("bad_lines"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"))
    zero = F.lit(0).cast(MONEY_SUM)
    out = statements.select(STMT, "opening_balance", "closing_balance").join(per, STMT, "left")
    total = F.coalesce("line_total", zero).cast(MONEY_SUM)
    return out.select(
        STMT, "opening_balance", "closing_balance",
        total.alias("line_total"),
        (F.col("closing_balance") - (F.col("opening_balance") + total)).cast(MONEY_SUM).alias("closing_gap"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        F.col("first_bad_line").cast("int").alias("first_bad_line"),
    )


def counterparty_totals(lines: DataFrame) -> DataFrame:
    """Debit and credit totals per counterparty, currency and month of the operation.

    ``lines`` carry the currency of their statement.  Counterparties compare
    with surrounding blanks removed; lines without one are grouped under NULL.  A few counterparties carry most lines, so the
    sums are partial-aggregated on every task before the shuffle, and no
    task receives more than one row per counterparty and month from each
    task upstream.
    """
    amount = F.col("amount")
    return (lines.groupBy(F.trim("counterparty").alias("counterparty"), "currency",
                          F.trunc("op_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0)).cast(MONEY_SUM).alias("debit_total"),
                 F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast(MONEY_SUM).alias("credit_total")))


def statement_gaps(statements: DataFrame) -> DataFrame:
    """Days that an account's consecutive statements leave uncovered or cover twice.

    Each statement is compared with the earlier one that reaches furthest, per
    account and currency.  The window holds one account's statements, never
    its lines.
    """
    order = ["period_from", "period_to", STMT]
    earlier = (Window.partitionBy("account_no", "currency").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    furthest = F.max(F.struct("period_to", "period_from", STMT)).over(earlier)
    begins, reached = F.col("period_from"), F.col("earlier.period_to")
    gap = begins > F.date_add(reached, 1)
    found = statements.withColumn("earlier", furthest).where(gap | (begins <= reached)).select(
        "account_no", "currency", STMT, F.col(f"earlier.{STMT}").alias("earlier_statement_no"),
        F.when(gap, "gap").otherwise("overlap").alias("kind"),
        F.when(gap, F.date_add(reached, 1)).otherwise(begins).alias("first_day"),
        F.when(gap, F.date_sub(begins, 1)).otherwise(F.least("period_to", reached)).alias("last_day"))
    return found.withColumn("days", F.date_diff("last_day", "first_day") + 1)


def daily_balances(statements: DataFrame, lines: DataFrame) -> DataFrame:
    """Each statement's balance at the end of every day of its period, by its opening balance and amounts.

    Lines are summed by day first, so the window over a statement holds days
    and not lines.  Amounts dated before the period count from its first day.
    """
    moved = lines.groupBy(STMT, F.col("op_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("moved"))
    days = statements.select(STMT, F.explode(F.sequence("period_from", "period_to")).alias("day"),
                             F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast(MONEY_SUM).alias("moved"))
    by_day = dealt_out(days.unionByName(moved), STMT).groupBy(STMT, "day").agg(F.sum("lines").alias("lines"), F.sum("moved").alias("moved"))
    so_far = Window.partitionBy(STMT).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heads = statements.select(STMT, "account_no", "currency", "opening_balance", "period_from", "period_to")
    return (by_day.withColumn("moved", F.sum("moved").over(so_far)).join(heads, STMT)
            .where(F.col("day").between(F.col("period_from"), F.col("period_to")))
            .select(STMT, "day", "account_no", "currency", "lines",
                    (F.col("opening_balance") + F.col("moved")).cast(MONEY_SUM).alias("balance")))
