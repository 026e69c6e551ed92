"""Statement facts: every rule's verdict per ``(delivery_id, statement_no)``.

Running each rule as its own query reads and shuffles the lines once per
rule.  The facts table computes all statement-level verdicts in one
aggregation over three inputs:

* header rows, projected to their row-level verdicts (widths, conversions,
  period and date checks, currency and account lookups) and typed values;
* line rows, first aggregated per ``(delivery, statement, line number)``:
  row count (repeated numbers), width and conversion failures, the debit
  and credit sums and the first and last day (this shuffle is spread by blocks
  of line numbers, so a statement with very many lines is spread too);
* the verdicts of rule V10 (days outside every period) where header rows name
  several periods; elsewhere the first and the last day decide it.

Lines are summed up per statement before the three are unioned and aggregated
per statement key: that aggregation keeps whole headers, so it sorts its input,
which then is small.  It takes one shuffle instead of full outer joins.  A key seen only on
lines is a V9 orphan, one seen only on headers a V8 statement without lines.
For a statement that loads (one header row, all lines valid), the facts also
carry its typed header and its control totals, so reports need no second
pass over the lines for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key_form, parse_amount, parse_date, parse_line_no
from ledgerflow.operators.rules import days_outside_period, line_days
from ledgerflow.operators.sequence import BLOCK_ROWS, dealt_out
from ledgerflow.schemas import DEFAULT_AS_OF, HEADER_WIDTHS, LINE_WIDTHS

DLV, STMT = "delivery_id", "statement_no"
FACT_RULES = ["S3", "L3", "V2", "V3", "V4", "V5", "V6", "V7", "V8", "V9", "V10", "L1"]
TYPED_HEADER = ["account_no", "currency", "created_date", "period_from", "period_to",
                "opening_balance", "closing_balance"]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def header_rows(raw_headers: DataFrame, currencies: DataFrame, accounts: DataFrame,
                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Row-level header verdicts and the typed header of each row."""
    day = F.lit(str(as_of)).cast("date")
    parsed = raw_headers.select(
        DLV, key_form(STMT).alias(STMT),
        _any([F.length(c) > w for c, w in HEADER_WIDTHS.items()]).alias("h_s3"),
        _any([_empty(key_form(c)) for c in ("statement_no", "account_no", "currency")]).alias("_empty_key"),
        key_form("account_no").alias("account_no"), key_form("currency").alias("currency"),
        parse_date("created_date").alias("created_date"), parse_date("period_from").alias("period_from"),
        parse_date("period_to").alias("period_to"), parse_amount("opening_balance").alias("opening_balance"),
        parse_amount("closing_balance").alias("closing_balance"),
    )
    created, p_from, p_to = F.col("created_date"), F.col("period_from"), F.col("period_to")
    rows = parsed.select(
        DLV, STMT, "h_s3",
        _any([F.col("_empty_key")] + [F.col(c).isNull() for c in TYPED_HEADER[2:]]).alias("h_l3"),
        _any([p_to < p_from]).alias("V3"),
        _any([(p_from > created) & (p_to > created)]).alias("V4"),
        _any([created >= day, p_from >= day, p_to >= day]).alias("V5"),
        F.struct(*TYPED_HEADER).alias("header"),
        F.when(p_from.isNotNull() & p_to.isNotNull() & F.col(DLV).isNotNull() & F.col(STMT).isNotNull(),
               F.struct("period_from", "period_to")).alias("period"),  # a missing key belongs to no line
    )
    known_cur = currencies.select(F.col("code").alias("_cur"), F.lit(False).alias("V6"))
    known_acc = accounts.select(F.col("account_no").alias("_acc"), F.lit(False).alias("V7"))
    return (rows.join(known_cur, F.col("header.currency") == F.col("_cur"), "left")
            .join(known_acc, F.col("header.account_no") == F.col("_acc"), "left")
            .select(DLV, STMT, F.lit(1).cast("bigint").alias("h_rows"), "h_s3", "h_l3", "V3", "V4", "V5",
                    F.coalesce("V6", F.lit(True)).alias("V6"), F.coalesce("V7", F.lit(True)).alias("V7"), "header", "period"))


def line_keys(raw_lines: DataFrame) -> DataFrame:
    """Per ``(delivery, statement, line number)``: rows, failures, debit and credit sums, first and last day.

    Lines are dealt out by statement and block of line numbers before they are
    counted: nearly every line has a number of its own, so counting where they
    are read would hold whole input files in memory and save nothing.
    """
    parsed = raw_lines.select(
        DLV, key_form(STMT).alias(STMT), parse_line_no("line_no").alias("_ln"),
        parse_date("op_date").alias("_day"), parse_amount("amount").alias("_amount"),
        parse_amount("balance_after").alias("_balance"),
        _any([F.length(c) > w for c, w in LINE_WIDTHS.items()]).alias("_s3"),
        F.col("description").isNull().alias("_no_description"),
    )
    amount = F.col("_amount")
    rows = parsed.select(
        DLV, STMT, F.floor(F.col("_ln") / BLOCK_ROWS).alias("_block"), "_ln", "_day", "_s3",
        _any([_empty(F.col(STMT)), F.col("_ln").isNull(), F.col("_day").isNull(), amount.isNull(),
              F.col("_balance").isNull(), F.col("_no_description")]).alias("_l3"), "_amount")
    return dealt_out(rows, DLV, STMT, "_block").groupBy(DLV, STMT, "_block", "_ln").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_s3").alias("_s3"), F.max("_l3").alias("_l3"),
        F.sum(F.when(amount < 0, amount)).alias("_debit"), F.sum(F.when(amount > 0, amount)).alias("_credit"),
        F.min("_day").alias("_first_day"), F.max("_day").alias("_last_day"))


def line_verdicts(keys: DataFrame) -> DataFrame:
    """Per ``(delivery, statement)``: what its line numbers add up to; repeated numbers flag L1."""
    return keys.groupBy(DLV, STMT).agg(
        F.sum("_n").alias("l_rows"), F.max("_s3").alias("l_s3"), F.max("_l3").alias("l_l3"),
        F.max(F.col("_ln").isNotNull() & (F.col("_n") >= 2)).alias("L1"),
        F.sum("_debit").alias("debit_total"), F.sum("_credit").alias("credit_total"),
        F.min("_first_day").alias("first_day"), F.max("_last_day").alias("last_day"))


def days_outside_several_periods(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """``(delivery_id, statement_no, V10)`` of the statements whose header rows name different periods.

    Their first and last day don't tell whether each day lies in one of the periods.
    """
    first, last = parse_date("period_from"), parse_date("period_to")
    period = F.when(first.isNotNull() & last.isNotNull(), F.struct(first, last))
    several = (raw_headers.select(DLV, key_form(STMT).alias("_key"), period.alias("_period")).groupBy(DLV, "_key")
               .agg(F.min("_period").alias("_lo"), F.max("_period").alias("_hi")).where("_lo <> _hi").select(DLV, "_key"))
    own = (raw_lines.select(DLV, STMT, "op_date", key_form(STMT).alias("_key")).join(several, [DLV, "_key"], "left_semi")
           .select(DLV, STMT, "op_date"))
    return days_outside_period(line_days(own), raw_headers).select(DLV, STMT, F.lit(True).alias("V10"))


def statement_facts(raw_headers: DataFrame, raw_lines: DataFrame, currencies: DataFrame,
                    accounts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per statement key seen on headers or lines, one boolean per rule."""
    h = header_rows(raw_headers, currencies, accounts, as_of)
    l = line_verdicts(line_keys(raw_lines))
    v10 = days_outside_several_periods(raw_headers, raw_lines)
    rows = h.unionByName(l, allowMissingColumns=True).unionByName(v10, allowMissingColumns=True)
    agg = rows.groupBy(DLV, STMT).agg(
        F.sum("h_rows").alias("h_rows"), F.sum("l_rows").alias("l_rows"),
        F.max("h_s3").alias("h_s3"), F.max("l_s3").alias("l_s3"),
        F.max("h_l3").alias("h_l3"), F.max("l_l3").alias("l_l3"),
        *[F.max(r).alias(r) for r in ("V3", "V4", "V5", "V6", "V7", "V10", "L1")],
        F.max("header").alias("header"), F.min("period").alias("period"), F.max("period").alias("other_period"),
        F.sum("debit_total").alias("debit_total"), F.sum("credit_total").alias("credit_total"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
    )
    no = F.lit(False)
    inside = (F.col("first_day") > F.col("period.period_from")) & (F.col("last_day") < F.col("period.period_to"))
    outside = F.col("first_day").isNotNull() & ~F.coalesce(inside, no)
    return agg.select(
        DLV, STMT,
        F.coalesce("h_rows", F.lit(0)).cast("bigint").alias("header_rows"),
        F.coalesce("l_rows", F.lit(0)).cast("bigint").alias("line_rows"),
        (F.coalesce("h_s3", no) | F.coalesce("l_s3", no)).alias("S3"),
        (F.coalesce("h_l3", no) | F.coalesce("l_l3", no)).alias("L3"),
        (F.coalesce("h_rows", F.lit(0)) >= 2).alias("V2"),
        *[F.coalesce(r, no).alias(r) for r in ("V3", "V4", "V5", "V6", "V7")],
        (F.col("h_rows").isNotNull() & F.col("l_rows").isNull()).alias("V8"),
        (F.col("l_rows").isNotNull() & F.col("h_rows").isNull()).alias("V9"),
        F.when(F.col("period") != F.col("other_period"), F.coalesce("V10", no)).otherwise(outside).alias("V10"),
        F.coalesce("L1", no).alias("L1"),
        "header", "debit_total", "credit_total",
    )


def flagged_rules(facts: DataFrame, rule_ids: list[str]) -> Column:
    """Array of the rule ids among ``rule_ids`` whose verdict is true."""
    return F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in rule_ids]))
