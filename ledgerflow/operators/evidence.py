"""The raw values behind violations, as the sender wrote them.

Each rule names the columns that it judges.  Values are reduced to distinct
ones per statement, and columns are judged by the rules' own conditions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key_form, parse_date, parse_line_no
from ledgerflow.operators import checks, integrity, rules
from ledgerflow.operators.verdicts import ALL_RULES, RuleFlags
from ledgerflow.schemas import HEADER_WIDTHS, LINE_WIDTHS

DLV, STMT = "delivery_id", "statement_no"
DATED_RULES = ["V3", "V4", "V5", "V10"]


def _values(rows: DataFrame, rule_id: str, source: str, columns: list[str]) -> DataFrame:
    """One row per value of ``columns``; ``rows`` has the key form in ``key`` beside the raw columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    return rows.select(DLV, F.lit(rule_id).alias("rule_id"), F.col("key").alias(STMT),
                       F.lit(source).alias("source"), pairs.alias("pair")).select(
        DLV, "rule_id", STMT, "source", "pair.column", "pair.value")


def _too_wide(rows: DataFrame, source: str, widths: dict[str, int]) -> DataFrame:
    wide = [F.when(F.length(c) > w, F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
            for c, w in widths.items()]
    return rows.select(DLV, F.lit("S3").alias("rule_id"), F.col("key").alias(STMT), F.lit(source).alias("source"),
                       F.explode(F.array_compact(F.array(*wide))).alias("pair")).select(
        DLV, "rule_id", STMT, "source", "pair.column", "pair.value")


def violation_values(rule_flags: RuleFlags, rule_ids: Iterable[str] = ALL_RULES) -> DataFrame:
    """``(delivery_id, rule_id, statement_no, source, column, value)`` of the given rules' violations.

    An empty delivery (V1) has no values.  Values are never cut or cleaned, so
    case and blanks make different ones.
    """
    feed = rule_flags.feed
    headers = feed.headers.withColumn("key", key_form(STMT))
    lines = feed.lines.withColumn("key", key_form(STMT))
    first, last, created = parse_date("period_from"), parse_date("period_to"), parse_date("created_date")
    day = F.lit(str(rule_flags.as_of)).cast("date")

    def flagged(rows: DataFrame, found: DataFrame, *also: Column) -> DataFrame:
        """Raw rows of the statements in ``found``, matched by delivery, key form and further columns."""
        named = found.select(DLV, F.col(STMT).alias("key"), *also).distinct()
        return rows.join(named, named.columns, "left_semi")

    def unreadable() -> DataFrame:
        return checks.column_violations(feed.headers, feed.lines).select(
            DLV, F.lit("L3").alias("rule_id"), STMT, "source", "column", F.col("raw").alias("value"))

    def repeated_keys() -> DataFrame:
        numbered = lines.withColumn("number", parse_line_no("line_no"))
        twice = flagged(numbered, integrity.line_key_conflicts(feed.lines), F.col("line_no").alias("number"))
        resent = flagged(headers, integrity.statement_key_conflicts(feed.headers, feed.deliveries))
        return _values(twice, "L1", "lines", ["line_no"]).unionByName(_values(resent, "L1", "headers", [STMT]))

    def outside_period() -> DataFrame:
        dated = lines.select(DLV, "key", "op_date", parse_date("op_date").alias("day")).distinct()
        outside = rules.lines_outside_period(feed.headers, feed.lines)
        return _values(flagged(dated, outside, F.col("op_date").alias("day")), "V10", "lines", ["op_date"])

    parts: dict[str, Callable[[], DataFrame]] = {
        "S3": lambda: _too_wide(headers, "headers", HEADER_WIDTHS).unionByName(_too_wide(lines, "lines", LINE_WIDTHS)),
        "L3": unreadable,
        "V2": lambda: _values(flagged(headers, rules.duplicate_statements(feed.headers)), "V2", "headers", [STMT]),
        "V3": lambda: _values(headers.where(last < first), "V3", "headers", ["period_from", "period_to"]),
        "V4": lambda: _values(headers.where((first > created) & (last > created)), "V4", "headers",
                              ["created_date", "period_from"]),
        "V5": lambda: _values(headers.where((created >= day) | (first >= day) | (last >= day)), "V5", "headers",
                              ["created_date", "period_from", "period_to"]),
        "V6": lambda: _values(
            headers.withColumn("code", key_form("currency")).join(
                rule_flags.currencies.select("code"), "code", "left_anti"), "V6", "headers", ["currency"]),
        "V7": lambda: _values(
            headers.withColumn("account", key_form("account_no")).join(
                rule_flags.accounts.select(F.col("account_no").alias("account")), "account", "left_anti"),
            "V7", "headers", ["account_no"]),
        "V8": lambda: _values(flagged(headers, rules.headers_without_lines(feed.headers, feed.lines)), "V8",
                              "headers", ["account_no"]),
        "V9": lambda: _values(flagged(lines.select(DLV, "key", STMT).distinct(),
                                      rules.orphan_lines(feed.headers, feed.lines)), "V9", "lines", [STMT]),
        "V10": outside_period,
        "L1": repeated_keys,
    }
    return reduce(DataFrame.unionByName, [parts[r]() for r in rule_ids if r in parts]).distinct()


def dates_at_fault(rule_flags: RuleFlags, flags: DataFrame) -> DataFrame:
    """``(delivery_id, rule_id, statement_no, dates)``: the dates behind each flag of a date rule, as one text.

    Only statements in ``flags`` are looked up.  A statement has few different
    dates, however many lines it has.
    """
    keys = flags.where(F.col("rule_id").isin(DATED_RULES)).select(DLV, F.col(STMT).alias("key")).distinct()

    def of_flagged(rows: DataFrame) -> DataFrame:
        return rows.withColumn("key", key_form(STMT)).join(keys, [DLV, "key"], "left_semi").drop("key")

    feed = rule_flags.feed
    narrowed = RuleFlags(feed.with_raw(of_flagged(feed.headers), of_flagged(feed.lines)), rule_flags.as_of)
    named = F.concat_ws(" ", "column", F.concat(F.lit("'"), F.col("value"), F.lit("'")))
    return (violation_values(narrowed, DATED_RULES).groupBy(DLV, "rule_id", STMT)
            .agg(F.array_join(F.array_sort(F.collect_set(named)), ", ").alias("dates")))
