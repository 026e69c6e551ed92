"""The business rules V1 to V10, each evaluated for every delivery at once.

A batch is one delivery, so every rule is keyed on ``delivery_id`` and the
statement number in key form.  Line-side rules first aggregate the lines down
to statement (or statement and day) level with map-side partial aggregation,
and only then join with the headers, so a statement holding a large share of
all lines never meets a join or a single reducer with all its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key_form, parse_date
from ledgerflow.schemas import DEFAULT_AS_OF

STMT = "statement_no"
DLV = "delivery_id"


def _keyed_headers(raw_headers: DataFrame, *cols: str) -> DataFrame:
    return raw_headers.select(DLV, key_form(STMT).alias(STMT), *cols)


def _one_detail_per_statement(df: DataFrame, rule_id: str) -> DataFrame:
    return (df.groupBy(DLV, STMT).agg(F.min("detail").alias("detail"))
            .select(DLV, F.lit(rule_id).alias("rule_id"), STMT, "detail"))


def empty_batch(deliveries: DataFrame, raw_headers: DataFrame) -> DataFrame:
    """V1: deliveries whose header file holds no row at all."""
    return (deliveries.select(DLV).distinct()
            .join(raw_headers.select(DLV), DLV, "left_anti")
            .select(DLV, F.lit("V1").alias("rule_id")))


def duplicate_statements(raw_headers: DataFrame) -> DataFrame:
    """V2: statement numbers on two or more header rows of one delivery."""
    return (_keyed_headers(raw_headers).groupBy(DLV, STMT).agg(F.count("*").alias("rows"))
            .where(F.col("rows") >= 2)
            .select(DLV, F.lit("V2").alias("rule_id"), STMT, "rows"))


def reversed_period(raw_headers: DataFrame) -> DataFrame:
    """V3: the period ends before it starts (dates compared as days)."""
    h = _keyed_headers(raw_headers, "period_from", "period_to")
    bad = h.where(parse_date("period_to") < parse_date("period_from")).select(
        DLV, STMT, F.concat(F.lit("period from "), F.col("period_from"), F.lit(" to "), F.col("period_to")).alias("detail"))
    return _one_detail_per_statement(bad, "V3")


def created_before_period(raw_headers: DataFrame) -> DataFrame:
    """V4: created before both the first and the last day of the period."""
    h = _keyed_headers(raw_headers, "created_date", "period_from", "period_to")
    created = parse_date("created_date")
    bad = h.where((parse_date("period_from") > created) & (parse_date("period_to") > created)).select(
        DLV, STMT, F.concat(F.lit("created on "), F.col("created_date"), F.lit(" for a period from "),
                            F.col("period_from")).alias("detail"))
    return _one_detail_per_statement(bad, "V4")


def future_dates(raw_headers: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """V5: a creation or period date on or after the run day ``as_of``."""
    day = F.lit(str(as_of)).cast("date")
    h = _keyed_headers(raw_headers, "created_date", "period_from", "period_to")
    cond = ((parse_date("created_date") >= day) | (parse_date("period_from") >= day)
            | (parse_date("period_to") >= day))
    bad = h.where(F.coalesce(cond, F.lit(False))).select(
        DLV, STMT, F.concat_ws("", F.lit("created on "), F.col("created_date"), F.lit(" for the period from "),
                               F.col("period_from"), F.lit(" to "), F.col("period_to")).alias("detail"))
    return _one_detail_per_statement(bad, "V5")


def unknown_currency(raw_headers: DataFrame, currencies: DataFrame) -> DataFrame:
    """V6: the currency in key form is not an accepted code.

    ``currencies`` is the loaded list (one ``code`` per row, bounded by the
    number of currencies in the world); AQE broadcasts it by its measured size.
    """
    h = raw_headers.select(DLV, key_form(STMT).alias(STMT), key_form("currency").alias("currency"))
    return (h.join(currencies.select(F.col("code").alias("currency")), "currency", "left_anti")
            .select(DLV, F.lit("V6").alias("rule_id"), STMT, "currency").distinct())


def unknown_account(raw_headers: DataFrame, accounts: DataFrame) -> DataFrame:
    """V7: the account in key form is not mapped to a known entity.

    Every such statement is flagged, whatever the other headers of its
    delivery use.
    """
    h = raw_headers.select(DLV, key_form(STMT).alias(STMT), key_form("account_no").alias("account_no"))
    return (h.join(accounts.select("account_no"), "account_no", "left_anti")
            .select(DLV, F.lit("V7").alias("rule_id"), STMT, "account_no").distinct())


def line_statements(raw_lines: DataFrame) -> DataFrame:
    """``(delivery_id, statement_no, lines)`` per statement key seen on the lines."""
    return (raw_lines.select(DLV, key_form(STMT).alias(STMT))
            .groupBy(DLV, STMT).agg(F.count("*").alias("lines")))


def headers_without_lines(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """V8: headers with no line of the same statement in the same delivery."""
    h = raw_headers.select(DLV, key_form(STMT).alias(STMT), key_form("account_no").alias("account_no"))
    seen = raw_lines.select(DLV, key_form(STMT).alias(STMT)).distinct()
    return (h.join(seen, [DLV, STMT], "left_anti")
            .select(DLV, F.lit("V8").alias("rule_id"), STMT, "account_no").distinct())


def orphan_lines(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """V9: lines whose statement has no header in the same delivery."""
    h = raw_headers.select(DLV, key_form(STMT).alias(STMT)).distinct()
    return (line_statements(raw_lines).join(h, [DLV, STMT], "left_anti")
            .select(DLV, F.lit("V9").alias("rule_id"), STMT, "lines"))


def line_days(raw_lines: DataFrame) -> DataFrame:
    """Distinct ``(delivery_id, statement_no, op_date)`` of the lines with a readable day."""
    return (raw_lines.select(DLV, key_form(STMT).alias(STMT), parse_date("op_date").alias("op_date"))
            .where(F.col("op_date").isNotNull()).distinct())


def days_outside_period(days: DataFrame, raw_headers: DataFrame, bounds: str = "exclusive") -> DataFrame:
    """The ``(delivery_id, statement_no, op_date)`` of ``days`` outside every matching header period."""
    if bounds not in ("exclusive", "inclusive"):
        raise ValueError("bounds must be 'exclusive' or 'inclusive'")
    periods = (raw_headers.select(DLV, key_form(STMT).alias(STMT),
                                  parse_date("period_from").alias("p_from"),
                                  parse_date("period_to").alias("p_to"))
               .where(F.col("p_from").isNotNull() & F.col("p_to").isNotNull()).distinct())
    d, p = days.alias("d"), periods.alias("p")
    if bounds == "exclusive":
        inside = (F.col("d.op_date") > F.col("p.p_from")) & (F.col("d.op_date") < F.col("p.p_to"))
    else:
        inside = (F.col("d.op_date") >= F.col("p.p_from")) & (F.col("d.op_date") <= F.col("p.p_to"))
    cond = (F.col(f"d.{DLV}") == F.col(f"p.{DLV}")) & (F.col(f"d.{STMT}") == F.col(f"p.{STMT}")) & inside
    return d.join(p, cond, "left_anti").select(DLV, STMT, "op_date")


def lines_outside_period(raw_headers: DataFrame, raw_lines: DataFrame,
                         bounds: str = "exclusive") -> DataFrame:
    """V10: line days outside the period of every matching header.

    ``bounds="exclusive"`` needs ``period_from < op_date < period_to``;
    ``"inclusive"`` accepts the first and last day too.  Lines are reduced
    to distinct ``(delivery, statement, day)`` before the range anti join
    (key equality with the range as residual condition), so the join sees at
    most one row per day of a statement.
    """
    out = days_outside_period(line_days(raw_lines), raw_headers, bounds)
    return out.select(DLV, F.lit("V10").alias("rule_id"), STMT, "op_date")


# Reference SQL (DuckDB dialect, tables registered as views under their names) for the rules
# whose result plain SQL states directly; tests compare each rule with it.

EMPTY_BATCH_SQL = """
SELECT DISTINCT d.delivery_id, 'V1' AS rule_id
FROM deliveries d
WHERE NOT EXISTS (SELECT 1 FROM stmt_headers h WHERE h.delivery_id = d.delivery_id)
"""

DUPLICATE_STATEMENTS_SQL = """
SELECT delivery_id, 'V2' AS rule_id, upper(rtrim(statement_no)) AS statement_no, count(*) AS rows
FROM stmt_headers
GROUP BY delivery_id, upper(rtrim(statement_no))
HAVING count(*) >= 2
"""

HEADERS_WITHOUT_LINES_SQL = """
SELECT DISTINCT h.delivery_id, 'V8' AS rule_id, upper(rtrim(h.statement_no)) AS statement_no,
       upper(rtrim(h.account_no)) AS account_no
FROM stmt_headers h
WHERE NOT EXISTS (SELECT 1 FROM stmt_lines l
                  WHERE l.delivery_id = h.delivery_id
                    AND upper(rtrim(l.statement_no)) = upper(rtrim(h.statement_no)))
"""

ORPHAN_LINES_SQL = """
SELECT l.delivery_id, 'V9' AS rule_id, upper(rtrim(l.statement_no)) AS statement_no, count(*) AS lines
FROM stmt_lines l
WHERE NOT EXISTS (SELECT 1 FROM stmt_headers h
                  WHERE h.delivery_id = l.delivery_id
                    AND upper(rtrim(h.statement_no)) = upper(rtrim(l.statement_no)))
GROUP BY l.delivery_id, upper(rtrim(l.statement_no))
"""
