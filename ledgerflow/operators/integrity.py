"""Key and reference checks (L1, L2) that the typed store relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key_form, parse_line_no
from ledgerflow.operators.sequence import BLOCK_ROWS, dealt_out
from ledgerflow.schemas import ENTITY_COLUMNS

STMT = "statement_no"
DLV = "delivery_id"
# Deliveries missing from the delivery list sort after all others.
LAST_ARRIVAL = "9999-12-31 23:59:59"


def with_arrival(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add the processing order of deliveries; those not on the list sort last.

    ``arrival`` is a struct of arrival time and delivery id, so ``min`` over
    it picks the earliest delivery by ``arrived_at``, then ``delivery_id``.
    """
    ranked = deliveries.select(DLV, "arrived_at")
    return (df.join(ranked, DLV, "left")
            .withColumn("arrival", F.struct(
                F.coalesce("arrived_at", F.lit(LAST_ARRIVAL).cast("timestamp_ntz")).alias("at"), F.col(DLV).alias("id")))
            .drop("arrived_at"))


def line_key_conflicts(raw_lines: DataFrame) -> DataFrame:
    """L1 for lines: a readable line number used twice in one statement of one delivery.

    Lines are dealt out by statement and block of line numbers first: nearly
    all numbers differ, so counting them where they are read would hold whole
    input files in memory.
    """
    numbered = (raw_lines.select(DLV, key_form(STMT).alias(STMT), parse_line_no("line_no").alias("line_no"))
                .where(F.col("line_no").isNotNull()).withColumn("_block", F.floor(F.col("line_no") / BLOCK_ROWS)))
    return (dealt_out(numbered, DLV, STMT, "_block")
            .groupBy(DLV, STMT, "_block", "line_no").agg(F.count("*").alias("rows"))
            .where(F.col("rows") >= 2).drop("_block"))


def statement_key_conflicts(raw_headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """L1 across deliveries: a statement number already carried by an earlier delivery.

    The earliest delivery per number is one partial-aggregated ``min`` over
    the arrival order, joined back to the (delivery, number) pairs.
    """
    carried = (raw_headers.select(DLV, key_form(STMT).alias(STMT))
               .where(F.col(STMT).isNotNull() & (F.col(STMT) != "")).distinct())
    carried = with_arrival(carried, deliveries)
    first = carried.groupBy(STMT).agg(F.min("arrival").alias("first"))
    return (carried.join(first, STMT)
            .where(F.col("arrival") > F.col("first"))
            .select(DLV, STMT, F.col("first.id").alias("first_delivery_id")))


def dimension_key_conflicts(entities: DataFrame, accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """L1 for dimensions: keys whose rows differ (exact repeats are no conflict)."""
    def variants(rows: DataFrame, name: str) -> DataFrame:
        return (rows.distinct().groupBy("key_value").agg(F.count("*").alias("variants"))
                .where(F.col("variants") > 1)
                .select(F.lit(name).alias("dimension"), "key_value", "variants"))

    ent = entities.select(F.col("entity_id").alias("key_value"), *[c for c in ENTITY_COLUMNS if c != "entity_id"])
    acc = accounts.select(key_form("account_no").alias("key_value"), "entity_id")
    cur = (currencies.select(F.upper(F.trim("code")).alias("key_value"), "name", "symbol")
           .where(F.col("key_value").isNotNull()))
    return (variants(ent, "entities").unionByName(variants(acc, "bank_accounts"))
            .unionByName(variants(cur, "currency_list")))


def dangling_refs(entities: DataFrame, accounts: DataFrame, raw_headers: DataFrame,
                  raw_lines: DataFrame) -> DataFrame:
    """L2 over the whole feed: account to entity, statement to account, line to statement."""
    ent_ids = entities.select("entity_id").distinct()
    acc = accounts.select(key_form("account_no").alias("account_no"), "entity_id")
    account_entity = (acc.join(ent_ids, "entity_id", "left_anti")
                      .select(F.lit("account_entity").alias("relation"),
                              F.col("account_no").alias("child"), F.col("entity_id").alias("parent")))
    acc_ids = acc.select("account_no").distinct()
    hdr = raw_headers.select(key_form(STMT).alias(STMT), key_form("account_no").alias("account_no"))
    statement_account = (hdr.join(acc_ids, "account_no", "left_anti")
                         .select(F.lit("statement_account").alias("relation"),
                                 F.col(STMT).alias("child"), F.col("account_no").alias("parent")))
    hdr_ids = hdr.select(STMT).distinct()
    lines = raw_lines.select(key_form(STMT).alias(STMT)).distinct()
    line_statement = (lines.join(hdr_ids, STMT, "left_anti")
                      .select(F.lit("line_statement").alias("relation"),
                              F.col(STMT).alias("child"), F.col(STMT).alias("parent")))
    return account_entity.unionByName(statement_account).unionByName(line_statement).distinct()


# Reference SQL (DuckDB dialect, tables registered as views under their names); tests compare
# each query with it.

STATEMENT_KEY_CONFLICTS_SQL = """
WITH carried AS (
    SELECT DISTINCT h.delivery_id, upper(rtrim(h.statement_no)) AS statement_no,
           coalesce(d.arrived_at, TIMESTAMP '9999-12-31 23:59:59') AS arrived_at
    FROM stmt_headers h LEFT JOIN deliveries d USING (delivery_id)
    WHERE coalesce(upper(rtrim(h.statement_no)), '') <> ''
), ranked AS (
    SELECT *, first_value(delivery_id) OVER (PARTITION BY statement_no ORDER BY arrived_at, delivery_id)
              AS first_delivery_id
    FROM carried
)
SELECT delivery_id, statement_no, first_delivery_id FROM ranked WHERE delivery_id <> first_delivery_id
"""

DIMENSION_KEY_CONFLICTS_SQL = """
SELECT 'entities' AS dimension, entity_id AS key_value, count(*) AS variants
FROM (SELECT DISTINCT * FROM entities) GROUP BY entity_id HAVING count(*) > 1
UNION ALL
SELECT 'bank_accounts', account_no, count(*)
FROM (SELECT DISTINCT upper(rtrim(account_no)) AS account_no, entity_id FROM bank_accounts)
GROUP BY account_no HAVING count(*) > 1
UNION ALL
SELECT 'currency_list', code, count(*)
FROM (SELECT DISTINCT upper(trim(code)) AS code, name, symbol FROM currency_list WHERE code IS NOT NULL)
GROUP BY code HAVING count(*) > 1
"""
