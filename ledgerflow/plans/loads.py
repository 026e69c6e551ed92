"""Jobs that write: the typed store, the quarantine, logs and dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key_form
from ledgerflow.operators import acceptance, dimensions, verdicts
from ledgerflow.operators.acceptance import Acceptance, blocking_loads, store_of
from ledgerflow.plans import logs
from ledgerflow.plans.runs import read_or_empty
from ledgerflow.plans.store import StatementStore
from ledgerflow.schemas import BLOCKING_ORDER, DEFAULT_AS_OF
from ledgerflow.session import materialize
from ledgerflow.sources.tables import Feed

DLV, STMT = "delivery_id", "statement_no"


def load_statements(spark: SparkSession, feed: Feed, store_root: str, as_of: str = DEFAULT_AS_OF,
                    rule_flags: verdicts.RuleFlags | None = None, turn: Column | None = None) -> DataFrame:
    """Load every clean statement with all its lines (per-statement acceptance).

    Numbers already in the store from other deliveries count as loaded
    earlier.  Writing the same deliveries again replaces what they loaded, so
    a rerun changes nothing.  Returns the committed headers of the deliveries
    in ``feed``.  ``rule_flags`` are those of ``feed``, where they are known.

    ``turn``, a text of each delivery that sorts as deliveries arrived, makes
    a load of every turn; the store then has what loading turn by turn leaves.
    """
    store = StatementStore(spark, store_root)
    acc = Acceptance(feed, as_of, store.loaded_elsewhere(feed.deliveries), rule_flags)
    store.write(acc.store(), feed.deliveries, turn)
    return store.statements().join(feed.deliveries.select(DLV), DLV, "left_semi")


@dataclass
class BlockingResult:
    """Outcome of a blocking import: one row per delivery, and the store it wrote."""

    outcomes: DataFrame
    store: StatementStore


def import_and_load(spark: SparkSession, feed: Feed, store_root: str, as_of: str = DEFAULT_AS_OF,
                    feed_problems: DataFrame | None = None) -> BlockingResult:
    """Blocking import: a delivery with any failing rule loads nothing.

    Rules run in the order S3, L3, V1 to V10, L1; the first that flags a
    delivery is logged (one log row, one detail row per offending
    statement) and stops it.  Passing deliveries load all their statements,
    except numbers an earlier delivery already loaded.  ``feed_problems``
    are raw rows a reader could not split into fields (``delivery_id``,
    ``statement_no``); they count as S3.
    """
    store = StatementStore(spark, store_root)
    rf = verdicts.RuleFlags(feed, as_of, feed_problems)
    stopping = materialize(verdicts.blocking_verdicts(rf, BLOCKING_ORDER))
    already = store.loaded_elsewhere(feed.deliveries)
    failed = stopping.groupBy(DLV).agg(F.min("rule_id").alias("failed_rule"))
    _, loaded = blocking_loads(feed, as_of, already, feed_problems, rule_flags=rf, verdicts=failed)
    store.write(store_of(feed, loaded), feed.deliveries)
    store.write_log(logs.error_log(stopping), logs.error_details(stopping, rf), feed.deliveries)
    committed = store.read()
    per_stmt = committed.statements.join(feed.deliveries.select(DLV), DLV, "left_semi").groupBy(DLV).agg(
        F.count(F.lit(1)).alias("statements_loaded"))
    per_line = committed.lines.join(feed.deliveries.select(DLV), DLV, "left_semi").groupBy(DLV).agg(
        F.count(F.lit(1)).alias("lines_loaded"))
    outcomes = (feed.deliveries.select(DLV).join(failed, DLV, "left").join(per_stmt, DLV, "left")
                .join(per_line, DLV, "left")
                .select(DLV, F.col("failed_rule").isNull().alias("accepted"), "failed_rule",
                        F.coalesce("statements_loaded", F.lit(0)).cast("bigint").alias("statements_loaded"),
                        F.coalesce("lines_loaded", F.lit(0)).cast("bigint").alias("lines_loaded")))
    return BlockingResult(materialize(outcomes), store)  # the next import replaces what they are computed from


def log_blocking_failures(spark: SparkSession, feed: Feed, store_root: str,
                          as_of: str = DEFAULT_AS_OF) -> StatementStore:
    """Write the error log and details of the blocking import (no load)."""
    store = StatementStore(spark, store_root)
    rf = verdicts.RuleFlags(feed, as_of)
    stopping = materialize(verdicts.blocking_verdicts(rf, BLOCKING_ORDER))
    store.write_log(logs.error_log(stopping), logs.error_details(stopping, rf), feed.deliveries)
    return store


def load_with_quarantine(spark: SparkSession, feed: Feed, store_root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Validate everything, log every violation, quarantine bad statements, load the rest.

    Rejected raw rows (headers and lines of rejected statements) go to the
    quarantine table with their reasons; accepted statements load as in
    ``load_statements``.  Every candidate is either loaded or quarantined.
    """
    store = StatementStore(spark, store_root)
    acc = Acceptance(feed, as_of, already_loaded=store.loaded_elsewhere(feed.deliveries))
    every = materialize(verdicts.all_violations(feed, as_of, acc.flags))
    store.write_log(logs.error_log(every), logs.error_details(every, acc.flags), feed.deliveries)
    write_quarantine(store, acc)
    store.write(acc.store(), feed.deliveries)
    return acceptance.quarantine_summary(feed, as_of, acceptance=acc)


def write_quarantine(store: StatementStore, acc: Acceptance) -> None:
    """Put the raw rows of rejected statements into the quarantine table, with their reasons."""
    feed = acc.feed
    rejected = acc.decisions().where(~F.col("loaded")).select(DLV, STMT, "reasons")
    raw_h = feed.headers.withColumn("_key", key_form(STMT))
    raw_l = feed.lines.withColumn("_key", key_form(STMT))
    q_headers = (raw_h.join(rejected.withColumnRenamed(STMT, "_key"), [DLV, "_key"])
                 .select(DLV, F.lit("headers").alias("source"), F.col("_key").alias("statement_key"),
                         F.to_json(F.struct(*[c for c in feed.headers.columns if c != DLV])).alias("raw_row"),
                         "reasons"))
    q_lines = (raw_l.join(rejected.withColumnRenamed(STMT, "_key"), [DLV, "_key"])
               .select(DLV, F.lit("lines").alias("source"), F.col("_key").alias("statement_key"),
                       F.to_json(F.struct(*[c for c in feed.lines.columns if c != DLV])).alias("raw_row"),
                       "reasons"))
    store.write_quarantine(q_headers.unionByName(q_lines), feed.deliveries)


def _write_if_empty(df: DataFrame, path: str) -> DataFrame:
    """Fill ``path`` only if it holds no rows yet; return what it holds."""
    if read_or_empty(df.sparkSession, path, df.schema).isEmpty():
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_entities(spark: SparkSession, feed: Feed, root: str) -> DataFrame:
    """Fill the entity dimension once; log key conflicts and incomplete rows."""
    dimensions.entity_rejections(feed.entities).write.mode("overwrite").parquet(f"{root}/entity_rejections")
    return _write_if_empty(dimensions.load_entities(feed.entities), f"{root}/entities")


def load_currencies(spark: SparkSession, feed: Feed, root: str) -> DataFrame:
    """Fill the accepted currency codes once."""
    return _write_if_empty(dimensions.load_currencies(feed.currencies), f"{root}/currencies")


def load_accounts(spark: SparkSession, feed: Feed, root: str) -> DataFrame:
    """Fill the account map once, against the loaded entities; log what is dropped."""
    entities = load_entities(spark, feed, root)
    dimensions.account_rejections(feed.accounts, feed.entities).write.mode("overwrite").parquet(
        f"{root}/account_rejections")
    return _write_if_empty(dimensions.load_accounts(feed.accounts, entities), f"{root}/accounts")
