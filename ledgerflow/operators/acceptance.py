"""Which statements load: per-statement acceptance and per-delivery blocking.

A candidate is a ``(delivery_id, statement_no)`` pair with a header row.  It
is rejected for any rule that flags it (``S3``, ``L3``, ``V2`` to ``V8``,
``V10``, ``L1``) or because an earlier delivery already loaded the same
number (``loaded``).  Loading is sequential in arrival order, but its result
is set-based: a number loads from its earliest clean candidate, which is one
partial-aggregated ``min`` per number.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key_form
from ledgerflow.operators import integrity
from ledgerflow.operators.facts import TYPED_HEADER, flagged_rules
from ledgerflow.operators.typing import type_headers, type_lines
from ledgerflow.operators.verdicts import RuleFlags, failed_rule_per_delivery
from ledgerflow.schemas import DEFAULT_AS_OF, MONEY_SUM
from ledgerflow.sources.tables import Feed

DLV, STMT = "delivery_id", "statement_no"
STATEMENT_REJECTIONS = ["S3", "L3", "V2", "V3", "V4", "V5", "V6", "V7", "V8", "V10", "L1"]


def candidates(raw_headers: DataFrame) -> DataFrame:
    """Distinct ``(delivery_id, statement_no)`` pairs with a header row (key form)."""
    return raw_headers.select(DLV, key_form(STMT).alias(STMT)).distinct()


@dataclass(frozen=True)
class Store:
    """The typed store: loaded statement headers and their lines."""

    statements: DataFrame
    lines: DataFrame
    # Control totals per statement, when the loader already knows them.
    totals: DataFrame | None = None


def _first_per_number(keys: DataFrame, already_loaded: DataFrame | None) -> DataFrame:
    """The earliest ``arrival`` of ``keys`` per number, unless the number is loaded already."""
    first = keys.groupBy(STMT).agg(F.min("arrival").alias("first"))
    if already_loaded is not None:
        first = first.join(already_loaded.select(STMT).distinct(), STMT, "left_anti")
    return first


@dataclass
class Acceptance:
    """Per-statement acceptance (quarantine mode) over one feed.

    ``already_loaded`` holds ``statement_no`` of an existing store: those
    numbers count as loaded by an earlier delivery.
    """

    feed: Feed
    as_of: str = DEFAULT_AS_OF
    already_loaded: DataFrame | None = None
    rule_flags: RuleFlags | None = None

    def __post_init__(self):
        self.flags = self.rule_flags or RuleFlags(self.feed, self.as_of)

    @cached_property
    def _decisions(self) -> DataFrame:
        facts = self.flags.facts.where(F.col("header_rows") > 0)
        cand = integrity.with_arrival(
            facts.select(DLV, STMT, flagged_rules(facts, STATEMENT_REJECTIONS).alias("_rules"),
                         "header_rows", "line_rows", "header", "debit_total", "credit_total"),
            self.feed.deliveries)
        first = _first_per_number(cand.where(F.size("_rules") == 0), self.already_loaded)
        out = cand.join(first, STMT, "left")
        after = F.coalesce(F.col("arrival") > F.col("first"), F.lit(False))
        if self.already_loaded is not None:
            prior = self.already_loaded.select(STMT).distinct().withColumn("_prior", F.lit(True))
            out = out.join(prior, STMT, "left")
            after = after | F.coalesce("_prior", F.lit(False))
        reasons = F.when(after, F.array_union("_rules", F.array(F.lit("loaded")))).otherwise(F.col("_rules"))
        return out.select(
            DLV, STMT, F.array_sort(reasons).alias("reasons"),
            F.coalesce(F.col("arrival") == F.col("first"), F.lit(False)).alias("loaded"),
            F.col("header_rows").cast("bigint").alias("header_rows"),
            F.col("line_rows").cast("bigint").alias("line_rows"),
            "header", "debit_total", "credit_total",
        )

    def decisions(self) -> DataFrame:
        """One row per candidate: sorted ``reasons``, ``loaded``, raw row counts."""
        return self._decisions

    def loaded_keys(self) -> DataFrame:
        return self._decisions.where("loaded").select(DLV, STMT)

    def store(self) -> Store:
        """The accepted statements: typed headers from the facts, typed lines, totals."""
        loaded = self._decisions.where("loaded")
        statements = loaded.select(STMT, DLV, *[F.col(f"header.{c}").alias(c) for c in TYPED_HEADER])
        zero = F.lit(0).cast(MONEY_SUM)
        totals = loaded.select(STMT, F.col("line_rows").alias("line_count"),
                               F.coalesce("debit_total", zero).cast(MONEY_SUM).alias("debit_total"),
                               F.coalesce("credit_total", zero).cast(MONEY_SUM).alias("credit_total"))
        lines = type_lines(self.feed.lines).join(loaded.select(DLV, STMT), [DLV, STMT], "left_semi")
        return Store(statements, lines, totals)


def store_of(feed: Feed, loaded: DataFrame) -> Store:
    """Typed headers and lines of the loaded ``(delivery_id, statement_no)`` pairs."""
    statements = type_headers(feed.headers).join(loaded, [DLV, STMT], "left_semi").select(
        STMT, DLV, *TYPED_HEADER)
    lines = type_lines(feed.lines).join(loaded, [DLV, STMT], "left_semi")
    return Store(statements, lines)


def blocking_loads(feed: Feed, as_of: str = DEFAULT_AS_OF, already_loaded: DataFrame | None = None,
                   extra_feed_problems: DataFrame | None = None, rule_flags: RuleFlags | None = None,
                   verdicts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Blocking mode: ``(verdicts, loaded_keys)``.

    ``verdicts`` has ``(delivery_id, failed_rule)`` for failing deliveries; it
    is computed unless the caller already has it.
    A passing delivery loads all its statements, except numbers an earlier
    passing delivery (or an earlier run) already loaded.
    """
    rf = rule_flags or RuleFlags(feed, as_of, extra_feed_problems)
    verdicts = failed_rule_per_delivery(rf) if verdicts is None else verdicts
    cand = rf.facts.where(F.col("header_rows") > 0).select(DLV, STMT).join(verdicts, DLV, "left_anti")
    cand = integrity.with_arrival(cand, feed.deliveries)
    first = _first_per_number(cand, already_loaded)
    loaded = cand.join(first, STMT).where(F.col("arrival") == F.col("first")).select(DLV, STMT)
    return verdicts, loaded


def load_statements(feed: Feed, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Typed headers of the statements that load (per-statement acceptance)."""
    return Acceptance(feed, as_of).store().statements


def quarantined_statements(feed: Feed, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rejected candidates with every reason and their raw row counts."""
    return rejected_statements(Acceptance(feed, as_of))


def rejected_statements(acc: Acceptance) -> DataFrame:
    return acc.decisions().where(~F.col("loaded")).select(DLV, STMT, "reasons", "header_rows", "line_rows")


def quarantine_summary(feed: Feed, as_of: str = DEFAULT_AS_OF, rule_flags: RuleFlags | None = None,
                       acceptance: Acceptance | None = None) -> DataFrame:
    """Per delivery: statements loaded and rejected, lines loaded, orphan lines."""
    acc = acceptance or Acceptance(feed, as_of, rule_flags=rule_flags)
    dec = acc.decisions()
    per_stmt = dec.groupBy(DLV).agg(
        F.count(F.when(F.col("loaded"), 1)).alias("statements_loaded"),
        F.count(F.when(~F.col("loaded"), 1)).alias("statements_rejected"),
        F.sum(F.when(F.col("loaded"), F.col("line_rows"))).alias("lines_loaded"))
    orphans = (acc.flags.facts.where("V9").groupBy(DLV)
               .agg(F.sum("line_rows").alias("orphan_lines")))
    out = feed.deliveries.select(DLV).join(per_stmt, DLV, "left").join(orphans, DLV, "left")
    cols = ["statements_loaded", "statements_rejected", "lines_loaded", "orphan_lines"]
    return out.select(DLV, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
