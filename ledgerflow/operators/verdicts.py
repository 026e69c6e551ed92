"""Rule flags per delivery: first failing rule, every violation, summaries.

Every rule is reduced to flags ``(delivery_id, rule_id, statement_no)``.  The
"first failing rule" of a delivery is the lowest rule ordinal among its flags:
a partial-aggregated ``min`` per delivery joined back to the flags, never a
window over a delivery (one delivery may hold a large share of the rows).
"""

from __future__ import annotations

from collections.abc import Iterable
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key_form
from ledgerflow.operators import checks, integrity, rules
from ledgerflow.operators.dimensions import load_accounts, load_currencies, load_entities
from ledgerflow.operators.facts import FACT_RULES, flagged_rules, statement_facts
from ledgerflow.session import materialize
from ledgerflow.schemas import BATCH_RULES, BLOCKING_ORDER, DEFAULT_AS_OF, HEADER_RULES
from ledgerflow.sources.tables import Feed

DLV, STMT = "delivery_id", "statement_no"


def _flags(df: DataFrame, rule_id: str, stmt: str | None = STMT, to_key: bool = False) -> DataFrame:
    s = F.lit(None).cast("string") if stmt is None else (key_form(stmt) if to_key else F.col(stmt))
    return df.select(DLV, F.lit(rule_id).alias("rule_id"), s.alias(STMT))


class RuleFlags:
    """Builds the flags of each rule over one feed (all deliveries at once)."""

    def __init__(self, feed: Feed, as_of: str = DEFAULT_AS_OF, extra_feed_problems: DataFrame | None = None):
        self.feed = feed
        self.as_of = as_of
        # Rows a file reader could not split into the declared fields count as S3.
        self.extra_feed_problems = extra_feed_problems
        self.currencies = load_currencies(feed.currencies)
        self.entities = load_entities(feed.entities)
        self.accounts = load_accounts(feed.accounts, self.entities)

    def rule_output(self, rule_id: str) -> DataFrame:
        """The full output of one rule query (its own columns)."""
        f = self.feed
        h, l = f.headers, f.lines
        return {
            "S3": lambda: checks.check_feed_widths(h, l),
            "L3": lambda: checks.column_violations(h, l),
            "V1": lambda: rules.empty_batch(f.deliveries, h),
            "V2": lambda: rules.duplicate_statements(h),
            "V3": lambda: rules.reversed_period(h),
            "V4": lambda: rules.created_before_period(h),
            "V5": lambda: rules.future_dates(h, self.as_of),
            "V6": lambda: rules.unknown_currency(h, self.currencies),
            "V7": lambda: rules.unknown_account(h, self.accounts),
            "V8": lambda: rules.headers_without_lines(h, l),
            "V9": lambda: rules.orphan_lines(h, l),
            "V10": lambda: rules.lines_outside_period(h, l),
            "L1": lambda: integrity.line_key_conflicts(l),
        }[rule_id]()

    @cached_property
    def facts(self) -> DataFrame:
        """Per statement key, one verdict per rule (see ``operators.facts``)."""
        f = self.feed
        return materialize(statement_facts(f.headers, f.lines, self.currencies, self.accounts, self.as_of))

    def of(self, deliveries: DataFrame) -> "RuleFlags":
        """The flags of some deliveries, from the facts of all: rules look at one delivery at a time."""
        part = copy(self)
        part.feed = self.feed.of(deliveries)
        part.facts = self.facts.join(deliveries.select(DLV), DLV, "left_semi")
        return part

    def union(self, rule_ids: Iterable[str]) -> DataFrame:
        """``(delivery_id, rule_id, statement_no)`` for every flag of ``rule_ids``."""
        rule_ids = list(rule_ids)
        per_key = [r for r in rule_ids if r in FACT_RULES]
        out = (self.facts.select(DLV, STMT, F.explode(flagged_rules(self.facts, per_key)).alias("rule_id"))
               .select(DLV, "rule_id", STMT))
        if "V1" in rule_ids:
            out = out.unionByName(_flags(rules.empty_batch(self.feed.deliveries, self.feed.headers), "V1", None))
        if "S3" in rule_ids and self.extra_feed_problems is not None:
            out = out.unionByName(_flags(self.extra_feed_problems, "S3", to_key=True))
        return out

    def flags(self, rule_id: str) -> DataFrame:
        return self.union([rule_id])


def first_failing(flags: DataFrame, order: list[str]) -> DataFrame:
    """Per delivery, the distinct flags of the first rule in ``order`` that has any."""
    ordinal = F.array_position(F.array(*[F.lit(r) for r in order]), F.col("rule_id"))
    ranked = flags.withColumn("_ord", ordinal)
    first = ranked.groupBy(DLV).agg(F.min("_ord").alias("_ord"))
    return ranked.join(first, [DLV, "_ord"], "left_semi").select(DLV, "rule_id", STMT).distinct()


def validate_headers(feed: Feed, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """V1 to V7 per delivery; only the first failing rule's statements are reported.

    The header rules read no line, so the lines are left out of the plan
    (an empty relation the optimizer removes).
    """
    headers_only = feed.with_raw(feed.headers, feed.lines.limit(0))
    return first_failing(RuleFlags(headers_only, as_of).union(HEADER_RULES), HEADER_RULES)


def validate_batch(feed: Feed, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Header rules, then V8 to V10; a delivery with any row here is blocked."""
    return first_failing(RuleFlags(feed, as_of).union(BATCH_RULES), BATCH_RULES)


def blocking_verdicts(rule_flags: RuleFlags, order: list[str] = BLOCKING_ORDER) -> DataFrame:
    """``(delivery_id, rule_id, statement_no)`` of the rule that stops each failing delivery."""
    return first_failing(rule_flags.union(order), order)


def failed_rule_per_delivery(rule_flags: RuleFlags, order: list[str] = BLOCKING_ORDER) -> DataFrame:
    """``(delivery_id, failed_rule)`` for each failing delivery."""
    return blocking_verdicts(rule_flags, order).groupBy(DLV).agg(F.min("rule_id").alias("failed_rule"))


ALL_RULES = ["S3", "L3", "V1", "V2", "V3", "V4", "V5", "V6", "V7", "V8", "V9", "V10", "L1"]


def all_violations(feed: Feed, as_of: str = DEFAULT_AS_OF, rule_flags: RuleFlags | None = None) -> DataFrame:
    """Every flag of every rule, each rule run alone, plus statements sent again (L1)."""
    rf = rule_flags or RuleFlags(feed, as_of)
    resent = _flags(integrity.statement_key_conflicts(feed.headers, feed.deliveries), "L1")
    return rf.union(ALL_RULES).unionByName(resent).distinct()


def rule_violation_summary(spark: SparkSession, feed: Feed, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per rule run alone: violation rows, flagged statements and deliveries (13 rows)."""
    rf = RuleFlags(feed, as_of)
    parts = []
    for rule_id in ALL_RULES:
        out = rf.rule_output(rule_id)
        stmt = (F.lit(None).cast("string") if rule_id == "V1"
                else key_form(STMT) if rule_id == "S3" else F.col(STMT))
        parts.append(out.select(F.lit(rule_id).alias("rule_id"), DLV, stmt.alias(STMT)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("rule_id").agg(
        F.count("*").alias("violations"),
        F.count_distinct(DLV, STMT).alias("statements"),
        F.count_distinct(DLV).alias("deliveries"),
    )
    catalog = spark.createDataFrame([(r,) for r in ALL_RULES], "rule_id string")
    return catalog.join(counts, "rule_id", "left").select(
        "rule_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("violations", "statements", "deliveries")])
