"""Statements that were loaded twice under different numbers: their lines are nearly all the same.

Comparing all pairs of statements is out of reach, so pairs are found by an
index of their rarest lines.  If two statements share ``threshold`` of their
lines, they also share one of the first ``n - threshold * n + 1`` lines of
either, when all lines are put in one common order.  Rare lines come first in
that order, so everyday ones seldom bring statements together.  Only the pairs
found are compared line by line.

No statement is sorted as a whole: its lines are counted by ``PLACES`` places
of the common order, and all lines up to the place that completes the first
ones are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialize

STMT, OTHER = "statement_no", "other_statement_no"
ALIKE = ["op_date", "amount", "counterparty", "description"]
LINE = ["line_a", "line_b"]  # 128 bits for what makes lines alike
OFTEN, PARTS = 64, 64
PLACES = OFTEN * PARTS


def _fingerprint(salt: str):
    values = [part for c in ALIKE for part in (F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit("")))]
    return F.xxhash64(F.lit(salt), *values)


def renumbered_statements(lines: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of statement numbers that share at least ``threshold`` of the distinct lines of both.

    Lines are alike if day, amount, counterparty and description are equal,
    null only to null; line numbers and balances don't matter.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    own = materialize(lines.select(STMT, _fingerprint("a").alias(LINE[0]), _fingerprint("b").alias(LINE[1])).distinct())
    holders = own.groupBy(*LINE).agg(F.count(F.lit(1)).alias("holders"))
    place = F.least(F.col("holders"), F.lit(OFTEN)) * PARTS + F.pmod(F.col(LINE[0]), F.lit(PARTS))
    placed = own.join(holders, LINE).select(STMT, *LINE, "holders", place.alias("place"))

    by_place = placed.groupBy(STMT, "place").agg(F.count(F.lit(1)).alias("lines"))  # at most PLACES rows a statement
    before = Window.partitionBy(STMT).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    reached = by_place.select(STMT, "place", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"),
                              F.sum("lines").over(Window.partitionBy(STMT)).alias("size"))
    shared_at_least = F.ceil(F.col("size") * threshold - 1e-6)
    last = reached.where(F.col("before") < F.col("size") - shared_at_least + 1).groupBy(STMT).agg(
        F.max("place").alias("last"), F.first("size").alias("size"))

    first_lines = placed.where("holders > 1").join(last, STMT).where("place <= last").select(STMT, "size", *LINE)
    other = first_lines.select(F.col(STMT).alias(OTHER), F.col("size").alias("other_size"), *LINE)
    close = F.least("size", "other_size") >= F.greatest("size", "other_size") * threshold - 1e-6
    pairs = materialize(first_lines.join(other, LINE).where(F.col(STMT) < F.col(OTHER)).where(close)
                        .select(STMT, OTHER, "size", "other_size").distinct())
    shared = (pairs.join(own, STMT).join(own.withColumnRenamed(STMT, OTHER), [OTHER, *LINE])
              .groupBy(STMT, OTHER, "size", "other_size").agg(F.count(F.lit(1)).alias("shared_lines")))
    similarity = F.col("shared_lines") / (F.col("size") + F.col("other_size") - F.col("shared_lines"))
    return shared.select(STMT, OTHER, "shared_lines", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
