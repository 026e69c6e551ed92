"""Transfers between accounts of one entity, found by amount and day."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialize

GROUP = ["entity_id", "currency", "size", "day"]
LINE = ["statement_no", "line_no"]
COLUMNS = [*GROUP, "account_no", "is_credit", "op_date", *LINE]


class _Waiting:
    """Lines of one side and group that have no partner yet, by account, each account's in order."""

    def __init__(self):
        self.accounts: dict[str, deque] = {}

    def add(self, line) -> None:
        self.accounts.setdefault(line.account_no, deque()).append(line)

    def take(self, account: str):
        """The first line in order on another account, or None."""
        others = [lines for name, lines in self.accounts.items() if name != account and lines]
        return min(others, key=lambda lines: lines[0].place).popleft() if others else None


def _paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each debit the first free credit on another account; lines without a partner come out alone.

    A group's rows come in order of their place, both sides together.  Debits
    and credits only wait at the same time if all are on one account, so a new
    line can take its partner at once and later lines never change that.
    """
    group, waiting = None, (_Waiting(), _Waiting())

    def alone() -> list[tuple]:
        return [(*line[:len(COLUMNS)], None, None) for side in waiting for lines in side.accounts.values() for line in lines]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[*COLUMNS, "credit_statement_no", "credit_line_no"])
        return out.astype({"credit_line_no": "Int32"})

    for batch in batches:
        out = []
        for line in batch.itertuples(index=False):
            if line[:len(GROUP)] != group:
                out += alone()
                group, waiting = line[:len(GROUP)], (_Waiting(), _Waiting())
            partner = waiting[not line.is_credit].take(line.account_no)
            if partner is None:
                waiting[line.is_credit].add(line)
            else:
                debit, credit = (partner, line) if line.is_credit else (line, partner)
                out.append((*debit[:len(COLUMNS)], credit.statement_no, credit.line_no))
        yield frame(out)
    yield frame(alone())


def own_account_transfers(lines: DataFrame, max_days: int = 3) -> DataFrame:
    """Debits and credits of one size on two accounts of an entity, each line in one pair at most.

    ``lines`` have ``entity_id, account_no, currency, statement_no, line_no,
    op_date, amount``.  The credit comes 0 to ``max_days`` days after the debit.
    Pairs fewer days apart are chosen first, then those with the lower debit,
    then with the lower credit, by statement and line number.

    For each number of days, a debit can only meet the credits of one day, so
    the lines of an entity, currency, size and day are paired on their own, in
    one pass over sorted rows.  What stays alone goes on to the next number of
    days.  Entities with a single account take no part.
    """
    several = lines.groupBy("entity_id").agg(F.min("account_no").alias("a"), F.max("account_no").alias("b")).where("a <> b")
    left = lines.where("amount <> 0").join(several, "entity_id", "left_semi").select(
        "entity_id", "currency", F.abs("amount").alias("size"), "account_no", (F.col("amount") > 0).alias("is_credit"), "op_date", *LINE)
    place = F.row_number().over(Window.partitionBy(*GROUP, "is_credit").orderBy(*LINE))
    found = []
    for days in range(max_days + 1):
        meets = F.when(F.col("is_credit"), F.col("op_date")).otherwise(F.date_add("op_date", days))
        rows = left.withColumn("day", meets).select(*COLUMNS)
        schema = rows.withColumns({"credit_statement_no": F.lit("").cast("string"), "credit_line_no": F.lit(0)}).schema
        for field in schema.fields:
            field.nullable = True
        paired = materialize(rows.repartition(*GROUP).withColumn("place", place).sortWithinPartitions(*GROUP, "place", "is_credit")
                             .mapInPandas(_paired, schema))
        alone = F.col("credit_statement_no").isNull()
        found.append(paired.where(~alone).withColumn("days", F.lit(days)))
        left = paired.where(alone)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.select(F.col("statement_no").alias("debit_statement_no"), F.col("line_no").alias("debit_line_no"),
                        "credit_statement_no", "credit_line_no", "entity_id", "currency", F.col("size").alias("amount"), "days")
