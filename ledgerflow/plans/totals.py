"""Totals per account that follow the store by its changes instead of being computed anew."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.plans.runs import Runs
from ledgerflow.plans.store import StatementStore
from ledgerflow.schemas import MONEY_SUM
from ledgerflow.session import materialize

DLV, STMT, LOAD = "delivery_id", "statement_no", "last_load"
ACCOUNT = ["account_no", "currency"]
TOTALS = {"statements": T.LongType(), "lines": T.LongType(), "debit_total": MONEY_SUM, "credit_total": MONEY_SUM}


def _schema(keys: list[str], numbers: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(LOAD, T.StringType()), T.StructField("update_no", T.IntegerType()),
                         *[T.StructField(k, T.StringType()) for k in keys],
                         *[T.StructField(n, kind) for n, kind in numbers.items()]])


CHANGES_SCHEMA = _schema([STMT, *ACCOUNT], TOTALS)
TOTALS_SCHEMA = _schema(ACCOUNT, {**TOTALS, "debit_change": MONEY_SUM, "credit_change": MONEY_SUM})


def _net(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Summed changes per key, without those that cancel out."""
    summed = changes.groupBy(*keys).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in TOTALS.items()])
    return summed.where(" or ".join(f"{c} <> 0" for c in TOTALS))


@dataclass(frozen=True)
class AccountTotals:
    """Totals of a store's accounts, and the changes behind them, in tables under ``root``.

    Each update adds what the loads since the one before it have changed, and
    reads only their files.  An update that dies halfway shows nothing and is
    made up for by the next one.  Loads and updates take turns.
    """

    store: StatementStore
    root: str

    def _updates(self) -> Runs:
        return Runs(self.store.spark, self.root, "account_totals", LOAD, T.StringType())

    def history(self) -> DataFrame:
        """One row per update, account and currency where anything changed, with the totals after it."""
        return self._updates().read("account_totals", TOTALS_SCHEMA).drop(LOAD)

    def statement_changes(self) -> DataFrame:
        """What each update found removed from a statement (negative) or added to it."""
        return self._updates().read("statement_changes", CHANGES_SCHEMA).drop(LOAD)

    def current(self) -> DataFrame:
        """The latest totals of every account and currency."""
        return (self.history().groupBy(*ACCOUNT).agg(F.max_by(F.struct(*TOTALS), "update_no").alias("latest"))
                .select(*ACCOUNT, "latest.*"))

    def update(self, each: bool = False) -> None:
        """Bring the totals up to date with the store's latest load; ``each`` load since the last update can have its own."""
        since, updates = self._updates().committed().agg(F.max(LOAD), F.count_distinct(LOAD)).first()
        loads = self.store.loads_after(since or "")
        if not loads:
            return
        last, loads = loads[-1], loads if each else loads[-1:]
        names = F.array(*[F.lit(name) for name in loads])
        number = (F.array_position(names, F.col(LOAD)) + updates).cast("int").alias("update_no")
        changed = materialize(_net(self._moved(since or "", last, each), [LOAD, STMT, *ACCOUNT]))
        before = self.current().select(*ACCOUNT, *[F.col(c).alias(f"old_{c}") for c in TOTALS])
        so_far = Window.partitionBy(*ACCOUNT).orderBy(LOAD)
        after = [(F.coalesce(f"old_{c}", F.lit(0)) + F.sum(c).over(so_far)).cast(kind).alias(c) for c, kind in TOTALS.items()]
        totals = _net(changed, [LOAD, *ACCOUNT]).join(before, ACCOUNT, "left").select(
            LOAD, number, *ACCOUNT, *after, F.col("debit_total").alias("debit_change"), F.col("credit_total").alias("credit_change"))
        keys = self.store.spark.range(1).select(F.explode(names).alias(LOAD))
        self._updates().write({"statement_changes": changed.select(LOAD, number, STMT, *ACCOUNT, *TOTALS),
                               "account_totals": totals}, keys)

    def _moved(self, since: str, through: str, each: bool) -> DataFrame:
        """Statements that were removed or added, with the totals of their lines under the same sign."""
        moved, amount = self.store.changes(since, through, each), F.col("amount")
        keys = [DLV, STMT, "sign", "changed_by"]
        lines = moved.lines.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("lines"), F.sum(F.when(amount < 0, amount)).alias("debit_total"),
            F.sum(F.when(amount > 0, amount)).alias("credit_total"))
        signed = lambda c: F.coalesce(F.when(F.col("sign") < 0, -F.col(c)).otherwise(F.col(c)), F.lit(0)).alias(c)
        return (moved.statements.join(lines, keys, "left")
                .select(F.col("changed_by").alias(LOAD), STMT, *ACCOUNT, F.col("sign").alias("statements"),
                        *[signed(c) for c in TOTALS if c != "statements"]))
