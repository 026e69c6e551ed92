"""Taking deliveries that proved wrong back out of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key_form
from ledgerflow.operators.acceptance import Acceptance, Store
from ledgerflow.operators.verdicts import RuleFlags
from ledgerflow.plans.store import StatementStore
from ledgerflow.schemas import DEFAULT_AS_OF
from ledgerflow.session import materialize
from ledgerflow.sources.tables import Feed

DLV, STMT = "delivery_id", "statement_no"


def withdraw(spark: SparkSession, feed: Feed, store_root: str, deliveries: DataFrame, as_of: str = DEFAULT_AS_OF,
             rule_flags: RuleFlags | None = None) -> DataFrame:
    """Leave the store as if ``deliveries`` had never arrived.

    Their statements go.  Where another loaded delivery has a clean copy that
    was turned down only because the number was taken, the earliest such copy
    takes its place.  ``feed`` holds the raw rows of all loaded deliveries and
    ``rule_flags`` its flags, where they are known.

    Everything changes in one commit.  Returns ``(statement_no, change,
    old_delivery_id, new_delivery_id, lines)`` of every number that was
    ``replaced`` or ``removed``; withdrawing again changes nothing.
    """
    store = StatementStore(spark, store_root)
    wrong = materialize(deliveries.select(DLV).distinct())
    gone = materialize(store.statements().join(wrong, DLV, "left_semi").select(STMT, F.col(DLV).alias("old_delivery_id")))
    holders = (feed.headers.select(DLV, key_form(STMT).alias(STMT)).join(gone, STMT, "left_semi").select(DLV).distinct()
               .join(wrong, DLV, "left_anti").join(store.deliveries(), DLV, "left_semi"))
    holders = materialize(holders)

    taken = store.loaded_elsewhere(holders.union(wrong))
    flags = None if rule_flags is None else rule_flags.of(holders)
    anew = Acceptance(feed.of(holders), as_of, taken, flags)
    heirs = materialize(anew.loaded_keys().join(gone, STMT, "left_semi"))
    changed = heirs.select(DLV).distinct()
    own = lambda rows: rows.join(changed, DLV, "left_semi")
    loaded = anew.store()
    store.write(Store(own(loaded.statements), own(loaded.lines)), wrong.union(changed))

    lines = store.read().lines.join(heirs, [DLV, STMT], "left_semi").groupBy(STMT).agg(F.count(F.lit(1)).alias("lines"))
    found = F.col("new_delivery_id").isNotNull()
    return materialize(
        gone.join(heirs.withColumnRenamed(DLV, "new_delivery_id"), STMT, "left").join(lines, STMT, "left")
        .select(STMT, F.when(found, "replaced").otherwise("removed").alias("change"), "old_delivery_id",
                "new_delivery_id", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))
