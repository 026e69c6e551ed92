"""Sharding by weighted rendezvous hashing.

Every shard draws a number for a record's key, and the record goes to the shard
with the highest draw.  A draw depends on nothing but the key, the shard and the
shard's weight.  So a new shard takes records only into itself, a removed shard
gives up only its own, and a shard of double weight gets twice the records.

Records with a null key share one key and one shard.  Rows with equal keys stay
together; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 4096  # parts of a shard that are numbered on their own


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard of ``key``: an index into ``weights`` (0 takes no records)."""
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            draws.append(F.struct((F.lit(float(weight)) / -F.log(unit)).alias("draw"), F.lit(-shard).alias("shard")))
    return -F.array_max(F.array(*draws))["shard"]


def with_slots(sharded: DataFrame, shard: str, key: str) -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... without gaps in each shard.

    A shard is cut into cells by a hash of the key.  Rows are numbered inside
    their cell, behind the rows of the cells before it, so no task holds a
    whole shard.  Columns ``slot`` and ``_slot_...`` of the input are replaced.
    """
    rows = sharded.withColumn("_slot_cell", F.pmod(F.xxhash64(F.lit("cell"), F.col(key)), F.lit(CELLS)))
    before = Window.partitionBy("_slot_shard").orderBy("_slot_in").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(F.col(shard).alias("_slot_shard"), F.col("_slot_cell").alias("_slot_in")).count()
              .select("_slot_shard", "_slot_in", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_slot_start")))
    inside = Window.partitionBy(shard, "_slot_cell").orderBy(key)
    return (rows.withColumn("_slot_row", F.row_number().over(inside))
            .join(starts, (F.col(shard) == F.col("_slot_shard")) & (F.col("_slot_cell") == F.col("_slot_in")))
            .withColumn("slot", F.col("_slot_start") + F.col("_slot_row") - 1)
            .drop("_slot_cell", "_slot_row", "_slot_shard", "_slot_in", "_slot_start"))
