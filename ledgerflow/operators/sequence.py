"""Rank and running sum within a group, without one task per group.

``Window.partitionBy(group)`` sends a whole group to one task, and one
statement may hold a large share of all lines.  Here each group is cut into
blocks of ``BLOCK_ROWS`` consecutive order numbers:

1. rows are dealt out by group and block, and a window gives each row's rank
   and running sum within its block;
2. each block's row count and total are aggregated (one row per block), and
   a window over the blocks gives what lies before each of them;
3. both meet on ``(group, block)``.

The blocks depend on the order numbers alone, so a task that runs again gives
the same rows.  Everything stays in the JVM with exact decimal sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows by ``keys``, over all shuffle partitions.

    Where nearly every row is a group of its own, grouping by these and further
    columns then needs no map of groups beside the input, and partitions are not
    merged again by their size on disk, which says little of what groups take in memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def ordered_prefix(df: DataFrame, group: str, order: str, value: str | None = None, start: DataFrame | None = None,
                   position: str = "position", running: str = "running") -> DataFrame:
    """Add ``position`` (1-based rank by ``order`` in ``group``) and ``running``.

    ``running`` is the sum of ``value`` over the rows of the group up to and
    including this one (only when ``value`` is given).  ``start`` holds
    ``(group, start)``, an amount that the group's running sum begins with;
    groups that it lacks are left out.  ``group`` and ``order`` (a whole
    number) must not be NULL and should be unique together, as ranks of ties
    are arbitrary.
    """
    spread = df.withColumn("_block", F.floor(F.col(order) / BLOCK_ROWS))
    totals = [F.count(F.lit(1)).alias("_rows")]
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before")]
    within = Window.partitionBy(group, "_block").orderBy(order)
    local = spread.repartition(group, "_block").withColumn("_rank", F.row_number().over(within))
    if value is not None:
        totals.append(F.sum(value).alias("_total"))
        before.append(F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_sum_before"))
        local = local.withColumn(
            "_sum", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    blocks = spread.groupBy(group, "_block").agg(*totals).select(group, "_block", *before)
    if start is not None:
        blocks = blocks.join(start.select(group, "start"), group).withColumn(
            "_sum_before", F.col("_sum_before") + F.col("start")).drop("start")

    out = local.join(blocks, [group, "_block"])
    out = out.withColumn(position, (F.col("_rank") + F.col("_rows_before")).cast("int"))
    if value is not None:
        out = out.withColumn(running, F.col("_sum") + F.col("_sum_before"))
    return out.drop("_block", "_rank", "_rows_before", "_sum", "_sum_before")
