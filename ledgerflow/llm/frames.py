"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later stages read the files instead of computing ``df`` again, and a lost
    executor costs only its own tasks.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


ID_SLOTS = 1 << 20


def split_by_ids(df: DataFrame, key: Column, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose key may be among ``ids`` (one column), and rows whose key surely is not.

    Ids fall into at most a million slots by their hash, so the set of used
    slots can be broadcast however many ids there are.  A join that concerns
    few rows then shuffles only the first part.
    """
    slot = lambda column: F.pmod(F.xxhash64(column.cast("long")), F.lit(ID_SLOTS))
    used = F.broadcast(ids.select(slot(F.col(ids.columns[0])).alias("_used_slot")).distinct())
    same = slot(key) == F.col("_used_slot")
    return df.join(used, same, "left_semi"), df.join(used, same, "left_anti")


def components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """``(id, component_id)`` of every id in ``links(a, b)``: the smallest id that links reach.

    Each round gives every id the smallest label among its neighbours and then
    follows that label's own label, so the rounds grow with the logarithm of
    the longest chain.  Only changed labels keep the loop going.  Null ends are
    ignored; an empty input gives an empty result.
    """
    links = links.where("a is not null and b is not null and a <> b")
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct(), purpose)
    labels = written(edges.groupBy(F.col("a").alias("id"))
                     .agg(F.least("id", F.min("b")).alias("component_id")), purpose)
    while True:
        near = (edges.join(labels, F.col("b") == F.col("id"))
                .groupBy(F.col("a").alias("id")).agg(F.min("component_id").alias("near")))
        lower = labels.join(near, "id").select("id", F.least("component_id", "near").alias("step"),
                                               F.col("component_id").alias("old"))
        jumped = (lower.join(labels.select(F.col("id").alias("step"), F.col("component_id").alias("next")), "step")
                  .select("id", F.least("step", "next").alias("component_id"), "old"))
        after = written(jumped, purpose)
        labels = after.select("id", "component_id")
        if after.where("component_id <> old").isEmpty():
            return labels
