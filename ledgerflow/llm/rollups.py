"""Token counts kept up to date by deltas.

Totals by source, language and tokenizer version are sums, so a change of the
corpus only adds a signed difference: an insert adds a document's tokens, a
delete takes them away, a revision does both.  ``TokenTotals`` keeps the totals
in numbered versions on shared storage.  A version also lists the batches it
contains, in the same write, so committing a batch again changes nothing, and
a job that dies halfway leaves the last complete version in force.  One writer
at a time is assumed.

Null sources and languages are groups of their own.  Null texts have no tokens
but count as documents.  An empty batch commits no change.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.pieces import encoder, read_model

GROUP = ["source", "lang", "tokenizer"]
STORED = "source string, lang string, tokenizer string, docs long, tokens long, batch_id string"


def token_counts(docs: DataFrame, model_path: str, version: str, text: str = "text") -> DataFrame:
    """``source, lang, tokenizer, tokens`` for every document, counted over its whole text."""
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            counts = pa.array([len(own.encode(value.as_py() or "")) for value in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts],
                                             names=["source", "lang", "tokens"])

    counted = docs.select("source", "lang", docs[text]).mapInArrow(run, "source string, lang string, tokens long")
    return counted.select("source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def deltas(changes: DataFrame) -> DataFrame:
    """Signed totals of ``changes(source, lang, tokenizer, change, tokens, old_tokens)``.

    ``change`` is ``insert`` (``tokens`` are new), ``delete`` (``old_tokens`` go)
    or ``revise`` (``old_tokens`` become ``tokens``).  A revision that moves a
    document to another group is a delete and an insert.
    """
    new, old = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    kind = F.col("change")
    return (changes.groupBy(*GROUP)
            .agg(F.sum(F.when(kind == "insert", 1).when(kind == "delete", -1).otherwise(0)).cast("long").alias("docs"),
                 F.sum(F.when(kind == "insert", new).when(kind == "delete", -old).when(kind == "revise", new - old)
                       .otherwise(0)).cast("long").alias("tokens")))


class TokenTotals:
    """Versions ``v000001``, ``v000002`` ... of the totals under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _latest(self) -> int:
        """Number of the last version that was written completely; 0 if there is none."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        done = files.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/v*/_SUCCESS")) or []
        return max((int(status.getPath().getParent().getName()[1:]) for status in done), default=0)

    def _stored(self, version: int) -> DataFrame:
        if version == 0:
            return self.spark.createDataFrame([], STORED)
        return self.spark.read.schema(STORED).parquet(f"{self.root}/v{version:06d}")

    def commit(self, batch_id: str, signed: DataFrame) -> bool:
        """Add a batch's signed totals once; return whether it was new."""
        version = self._latest()
        stored = self._stored(version)
        if not stored.where(F.col("batch_id") == batch_id).isEmpty():
            return False
        sums = (stored.where("batch_id is null").select(*GROUP, "docs", "tokens")
                .unionByName(signed.select(*GROUP, "docs", "tokens"))
                .groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
                .withColumn("batch_id", F.lit(None).cast("string")))
        batches = stored.where("batch_id is not null").unionByName(
            self.spark.createDataFrame([(None, None, None, None, None, batch_id)], STORED))
        (sums.unionByName(batches).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.root}/v{version + 1:06d}"))
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, docs, tokens`` of all committed batches, without groups that became empty."""
        return (self._stored(self._latest()).where("batch_id is null and (docs <> 0 or tokens <> 0)")
                .drop("batch_id"))
