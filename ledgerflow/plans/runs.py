"""Tables written run by run, with a commit list that says which run counts.

A run writes its rows into a folder of its own and then appends one row per key
(a delivery, a statement) to the commit list.  Readers take each key's rows
from its latest committed run.  So the new rows of a key replace the old ones
at once, also when there are none; a run that dies halfway shows nothing; and
nobody loses files they are reading, because none are deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet folder, or no rows as long as it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


class Runs:
    """Tables under ``root`` that commit together, by ``key``; ``name`` is the commit list's."""

    def __init__(self, spark: SparkSession, root: str, name: str, key: str, key_type: T.DataType):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.commits = f"{self.root}/commits/{name}"
        self.commit_schema = T.StructType([T.StructField(key, key_type), T.StructField("run", T.StringType())])

    def write(self, tables: dict[str, DataFrame], keys: DataFrame) -> None:
        """Replace the rows of ``keys`` (one column) in every table with the given ones."""
        run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.root}/{name}/run={run}")
        (keys.select(F.col(keys.columns[0]).alias(self.key)).distinct().withColumn("run", F.lit(run))
         .coalesce(1).write.mode("append").parquet(self.commits))

    def write_in_turns(self, tables: dict[str, DataFrame], turns: DataFrame) -> None:
        """As ``write``, with a run for each turn; ``turns`` has a key and its turn, a text that sorts by time.

        All runs are written at once, so many turns cost no more than one.
        """
        key, turn = turns.columns
        start = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        runs = turns.select(F.col(key).alias(self.key), F.concat_ws("-", F.lit(start), turn).alias("run")).distinct()
        for name, rows in tables.items():
            rows.join(runs, self.key).write.partitionBy("run").mode("append").parquet(f"{self.root}/{name}")
        runs.coalesce(1).write.mode("append").parquet(self.commits)

    def committed(self) -> DataFrame:
        """The commit list: one row per key and run."""
        return read_or_empty(self.spark, self.commits, self.commit_schema)

    def _latest(self, through: str | None = None) -> DataFrame:
        """The run that counts for each key, as of run ``through``."""
        commits = self.committed() if through is None else self.committed().where(F.col("run") <= through)
        return commits.groupBy(self.key).agg(F.max("run").alias("run"))

    def _rows(self, name: str, schema: T.StructType) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/{name}",
                             T.StructType([*schema.fields, T.StructField("run", T.StringType())]))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The committed rows of a table."""
        return self._rows(name, schema).join(self._latest(), [self.key, "run"], "left_semi").select(*schema.fieldNames())

    def changes(self, name: str, schema: T.StructType, since: str, through: str, each: bool = False) -> DataFrame:
        """Rows that left a table (``sign`` -1) or joined it (1) after run ``since``, up to run ``through``.

        ``changed_by`` is ``through``, or the run that made the change if ``each`` run counts by itself.
        Only the files of runs that were replaced or added are read.
        """
        by = F.col("run") if each else F.lit(through)
        new = self.committed().where((F.col("run") > since) & (F.col("run") <= through)).withColumn("changed_by", by)
        held = (new.groupBy(self.key, "changed_by").agg(F.max("run").alias("run"))
                .unionByName(self._latest(since).withColumn("changed_by", F.lit(""))))
        before = F.lag("run").over(Window.partitionBy(self.key).orderBy("changed_by"))
        signed = lambda run, sign: F.struct(F.col(run).alias("run"), F.lit(sign).alias("sign"))
        moved = (held.withColumn("before", before).where("changed_by <> ''")
                 .select(self.key, "changed_by", F.explode(F.array(signed("before", -1), signed("run", 1))).alias("moved"))
                 .select(self.key, "changed_by", "moved.*"))
        return self._rows(name, schema).join(moved, [self.key, "run"]).select(*schema.fieldNames(), "sign", "changed_by")
