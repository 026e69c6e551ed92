"""The corpus pipeline: from raw documents to token ids, one written table a stage.

Each stage is a function of ``(spark, docs, folder)``.  Its result is written as
Parquet and read again as the next stage's documents, so a failed run can go on
from the last table that was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import jobs, leaks, lines, pieces, quality, similar
from ledgerflow.llm.frames import documents, written


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    network = quality.fitted(docs, jobs.table(spark, folder, "labels"), jobs.learnable())
    return quality.kept(docs, network, jobs.KEPT_FROM)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of earlier ones; those of which nothing is left go."""
    cut = lines.without_repeats(docs).where("cut_bytes = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("cut_bytes") > 0, length).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def keyed_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a key of their own, and the name of its column.

    Ids may be missing or repeat, so they don't tell rows apart.  The key is
    written, as it could change if it were computed again.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    return written(docs.withColumn(key, F.monotonically_increasing_id()), "rows"), key


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the lowest id of every group of near duplicates."""
    rows, key = keyed_rows(docs)
    groups = similar.linked(rows, key=key).select(F.col("doc_id").alias(key), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    first = (groups.join(rows.select(key, "doc_id"), key)
             .groupBy("component_id").agg(F.min_by(key, order).alias(key)))
    return rows.join(first, key, "left_semi").select(docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    rows, key = keyed_rows(docs)
    leaked = leaks.leaked_items(rows, jobs.table(spark, folder, "benchmark"), key=key).select(F.col("doc_id").alias(key)).distinct()
    return rows.join(leaked, key, "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    return pieces.encoded(docs, jobs.tokenizer_model())


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_passages),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark_leaks),
    ("SentencePiece encoding and decoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
