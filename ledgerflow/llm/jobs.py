"""The operators applied to the tables of a folder, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (fluency, leaks, lines, phrases, pieces, quality, rollups, shards, similar, topk, toxicity,
                            whitening)
from ledgerflow.llm.frames import documents, written
from ledgerflow.session import new_work_dir

SHARDS = 40
KEPT_FROM = 0.3  # quality score
TOXIC_FROM = 0.5


def tokenizer_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and their similarity."""
    return leaks.leaked_items(documents(spark, folder), table(spark, folder, "benchmark"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of the decoded text."""
    return pieces.digests(documents(spark, folder), tokenizer_model())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document, by four-word shingles and a similarity of 0.85."""
    return similar.linked(documents(spark, folder), size=4, percent=85)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier document holds."""
    return lines.without_repeats(documents(spark, folder))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, and the shard it would have with one shard more."""
    docs = documents(spark, folder)
    placed = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shards.rendezvous(F.col("doc_id"), [1] * SHARDS).alias("shard"),
        shards.rendezvous(F.col("doc_id"), [1] * (SHARDS + 1)).alias("grown_shard"))
    return shards.with_slots(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def token_changes(counted: DataFrame) -> dict[str, DataFrame]:
    """A history of changes that ends with the documents of ``counted``, as named batches.

    A quarter of the documents arrives half as long and is revised, another one
    is deleted and comes back, and one arrives late.
    """
    part, tokens = F.col("tokens") % 4, F.col("tokens")
    draft, group = F.floor(tokens / 2), rollups.GROUP
    insert, none = F.lit("insert").alias("change"), F.lit(None).cast("long").alias("old_tokens")
    return {
        "arrived": counted.where(part < 3).select(
            *group, insert, F.when(part == 1, draft).otherwise(tokens).alias("tokens"), none),
        "changed": counted.where(part > 0).select(
            *group, F.when(part == 1, "revise").when(part == 2, "delete").otherwise("insert").alias("change"), "tokens",
            F.when(part == 1, draft).when(part == 2, tokens).alias("old_tokens")),
        "returned": counted.where(part == 2).select(*group, insert, "tokens", none),
    }


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after a history of changes.

    One batch is committed again, as after a lost reply, and must not count twice.
    """
    counted = written(rollups.token_counts(documents(spark, folder), tokenizer_model(), "piece_bpe_32k"), "token-counts")
    totals = rollups.TokenTotals(spark, new_work_dir(spark, "token-totals"))
    batches = token_changes(counted)
    for name in ("arrived", "changed", "changed", "returned"):
        totals.commit(name, rollups.deltas(batches[name]))
    return totals.totals()


def learnable() -> Column:
    """Four fifths of the ids; the others measure the classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document."""
    docs = documents(spark, folder)
    network = quality.fitted(docs, table(spark, folder, "labels"), learnable())
    return quality.scored(docs, network).select(
        "doc_id", (~learnable()).alias("held_out"), "score", (F.col("score") >= KEPT_FROM).cast("int").alias("predicted"))


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document."""
    return fluency.backoff_scores(documents(spark, folder), tokenizer_model())


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product, for every hundredth vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors.where("vec_id % 100 = 0"), vectors, 10)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 directions in which the distinct ones vary most, uncorrelated and of equal variance."""
    vectors = table(spark, folder, "embeddings").select("vec_id", whitening.whole_steps(F.col("embedding")).alias("x"))
    return whitening.whitened(vectors).withColumn("deviation", F.expr("try_cast(deviation as long)"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose parts belong together most."""
    return phrases.collocations(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, with disguised insults read as what they mean."""
    docs = documents(spark, folder)
    scorer = toxicity.fitted(docs, table(spark, folder, "labels"), learnable())
    return toxicity.scored(docs, scorer).select(
        "doc_id", (~learnable()).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
