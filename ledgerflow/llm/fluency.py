"""Language-model scores by stupid backoff, from the corpus's own token counts.

A token's score is its share among the tokens that follow the one before it:
``count(a b) / count(a)``.  A document doesn't vouch for itself, so its own
pairs don't count.  A pair that no other document holds backs off to
``BACKOFF * count(b) / tokens``.  A document's score is the sum of the logs.

1. Texts become token ids of a public vocabulary, written once.
2. Token counts are as many as the vocabulary has entries, whatever the size of
   the corpus, so they travel with the tasks.
3. Pair counts grow with the corpus.  All documents' pairs are dealt out by a
   hash of the pair; each part of the table counts its pairs, joins the counts
   to the documents' pairs and gives a partial sum for each document.
4. The partial sums return to their block of documents and are added up there.

Pairs travel as blocks of columns rather than row by row.  The number of parts
grows with the corpus, so a part stays within a task's memory.

Null and empty texts have 0 tokens; texts with fewer than two tokens have no
pair and a null score.  Every row is a document of its own, whether its id
repeats or is missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import written
from ledgerflow.llm.pieces import encoder, read_model
from ledgerflow.llm.text import mixed

BACKOFF = 0.4
PART_TOKENS = 8_000_000
BLOCK_TOKENS = 2_000_000
BLOCK = "block long, part int, pairs array<int>, times array<int>, docs array<long>, runs array<int>"


def _tokens(docs: DataFrame, model: bytes, key: str, text: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` with the ids as 32-bit or, for vocabularies that allow it, 16-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        kind = np.uint16 if len(own.texts) <= 1 << 16 else np.uint32
        for batch in batches:
            ids = [np.array(own.encode(value.as_py() or ""), kind) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([i.tobytes() for i in ids], pa.binary())], names=["doc_id", "n_tokens", "ids"])

    return (docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text"))
            .mapInArrow(run, "doc_id long, n_tokens long, ids binary"))


def _token_counts(tokens: DataFrame, size: int, kind: type) -> np.ndarray:
    """How often the corpus has each token: one number for each entry of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=size)
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["token", "n"])

    counts = np.zeros(size, np.int64)
    summed = tokens.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    for batch in summed.toArrow().to_batches():
        counts[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return counts


def _pair_blocks(tokens: DataFrame, size: int, kind: type, parts: int) -> DataFrame:
    """Every document's distinct pairs with their counts, as one block for each part of the pair table."""
    def block(doc_ids: np.ndarray, ids: list[bytes]) -> pa.RecordBatch:
        flat = np.frombuffer(b"".join(ids), kind).astype(np.int64)
        lengths = np.array([len(i) // np.dtype(kind).itemsize for i in ids])
        doc = np.repeat(np.arange(len(ids)), lengths)
        inside = doc[1:] == doc[:-1]
        pair = (flat[:-1] * size + flat[1:])[inside]
        both, times = np.unique(doc[1:][inside] * (size * size) + pair, return_counts=True)
        doc, pair = both // (size * size), both % (size * size)
        part = (mixed(pair.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part.astype(np.uint16) if parts <= 1 << 16 else part, kind="stable")
        doc, pair, times, part = doc[order], pair[order], times[order], part[order]
        new_part = np.flatnonzero(np.diff(part, prepend=-1))
        new_run = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
        pair_ends = np.append(new_part, len(pair)).astype(np.int32)
        run_ends = np.append(np.searchsorted(new_run, new_part), len(new_run)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(new_part), doc_ids[0])), pa.array(part[new_part]),
             pa.ListArray.from_arrays(pair_ends, pa.array(pair.astype(np.uint32).view(np.int32))),
             pa.ListArray.from_arrays(pair_ends, pa.array(times.astype(np.int32))),
             pa.ListArray.from_arrays(run_ends, pa.array(doc_ids[doc[new_run]])),
             pa.ListArray.from_arrays(run_ends, pa.array(np.diff(np.append(new_run, len(pair))).astype(np.int32)))],
            names=["block", "part", "pairs", "times", "docs", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, doc_ids = batch.column(2).to_pylist(), batch.column(0).to_numpy()
            ends = np.cumsum(batch.column(1).to_numpy())
            start = 0
            while start < len(ids):
                before = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, before + BLOCK_TOKENS, "right")))
                yield block(doc_ids[start:end], ids[start:end])
                start = end

    return tokens.where("n_tokens > 1").mapInArrow(run, BLOCK)


def _same(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[list[pa.RecordBatch]]:
    """Neighbouring rows with the same value in a column, each row as a batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1)
            if held and held[-1].column(column)[0] != row.column(column)[0]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _joined(rows: list[pa.RecordBatch], column: int) -> np.ndarray:
    return np.concatenate([row.column(column).flatten().to_numpy() for row in rows])


def _score_parts(blocks: DataFrame, counts: np.ndarray) -> DataFrame:
    """``(block, docs, scores)``: the documents' partial sums, one row for each block and part of the pair table."""
    size, total = len(counts), int(counts.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _same(batches, 1):
            pair, times, docs, runs = (_joined(held, i) for i in (2, 3, 4, 5))
            _, entry = np.unique(pair, return_inverse=True)
            others = np.bincount(entry, times)[entry] - times
            pair = pair.view(np.uint32).astype(np.int64)
            share = np.where(others > 0, others / counts[pair // size], BACKOFF * counts[pair % size] / total)
            sums = np.add.reduceat(times * np.log(share), np.concatenate([[0], np.cumsum(runs)[:-1]]))
            ends = pa.array(np.cumsum([0] + [len(row.column(4).flatten()) for row in held]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([row.column(0) for row in held]), pa.ListArray.from_arrays(ends, pa.array(docs)),
                 pa.ListArray.from_arrays(ends, pa.array(sums))], names=["block", "docs", "scores"])

    return (blocks.repartition("part").sortWithinPartitions("part")
            .mapInArrow(run, "block long, docs array<long>, scores array<double>"))


def _summed(parts: DataFrame) -> DataFrame:
    """``(doc_id, score)``: the partial sums of each block's documents added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _same(batches, 0):
            docs, entry = np.unique(_joined(held, 1), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(np.bincount(entry, _joined(held, 2)))],
                                             names=["doc_id", "score"])

    return parts.repartition("block").sortWithinPartitions("block").mapInArrow(run, "doc_id long, score double")


def backoff_scores(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, score, mean_score)``: summed and mean log score of every document."""
    model = read_model(model_path)
    size = len(encoder(model).texts)
    if size > 1 << 16:
        raise ValueError("pairs of tokens need a vocabulary of at most 65,536 entries")
    tokens = written(_tokens(docs, model, key, text).withColumn("row", F.monotonically_increasing_id()), "tokens")
    counts = _token_counts(tokens, size, np.uint16)
    parts = max(1, -(-int(counts.sum()) // PART_TOKENS))
    rows = tokens.select(F.col("row").alias("doc_id"), "n_tokens", "ids")
    sums = _summed(_score_parts(_pair_blocks(rows, size, np.uint16, parts), counts)).withColumnRenamed("doc_id", "row")
    return (tokens.select("row", "doc_id", "n_tokens").join(sums, "row", "left").drop("row")
            .withColumn("mean_score", F.col("score") / (F.col("n_tokens") - 1)))
