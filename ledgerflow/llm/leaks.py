"""Benchmark decontamination: documents that hold a test item, also in an edited form.

1. The n-grams of all test items are the seeds.  A bit filter of at most 16 MB
   holds their hashes and travels with the tasks, however many items there are.
2. One pass over the documents keeps the passages around words where seeds may
   begin.
3. The seeds join the passages to test items.  Every pair that shares a seed is
   compared, however many other passages hold that seed.
4. Smith-Waterman alignment of the item's words with the passage's scores each
   pair: +2 for an equal word, -1 for another or a missing one.  Pairs that
   can't reach the wanted score with the words they share, as those that share
   an everyday phrase, are left out before.

An item counts as leaked when the score reaches a share of what the whole item
would score.  Words are runs of letters and digits, in lower case for a-z.
Items shorter than an n-gram are matched as a whole against n-grams of their
own length.  Null and empty texts leak nothing.  Repeated items are reported
each under its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import written
from ledgerflow.llm.text import LETTERS, as_long, lists, ngrams, slices, words

SEED_WORDS = 4
FILTER_BITS = 27  # at most: 16 MB
MATCH, MISS = 2, 1


def item_words(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """``(item_id, words)``: the word hashes of every test item that has words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                found = words(data, offsets, LETTERS)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists(as_long(found.hashes), np.diff(found.first))], names=["item_id", "words"])

    return (items.select(items[key].cast("long").alias("item_id"), items[text].alias("text"))
            .mapInArrow(run, "item_id long, words array<long>").where("item_id is not null and size(words) > 0"))


def _seeds(tokens: DataFrame) -> DataFrame:
    """``(item_id, seed)``: distinct n-gram hashes of each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.array(row, np.int64).view(np.uint64) for row in batch.column(1).to_pylist()]
            made = [np.unique(ngrams(w, min(len(w), SEED_WORDS))) for w in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), [len(m) for m in made])),
                 pa.array(as_long(np.concatenate([*made, np.zeros(0, np.uint64)])))], names=["item_id", "seed"])

    return tokens.mapInArrow(run, "item_id long, seed long")


def _filter(seeds: DataFrame, bits: int) -> np.ndarray:
    """One flag for each value of the seeds' lowest bits, packed into bytes."""
    words64 = (seeds.select(F.col("seed").bitwiseAND((1 << bits) - 1).alias("low"))
               .groupBy(F.shiftright("low", 6).alias("at"))
               .agg(F.bit_or(F.expr("shiftleft(1L, int(low & 63))")).alias("bits")))
    packed = np.zeros(1 << max(0, bits - 6), np.int64)
    for batch in words64.toArrow().to_batches():
        packed[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return packed.view(np.uint8)


def _passages(docs: DataFrame, flags: np.ndarray, bits: int, sizes: list[int], reach: int, key: str,
              text: str) -> DataFrame:
    """``(doc_id, start, words, seeds)``: stretches of a document around words where seeds may begin."""
    mask = np.uint64((1 << bits) - 1)

    def maybe(hashes: np.ndarray) -> np.ndarray:
        low = hashes & mask
        return (flags[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                found = words(data, offsets, LETTERS)
                grams = [ngrams(found.hashes, n) for n in sizes]
                at = [np.flatnonzero(maybe(g)) for g in grams]
                seeds = np.concatenate([g[a] for g, a in zip(grams, at, strict=True)])
                ends = np.concatenate([a + n for a, n in zip(at, sizes, strict=True)])
                at = np.concatenate(at)
                doc = np.searchsorted(found.first, at, "right") - 1
                inside = ends <= found.first[doc + 1]  # n-grams across two texts don't count
                order = np.flatnonzero(inside)[np.argsort(at[inside], kind="stable")]
                at, doc, seeds = at[order], doc[order], seeds[order]
                apart = np.ones(len(at), bool)
                apart[1:] = (doc[1:] != doc[:-1]) | (np.diff(at) > reach)
                first = np.flatnonzero(apart)
                last = np.append(first[1:], len(at)) - 1 if len(first) else first
                low = np.maximum(at[first] - reach, found.first[doc[first]])
                high = np.minimum(at[last] + reach + SEED_WORDS, found.first[doc[first] + 1])
                near = [found.hashes[a:b] for a, b in zip(low, high, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc[first])), pa.array(low - found.first[doc[first]]),
                     lists(as_long(np.concatenate([*near, np.zeros(0, np.uint64)])), high - low),
                     lists(as_long(seeds), last - first + 1)], names=["doc_id", "start", "words", "seeds"])

    return (docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text"))
            .mapInArrow(run, "doc_id long, start long, words array<long>, seeds array<long>"))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and the position behind its end in ``passage``.

    Each row of the table is computed at once: a running maximum carries gaps along the row.
    """
    slope = MISS * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        step = np.zeros_like(row)
        step[1:] = row[:-1] + np.where(passage == word, MATCH, -MISS)
        row = np.maximum(np.maximum(step, row - MISS), 0)
        row = np.maximum.accumulate(row + slope) - slope
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def highest_score(item: np.ndarray, passage: np.ndarray) -> int:
    """A score that ``align`` can't exceed: all words of ``item`` that ``passage`` has, in any order, count as equal."""
    sums = np.cumsum(np.append(0, np.where(np.isin(item, passage), MATCH, -MISS)))
    return int((sums - np.minimum.accumulate(sums)).max())


def leaked_items(docs: DataFrame, items: DataFrame, share: float = 0.5, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document and test item it holds: ``doc_id, item_id, similarity, word_end``.

    ``similarity`` is the alignment score as a share of the item's full score;
    ``word_end`` is the number of the document's words up to the match's end.
    """
    tokens = written(item_words(items), "items")
    seeds = written(_seeds(tokens), "seeds")
    facts = tokens.agg(F.max(F.size("words")), F.sum(F.size("words")),
                       F.collect_set(F.least(F.size("words"), F.lit(SEED_WORDS)))).first()
    if facts[0] is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double, word_end long")
    bits = min(FILTER_BITS, max(10, int(facts[1]).bit_length() + 8))
    passages = written(_passages(docs, _filter(seeds, bits), bits, sorted(facts[2]), int(facts[0]), key, text),
                       "passages")
    hits = passages.select("doc_id", "start", F.explode(F.array_distinct("seeds")).alias("seed")).join(seeds, "seed")
    pairs = hits.select("doc_id", "start", "item_id").distinct()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start, passage, item in zip(*(batch.column(i) for i in (2, 3, 4)), strict=True):
                wanted, there = item.values.to_numpy(), passage.values.to_numpy()
                full = MATCH * len(wanted)
                best, end = align(wanted, there) if highest_score(wanted, there) / full >= share else (0, 0)
                found.append((best / full, start.as_py() + end))
            value, end = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(value, pa.float64()),
                                              pa.array(end, pa.int64())],
                                             names=["doc_id", "item_id", "similarity", "word_end"])

    scored = (pairs.join(passages.drop("seeds"), ["doc_id", "start"])
              .join(tokens.withColumnRenamed("words", "item"), "item_id")
              .select("doc_id", "item_id", "start", "words", "item")
              .mapInArrow(score, "doc_id long, item_id long, similarity double, word_end long"))
    return (scored.where(F.col("similarity") >= share).groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct("similarity", "word_end"), F.struct("similarity", -F.col("word_end"))).alias("best"))
            .select("doc_id", "item_id", "best.similarity", "best.word_end"))
