"""N-gram Jaccard join: documents whose sets of word shingles overlap almost wholly.

Two documents link when ``100 * |A & B| >= percent * |A | B|``.  The result gives
every document the smallest id that links reach from it.

1. Documents with equal sets link anyway; only the first of them goes on.
2. Documents that may link meet through keys: every three neighbours in the
   order of the shingles' hashes form a key, over as many of the smallest
   hashes as it takes.  Two linked sets differ in so few shingles that they
   share three neighbours: always where the whole set is used, otherwise but
   for a chance under ``MISSED``, as small as that of a hash collision.
3. Documents connected by shared keys form a cluster, so each document's set
   travels once, whatever the number of its keys.  Clusters too large for one
   task are cut into chunks, and every two chunks meet in a task of their own.
4. In a cluster, an inverted index lists the documents of each shingle.  A set
   looks for partners by T-occurrence search: it needs at least T of its
   shingles in a partner, so it sets its longest lists aside, merges the short
   ones with a heap and probes the long ones by binary search for what is left
   (DivideSkip).  Only links between parts that aren't connected yet are kept.

Words are runs of anything but white space, with A-Z as a-z.  A text with fewer
words than a shingle is one shingle.  Null and empty texts have no shingles and
link with nothing.  Repeated rows link like other copies.  A row without an id
only joins the group of an equal set.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import components, written
from ledgerflow.llm.text import as_long, lists, mixed, ngrams, slices, words

RUN = 3
MISSED = 1e-12
CHUNK_SHINGLES = 300_000


def signature_length(percent: int) -> int:
    """How many of the smallest hashes give linked sets a common run, but for a chance of ``MISSED``.

    Each hash of the union is shared with a chance of at least ``percent``; this
    follows the chance that no run of ``RUN`` shared ones has come up yet.
    """
    if percent < 75:
        raise ValueError("sets that differ in more than a quarter may share no neighbours")
    shared = percent / 100
    waiting, length = [1.0] + [0.0] * (RUN - 1), 0
    while sum(waiting) > MISSED:
        waiting = [sum(waiting) * (1 - shared), *(w * shared for w in waiting[:-1])]
        length += 1
    return length


def _sets(hashes: np.ndarray, first: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text."""
    grams = ngrams(hashes, size)
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end - start >= size:
            yield np.unique(grams[start:end - size + 1])
        else:
            yield ngrams(hashes[start:end], end - start) if end > start else grams[:0]


def _keys(own: np.ndarray, length: int) -> np.ndarray:
    keys = ngrams(own[:length], RUN)
    if len(own) <= 8:  # sets this small may share only two neighbours
        keys = np.concatenate([keys, ngrams(own, 2)])
    return keys


def signatures(docs: DataFrame, size: int, percent: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, sum1, sum2, keys)``: size and digests of each document's set, and its keys."""
    length = signature_length(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                found = words(data, offsets)
                rows, keys = [], []
                for own in _sets(found.hashes, found.first, size):
                    rows.append((len(own), own.sum(dtype=np.uint64), mixed(own + np.uint64(1)).sum(dtype=np.uint64)))
                    keys.append(_keys(own, length))
                numbers = np.array(rows, np.uint64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(as_long(np.ascontiguousarray(c))) for c in numbers.T),
                     lists(as_long(np.concatenate(keys)), np.array([len(k) for k in keys]))],
                    names=["doc_id", "n_shingles", "sum1", "sum2", "keys"])

    return (docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text"))
            .mapInArrow(run, "doc_id long, n_shingles long, sum1 long, sum2 long, keys array<long>"))


def _shingled(docs: DataFrame, size: int) -> DataFrame:
    """``(cluster, chunks, doc_id, shingles)`` from the same columns with texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                found = words(data, offsets)
                own = [*_sets(found.hashes, found.first, size)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], lists(as_long(np.concatenate(own)), np.array([len(s) for s in own]))],
                    names=["cluster", "chunks", "doc_id", "shingles"])

    return docs.mapInArrow(run, "cluster long, chunks int, doc_id long, shingles array<long>")


def search(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents that links connect, without superfluous ones."""
    order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    sizes = [len(s) for s in sets]
    _, index = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)
    by_shingle = np.argsort(index, kind="stable")
    ends = np.cumsum(np.bincount(index))
    postings = [p.tolist() for p in np.split(holders[by_shingle], ends[:-1])]
    starts = np.cumsum([0, *sizes])
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    found = []
    for own, size in enumerate(sizes):
        needed = -(-percent * size // 100)  # partners are at least as large
        later = []
        for shingle in index[starts[own]:starts[own + 1]]:
            held = postings[shingle]
            if held[-1] > own:
                later.append(held)
        if len(later) < needed:
            continue
        later.sort(key=len)
        aside = min(needed - 1, int(needed / (0.01 * math.log2(len(later[-1]) + 1) + 1)))
        short, long = later[:len(later) - aside], later[len(later) - aside:]
        for other, same in groupby(heapq.merge(*(held[bisect_left(held, own + 1):] for held in short))):
            if percent * sizes[other] > 100 * size:
                break  # all that follow are too large
            count = sum(1 for _ in same)
            if count + len(long) < needed or root(other) == root(own):
                continue
            for left, held in zip(range(len(long), 0, -1), long, strict=True):
                if count + left < needed:
                    break
                at = bisect_left(held, other)
                count += at < len(held) and held[at] == other
            if 100 * count >= percent * (size + sizes[other] - count):
                parent[root(other)] = root(own)
                found.append((ids[own], ids[other]))
    return found


def linked(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``."""
    marks = written(signatures(docs, size, percent, key, text), "signatures")
    same = ["n_shingles", "sum1", "sum2"]
    firsts = marks.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    first_of = written(marks.drop("keys").join(firsts, same, "left")
                       .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "copies")
    alone = first_of.where("doc_id = first_id and n_shingles > 0").select("doc_id").distinct()

    keys = marks.join(alone, "doc_id").select("doc_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    # a document meets the first holder of each of its keys; all of these link to the lowest one
    met = keys.join(shared, "key").groupBy("doc_id").agg(F.min("b").alias("b"), F.collect_set("b").alias("others"))
    meeting = (met.select(F.explode(F.array_union("others", F.array("doc_id"))).alias("a"), "b")
               .where("a <> b").distinct())
    clusters = components(meeting, "clusters").select(F.col("id").alias("doc_id"), F.col("component_id").alias("cluster"))

    sized = clusters.join(first_of.select("doc_id", "n_shingles").distinct(), "doc_id")
    chunks = (sized.groupBy("cluster")
              .agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).cast("int").alias("chunks")))
    placed = clusters.join(chunks, "cluster")
    texts = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text"))
    sets = _shingled(texts.join(placed, "doc_id").select("cluster", "chunks", "doc_id", "text"), size)
    mine, other = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"), F.col("other")
    dealt = (sets.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("cluster", F.least("mine", other).alias("low"), F.greatest("mine", other).alias("high"),
                     "doc_id", "shingles"))

    def run(group: pa.Table) -> pa.Table:
        shingles = group["shingles"].combine_chunks()
        ends = shingles.offsets.to_numpy()
        values = shingles.values.to_numpy()
        found = search(group["doc_id"].to_pylist(), [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)],
                       percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    links = dealt.groupBy("cluster", "low", "high").applyInArrow(run, "a long, b long")
    reached = components(links, "links")
    return (first_of.join(reached, F.col("first_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "first_id").alias("component_id")))
