"""Line dedup: passages that an earlier document already holds go from the later one.

Lines are the text's own lines, cut further behind words whose hash is smaller
than those of the words around them.  The same words are cut alike in every
document, so a passage is found wherever it begins inside a line.

1. From each line on, the shortest run of lines with ``min_words`` words has a
   hash.  Each document is paired with the first document that holds such a
   run, which is long enough to be deleted.  So a passage in a million
   documents makes a million pairs and not their square.
2. The two documents are aligned with patience diff: lines that occur once in
   both are anchors, in their longest common order, and grow over equal lines.
3. Lines that the diff leaves, as those of moved or doubled passages, are looked
   up in the whole other document by the shortest runs of ``min_words`` words.
4. Common blocks of at least ``min_words`` words are deleted from the document
   with the larger id.  The first copy always stays.

Lines are compared by their words, with A-Z as a-z.  Null texts stay null; a
text that is deleted wholly becomes empty.  Rows that share an id are never
compared with each other, and each loses only what its own text repeats.  Rows
without an id stay as they are and are no earlier copy for others.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerflow.llm.frames import split_by_ids, written
from ledgerflow.llm.text import as_long, lists, mixed, powers_of_base, slices, words

NEAR = 3  # a cut's hash is the smallest of so many words on both sides
LINE_END = 0x0A


def cut_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, digest, lines, sizes, ends)``: hash, number of words and last byte of each line; ``digest`` is the text's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                hashes, sizes, ends, counts = _lines(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), lists(as_long(hashes), counts), lists(sizes.astype(np.int32), counts),
                     lists(ends.astype(np.int32), counts)], names=["doc_id", "digest", "lines", "sizes", "ends"])

    return (docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("digest"))
            .mapInArrow(run, "doc_id long, digest long, lines array<long>, sizes array<int>, ends array<int>"))


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    found = words(data, offsets)
    count = len(found.hashes)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
    cut = np.ones(count, bool)
    for step in range(1, NEAR + 1):
        left, right = found.hashes[:-step], found.hashes[step:]
        apart = doc[:-step] != doc[step:]
        cut[step:] &= (right < left) | apart
        cut[:-step] &= (left <= right) | apart
    breaks = np.cumsum(data == LINE_END)
    if count:
        cut[:-1] |= breaks[found.starts[1:]] != breaks[found.ends[:-1] - 1]
        cut[found.first[1:][np.diff(found.first) > 0] - 1] = True
    last = np.flatnonzero(cut)
    start = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
    powers = powers_of_base(count + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(found.hashes * powers[0][:count])])
    hashes = mixed((sums[last + 1] - sums[start]) * powers[1][start])
    counts = np.bincount(doc[last], minlength=len(offsets) - 1)
    return hashes, last - start + 1, found.ends[last] - offsets[doc[last]], counts


def _seeds(cut: DataFrame, min_words: int) -> DataFrame:
    """``(seed, doc_id)``: hashes of the shortest runs of ``min_words`` words, once a document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(runs(lines.values.to_numpy(), sizes.values.to_numpy(), min_words)[0])
                     for lines, sizes in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(as_long(np.concatenate([*found, np.zeros(0, np.uint64)]))),
                 pa.array(np.repeat(batch.column(0).to_numpy(), [len(f) for f in found]))], names=["seed", "doc_id"])

    return cut.where("doc_id is not null and size(lines) > 0").select("doc_id", "lines", "sizes").mapInArrow(
        run, "seed long, doc_id long")


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Ranges of ``a`` that patience diff aligns with equal lines of ``b``."""
    matched: dict[int, int] = {}
    spans = [(0, len(a), 0, len(b))]
    while spans:
        a0, a1, b0, b1 = spans.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched[a0] = b0
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched[a1] = b1
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {line: j for j, line in enumerate(b[b0:b1], b0) if in_b[line] == 1 and in_a.get(line) == 1}
        anchors = _rising([(i, where[line]) for i, line in enumerate(a[a0:a1], a0) if line in where])
        if anchors:
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            matched.update(anchors)
            for (i, j), (k, m) in zip(edges, edges[1:], strict=False):
                if k > i + 1 and m > j + 1:
                    spans.append((i + 1, k, j + 1, m))
    ranges: list[tuple[int, int]] = []
    for i in sorted(matched):
        if ranges and ranges[-1][1] == i and matched[i] == matched[i - 1] + 1:
            ranges[-1] = ranges[-1][0], i + 1
        else:
            ranges.append((i, i + 1))
    return ranges


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs`` that rises in both numbers; the first already do."""
    piles: list[int] = []
    tops: list[int] = []
    below: list[int] = []
    for at, (_, j) in enumerate(pairs):
        pile = bisect_left(piles, j)
        below.append(tops[pile - 1] if pile else -1)
        piles[pile:pile + 1], tops[pile:pile + 1] = [j], [at]
    out, at = [], tops[-1] if tops else -1
    while at >= 0:
        out.append(pairs[at])
        at = below[at]
    return out[::-1]


def runs(lines: np.ndarray, sizes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of the shortest run of at least ``min_words`` words from each line on."""
    total = np.cumsum(np.append(0, sizes))
    end = np.searchsorted(total, total[:-1] + min_words)
    start = np.flatnonzero(end <= len(lines))
    end = end[start]
    powers = powers_of_base(len(lines) + 1)
    sums = np.append(np.uint64(0), np.cumsum(lines.view(np.uint64) * powers[0][:-1]))
    return mixed((sums[end] - sums[start]) * powers[1][start]), start, end


def held(own: np.ndarray, sizes: np.ndarray, other: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Ranges of ``own`` made of blocks of at least ``min_words`` words that ``other`` holds, anywhere in it."""
    total, found = np.cumsum(np.append(0, sizes)), np.zeros(len(own), bool)
    for start, end in aligned(own.tolist(), other.tolist()):
        if total[end] - total[start] >= min_words:
            found[start:end] = True
    if not found.all():
        known = dict(zip(own.tolist(), sizes.tolist(), strict=True))
        other_sizes = np.array([known.get(line, min_words) for line in other.tolist()], np.int64)
        for step in (1, -1):  # each line of a common block is in a run from its start or back from its end
            hashes, starts, ends = runs(own[::step], sizes[::step], min_words)
            there = np.isin(hashes, runs(other[::step], other_sizes[::step], min_words)[0])
            for start, end in zip(starts[there], ends[there], strict=True):
                found[::step][start:end] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found, [0]]))).tolist()
    return [*zip(edges[::2], edges[1::2], strict=True)]


def repeated_passages(docs: DataFrame, min_words: int = 25, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, digest, starts, ends)``: byte ranges of each text that an earlier document holds too."""
    cut = written(cut_lines(docs, key, text), "lines")
    seeds = _seeds(cut, min_words)
    firsts = seeds.groupBy("seed").agg(F.min("doc_id").alias("earlier"))
    pairs = written(seeds.join(firsts, "seed").where("earlier < doc_id").select("doc_id", "earlier").distinct(), "pairs")
    cut, _ = split_by_ids(cut, F.col("doc_id"), pairs.select("doc_id").union(pairs.select("earlier")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, list, list, list] = [], [], [], []
            for doc_id, digest, own, sizes, ends, other in zip(*(c.to_pylist() for c in batch.columns[:2]), *batch.columns[2:],
                                                               strict=True):
                last = [0, *ends.values.to_numpy()]
                for start, end in held(*(x.values.to_numpy() for x in (own, sizes, other)), min_words):
                    for column, value in zip(out, (doc_id, digest, last[start], last[end]), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([*(pa.array(ids, pa.int64()) for ids in out[:2]),
                                              *(pa.array(places, pa.int32()) for places in out[2:])],
                                             names=["doc_id", "digest", "start", "end"])

    earlier = cut.select(F.col("doc_id").alias("earlier"), F.col("lines").alias("other"))
    ranges = (pairs.hint("merge").join(earlier, "earlier").hint("merge").join(cut, "doc_id")
              .select("doc_id", "digest", "lines", "sizes", "ends", "other")
              .mapInArrow(run, "doc_id long, digest long, start int, end int").distinct())
    return (ranges.groupBy("doc_id", "digest").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))
            .select("doc_id", "digest", F.col("ranges.start").alias("starts"), F.col("ranges.end").alias("ends")))


def without_repeats(docs: DataFrame, min_words: int = 25, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages deleted from their texts, and the number of deleted bytes as ``cut_bytes``.

    Other columns stay as they are; a column ``cut_bytes`` of the input is replaced.
    """
    ranges = repeated_passages(docs, min_words, key, text)
    docs = docs.drop("cut_bytes")
    names = docs.columns
    at = names.index(text)
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))  # names that can't clash
    own = plain[f"c{names.index(key)}"].cast("long")
    ranges = written(ranges, "ranges")
    some, others = split_by_ids(plain, own, ranges.select("doc_id"))
    # ranges grow with the texts: as a merge join, disk use grows evenly, with no step where they outgrow a broadcast
    same = (own == ranges["doc_id"]) & (F.xxhash64(plain[f"c{at}"]) == ranges["digest"])
    joined = some.join(ranges.hint("merge"), same, "left").drop("doc_id", "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            texts, removed = columns[at], np.zeros(batch.num_rows, np.int64)
            marked = np.flatnonzero(columns[-1].is_valid().to_numpy(zero_copy_only=False))
            if len(marked):
                kept = texts.to_pylist()
                for row in marked:
                    kept[row], removed[row] = _without(kept[row], columns[-2][row].as_py(), columns[-1][row].as_py())
                texts = pa.array(kept, pa.string())
            yield pa.RecordBatch.from_arrays([*columns[:at], texts, *columns[at + 1:-2], pa.array(removed)],
                                             names=[*names, "cut_bytes"])

    schema = StructType([*docs.schema.fields, StructField("cut_bytes", LongType())])
    return joined.mapInArrow(run, schema).union(others.withColumn("cut_bytes", F.lit(0).cast("long")))


def _without(text: str | None, starts: list[int], ends: list[int]) -> tuple[str | None, int]:
    """``text`` without some byte ranges, which may overlap, and the number of bytes that went."""
    if text is None:
        return None, 0
    data, parts, at = text.encode(), [], 0
    for start, end in zip(starts, ends, strict=True):
        if start > at:
            parts.append(data[at:start])
        at = max(at, end)
    parts.append(data[at:])
    left = b"".join(parts)
    return left.decode().lstrip() if starts[0] == 0 else left.decode(), len(data) - len(left)
