"""Phrase mining after Toivonen: which word sequences are frequent, and which of them belong together.

A phrase can only be frequent if the phrases without its first and without its
last word are.  Those whose two parts are known to be frequent are candidates,
and the candidates that turn out rare are the negative border.

1. A sample of the texts, with a lowered limit, proposes frequent phrases.
2. A pass over all texts counts the proposed phrases and their border exactly.
3. If phrases of the border are frequent after all, longer ones become
   candidates: further passes count these too, until no pass finds any more.

So the sample only saves work; the result is exact whatever it holds.  These
passes count 64-bit codes of phrases, and a last one the texts of those that are
frequent.  What is known to be frequent travels as a bitmap of ``BITS`` bits.  It
may take some phrases for frequent that are not, which costs their counting and
nothing else.

Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces into
words at blanks and tabs; A-Z count as a-z.  Every language is mined by itself
and a null language is ``und``.  Null and empty texts have no phrases, repeated
rows count each time, and without any frequent phrase the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.frames import written
from ledgerflow.llm.text import LOWER, MIX, Words, as_long, mixed, slices, words

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
WORD = ~BREAKS
WORD[[0x20, 0x09]] = False
LONGEST = 4
BITS = 1 << 27
SAMPLE = 0.2
TOP_PARTS = 64
TEXT_BYTES = 1 << 20  # of phrases turned into strings at once

# What ``collocations`` computes, stated for DuckDB over a table ``documents(text, lang)``.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                               'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
split AS (SELECT lang, list_filter(string_split_regex(piece, '[\x20\x09]+'), lambda w: w <> '') AS words FROM pieces),
starts AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS i FROM split),
grams AS (
    SELECT lang, words[i:i + k - 1] AS phrase, count(*) AS f
    FROM starts, range(1, 5) AS sizes(k) WHERE i + k - 1 <= len(words) GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM grams WHERE len(phrase) = 1 GROUP BY lang),
often AS (SELECT * FROM grams WHERE f >= 30),
cuts AS (
    SELECT p.lang, p.phrase, p.f AS a, l.f AS l, r.f AS r, k, (2000000::HUGEINT * p.f) // (l.f + r.f) AS score
    FROM often p, range(1, 4) AS cut(k), often l, often r
    WHERE k < len(p.phrase) AND l.lang = p.lang AND r.lang = p.lang AND l.phrase = p.phrase[1:k]
      AND r.phrase = p.phrase[k + 1:]),
lowest AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
inner_parts AS (
    SELECT lang, phrase[i:j] AS phrase, max(f) AS longer
    FROM often, range(1, 5) AS b(i), range(1, 5) AS e(j)
    WHERE j > i AND j <= len(phrase) AND j - i + 1 < len(phrase) GROUP BY ALL)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(array_to_string(phrase, ' '))) AS rank,
       array_to_string(phrase, ' ') AS phrase, a, l, r, n, score::BIGINT AS score
FROM lowest JOIN totals USING (lang) LEFT JOIN inner_parts USING (lang, phrase)
WHERE longer IS NULL OR 100::HUGEINT * longer < 80::HUGEINT * a
QUALIFY rank <= 2000
"""


def _codes(hashes: np.ndarray, size: int, lang: np.ndarray) -> np.ndarray:
    """Code of the ``size`` words from each word on: a hash that covers their language, and their number in the last bits."""
    last = max(0, len(hashes) - size + 1)
    total = np.zeros(last, np.uint64)
    for j in range(size):
        total = total * MIX + hashes[j:last + j]
    return mixed(total + lang[:last]) >> np.uint64(2) << np.uint64(2) | np.uint64(size - 1)


def _languages(column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages, the index of each row's and its hash."""
    coded = column.fill_null("und").dictionary_encode()
    names, index = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    hashes = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names]
    return names, index, np.array(hashes, np.uint64)[index] if names else np.zeros(0, np.uint64)


def _bitmap(codes: DataFrame) -> np.ndarray:
    """One bit for every code."""
    bit = F.shiftrightunsigned("code", 2).bitwiseAND(BITS - 1) + 1  # Spark numbers the bits of a bitmap from 1
    rows = codes.groupBy(F.bitmap_bucket_number(bit).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        out[(row["row"] - 1) * len(part):row["row"] * len(part)] = part
    return out


def _has(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    at = codes >> np.uint64(2) & np.uint64(BITS - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _sent(bitmap: np.ndarray) -> bytes:
    """A bitmap as tasks receive it: mostly empty ones shrink to little more than their bits."""
    return pa.compress(bitmap.tobytes(), codec="zstd", asbytes=True)


def _received(sent: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(sent, decompressed_size=BITS // 8, codec="zstd"), np.uint8)


def _phrases(data: np.ndarray, found: Words, seed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: the codes of the words from every word on, and which of them are in one piece."""
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    piece = (np.cumsum(BREAKS[data], dtype=np.int32)[found.starts] if len(data) else 0) + text
    for size in range(1, LONGEST + 1):
        last = max(0, len(piece) - size + 1)
        yield _codes(found.hashes, size, seed), piece[:last] == piece[size - 1:]


def _candidates(docs: DataFrame, before: np.ndarray | None, known: np.ndarray) -> DataFrame:
    """``(code, seen)``: counts of the candidates by ``known`` that were none by ``before``.

    The first pass (no ``before``) also counts every single word.
    """
    first_pass = before is None
    shared = docs.sparkSession.sparkContext.broadcast((None if first_pass else _sent(before), _sent(known)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, known = (sent and _received(sent) for sent in shared.value)
        both = lambda bitmap, codes: (has := _has(bitmap, codes))[:-1] & has[1:]
        for batch in batches:
            for part, data, offsets in slices(batch):
                found = words(data, offsets, WORD)
                seed = np.repeat(_languages(part.column(0))[2], np.diff(found.first))
                shorter = None
                for codes, whole in _phrases(data, found, seed):
                    if shorter is None:
                        wanted = np.full(len(codes), first_pass)
                    elif len(codes):
                        wanted = whole & both(known, shorter)
                        if not first_pass:
                            wanted &= ~both(before, shorter)
                    else:
                        break
                    shorter = codes
                    own, seen = np.unique(codes[wanted], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(as_long(own)), pa.array(seen)], names=["code", "seen"])

    return docs.select("lang", "text").mapInArrow(run, "code long, seen long")


def frequent_codes(docs: DataFrame, least: int, known: np.ndarray | None = None) -> tuple[DataFrame, np.ndarray]:
    """``(code, seen)`` of every phrase that ``docs(lang, text)`` hold at least ``least`` times.

    Also returns the bitmap of those that can be part of a longer one; ``known`` is such a bitmap and proposes phrases.
    """
    before, known, tables = None, np.zeros(BITS // 8, np.uint8) if known is None else known, []
    while True:
        counted = _candidates(docs, before, known).groupBy("code").agg(F.sum("seen").alias("seen"))
        tables.append(written(counted.where(F.col("seen") >= least), "phrase-codes"))
        after = known | _bitmap(tables[-1].where(F.col("code").bitwiseAND(3) < LONGEST - 1))
        if np.array_equal(after, known):
            return reduce(DataFrame.union, tables), known
        before, known = known, after


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[slice, pa.Array]]:
    """The given byte ranges as strings, some at a time."""
    group = np.cumsum(ends - starts) // TEXT_BYTES
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(starts)]
    for part in map(slice, edges[:-1], edges[1:]):
        sizes = ends[part] - starts[part]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        joined = data[np.repeat(starts[part] - offsets[:-1], sizes) + np.arange(offsets[-1])]
        yield part, pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int64)),
                                                     pa.py_buffer(joined)).cast(pa.string())


def frequent_phrases(docs: DataFrame, least: int, known: np.ndarray | None = None) -> DataFrame:
    """``(lang, phrase, seen)`` of every phrase that ``docs(lang, text)`` hold at least ``least`` times.

    Codes find them; their texts are then counted, so two phrases with one code stay apart.
    The empty phrase stands for all words of a language.
    """
    often = _bitmap(frequent_codes(docs, least, known)[0])
    shared = docs.sparkSession.sparkContext.broadcast(_sent(often))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, columns = _received(shared.value), ["lang", "phrase", "seen"]
        for batch in batches:
            for part, data, offsets in slices(batch):
                found = words(data, offsets, WORD)
                names, lang, seed = _languages(part.column(0))
                lang, seed = np.repeat(lang, np.diff(found.first)), np.repeat(seed, np.diff(found.first))
                names = pa.array(names, pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array([""] * len(names)), pa.array(
                    np.bincount(lang, minlength=len(names)))], names=columns)
                # the texts with one blank between words, in which a phrase is one range of bytes
                keep = WORD[data]
                plain = np.where(keep, LOWER[data], 0x20).astype(np.uint8)
                keep[1:] |= WORD[data[:-1]]
                place = np.cumsum(keep, dtype=np.int32)
                plain, starts, ends = plain[keep], place[found.starts] - 1, place[found.ends - 1]
                for size, (codes, whole) in enumerate(_phrases(data, found, seed), 1):
                    at = np.flatnonzero(whole & _has(often, codes))
                    _, first, seen = np.unique(codes[at], return_index=True, return_counts=True)
                    at = at[first]
                    for some, texts in _texts(plain, starts[at], ends[at + size - 1]):
                        yield pa.RecordBatch.from_arrays(
                            [names.take(pa.array(lang[at[some]])), texts, pa.array(seen[some])], names=columns)

    counted = (docs.select("lang", "text").mapInArrow(run, "lang string, phrase string, seen long")
               .groupBy("lang", "phrase").agg(F.sum("seen").alias("seen")))
    return written(counted.where((F.col("seen") >= least) | (F.col("phrase") == "")), "phrases")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """Each language's ``top`` phrases whose parts occur together rather than apart.

    A phrase seen ``a`` times whose two parts are seen ``l`` and ``r`` times
    scores ``2000000 * a / (l + r)``, at the cut where that is lowest.  Phrases
    inside a longer one that is at least ``covered`` percent as frequent are
    left out.  ``n`` is the number of words of the language.
    """
    sample = docs.select("lang", "text").sample(SAMPLE, seed=7)
    _, proposed = frequent_codes(sample, max(2, int(least * SAMPLE / 2)))
    every = frequent_phrases(docs, least, proposed)
    split = every.where("phrase <> ''").withColumn("words", F.split("phrase", " ", -1))
    longer = split.where("size(words) > 1").withColumnRenamed("seen", "a")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    places = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = longer.select("lang", "phrase", "a", "words", places).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    seen = lambda side, name: split.select("lang", F.col("phrase").alias(side), F.col("seen").alias(name))
    scored = cuts.join(seen("left", "l"), ["lang", "left"]).join(seen("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("(2000000 * cast(a as decimal(20,0))) div (l + r)"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select(
        "lang", "phrase", "cut.*")

    inner = [(start, size) for size in range(2, LONGEST) for start in range(1, LONGEST - size + 2)]
    parts = [F.when(F.size("words") >= max(size + 1, start + size - 1), part(F.lit(start), F.lit(size)))
             for start, size in inner]
    inside = longer.select("lang", "a", F.explode(F.array_compact(F.array(*parts))).alias("phrase"))
    covering = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = lambda name: F.col(name).cast("decimal(20,0)")
    kept = lowest.join(covering, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (whole("longer") * 100 < whole("a") * covered))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(TOP_PARTS))).orderBy(*best)
    first = kept.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    totals = every.where("phrase = ''").select("lang", F.col("seen").alias("n"))
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
