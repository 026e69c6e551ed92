"""Encoding and decoding with a SentencePiece BPE model, by a table of prefixes.

Merging the best pair again and again gives every prefix of a text a unique
last token.  The encoder fills a table of these tokens from left to right: an
automaton lists the vocabulary pieces that end at a position, and of these the
one piece is right that may stand behind the last token of the prefix before
it.  Two tokens may stand side by side when merging their joined text gives
these two tokens again.  Reading the table backwards from the end recovers the
ids, in time proportional to the text, however long it is.

No piece holds a space behind another character and no piece holds a character
outside the vocabulary, so texts are encoded in chunks cut there; a bounded
table remembers recent chunks.

Null and empty texts have no ids and decode to the empty text.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
KEPT_CHUNKS = 200_000


class PieceEncoder:
    """``encode`` and ``decode`` as the model's own library does them, without begin and end ids."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        self.texts = [library.id_to_piece(i) for i in every]
        special = {i for i in every if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)
                   or library.is_byte(i)}
        self.byte_ids = {int(self.texts[i][3:5], 16): i for i in every if library.is_byte(i)}
        self.ids = {self.texts[i]: i for i in every if i not in special}
        self.scores = {text: library.get_score(i) for text, i in self.ids.items()}
        self.bytes = [text.replace(SPACE, " ").encode() for text in self.texts]
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        for i in special - set(self.byte_ids.values()):
            self.bytes[i] = b""
        if any(SPACE in text.lstrip(SPACE) for text in self.ids):
            raise ValueError("the model has pieces with a space behind another character")
        self.automaton = ahocorasick.Automaton()
        for text in self.ids:
            self.automaton.add_word(text, (len(text), text))
        self.automaton.make_automaton()
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.edges: dict[str, tuple[list, list]] = {}
        self.kept: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        cut = "" if any("\n" in text for text in self.ids) else "\n"
        self.chunks = re.compile(f"{SPACE}+[^{SPACE}{cut}]*|[^{SPACE}{cut}]+|\n").findall

    def merged(self, text: str, seen: list[tuple[str, float, bool, bool]] | None = None) -> list[str]:
        """Pieces of a short text by merging the best pair, the leftmost of equals, until none is left.

        ``seen`` receives every merge: its piece, its rank, and whether it lies at the text's start and end.
        """
        parts: list[str | None] = list(text)
        after = [*range(1, len(parts)), -1]
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (joined := parts[left] + parts[right]) in self.scores:
                heapq.heappush(queue, (-self.scores[joined], left, right, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            rank, left, right, joined = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            if seen is not None:
                seen.append((joined, rank, before[left] < 0, after[left] < 0))
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]

    def _edges(self, piece: str) -> tuple[list, list]:
        """The parts at the piece's start and at its end while it is merged, each with the ranks it lives between."""
        if piece not in self.edges:
            seen: list[tuple[str, float, bool, bool]] = []
            self.merged(piece, seen)
            sides = []
            for side, first in ((2, piece[0]), (3, piece[-1])):
                steps = [(first, -math.inf), *((m[0], m[1]) for m in seen if m[side])]
                ends = [rank for _, rank in steps[1:]] + [math.inf]
                sides.append([(text, born, gone) for (text, born), gone in zip(steps, ends, strict=True)])
            self.edges[piece] = sides[0], sides[1]
        return self.edges[piece]

    def _fits(self, last: str, piece: str) -> bool:
        """Whether ``piece`` may stand behind the token ``last`` (empty: at the start).

        It may not when, at some moment of merging the two, the part at the end
        of the one and the part at the start of the other would merge first.
        """
        if len(self.adjacent) >= 2 * KEPT_CHUNKS:
            self.adjacent.clear()
        if not last or SPACE * 2 in last + piece:  # runs of spaces have equal ranks
            fits = self.merged(last + piece) == [p for p in (last, piece) if p]
        else:
            fits = not any(
                max(born, since) < min(gone, until)
                and (rank := -self.scores.get(end + start, -math.inf)) < gone and rank <= until
                for end, born, gone in self._edges(last)[1] for start, since, until in self._edges(piece)[0])
        self.adjacent[last, piece] = fits
        return fits

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        table: list[str | None] = [""] + [None] * len(chunk)
        adjacent = self.adjacent
        for at, (size, piece) in self.automaton.iter(chunk):
            if table[at + 1] is None and (last := table[at + 1 - size]) is not None:
                fits = adjacent.get((last, piece))
                if fits or fits is None and self._fits(last, piece):
                    table[at + 1] = piece
        if table[-1] is None or None in table:
            return self._with_unknown(chunk)
        ids, at = [], len(chunk)
        while at:
            ids.append(self.ids[table[at]])
            at -= len(table[at])
        return tuple(ids[::-1])

    def _with_unknown(self, chunk: str) -> tuple[int, ...]:
        """Characters outside the vocabulary become their bytes and part the chunk."""
        ids: list[int] = []
        known = ""
        for char in chunk:
            if char in self.ids:
                known += char
                continue
            ids += self._chunk(known) if known else ()
            ids += [self.byte_ids[b] for b in char.encode("utf-8", "replace")]
            known = ""
        if known == chunk:
            raise ValueError(f"no prefix table for {chunk[:40]!r}")
        return (*ids, *(self._chunk(known) if known else ()))

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        if len(self.kept) >= KEPT_CHUNKS:
            self.older, self.kept = self.kept, {}
        kept, older = self.kept, self.older
        chunks = self.chunks(SPACE + text.replace(" ", SPACE))
        new = set(chunks).difference(kept)
        for chunk in new:
            kept[chunk] = older.get(chunk) or self._chunk(chunk)
        ids = [*chain.from_iterable(map(kept.__getitem__, chunks))]
        for chunk in new:
            if len(chunk) > 64:
                del kept[chunk]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD, the first space goes."""
        raw = b"".join(map(self.bytes.__getitem__, ids))
        return raw.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each model in a Python worker, with its tables kept between tasks."""
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    """The model file's bytes, which travel with the tasks (half a megabyte)."""
    with open(path, "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids, decoded)`` of every row of ``docs``: token ids of the whole text and the text they decode to."""
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [own.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([np.array(i, np.int32) for i in ids], pa.list_(pa.int32())),
                     pa.array(map(own.decode, ids), pa.string())], names=["key", "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(docs[key], docs[text]).mapInArrow(run, f"key {kind}, ids array<int>, decoded string")
            .withColumnRenamed("key", key))


def digests(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, ids_sha256, decoded_sha256)``: as ``encoded``, with only digests leaving the task."""
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        names = [str(i) for i in range(len(own.texts))]
        for batch in batches:
            rows = []
            for value in batch.column(1):
                ids = own.encode(value.as_py() or "")
                rows.append((len(ids), hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(own.decode(ids).encode()).hexdigest()))
            counts, of_ids, of_text = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_text, pa.string())], names=["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(docs[key], docs[text])
            .mapInArrow(run, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("key", key))
