"""Quality classifier: a small convolutional network over the bytes of a text, in numpy.

A text is cut into overlapping chunks that cover it wholly.  Every byte has a
learned vector, learned filters look at the vectors of a chunk, and each filter
keeps its strongest response in the whole text.  A logistic layer combines
these maxima into the probability of good quality.

The network is trained on the driver from a bounded sample (``Fit``): at most
``rows`` labelled texts with at most ``sample_bytes`` bytes, in the order of a
hash of their ids, none longer than a hundredth of these bytes.  Scoring covers every byte of every text.

Null and empty texts are one empty chunk and get a score like any other.
Labels that are null or belong to no document are not used; without both
classes in the sample there is nothing to learn, and all texts get one score:
near 1 or 0 if only good or bad texts are known, and 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import slices

CHUNK, STEP = 24, 12  # bytes in a chunk, and from one chunk to the next
VECTOR, FILTERS = 4, 32
PAD = 256
AT_ONCE = 32_768  # chunks


@dataclass(frozen=True)
class Fit:
    rows: int = 6_000
    sample_bytes: int = 24 << 20
    epochs: int = 12
    batch: int = 48
    rate: float = 0.01
    seed: int = 7


@dataclass
class Network:
    bytes: np.ndarray  # 257 x VECTOR
    filters: np.ndarray  # CHUNK * VECTOR x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.bytes, self.filters, self.bias, self.weights, self.offset]

    def responses(self, codes: np.ndarray) -> np.ndarray:
        return self.bytes[codes].reshape(len(codes), -1) @ self.filters + self.bias

    def probability(self, maxima: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.maximum(maxima, 0) @ self.weights + self.offset)))


def _chunks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte codes of the chunks, some at a time, and the text that each belongs to."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-np.maximum(sizes - (CHUNK - STEP), 0) // STEP))
    first = np.concatenate([[0], np.cumsum(counts)])
    for start in range(0, first[-1], AT_ONCE):
        chunk = np.arange(start, min(start + AT_ONCE, first[-1]))
        text = np.searchsorted(first, chunk, "right") - 1
        at = offsets[text] + (chunk - first[text]) * STEP
        where = at[:, None] + np.arange(CHUNK)
        inside = where < offsets[text + 1][:, None]
        codes = np.full(where.shape, PAD, np.int16)
        codes[inside] = data[where[inside]]
        yield codes, text


def maxima(network: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each filter's strongest response in each text."""
    best = np.full((len(offsets) - 1, FILTERS), -np.inf, np.float32)
    for codes, text in _chunks(data, offsets):
        first = np.flatnonzero(np.diff(text, prepend=-1))
        best[text[first]] = np.maximum(best[text[first]], np.maximum.reduceat(network.responses(codes), first))
    return best


def train(texts: list[bytes], labels: np.ndarray, fit: Fit = Fit()) -> Network:
    """Minimise the log loss with Adam; a filter learns from the chunk with its strongest response."""
    if len({*labels.tolist()}) < 2:
        zeros = lambda *shape: np.zeros(shape, np.float32)
        known = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        return Network(zeros(257, VECTOR), zeros(CHUNK * VECTOR, FILTERS), zeros(FILTERS), zeros(FILTERS),
                       np.array(known, np.float32))
    random = np.random.default_rng(fit.seed)
    draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
    share = labels.mean()
    net = Network(draw(257, VECTOR, scale=0.5), draw(CHUNK * VECTOR, FILTERS, scale=(CHUNK * VECTOR) ** -0.5),
                  np.zeros(FILTERS, np.float32), draw(FILTERS, scale=0.1),
                  np.array(np.log(share / (1 - share)), np.float32))
    speed = [np.zeros_like(p) for p in net.parts()]
    power = [np.zeros_like(p) for p in net.parts()]
    step, total = 0, fit.epochs * -(-len(texts) // fit.batch)
    for _ in range(fit.epochs):
        order = random.permutation(len(texts))
        for start in range(0, len(order), fit.batch):
            own = order[start:start + fit.batch]
            step += 1
            rate = fit.rate * (1 - step / (total + 1))
            for part, grad, m, v in zip(net.parts(), _gradients(net, [texts[i] for i in own], labels[own]), speed,
                                        power, strict=True):
                m[...] = 0.9 * m + 0.1 * grad
                v[...] = 0.999 * v + 0.001 * grad * grad
                part -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    return net


def _gradients(net: Network, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    best = np.full((len(texts), FILTERS), -np.inf, np.float32)
    chosen = np.zeros((len(texts), FILTERS, CHUNK), np.int16)
    columns = np.arange(FILTERS)
    for codes, text in _chunks(data, offsets):
        found = net.responses(codes)
        edges = [*np.flatnonzero(np.diff(text, prepend=-1)), len(text)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            at = found[start:end].argmax(0) + start
            better = found[at, columns] > best[text[start]]
            best[text[start], better] = found[at, columns][better]
            chosen[text[start], better] = codes[at[better]]
    pooled = np.maximum(best, 0)
    error = ((net.probability(best) - labels) / len(texts)).astype(np.float32)
    back = (error[:, None] * net.weights) * (best > 0)
    vectors = net.bytes[chosen].reshape(len(texts), FILTERS, -1)
    to_bytes = (back[:, :, None] * net.filters.T[None]).reshape(-1, VECTOR)
    of_bytes = np.stack([np.bincount(chosen.ravel(), to_bytes[:, k], 257) for k in range(VECTOR)], 1)
    return [of_bytes.astype(np.float32), np.einsum("tf,tfi->if", back, vectors), back.sum(0), pooled.T @ error,
            error.sum()]


def fitted(docs: DataFrame, labels: DataFrame, usable: Column | None = None, fit: Fit = Fit()) -> Network:
    """A network trained on ``labels(doc_id, quality)``; ``usable`` says which labelled ids may be learned from."""
    marked = labels.where("quality is not null")
    if usable is not None:
        marked = marked.where(usable)
    sample = (marked.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit.rows))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .where(F.octet_length("text") <= fit.sample_bytes // 100)
            .join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id"))
    texts, quality, size = [], [], 0
    for row in rows.toLocalIterator():
        text = row["text"].encode()
        if size + len(text) > fit.sample_bytes:
            break
        size += len(text)
        texts.append(text)
        quality.append(row["quality"])
    return train(texts, np.array(quality, np.float32), fit)


def scored(docs: DataFrame, network: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)``: the probability of good quality of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                score = network.probability(maxima(network, data, offsets))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score, pa.float64())],
                                                 names=["doc_id", "score"])

    return (docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text"))
            .mapInArrow(run, "doc_id long, score double"))


def kept(docs: DataFrame, network: Network, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, with all their columns."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.rename_columns([str(i) for i in range(batch.num_columns)])
            for part, data, offsets in slices(named, str(at)):
                score = network.probability(maxima(network, data, offsets))
                yield part.filter(pa.array(score >= least)).rename_columns(batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
