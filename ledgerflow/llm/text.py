"""Words of whole columns at once: numpy over the UTF-8 bytes of an Arrow string column.

A word is a run of bytes that a table of 256 flags marks as word bytes.
Word hashes are 64 bits wide, so two different words (or word sequences)
are taken for one with a probability of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20  # of text worked on at once, unless one text is longer
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xBF58476D1CE4E5B9)
BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS = np.zeros(256, bool)  # ASCII letters and digits, and every byte of other characters
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX2
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with the bytes of their texts and each text's offsets; null texts are empty."""
    at = batch.schema.get_field_index(column)
    texts = batch.column(at).cast(pa.large_string()).fill_null("")
    sizes = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + SLICE_BYTES, "right")) - 1)
        offsets = sizes[start:end + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
        yield batch.slice(start, end - start), data, offsets - offsets[0]
        start = end


@dataclass
class Words:
    """Word ``i`` covers bytes ``starts[i]:ends[i]``; text ``d`` has words ``first[d]:first[d + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        full = offsets[:-1][np.diff(offsets) > 0]
        begins[full] = inside[full]
        last = offsets[1:][np.diff(offsets) > 0] - 1
        stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word's bytes, A-Z as a-z."""
    out, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + (1 << 20), "right")))
        low, high = starts[at], ends[to - 1]
        powers = powers_of_base(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_CODES[LOWER[data[low:high]]] * powers[0][:-1], out=sums[1:])
        out[at:to] = (sums[ends[at:to] - low] - sums[starts[at:to] - low]) * powers[1][starts[at:to] - low]
        at = to
    return mixed(out)


_POWERS: list[np.ndarray] = []


def powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse; those for the usual length are kept."""
    if _POWERS and len(_POWERS[0]) >= n:
        return _POWERS[0][:n], _POWERS[1][:n]
    made = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(max(n, (1 << 20) + 1), base, np.uint64)
        p[0] = 1
        made.append(np.cumprod(p))
    if n <= (1 << 20) + 1:
        _POWERS[:] = made
    return made[0][:n], made[1][:n]


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` items from each position on (the last ``n - 1`` positions have none)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for j in range(n):
        total = total * MIX + hashes[j:len(hashes) - n + 1 + j]
    return mixed(total)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list column of consecutive runs of ``values``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                                    pa.array(values))


def as_long(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)
