"""Vectorised word tables and hashes over Arrow text columns.

A word is a longest run of bytes other than space, tab and the other ASCII
line controls (0x09-0x0D).  Everything works on the UTF-8 bytes of a whole
Arrow batch at once, so a text costs a few passes of numpy whatever its
length; nothing is cut to a prefix.  Hashes are 64-bit and depend only on the
words, so they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

RADIX = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, name: str, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept between batches."""
    if name not in _powers or len(_powers[name]) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers[name][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[s:e]`` for each (s, e); equal runs get equal hashes anywhere."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values.astype(np.uint64) * _power(RADIX, "up", len(values)), out=total[1:])
    down = _power(INVERSE, "down", len(values) + 1)
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a batch of texts, in order; ``bounds[i]:bounds[i+1]`` are those of text i."""

    data: np.ndarray      # UTF-8 bytes of all texts
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    bounds: np.ndarray    # len(texts) + 1 positions in the word arrays

    def hashes(self, lower: bool = False) -> np.ndarray:
        data = LOWER[self.data] if lower else self.data
        return run_hashes(data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)

    def owner(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null texts have no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    inner = np.concatenate([[False], ~SPACE[data], [False]])
    first, last = inner[1:-1] & ~inner[:-2], inner[1:-1] & ~inner[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]  # texts touch without a space between
    first[cuts] = inner[1:-1][cuts]
    last[cuts - 1] = inner[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``limit`` text bytes, at least one row each, to bound memory."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        to = min(max(at + 1, to), at + (1 << 16))
        yield batch.slice(at, to - at)
        at = to


def shingle_hashes(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): distinct lower-cased ``size``-word shingles of each text, sorted within it.

    A text with fewer words has its whole word sequence as its one shingle; one without words has none.
    Hashes have 48 bits; the upper 16 bits of the sort key number the texts, so pieces from
    :func:`slices` hold at most 65,536 of them.
    """
    hashes, counts = words.hashes(lower=True), np.diff(words.bounds)
    per = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    owner = np.repeat(np.arange(len(counts)), per)
    starts = words.bounds[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(per) - per, per)
    found = run_hashes(hashes, starts, starts + np.minimum(counts, size)[owner])
    keys = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (found >> np.uint64(16)))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    keys = keys[new]
    bounds = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(48))
    if len(counts) == 1 << 16:
        bounds[-1] = len(keys)
    return keys & np.uint64((1 << 48) - 1), bounds
