"""Words and runs of words in Arrow columns of text, hashed without a Python object for each.

Hashes are prefix polynomials modulo 2^64: with P[i] the sum of the first i
terms x[j] * BASE^j, the run from i to k has the hash (P[k] - P[i]) * BASE^-i.
Runs that are equal have equal hashes wherever they stand. The reverse isn't
certain, so callers compare the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
# Bytes of text handled at a time; a longer text is handled by itself.
PART = 1 << 21
WORD, GAP, BREAK = 0, 1, 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_tables = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int, which: str) -> np.ndarray:
    """The first n powers of BASE, or of its inverse if ``which`` is down."""
    if len(_tables[which]) < n:
        base = BASE if which == "up" else pow(BASE, -1, 1 << 64)
        factors = np.full(max(n, PART), base, np.uint64)
        factors[0] = 1
        _tables[which] = np.cumprod(factors)
    return _tables[which][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value with all its bits spread over all others, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _prefixes(x: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(x) + 1, np.uint64)
    np.cumsum(x * _powers(len(x), "up"), out=sums[1:])
    return sums


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of n values, by its first."""
    count = max(len(hashes) - n + 1, 0)
    sums = _prefixes(hashes)
    return mixed((sums[n:n + count] - sums[:count]) * _powers(count, "down"))


class Words(NamedTuple):
    """Words of some texts in order: row of the text, first byte and end in ``data``, number of the piece, hash."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    hash: np.ndarray

    def phrases(self, first: np.ndarray, n: int) -> list[str]:
        """The n words from each of ``first`` on, joined by one space."""
        held, starts, ends = self.data.tobytes(), self.start, self.end
        inner = [(starts[first + j].tolist(), ends[first + j].tolist()) for j in range(n)]
        return [b" ".join([held[a[i]:b[i]] for a, b in inner]).decode() for i in range(len(first))]


def words_in(texts: pa.Array, kinds: np.ndarray) -> Iterator[Words]:
    """The words of all ``texts`` with A-Z as a-z, in parts; a null text has none.

    ``kinds`` says for each byte whether it belongs to a word, parts words, or
    also ends a piece. Bytes over 127 must belong to words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, held = texts.buffers()
    if not len(texts) or held is None:
        return
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held, a = np.frombuffer(held, np.uint8), 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + PART, "right")) - 1)
        edges, data = ends[a:b + 1] - ends[a], LOWER[held[ends[a]:ends[b]]]
        if len(data):
            yield _words(data, edges, a, kinds)
        a = b


def _words(data: np.ndarray, edges: np.ndarray, row: int, kinds: np.ndarray) -> Words:
    kind = kinds[data]
    inside, first = kind == WORD, np.zeros(len(data) + 1, bool)
    first[edges] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    stops[:-1] &= ~inside[1:] | first[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    piece = np.cumsum((kind == BREAK) | first[:-1], dtype=np.int32)[start]
    sums = _prefixes(data.astype(np.uint64) + np.uint64(1))
    hashes = mixed((sums[end] - sums[start]) * _powers(len(data), "down")[start])
    return Words(data, row + np.searchsorted(edges, start, "right") - 1, start, end, piece, hashes)


class BitFilter:
    """A set of 64-bit hashes in a table of fixed size: it holds all that were put in, and perhaps others.

    The table has ``2 ** size`` bits, however many hashes there are. The fuller
    it is, the more others pass.
    """

    def __init__(self, hashes: DataFrame, size: int = 27):
        """Put in the column ``hash`` of ``hashes``; Spark sets the bits, and the driver gets no more than the table."""
        slot = F.shiftrightunsigned("hash", 64 - size)
        parts = hashes.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        self.size, self.table = size, np.zeros(max((1 << size) // 8, 4096), np.uint8)
        for part, bits in parts.collect():
            self.table[(part - 1) * 4096:part * 4096] = np.frombuffer(bits, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash is in the table."""
        slot = hashes >> np.uint64(64 - self.size)
        return (self.table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
