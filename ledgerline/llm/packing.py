"""Packing documents into training sequences of several context sizes.

Each document becomes its token ids and an end mark. Documents are routed to
the smallest context size of :data:`TIERS` that holds them; longer ones give
whole windows of the largest size first. Each tier is then packed, the longest
documents first. The gap that a document leaves in its window is filled with
the longest waiting documents that fit, from its own tier or a shorter one.
What no whole document fits is filled with the head of one that is cut there.
So all windows are full. What is left at the end is cut at powers of two,
which need no padding either.

Sequences of one context size are gathered in steps of :data:`STEP` tokens, so
that each step costs the same whatever the size of its windows.

A task packs the documents of its partition by itself, in pools of bounded
size, so nothing is shuffled. Sequence numbers hold the partition's number and
a retried task gives the same ones.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bpe import PATTERN

TIERS = (128, 256, 512, 1024)
END = 0
STEP = 8192
# Waiting tokens at which a task packs what it has.
POOL = 1 << 20

Piece = tuple[int | None, int, np.ndarray, int]
SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "context long, step_id long, ids binary")


@lru_cache(2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file; special tokens in a text are ordinary text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class Packer:
    """Packs pieces ``(doc_id, start, ids, doc_tokens)`` and yields rows of :data:`SCHEMA`."""

    def __init__(self, partition: int):
        self.base = partition << 33
        self.sequences, self.steps = 0, 0
        self.open_steps: dict[int, tuple[int, int]] = {}
        self.waiting: list[tuple[int, int]] = []
        self.pieces: dict[int, Piece] = {}
        self.tokens, self.added = 0, 0

    def add(self, piece: Piece) -> Iterator[tuple]:
        """Take a document; whole windows of the largest size go out at once."""
        doc_id, start, ids, total = piece
        largest = TIERS[-1]
        for at in range(0, len(ids) - largest + 1, largest):
            yield from self.close([(doc_id, start + at, ids[at:at + largest], total)], largest)
        rest = len(ids) % largest
        if rest:
            self.wait((doc_id, start + len(ids) - rest, ids[len(ids) - rest:], total))
        if self.tokens >= POOL:
            yield from self.pack()

    def wait(self, piece: Piece) -> None:
        self.added += 1
        insort(self.waiting, (len(piece[2]), self.added))
        self.pieces[self.added] = piece
        self.tokens += len(piece[2])

    def take(self, place: int) -> Piece:
        length, number = self.waiting.pop(place)
        self.tokens -= length
        return self.pieces.pop(number)

    def pack(self) -> Iterator[tuple]:
        """Fill windows of each tier, the largest first, while what waits fills them."""
        for shorter, context in reversed(list(zip((0, *TIERS), TIERS, strict=False))):
            while self.tokens >= context and self.waiting[-1][0] > shorter:
                window, gap = [], context
                while gap:
                    fits = bisect_right(self.waiting, (gap, self.added)) - 1
                    if fits >= 0:
                        piece = self.take(fits)
                    else:
                        doc_id, start, ids, total = self.take(0)
                        piece = (doc_id, start, ids[:gap], total)
                        self.wait((doc_id, start + gap, ids[gap:], total))
                    window.append(piece)
                    gap -= len(piece[2])
                yield from self.close(window, context)

    def finish(self) -> Iterator[tuple]:
        """Pack the rest, then cut what fills no window at powers of two."""
        yield from self.pack()
        while self.tokens:
            context, window = 1 << self.tokens.bit_length() - 1, []
            gap = context = min(context, TIERS[-1])
            while gap:
                doc_id, start, ids, total = self.take(len(self.waiting) - 1)
                if len(ids) > gap:
                    self.wait((doc_id, start + gap, ids[gap:], total))
                window.append((doc_id, start, ids[:gap], total))
                gap -= len(window[-1][2])
            yield from self.close(window, context)

    def close(self, window: list[Piece], context: int) -> Iterator[tuple]:
        """Number a full window and the step it belongs to."""
        step, filled = self.open_steps.get(context, (None, STEP))
        if filled + context > STEP:
            step, filled = self.steps, 0
            self.steps += 1
        self.open_steps[context] = step, filled + context
        offset = 0
        for doc_id, start, ids, total in window:
            yield (doc_id, start, len(ids), total, self.base | self.sequences, offset, context,
                   self.base | step, ids.tobytes())
            offset += len(ids)
        self.sequences += 1


def _batches(rows: Iterator[tuple], size: int = 4096) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    columns = defaultdict(list)
    for row in rows:
        for name, value in zip(names, row, strict=True):
            columns[name].append(value)
        if len(columns["ids"]) == size:
            yield _batch(names, columns)
            columns.clear()
    if columns:
        yield _batch(names, columns)


def _batch(names: list[str], columns: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[n], pa.binary() if n == "ids" else pa.int64()) for n in names], names)


def pack(docs: DataFrame, path: str) -> DataFrame:
    """One row for each piece of a document of ``docs(doc_id, text)``, in the place it has in its sequence.

    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's. ``ids`` are unsigned little-endian 32-bit integers. ``context``
    is the length of the sequence, ``step_id`` the step it belongs to. A null
    or empty text is just its end mark. ``path`` names a rank file that all
    workers can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packer = tokenizer(path), Packer(TaskContext.get().partitionId())

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                    ids = np.array([*own.encode_ordinary(text.as_py() or ""), END], "<u4")
                    yield from packer.add((doc_id.as_py(), 0, ids, len(ids)))
            yield from packer.finish()

        yield from _batches(rows())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
