"""Byte-level BPE encoding and decoding as a tree reduction.

The split pattern cuts a text into pieces, and each piece is encoded by
itself. A piece is halved until its parts are tokens, and neighbouring results
are joined up the tree. A join encodes only a window around the border anew.
The window starts at one token on each side and grows until the tokens next to
its edges stay as they are when encoded together with the window's outermost
ones. A row of tokens whose neighbours all stay that way is the one encoding of
its bytes, so nothing outside the window can change. Long pieces without a
break therefore cost little more than in proportion to their length.

Decoding concatenates the bytes of tokens up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How texts are cut before encoding: contractions, then runs of letters, of numbers and of other signs, each
# with a space before it, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
# Encoded pieces that a worker keeps at hand; all are forgotten when there are more.
KEPT_PIECES = 400_000
UNRANKED = 1 << 62


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


class Codec(dict):
    """Token ids of pieces, as packed 32-bit integers; a missing piece is encoded and kept."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(PATTERN)
        self._merged = lru_cache(1 << 17)(self._merge)
        self._short = lru_cache(1 << 17)(self._halved)

    def _merge(self, window: bytes) -> tuple[bytes, ...]:
        """The definition of BPE: merge the adjacent pair of lowest rank until no pair has one.

        A merged pair only forms pairs of higher rank, so all places of a pair are merged in one pass.
        """
        ranks, parts = self.ranks, [window[i:i + 1] for i in range(len(window))]
        while len(parts) > 1:
            best = min(map(ranks.get, map(bytes.__add__, parts, parts[1:]), repeat(UNRANKED)))
            if best == UNRANKED:
                break
            token, merged, i = self.tokens[best], [], 0
            while i < len(parts):
                whole = i + 1 < len(parts) and parts[i] + parts[i + 1] == token
                merged.append(token if whole else parts[i])
                i += 1 + whole
            parts = merged
        return tuple(parts)

    def _stays(self, a: bytes, b: bytes) -> bool:
        return self._merged(a + b) == (a, b)

    def join(self, left: tuple[bytes, ...], right: tuple[bytes, ...]) -> tuple[bytes, ...]:
        """The encoding of two neighbours from their own encodings."""
        size = 1
        while True:
            a, b = max(len(left) - size, 0), min(size, len(right))
            window = self._merged(b"".join(left[a:] + right[:b]))
            if (not a or self._stays(left[a - 1], window[0])) and (
                    b == len(right) or self._stays(window[-1], right[b])):
                return left[:a] + window + right[b:]
            size *= 2

    def _halved(self, piece: bytes) -> tuple[bytes, ...]:
        half = len(piece) // 2
        return self.join(self.reduce(piece[:half]), self.reduce(piece[half:]))

    def reduce(self, piece: bytes) -> tuple[bytes, ...]:
        """The tokens of a piece that isn't empty."""
        if piece in self.ranks:
            return (piece,)
        return self._short(piece) if len(piece) < 10 else self._halved(piece)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array([self.ranks[t] for t in self.reduce(piece.encode("utf-8", "surrogatepass"))],
                       np.int32).tobytes()
        if len(piece) < 64:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit integers."""
        return b"".join(map(self.__getitem__, self.pattern.findall(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        if len(ids) > 4096:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(2)
def codec(path: str) -> Codec:
    """The codec of a rank file, read once by each worker."""
    return Codec(path)


def _with_column(batch: pa.RecordBatch, values: pa.Array, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def encode(docs: DataFrame, path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the token ids of the whole ``text``; a null text has none.

    ``path`` names a rank file that all workers can read. Special tokens in a
    text are ordinary text.
    """
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows = batch.slice(part, 256)
                ids = [own.encode(t.as_py() or "") for t in rows.column(place)]
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                yield _with_column(rows, pa.ListArray.from_arrays(
                    ends, np.frombuffer(b"".join(ids), np.int32)), into)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.ArrayType(
        T.IntegerType()))]))


def decode(docs: DataFrame, path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids stand for; null ids are none."""
    place = docs.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows = batch.slice(part, 256)
                texts = [own.decode(i.values.to_numpy(zero_copy_only=False) if i.is_valid else np.empty(0, np.int32))
                         for i in rows.column(place)]
                yield _with_column(rows, pa.array(texts, pa.binary()), into)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.BinaryType())]))


def digests(docs: DataFrame, path: str) -> DataFrame:
    """For each document its token count, and SHA-256 of its ids and of what they decode to."""
    encoded = encode(docs.select("doc_id", "text"), path).select("doc_id", "ids")
    counted = encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"))
    return decode(counted, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
