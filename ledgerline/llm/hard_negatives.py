"""Hard negatives for contrastive training, found with cover trees.

An anchor's positives are the rows of its label with the largest inner products.
Its hard negatives have another label and score almost as high, but not so high
that they may be unlabelled positives: a window below the positive's score.

Each vector gets one more component that brings all of them to the same length,
so they lie on a sphere and an inner product follows from an angle. A cover tree splits them
level by level into balls, each level with smaller covering radii. The angle to a ball's centre and
its radius bound the scores of everything inside. A search opens the ball
with the highest bound first, skips balls outside the window or without a wanted label, computes the scores
in the leaves exactly, and ends when no ball can hold a better row.

The vectors are dealt into blocks with a tree each. Every block answers all
queries, and the best answers of all blocks remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

# Vectors in a block at most, about, and the fewest that are worth a block of their own.
BLOCK, SMALL_BLOCK = 1 << 17, 1 << 10
# Balls that one is split into at most, vectors in a leaf, balls opened at first, queries asked together.
FAN, LEAF, OPEN, TOGETHER = 32, 128, 8, 1 << 10
# Inner products must stay below this, and their keys in 64 bits.
LIMIT = float(1 << 45)
NONE = -(1 << 63)


class CoverTree:
    """The balls around some vectors of equal length, for exact searches by inner product."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        if squares.max(initial=0) >= LIMIT:
            raise ValueError("inner products must stay below 2^45")
        self.length = float(np.sqrt(squares.max(initial=0)))
        sphere = np.column_stack((vectors, np.sqrt(squares.max(initial=0) - squares)))
        order, balls, at = np.arange(len(ids)), [(0, len(ids), 0)], 0
        radii, children = [], []
        while at < len(balls):
            begin, end, centre = balls[at]
            at += 1
            rows = order[begin:end]
            held = sphere[rows]
            near = self._distances(held, sphere[centre])
            radii.append(near.max())
            first = len(balls)
            if len(rows) > LEAF and radii[-1] > 1e-7 * self.length:
                # Its centre, the row furthest from it, and others spread over the ball.
                spread = np.arange(1, min(FAN, 2 * len(rows) // LEAF)) * len(rows) // FAN
                centres = np.unique([near.argmin(), near.argmax(), *spread])
                own = np.argmax(held @ held[centres].T, axis=1)
                order[begin:end] = rows[np.argsort(own, kind="stable")]
                ends = begin + np.cumsum(np.bincount(own, minlength=len(centres)))
                balls += [(int(a), int(b), rows[c]) for a, b, c in zip([begin, *ends[:-1]], ends, centres, strict=True) if b > a]
            children.append((first, len(balls)))
        self.begin, self.end, centres = (np.array(x, np.int64) for x in zip(*balls, strict=True))
        self.centres, self.children = vectors[centres], np.array(children)
        self.angles = 2 * np.arcsin(np.minimum(np.array(radii) / max(2 * self.length, 1e-300), 1))
        self.labels, self.vectors, self.scored = labels[order], vectors[order], 0
        # Places by falling id, so that of equal scores the smaller id has the larger key.
        falling = np.argsort(-ids, kind="stable")
        self.by_place, places = ids[falling], np.empty(len(ids), np.int64)
        places[falling] = np.arange(len(ids))
        self.places = places[order]
        self.least = np.array([self.labels[a:b].min() for a, b in zip(self.begin, self.end, strict=True)])
        self.most = np.array([self.labels[a:b].max() for a, b in zip(self.begin, self.end, strict=True)])

    def _distances(self, points: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * (self.length ** 2 - points @ centre), 0))

    def _bounds(self, balls: slice, queries: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product that each ball can hold for each query, with room for rounding."""
        angle = np.arccos(np.clip(queries @ self.centres[balls].T / np.maximum(scale, 1e-300), -1, 1))
        room = 0.5 + 1e-6 * scale
        return (scale * np.cos(np.minimum(angle + self.angles[balls], np.pi)) - room,
                scale * np.cos(np.maximum(angle - self.angles[balls], 0)) + room)

    def best(self, queries: np.ndarray, labels: np.ndarray, same: bool, k: int, low: np.ndarray,
             high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the query, id and score of the k best rows for each query, best first.

        Rows have the query's label, or any other, and score from ``low`` to ``high``. Of equal scores the
        smaller id comes first. All queries open their best balls, then twice as many, and so on; those
        that open the same ball read it together.
        """
        n = len(self.places)
        scale = self.length * np.sqrt(np.einsum("ij,ij->i", queries, queries))[:, None]
        # A row's key orders by score, then by id.
        keys = np.full((len(queries), k), NONE)
        waiting = np.full((len(queries), len(self.begin)), -np.inf)
        waiting[:, 0], opened = np.inf, OPEN
        while True:
            waiting[waiting < (keys[:, :1] // n)] = -np.inf
            chosen = waiting > -np.inf
            if not chosen.any():
                break
            if opened < waiting.shape[1]:
                chosen &= waiting >= np.partition(waiting, -opened, axis=1)[:, -opened, None]
            waiting[chosen] = -np.inf
            opened *= 2
            for ball in np.flatnonzero(chosen.any(axis=0)).tolist():
                asks = np.flatnonzero(chosen[:, ball])
                label, least, most = labels[asks, None], low[asks, None], high[asks, None]
                inner = slice(*self.children[ball])
                if inner.start < inner.stop:
                    lowest, highest = self._bounds(inner, queries[asks], scale[asks])
                    a, b = self.least[inner], self.most[inner]
                    wanted = (a <= label) & (b >= label) if same else (a != label) | (b != label)
                    wanted &= (highest >= least) & (lowest <= most)
                    waiting[asks, inner] = np.where(wanted, highest, -np.inf)
                else:
                    rows = slice(self.begin[ball], self.end[ball])
                    scores = queries[asks] @ self.vectors[rows].T
                    self.scored += scores.size
                    fits = ((self.labels[rows] == label) == same) & (scores >= least) & (scores <= most)
                    better = np.flatnonzero((fits & (scores >= keys[asks, :1] // n)).any(axis=1))
                    asks, fits, scores = asks[better], fits[better], scores[better]
                    found = np.where(fits, scores.astype(np.int64) * n + self.places[rows], NONE)
                    # The k-th best comes first, as the bound for what is still waiting.
                    keys[asks] = np.partition(np.hstack((keys[asks], found)), -k, axis=1)[:, -k:]
        keys = -np.sort(-keys, axis=1)
        query, place = np.nonzero(keys > NONE)
        found = keys[query, place]
        return query, self.by_place[found % n], found // n


def _by_length(rows: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The rows with vectors of each length, and these vectors as an array."""
    lengths = rows["vector"].value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(lengths).tolist():
        part = rows.filter(pa.array(lengths == size))
        yield size, part, part["vector"].flatten().to_numpy().astype(float).reshape(-1, size) if size else np.zeros(
            (part.num_rows, 0))


def _answers(same: bool, k: int):
    """Answers to the queries of one block, whose vectors come first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, trees = {}, None
        for batch in batches:
            asks = batch["query"].is_valid()
            for size, rows, vectors in _by_length(batch.filter(pc.invert(asks))):
                held.setdefault(size, []).append((rows["id"].to_numpy(), rows["label"].to_numpy(), vectors))
            for size, rows, vectors in _by_length(batch.filter(asks)):
                if trees is None:
                    trees = {n: CoverTree(*map(np.concatenate, zip(*parts, strict=True))) for n, parts in held.items()}
                    held.clear()
                label, low, high = (rows[c].to_numpy() for c in ("label", "low", "high"))
                for i in range(0, rows.num_rows if size in trees else 0, TOGETHER):
                    part = slice(i, i + TOGETHER)
                    query, ids, scores = trees[size].best(vectors[part], label[part], same, k, low[part], high[part])
                    asked = pa.array(query + i)
                    yield pa.RecordBatch.from_arrays(
                        [rows["query"].take(asked), rows["positive_score"].take(asked), pa.array(ids), pa.array(scores)],
                        ["query", "positive_score", "id", "score"])

    return run


def _search(vectors: DataFrame, queries: DataFrame, blocks: int, same: bool, k: int) -> DataFrame:
    """``(query, positive_score, place, id, score)``: the k best of ``vectors(id, label, vector)`` for each query.

    ``queries(query, label, vector, positive_score, low, high)`` are told apart by their first and fourth
    column. Each vector goes to one block and each query to all of them.
    """
    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "label", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "*")
    found = dealt.unionByName(asked, allowMissingColumns=True).repartitionById(blocks, "block").sortWithinPartitions(
        F.col("query").isNotNull()).mapInArrow(_answers(same, k), "query long, positive_score long, id long, score long")
    best = Window.partitionBy("query", "positive_score").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


def mine(rows: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the anchors among ``rows``.

    ``rows(id, label, vector, is_anchor)`` have integer labels and arrays of integers. The positives of an
    anchor are the ``positives`` other rows of its label with the highest inner products. For each one, its
    negatives are the ``negatives`` highest rows of other labels that score from ``low`` to ``high`` percent
    of the positive. Of equal scores the smaller id comes first.

    Rows with a null id, label, vector or component take no part, and repeated rows count once. Vectors are
    only compared with others of their length. An anchor without positives or negatives has no rows.
    """
    whole = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
             & ~F.exists("vector", F.isnull))
    rows = stored(rows.where(whole).select(
        F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"),
        F.coalesce("is_anchor", F.lit(False)).alias("is_anchor")).distinct(), "labelled-vectors")
    # Of equal vectors with one label only the smallest ids can be among the best.
    copies = Window.partitionBy("label", "vector").orderBy("id")
    index = stored(rows.select("id", "label", "vector").withColumn("copy", F.row_number().over(copies))
                   .where(F.col("copy") <= max(positives + 1, negatives)).drop("copy"), "distinct-vectors")
    n = index.count()
    blocks = max(-(-n // BLOCK), min(rows.sparkSession.sparkContext.defaultParallelism, n // SMALL_BLOCK), 1)

    # Anchors with one label and vector ask once.
    anchors = rows.where("is_anchor")
    asked = stored(anchors.select("label", "vector").distinct().withColumn("query", F.monotonically_increasing_id()),
                   "queries")
    by_query = anchors.join(asked, ["label", "vector"]).select(F.col("id").alias("anchor_id"), "query")
    near = _search(index, asked.select("*", F.lit(0).cast("long").alias("positive_score"), F.lit(-LIMIT).alias("low"),
                                       F.lit(LIMIT).alias("high")), blocks, True, positives + 1)
    best = Window.partitionBy("anchor_id", "query").orderBy(F.desc("positive_score"), "positive_id")
    pairs = stored(by_query.join(near.select("query", F.col("id").alias("positive_id"), F.col("score").alias(
        "positive_score")), "query").where("positive_id <> anchor_id").withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= positives).drop("place"), "positives")

    # Below zero no score lies between these shares of another.
    score = F.col("positive_score")
    windows = pairs.where(score >= 0).select("query", "positive_score").distinct().join(asked, "query").select(
        "*", F.call_function("div", score * low + 99, F.lit(100)).cast("double").alias("low"),
        F.call_function("div", score * high, F.lit(100)).cast("double").alias("high"))
    return pairs.join(_search(index, windows, blocks, False, negatives), ["query", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
