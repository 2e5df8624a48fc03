"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code of 64 bits is cut into :data:`SEGMENTS` segments, and each segment has a
table of the codes by its value. A query looks up its own segments first, then
all values one bit away, then two, one segment at a time. After the segments
up to s have been searched with radius r and the others with r - 1, every code
within ``SEGMENTS * r + s`` bits has been met, counting s from 0: a code further
off in each of them differs in more bits. The search ends as soon as k verified
codes lie within that distance, so the result is exact.

The codes are dealt into blocks of bounded size, each sent to one task once. The
queries are copied to every block and pass through it in batches, and the k best
of all blocks remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

SEGMENTS, WIDTH = 4, 16
# Codes in a block, about: a task holds some 60 bytes for each. Below that, a block for each core, but none smaller
# than the second number.
BLOCK, LEAST = 1 << 20, 1 << 12

# By radius, all ways to change that many bits of a segment.
FLIPS = [np.array([sum(1 << b for b in c) for c in combinations(range(WIDTH), r)], np.int64) for r in range(WIDTH + 1)]


def sign_code(vector: Column) -> Column:
    """A bit for each dimension, set where the value is over 0; at most 64 dimensions."""
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i))
                       .otherwise(F.lit(0).cast("long")))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda total, x: total.bitwiseOR(x))
    return F.when(F.size(vector) > 64, F.raise_error(F.lit("a code holds 64 dimensions at most"))).otherwise(code)


class Tables:
    """The segment tables of one block of codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes.view(np.uint64)
        self.order, self.starts = [], []
        for s in range(SEGMENTS):
            values = self.segment(self.codes, s)
            self.order.append(np.argsort(values, kind="stable").astype(np.int32))
            self.starts.append(np.concatenate(([0], np.cumsum(np.bincount(values, minlength=1 << WIDTH)))))
        self.met = np.zeros(len(codes), bool)

    @staticmethod
    def segment(codes: np.ndarray, s: int) -> np.ndarray:
        return ((codes >> np.uint64(WIDTH * s)) & np.uint64((1 << WIDTH) - 1)).astype(np.int64)

    def nearest(self, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of at least the k nearest codes, with all that tie for the last place."""
        places, distances, within = [], [], np.zeros(65, np.int64)
        for radius, flips in enumerate(FLIPS):
            for s in range(SEGMENTS):
                probes = self.segment(code, s) ^ flips
                first, count = self.starts[s][probes], self.starts[s][probes + 1] - self.starts[s][probes]
                ends = np.cumsum(count)
                found = self.order[s][np.repeat(first - ends + count, count) + np.arange(ends[-1])]
                found = found[~self.met[found]]
                self.met[found] = True
                distance = np.bitwise_count(self.codes[found] ^ code).astype(np.int64)
                within += np.bincount(distance, minlength=65)
                places.append(found)
                distances.append(distance)
                if within[:SEGMENTS * radius + s + 1].sum() >= k:
                    break
            else:
                continue
            break
        place, distance = np.concatenate(places), np.concatenate(distances)
        self.met[place] = False
        near = distance <= np.searchsorted(np.cumsum(within), min(k, len(place)))
        return place[near], distance[near]


FOUND = "query_id long, neighbour_id long, distance long"


def _search(k: int):
    """Answers the queries of one partition: the codes of its block come first, then the queries, equal ones together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, tables, ids, last = [], None, None, None
        for batch in batches:
            given, codes, asked = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            block.append((given[~asked], codes[~asked]))
            if not asked.any():
                continue
            if tables is None:
                ids, known = (np.concatenate(parts) for parts in zip(*block, strict=True))
                tables = Tables(known)
            block.clear()
            found = []
            for query, code in zip(given[asked], codes[asked], strict=True):
                if last is None or last[0] != code:
                    place, distance = tables.nearest(code.view(np.uint64), k + 1)
                    best = np.lexsort((ids[place], distance))[:k + 1]
                    last = code, ids[place][best], distance[best]
                others = np.flatnonzero(last[1] != query)[:k]
                found.append((np.full(len(others), query), last[1][others], last[2][others]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part), pa.int64())
                                              for part in zip(*found, strict=True)],
                                             ["query_id", "neighbour_id", "distance"])

    return run


def top_k(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, neighbour_id, distance)``: the k rows of ``codes(id, code)`` nearest to each query.

    ``queries(query_id, code)`` are not matched with the row of their own id.
    Ties go to the smallest id. With fewer than k other rows a query gets them
    all. Rows without an id or a code are left out.
    """
    # Of equal codes only the k + 1 smallest ids can be among the nearest.
    same = Window.partitionBy("code").orderBy("id")
    index = stored(codes.where("id is not null and code is not null").select("id", "code").distinct()
                   .withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
                   .select("id", "code"), "codes")
    asked = stored(queries.where("query_id is not null and code is not null").select("query_id", "code").distinct(),
                   "queries")
    n, cores = index.count(), index.sparkSession.sparkContext.defaultParallelism
    blocks = max(n // BLOCK, min(n // LEAST, cores - 1)) + 1
    dealt = index.select("id", "code", F.lit(False).alias("asked"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    sought = asked.select("query_id", "code", F.lit(True), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = dealt.union(sought).repartitionById(blocks, F.col("block").cast("int")).sortWithinPartitions(
        "asked", "code").select("id", "code", "asked").mapInArrow(_search(k), FOUND)
    best = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "neighbour_id", "distance")
