"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

A fingerprint sums up the shingles (runs of words) of a whole text in 64 bits,
so texts that share most shingles differ in few bits. Fingerprints are split
into :data:`BLOCKS` blocks. Two that differ in at most ``distance`` bits agree
in at least ``BLOCKS - distance`` blocks, so they meet when all fingerprints
are grouped by every choice of that many blocks. Pairs that meet are kept if
their distance is small enough.

A large group of near copies can crowd a block key. Comparing all pairs there
would grow with the square of the group, so fingerprints that share a key with
over :data:`CROWD` others also meet in another way. If two differ in at most 3
bits, some value lies within 1 bit of the one and 2 bits of the other. All
fingerprints within 2 bits of such a value are linked to one that lies within 1
bit of it. This finds the same components with links that grow in proportion.

Exact copies have one fingerprint and are handled as one. Null and blank texts
have fingerprint 0, which is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import stored
from ledgerline.llm.components import components

SEED = 42
SHINGLE = 3
DISTANCE = 3
BLOCKS = 6
# Fingerprints under one block key that are still compared in pairs.
CROWD = 1000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of a text as a signed integer.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle;
    without words it has fingerprint 0. A bit is set if it is set in over half
    of the shingles' hashes, repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle, len(words))
    spans = zip(starts[:len(words) - n + 1].tolist(), ends[n - 1:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, carry: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``docs(doc_id, text)``, and the columns of ``docs`` named by ``carry``."""
    kept = docs.select(F.col("doc_id").cast("long"), *carry)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(bits, pa.int64())],
                                             ["doc_id", *carry, "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text", *carry).mapInArrow(
        run, T.StructType([*kept.schema.fields, T.StructField("bits", T.LongType())]))


def _block_keys(bits: Column, distance: int) -> Column:
    """For each choice of blocks, its number and the fingerprint's bits in these blocks."""
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    chosen = [sum(m) for m in combinations(masks, BLOCKS - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return F.array(*[F.struct(F.lit(i).alias("choice"), bits.bitwiseAND(F.lit(m).cast("long")).alias("part"))
                     for i, m in enumerate(signed)])


def _flips(most: int) -> list[tuple[int, int]]:
    """(bits changed, mask) of every mask with at most ``most`` bits set."""
    return [(n, v - (1 << 64) if v >> 63 else v) for n in range(most + 1)
            for v in (reduce(lambda a, b: a | 1 << b, c, 0) for c in combinations(range(64), n))]


def _crowd_links(crowd: DataFrame, distance: int) -> DataFrame:
    """Links that join all of ``crowd(id, bits)`` within ``distance`` bits, in proportion to its rows."""
    near_hub = distance // 2
    flips = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(m).cast("long").alias("mask"))
                      for n, m in _flips(distance - near_hub)])
    near = crowd.select("id", "bits", F.explode(flips).alias("f")).select(
        "id", F.col("f.n").alias("n"), F.col("bits").bitwiseXOR(F.col("f.mask")).alias("value"))
    hubs = near.where(F.col("n") <= near_hub).groupBy("value").agg(F.min("id").alias("a"))
    return near.join(hubs, "value").where("a <> id").select("a", F.col("id").alias("b")).distinct()


def near_links(prints: DataFrame, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` whose components are those of all pairs within ``distance`` bits.

    ``prints(id, bits)`` holds each fingerprint once.
    """
    if not 0 <= distance < BLOCKS:
        raise ValueError(f"the distance must be 0 to {BLOCKS - 1} bits")
    keyed = stored(prints.select("id", "bits", F.explode(_block_keys(F.col("bits"), distance)).alias("k"))
                   .select("id", "bits", "k.choice", "k.part"), "block-keys")
    crowded = stored(keyed.groupBy("choice", "part").count().where(F.col("count") > crowd)
                     .select("choice", "part"), "crowded-keys")
    calm, links = keyed, None
    if not crowded.isEmpty():
        calm = keyed.join(crowded, ["choice", "part"], "left_anti")
        links = _crowd_links(keyed.join(crowded, ["choice", "part"], "left_semi").select("id", "bits").distinct(), distance)
    other = calm.select("choice", "part", F.col("id").alias("other"), F.col("bits").alias("other_bits"))
    pairs = calm.join(other, ["choice", "part"]).where(
        (F.col("id") < F.col("other"))
        & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= distance)).select(
        F.col("id").alias("a"), F.col("other").alias("b"))
    return pairs if links is None else pairs.union(links)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE,
                    carry: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, bits, group, component_id)`` for every row of ``docs(doc_id, text)``, and the columns in ``carry``.

    Rows of one ``group`` are linked by a chain of fingerprints, each within ``distance`` bits of the one
    before. ``component_id`` is the group's smallest doc_id, or null if none of its rows has one. Groups
    depend on the texts alone, so rows that share a doc_id can be in different ones.
    """
    prints = stored(fingerprints(docs, shingle, carry), "fingerprints")
    firsts = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = components(near_links(firsts.select(F.col("bits").alias("id"), "bits"), distance))
    # Most fingerprints are alone in their group and need no sum.
    grouped = firsts.join(linked.withColumnRenamed("id", "bits"), "bits")
    first = stored(grouped.groupBy("component_id").agg(F.min("first").alias("least")), "first-of-group")
    named = stored(firsts.join(linked.withColumnRenamed("id", "bits").join(first, "component_id"), "bits", "left").select(
        "bits", F.coalesce("component_id", "bits").alias("group"),
        F.when(F.col("component_id").isNull(), F.col("first")).otherwise(F.col("least")).alias("component_id")),
        "fingerprint-components")
    return prints.join(named, "bits", "left").select("doc_id", *carry, "bits", "group", "component_id")
