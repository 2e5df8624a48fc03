"""Benchmark decontamination by winnowing.

A passage counts as leaked if :data:`WINDOW` words in a row of a benchmark item
stand in a document. Both sides are cut into all runs of :data:`GRAM` words,
and of every ``WINDOW - GRAM + 1`` runs in a row the one with the smallest hash
becomes a fingerprint. A shared passage of :data:`WINDOW` words holds the same
runs on both sides, hence the same fingerprint: none is missed. Items with fewer
words are found by one run of their own length.

Documents keep only fingerprints that pass a filter of all benchmark
fingerprints, whose size is fixed. Each one that is left is extended to the
windows around it, and these are joined with the windows of the benchmark by
their words, so hash collisions do no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored
from ledgerline.llm.grams import GAP, WORD, BitFilter, Words, run_hashes, words_in

WINDOW, GRAM = 10, 5
# Letters, digits and all beyond ASCII make words.
KINDS = np.full(256, GAP, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    KINDS[_first:_last + 1] = WORD


def winnowed(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each window of all texts in ``words``, and place and hash of its fingerprint."""
    hashes, span = run_hashes(words.hash, GRAM), WINDOW - GRAM + 1
    count = max(len(hashes) - span + 1, 0)
    least, place = hashes[:count].copy(), np.arange(count)
    for j in range(1, span):
        better = hashes[j:j + count] <= least
        np.copyto(least, hashes[j:j + count], where=better)
        place[better] = np.flatnonzero(better) + j
    first = _whole(words, np.arange(count), WINDOW)
    return first, place[first], least[first]


def _whole(words: Words, first: np.ndarray, size: int) -> np.ndarray:
    """Those of ``first`` from which ``size`` words lie in one text."""
    first = first[(first >= 0) & (first + size <= len(words.row))]
    return first[words.row[first] == words.row[first + size - 1]]


def benchmark_windows(items: DataFrame) -> DataFrame:
    """``(item_id, size, phrase, hash)`` for each window of ``items(item_id, text)``, with its fingerprint's hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_in(batch.column(1), KINDS):
                length = np.bincount(words.row)[words.row]
                first, _, hashes = winnowed(words)
                found = [(WINDOW, first, hashes)]
                for size in np.unique(length[length < WINDOW]).tolist():
                    first = _whole(words, np.flatnonzero(length == size), size)
                    found.append((size, first, run_hashes(words.hash, size)[first]))
                for size, first, hashes in found:
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(words.row[first])), pa.array([size] * len(first), pa.int32()),
                        pa.array(words.phrases(first, size), pa.string()), pa.array(hashes.view(np.int64))],
                        ["item_id", "size", "phrase", "hash"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        run, "item_id string, size int, phrase string, hash long")


def candidates(docs: DataFrame, known: BitFilter, short: list[int]) -> DataFrame:
    """``(doc_id, n_words, key, windows)`` for each row of ``docs(doc_id, text)``.

    ``windows(size, phrase, starts)`` are those that may stand in the benchmark.
    ``key`` names the text if there are any. ``short`` are the lengths of items under a window.
    """
    kind = "doc_id long, n_words long, key string, windows array<struct<size: int, phrase: string, starts: array<int>>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, found = batch.column(1), np.zeros(batch.num_rows, np.int64), {}
            for words in words_in(texts, KINDS):
                counts += np.bincount(words.row, minlength=batch.num_rows)
                begins = np.searchsorted(words.row, np.arange(batch.num_rows))
                _, place, hashes = winnowed(words)
                new = np.diff(place, prepend=-1) > 0
                place = place[new][known.has(hashes[new])]
                around = np.unique(place[:, None] - np.arange(WINDOW - GRAM + 1))
                hits = [(WINDOW, _whole(words, around, WINDOW))]
                hits += [(n, _whole(words, np.flatnonzero(known.has(run_hashes(words.hash, n))), n)) for n in short]
                for size, first in hits:
                    rows = words.row[first]
                    for row, start, phrase in zip(rows.tolist(), (first - begins[rows]).tolist(),
                                                  words.phrases(first, size), strict=True):
                        found.setdefault(row, {}).setdefault((size, phrase), []).append(start)
            keys = [hashlib.sha256(texts[i].as_py().encode()).hexdigest() if i in found else None
                    for i in range(batch.num_rows)]
            windows = [[{"size": n, "phrase": p, "starts": s} for (n, p), s in found.get(i, {}).items()]
                       for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(keys, pa.string()), pa.array(windows, pa.list_(pa.struct(
                    [("size", pa.int32()), ("phrase", pa.string()), ("starts", pa.list_(pa.int32()))])))],
                ["doc_id", "n_words", "key", "windows"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, kind)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids)`` for each row of ``docs(doc_id, text)``.

    ``n_hit`` counts the words that lie in a window of ``items(item_id, text)``;
    ``item_ids`` are the items with such windows, sorted as strings. Items
    without an id or a word match nothing, and items that share an id are one.
    Null and wordless texts have no words. Rows with equal texts get equal
    results, so copies are joined only once.
    """
    benchmark = stored(benchmark_windows(items.where("item_id is not null")), "benchmark-windows")
    short = [r["size"] for r in benchmark.where(F.col("size") < WINDOW).select("size").distinct().collect()]
    known = BitFilter(benchmark.select("hash"))
    rows = stored(candidates(docs, known, short), "contamination-candidates")
    # Windows that stand in the same items count as one from here on.
    windows = stored(benchmark.groupBy("phrase", "size").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
                     .withColumn("item_set", F.sha2(F.to_json("items"), 256)), "benchmark-item-sets")
    hits = stored(rows.where("key is not null").select("key", F.explode("windows").alias("w")).select("key", "w.*")
                  .groupBy("key", "size", "phrase").agg(F.first("starts").alias("starts"))
                  .join(windows.select("phrase", "size", "item_set"), ["phrase", "size"])
                  .select("key", "size", "starts", "item_set"), "benchmark-hits")
    before = Window.partitionBy("key").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    covered = hits.select("key", "size", F.explode("starts").alias("start")).select("key", F.greatest(
        end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0)).alias("new")).groupBy(
        "key").agg(F.sum("new").alias("n_hit"))
    sets = stored(hits.groupBy("key").agg(F.sort_array(F.collect_set("item_set")).alias("sets"))
                  .withColumn("group", F.sha2(F.to_json("sets"), 256)), "item-sets-of-texts")
    item_lists = windows.select("item_set", "items").dropDuplicates(["item_set"])
    named = (sets.select("group", "sets").dropDuplicates(["group"]).select("group", F.explode("sets").alias("item_set"))
             .join(item_lists, "item_set").select("group", F.explode("items").alias("item")).groupBy("group")
             .agg(F.sort_array(F.collect_set("item")).alias("item_ids")))
    found = stored(covered.join(sets.select("key", "group"), "key").join(named, "group")
                   .select("key", "n_hit", "item_ids"), "contaminated-texts")
    none = F.array().cast("array<string>")
    clean = rows.where("key is null").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                                             none.alias("item_ids"))
    return clean.union(rows.where("key is not null").select("doc_id", "n_words", "key").join(found, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids")))
