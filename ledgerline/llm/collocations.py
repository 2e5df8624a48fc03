"""Phrase collocation mining with Rabin-Karp fingerprints.

Prefix polynomials hash every word and every run of up to :data:`LONGEST` words.
A first pass over the texts counts the words. Each frequent word then gets a
number, by which tasks know it from its fingerprint of 64 bits.

The passes for pairs and for longer runs count the words' numbers, so different
phrases never share a count. A run can only be frequent if the runs inside it are,
so most long ones never leave their task: the fingerprints of frequent pairs are
kept in a filter of fixed size. Of the runs that begin with the same word of a text only
the longest leaves it, since the others are its beginnings: runs with the same first three
words meet in one place, where their beginnings are counted too. Only frequent phrases
are spelled out, once each, by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored
from ledgerline.llm.grams import BREAK, GAP, WORD, BitFilter, Words, mixed, run_hashes, words_in

LONGEST, LEAST, BEST = 5, 100, 2000
# Runs that a task adds up before it passes them on.
HELD = 1 << 22
# Bits of a pair's fingerprint that count: more than the filter tells apart.
BITS = 40
UNKNOWN = "und"
KINDS = np.full(256, WORD, np.uint8)
KINDS[[0x20, 0x09]] = GAP
KINDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = BREAK


class Vocabulary:
    """Numbers from 1 on for words of all languages, known by their whole fingerprints; 8 bytes a word."""

    def __init__(self, prints: np.ndarray):
        self.prints = np.append(np.uint64(0), np.unique(prints))

    def numbers(self, prints: np.ndarray) -> np.ndarray:
        """The number of each word, 0 if it has none."""
        at = np.searchsorted(self.prints, prints, "right") - 1
        return np.where(self.prints[at] == prints, at, 0)


def _fingerprints(words: Words, salts: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The fingerprint of each run of n words by its first; only the upper ``bits`` bits count."""
    hashes = mixed(words.hash ^ salts[words.row])
    unused = np.uint64(64 - bits)
    return (hashes if n == 1 else run_hashes(hashes, n)) >> unused << unused


def _runs(words: Words, n: int, passed: np.ndarray | None = None, size: int = 1) -> np.ndarray:
    """The first words of the runs of n words in one piece in which all runs of ``size`` words have ``passed``."""
    count = max(len(words.piece) - n + 1, 0)
    whole = words.piece[:count] == words.piece[n - 1:]
    if passed is not None:
        for j in range(n - size + 1):
            whole &= passed[j:j + count]
    return np.flatnonzero(whole)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, list[str]]]:
    """The words of all texts in ``batches(lang, text)``, with the salt and language of each row."""
    for batch in batches:
        langs = batch.column(0).to_pylist()
        salt = {lang: xxhash.xxh64_intdigest(lang) for lang in set(langs)}
        salts = np.array([salt[lang] for lang in langs], np.uint64)
        for words in words_in(batch.column(1), KINDS):
            yield words, salts, langs


def _added_up(held: list[np.ndarray]) -> pa.RecordBatch:
    """How often each column of the arrays in ``held`` occurs: ``(k0, k1, ..., a)``."""
    keys = np.concatenate(held, axis=1)
    keys = keys[:, np.lexsort(keys[::-1])]
    new = np.ones(keys.shape[1], bool)
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    first = np.flatnonzero(new)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(k[first]) for k in keys), pa.array(np.diff(np.append(first, len(new))))],
        [*(f"k{i}" for i in range(len(keys))), "a"])


def _candidates(words: Words, salts: np.ndarray, filters: list[BitFilter | None], bits: int,
                frequent: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray | None, np.ndarray]]:
    """For each length, the fingerprints of all runs and the first words of those that may be frequent.

    Such a run passes its filter, if there is one, and so do all runs inside it; ``frequent`` says which words may
    be in it. Its own filter alone would let more infrequent runs pass the more texts there are, since there are
    then more runs and the filter is fuller.
    """
    passed = frequent
    for n, known in enumerate(filters, 1):
        if n > 1:
            passed = passed[:-1] & passed[1:]
        prints = None if known is None else _fingerprints(words, salts, n, bits)
        if known is not None:
            has = known.has(prints)
            passed = has if passed is None else has & passed
        yield n, prints, _runs(words, n, passed, n)


def _word_counts(docs: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, size, a)`` for all words that occur ``least`` times; size 0 has the number of all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, salts, langs in _parts(batches):
            _, first, counts = np.unique(_fingerprints(words, salts, 1, 64), return_index=True, return_counts=True)
            texts, lengths = np.unique(words.row, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()).take(pa.array(np.concatenate([words.row[first], texts]))),
                 pa.array(words.phrases(first, 1) + [""] * len(texts), pa.string()),
                 pa.array(np.concatenate([counts, lengths]))], ["lang", "phrase", "a"])

    counts = docs.mapInArrow(run, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return counts.where((F.col("a") >= least) | (F.col("phrase") == "")).select(
        "lang", "phrase", (F.col("phrase") != "").cast("int").alias("size"), "a")


def _added_up_by_task(docs: DataFrame, vocabulary: Vocabulary, schema: str,
                      keys: Callable[[Words, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``(k0, k1, ..., a)``: how often each column of ``keys(words, salts, numbers)`` occurs, as counted by each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for words, salts, _ in _parts(batches):
            held.append(keys(words, salts, vocabulary.numbers(_fingerprints(words, salts, 1, 64))))
            count += held[-1].shape[1]
            if count >= HELD:
                yield _added_up(held)
                held, count = [], 0
        if count:
            yield _added_up(held)

    return docs.mapInArrow(run, schema)


def _pair_counts(docs: DataFrame, vocabulary: Vocabulary, least: int) -> DataFrame:
    """``(k0, a)`` for all pairs of words that occur ``least`` times; k0 has both words' numbers."""
    def pairs(words: Words, salts: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        first = _runs(words, 2, numbers > 0)
        return (numbers[first] << 32 | numbers[first + 1])[None]

    return _added_up_by_task(docs, vocabulary, "k0 long, a long", pairs).groupBy("k0").agg(
        F.sum("a").alias("a")).where(F.col("a") >= least)


def _longer_counts(docs: DataFrame, longest: int, vocabulary: Vocabulary, pairs: BitFilter, least: int, bits: int) -> DataFrame:
    """``(run, a)`` for all runs of 3 to ``longest`` words that occur ``least`` times; ``run`` has the words' numbers."""
    filters = [None, pairs, *[None] * (longest - 2)]

    def runs(words: Words, salts: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        size = np.zeros(len(numbers), np.int32)
        for n, _, first in _candidates(words, salts, filters, bits, numbers > 0):
            size[first] = n
        first = np.flatnonzero(size > 2)
        found = np.zeros((longest, len(first)), np.int32)
        for j in range(longest):
            has = size[first] > j
            found[j, has] = numbers[first[has] + j]
        return found

    keys = [f"k{i}" for i in range(longest)]
    counts = _added_up_by_task(docs, vocabulary, ", ".join([*(f"{k} int" for k in keys), "a long"]), runs)
    found = []
    for n in range(3, longest + 1):
        # All windows have the same order, so the runs are dealt out and sorted once. Most go after the first window.
        alike = Window.partitionBy(*keys[:n]).orderBy(*keys[n:], "a")
        whole = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        counts = counts.withColumn(f"a{n}", F.sum("a").over(whole)).withColumn(f"at{n}", F.row_number().over(alike)).where(
            F.col("a3") >= least)
        found.append(F.when((F.col(f"at{n}") == 1) & (F.col(f"a{n}") >= least) & (F.col(keys[n - 1]) > 0),
                            F.struct(F.array(*keys[:n]).alias("run"), F.col(f"a{n}").alias("a"))))
    return counts.select(F.explode(F.array_compact(F.array(*found))).alias("found")).select("found.*")


def _pair_filter(pairs: DataFrame, vocabulary: Vocabulary, bits: int) -> BitFilter:
    """A filter of the fingerprints of ``pairs(k0)``, of which the upper ``bits`` bits count."""
    unused = np.uint64(64 - bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # In memory, the second word's number comes first.
            numbers = batch.column(0).to_numpy().astype("<i8").view("<u4").reshape(-1, 2)[:, ::-1]
            hashes = run_hashes(vocabulary.prints[numbers.ravel()], 2)[::2] >> unused << unused
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["hash"])

    return BitFilter(pairs.select("k0").mapInArrow(run, "hash long"))


def _spelled(runs: DataFrame, words: DataFrame) -> DataFrame:
    """``(lang, phrase, size, a)`` for ``runs(run, a)``, with the numbers in ``words(lang, phrase, number)``."""
    return runs.select("a", "run", F.posexplode("run").alias("at", "number")).join(
        words, "number").groupBy("run", "a").agg(
            F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "phrase")))["phrase"].alias("words")).select(
        "lang", F.array_join("words", " ").alias("phrase"), F.size("run").alias("size"), "a")


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, bits: int = BITS) -> DataFrame:
    """``(lang, phrase, size, a)`` for all phrases of ``docs(lang, text)`` that occur ``least`` times in their language.

    ``size`` counts a phrase's words. A row of size 0 has the number of all words of a language. With fewer
    ``bits`` of a pair's fingerprint, more infrequent runs are counted before they are left out.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    counts = stored(_word_counts(docs, least), "word-counts")
    frequent = counts.where("size = 1").select("lang", "phrase")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, salts, _ in _parts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_fingerprints(words, salts, 1, 64).view(np.int64))], ["hash"])

    vocabulary = Vocabulary(frequent.mapInArrow(prints, "hash long").toArrow().column(0).to_numpy().view(np.uint64))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, salts, langs in _parts(batches):
            numbers = vocabulary.numbers(_fingerprints(words, salts, 1, 64))
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs[row] for row in words.row.tolist()], pa.string()),
                 pa.array(words.phrases(np.arange(len(numbers)), 1), pa.string()), pa.array(numbers)], ["lang", "phrase", "number"])

    names = frequent.mapInArrow(numbered, "lang string, phrase string, number long")
    pairs = stored(_pair_counts(docs, vocabulary, least), "frequent-pairs")
    both = F.array(F.shiftright("k0", 32), F.col("k0").bitwiseAND(0xFFFFFFFF))
    counts = counts.unionByName(_spelled(pairs.select(both.alias("run"), "a"), names))
    if longest > 2:
        longer = _longer_counts(docs, longest, vocabulary, _pair_filter(pairs, vocabulary, bits), least, bits)
        counts = counts.unionByName(_spelled(longer, names))
    return counts


def collocations(docs: DataFrame, best: int = BEST, least: int = LEAST, longest: int = LONGEST, bits: int = BITS) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``best`` phrases of each language of ``docs(lang, text)``.

    A phrase has 2 to ``longest`` words in one piece of a text, between marks such as
    full stops and line ends, and occurs ``a >= least`` times. Cut into two parts that occur ``l`` and ``r`` times
    among the language's ``n`` words, it scores ``1000 * a * n / (l * r)``, rounded down, for the
    cut with the lowest score. Phrases that only occur inside one longer phrase are
    left out. Null and empty texts have no words; a null lang is ``und``. Repeated rows count each time.
    """
    counts = stored(phrase_counts(docs, least, longest, bits), "phrase-counts")
    words = F.split("phrase", " ")

    def part(first: Column | int, size: Column | int) -> Column:
        return F.array_join(F.slice(words, first, size), " ")

    # A longer phrase can't occur more often than one inside it, so it's enough to look one word further.
    size = F.col("size")
    inside = counts.where(size > 2).select("lang", F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("phrase"),
                                           F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = counts.where(size > 1).join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")
    cuts = kept.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.where(size > 0).select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    # Written on its own, so that Spark knows how small it is and doesn't deal the cuts out by language.
    totals = stored(counts.where(size == 0).select("lang", F.col("a").alias("n")), "words-by-language")
    # Decimals of 38 digits hold these products for up to 10^17 words.
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "anlr"}
    score = F.call_function("div", (F.col("a") * 1000).cast("decimal(19,0)") * exact["n"], exact["l"] * exact["r"])
    lowest = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
