"""Phrases, benchmark passages and hard negatives against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import collocations, decontamination, hard_negatives


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def texts_of(rng, vocabulary, gaps, lengths, count):
    return ["".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.choice(lengths))) for _ in range(count)]


def best_phrases(docs, best, least):
    found, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            found[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if a >= f[p[i:i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in inner:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows)


# With 7 bits nearly every fingerprint stands for several phrases.
@pytest.mark.parametrize("bits", [40, 7])
def test_phrases_equal_brute_force(spark, bits):
    rng = random.Random(1)
    texts = texts_of(rng, ["a", "B", "cé", "漢字", "x1", "Zz", " ", "\x00", "-"], [" ", " ", "\t ", ", ", "\n"], [0, 1, 100], 120)
    docs = [(rng.choice(["en", "de", None, ""]), t) for t in texts]
    docs += [("en", None), ("fr", ""), ("en", "k l m " * 3000), ("und", "a b. " * 20)] + docs[:9]
    table = spark.createDataFrame([(*d, "x") for d in docs], "lang string, text string, phrase string")
    got = collocations.collocations(table.repartition(3), 50, 12, bits=bits).collect()
    assert sorted(map(tuple, got)) == best_phrases(docs, 50, 12)


def test_phrases_around_infrequent_words_are_no_candidates():
    class Filter:
        def __init__(self, held=None):
            self.held = held

        def has(self, hashes):
            return np.ones(len(hashes), bool) if self.held is None else np.isin(hashes, self.held)

    salts = np.zeros(2, np.uint64)
    [words] = collocations.words_in(pa.array(["a b rare a b a, b", "a"]), collocations.KINDS)
    known = collocations._fingerprints(words, salts, 1, 40)[:2]
    # The filters of longer runs are so full that every run passes.
    found = {n: words.phrases(first, n) for n, _, first in collocations._candidates(
        words, salts, [Filter(known), Filter(), Filter(), Filter(), Filter()], 40)}
    assert found == {1: ["a", "b", "a", "b", "a", "b", "a"], 2: ["a b", "a b", "b a"], 3: ["a b a"], 4: [], 5: []}


def test_tasks_pass_on_no_spelled_out_phrases(spark, monkeypatch):
    kind, passed_on = type(spark.range(0)), []
    through = kind.mapInArrow

    def watched(self, run, schema, *args, **more):
        passed_on.append(through(self, run, schema, *args, **more))
        return passed_on[-1]

    monkeypatch.setattr(kind, "mapInArrow", watched)
    docs = spark.createDataFrame([("en", "a b c d e f")] * 40, "lang string, text string").repartition(8)
    counts = collocations.phrase_counts(docs, 40)
    assert {(r.phrase, r.a) for r in counts.where("size > 3").collect()} == {
        (p, 40) for p in ["a b c d", "b c d e", "c d e f", "a b c d e", "b c d e f"]}
    # However many tasks there are, a phrase is spelled out once, after its occurrences are added up.
    assert not [r for df in passed_on if "phrase" in df.columns for r in df.where("phrase like '% %'").collect()]


def test_tasks_pass_on_one_run_for_each_first_word(spark, monkeypatch):
    kind, passed_on = type(spark.range(0)), []
    through = kind.mapInArrow

    def watched(self, run, schema, *args, **more):
        passed_on.append(through(self, run, schema, *args, **more))
        return passed_on[-1]

    monkeypatch.setattr(kind, "mapInArrow", watched)
    docs = spark.createDataFrame([("en", "a b c d e f g")] * 40 + [("en", "a b c d x")] * 2, "lang string, text string").coalesce(1)
    counts = collocations.phrase_counts(docs, 40)
    assert {(r.phrase, r.a) for r in counts.where("size > 2").collect()} == {
        ("a b c", 42), ("b c d", 42), ("c d e", 40), ("d e f", 40), ("e f g", 40), ("a b c d", 42), ("b c d e", 40),
        ("c d e f", 40), ("d e f g", 40), ("a b c d e", 40), ("b c d e f", 40), ("c d e f g", 40)}
    # The last pass over the texts: five words of the first text begin a run of 3 words or more, two of the second.
    assert passed_on[-1].count() == 7


def test_no_texts_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def leaks(docs, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall(lowered(text))
        size = min(10, len(words))
        if size and item is not None:
            for i in range(len(words) - size + 1):
                windows[tuple(words[i:i + size])].add(str(item))
    rows = []
    for doc, text in docs:
        words, hit, names = word.findall(lowered(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names |= windows[tuple(words[i:i + size])]
        rows.append((doc, len(words), len(hit), sorted(names)))
    return rows


def test_benchmark_passages_equal_brute_force(spark):
    rng = random.Random(1)
    vocabulary, gaps = ["a", "B", "cé", "漢字", "x1", "Zz"], [" ", ", ", "\n", "_"]
    items = list(enumerate(texts_of(rng, vocabulary, gaps, [3, 7, 9, 10, 11, 14, 20], 40)))
    items += [(None, "a"), (50, None), (51, ""), (3, items[4][1] + "a b"), (60, "qqq"), (61, items[5][1])]
    docs = list(enumerate(texts_of(rng, vocabulary, gaps, range(60), 200)))
    docs += [(500, None), (501, ""), (502, "qqq " * 50), (502, items[5][1] + " zz " + items[6][1]), (503, "!!"),
             (504, "x " * 9000 + items[7][1]), (None, items[8][1])] + docs[:20]
    found = decontamination.contamination(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_words int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, leaks(docs, items)))


def test_decontamination_of_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = rows.withColumnRenamed("doc_id", "item_id")
    assert decontamination.contamination(rows.limit(0), items).count() == 0
    assert [tuple(r) for r in decontamination.contamination(rows, items.limit(0)).collect()] == [(1, 3, 0, [])]


def negatives_of(rows):
    rows = sorted({(i, n, tuple(v), a) for i, n, v, a in rows if None not in (i, n, v) and None not in v})
    found = []
    for i, label, v, anchor in rows:
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), j, other) for j, other, w, _ in rows
                        if anchor and len(w) == len(v))
        for s, j, _ in [x for x in scores if x[2] == label and x[1] != i][:5]:
            fits = [(t, k) for t, k, other in scores if other != label and -50 * s <= -100 * t <= -95 * s][:3]
            found += [(i, j, rank, k, -s, -t) for rank, (t, k) in enumerate(fits, 1)]
    return sorted(found)


SCHEMA = "id long, label int, vector array<long>, is_anchor boolean"


def test_hard_negatives_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, rng.randrange(3), [rng.randint(-3, 9) for _ in range(3)], i % 5 == 0) for i in range(400)]
    rows += [(i, rng.randrange(2), [1, 2, 3], i % 5 == 0) for i in range(400, 500)]
    rows += [(None, 1, [1], True), (501, None, [1], True), (502, 1, None, True), (503, 1, [None], True),
             (504, 1, [], True), (505, 1, [0, 0, 0], True), (506, 2, [1, 2], True), (507, 2, [1, 2], None),
             (508, 1, [1, 1], None), (509, 2, [10 ** 6] * 3, True)] + rows[:9]
    assert sorted(map(tuple, hard_negatives.mine(spark.createDataFrame(rows, SCHEMA)).collect())) == negatives_of(rows)
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cover_tree_finds_the_best_rows_and_skips_most(monkeypatch):
    # Leaves as small against these few rows as usual leaves are against a block.
    monkeypatch.setattr(hard_negatives, "LEAF", 16)
    rng = np.random.default_rng(3)
    centres = rng.integers(-200, 200, (30, 8))
    vectors = (centres[rng.integers(0, 30, 6000)] + rng.integers(-9, 9, (6000, 8))).astype(float)
    labels, ids = rng.integers(0, 3, 6000), rng.permutation(6000)
    tree, asked = hard_negatives.CoverTree(ids, labels, vectors), np.arange(0, 6000, 60)
    scores = vectors[asked] @ vectors.T
    own = scores[np.arange(100), asked]
    for same, low, high in ((True, own * 0 - np.inf, own * 0 + np.inf), (False, own // 2, own * 0.9)):
        query, found, _ = tree.best(vectors[asked], labels[asked], same, 4, low, high)
        for i, row in enumerate(asked):
            fits = np.flatnonzero(((labels == labels[row]) == same) & (scores[i] >= low[i]) & (scores[i] <= high[i]))
            assert found[query == i].tolist() == ids[fits[np.lexsort((ids[fits], -scores[i, fits]))][:4]].tolist()
    assert tree.scored < 0.3 * 200 * 6000
