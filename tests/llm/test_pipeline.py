"""The stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n"), (None, prose(1)), (4, prose(2)), (4, prose(2)), (5, prose(3, 9000)), (5, prose(4))]


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_odd_and_no_rows(spark, root, name, stage):
    docs = table(spark, ODD)
    kept = stage(spark, docs, root).collect()
    assert stage(spark, docs.limit(0), root).count() == 0
    if name == "packing":
        return
    assert set(kept[0].asDict()) == set(docs.columns)
    texts = [r.text for r in kept]
    clean = [prose(1), prose(2), prose(3, 9000), prose(4)]
    assert all(texts.count(t) >= 1 for t in clean)
    if name == "near duplicates":
        # Texts without a word are one group.
        assert len(texts) == 5 and [r.doc_id for r in kept if not (r.text or "").strip()] == [1]
    if name == "secrets":
        assert sorted(map(repr, texts)) == sorted(repr(t) for _, t in ODD)


def test_texts_that_share_an_id_are_judged_one_by_one(spark, root):
    a, b, rows = prose(5), prose(6), None
    for order in (1, -1):
        docs = table(spark, [(5, a), (5, b), (1, b), (None, a), (7, b + " end")][::order])
        kept = sorted((r.doc_id, r.text) for r in pipeline.keep_one_of_each(spark, docs, root).collect())
        assert rows in (None, kept)
        rows = kept
    assert rows == [(1, b), (5, a)]
