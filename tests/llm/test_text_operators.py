"""Small tests of the text operators on rows that they build, odd ones included."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import (binary_search, bpe, language, licenses, packing, quality_rules, secrets, simhash, urls,
                            warc)

ODD_TEXTS = [None, "", " \n\t ", "a", "é漢🙂 x", "word " * 3000, "same text here", "same text here"]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "src") for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, source string")


def repeated_words(words):
    runs, hit = {}, set()
    for i in range(len(words) - 7):
        runs.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in runs.values():
        if len(places) > 1:
            hit |= {p + k for p in places for k in range(8)}
    return len(hit)


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS[:-2] + ["".join(rng.choice(["ab ", "c# ", "d\n", "<e> "]) for _ in range(60)) for _ in range(40)]
    rows = quality_rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), []).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        words = text.split()
        lines = [x for x in text.split("\n") if x.split()]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == repeated_words(words)
        assert row.kept != (len(words) < 20 or 100 * row.n_repeat_words > 30 * len(words))


def test_learned_rules_reject_what_labels_call_bad(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{rng.randint(0, 9999)}" + ("%%" if i % 4 == 0 else "") for _ in range(40)))
            for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    rules = quality_rules.rules_for(table, labels)
    assert all(r.kept == (r.doc_id % 4 > 0) for r in quality_rules.judge(table, rules).collect())
    assert quality_rules.rules_for(table.limit(0), labels) == []


def test_bpe_equals_the_library_and_decodes(spark, docs):
    path, rng = bpe.rank_file(), random.Random(1)
    codec = bpe.codec(path)
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    kinds = ["thea \n", "aaaa", "éß漢🙂 ", "0123", "!?=#%", "\x00\x1c\x85\xa0"]
    texts = ["".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randint(0, 80))) for _ in range(300)]
    for text in [*texts, "a" * 5000, "ab" * 3000]:
        ids = np.frombuffer(codec.encode(text), np.int32)
        assert ids.tolist() == own.encode_ordinary(text) and codec.decode(ids) == text.encode()
    for row in bpe.digests(docs, path).collect():
        assert row.decoded_sha256 == hashlib.sha256((ODD_TEXTS[row.doc_id] or "").encode()).hexdigest()


def test_packing_places_each_token_once_without_padding(docs):
    path = bpe.rank_file()
    pieces = packing.pack(docs.repartition(2), path).collect()
    own, by_doc, by_sequence = packing.tokenizer(path), {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(ODD_TEXTS):
        found = b"".join(p.ids for p in sorted(by_doc[i], key=lambda p: p.start))
        assert np.frombuffer(found, "<u4").tolist() == [*own.encode_ordinary(text or ""), packing.END]
    for sequence in by_sequence.values():
        end = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end == p.context <= 1024 and end & (end - 1) == 0


@pytest.mark.parametrize("crowd", [1000, 2])
def test_near_links_join_what_brute_force_joins(spark, crowd):
    rng = random.Random(2)
    bits = {rng.getrandbits(63) for _ in range(40)}
    for b in list(bits)[:12]:
        bits |= {b ^ sum({1 << rng.randrange(63) for _ in range(rng.randint(1, 5))}) for _ in range(4)}
    rows = list(enumerate(bits))
    root = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if (a ^ b).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
    from ledgerline.llm.components import components
    links = simhash.near_links(spark.createDataFrame(rows, "id long, bits long"), crowd=crowd)
    found = {r.id: r.component_id for r in components(links).collect()}
    assert {i: found.get(i, i) for i, _ in rows} == root


def test_blank_and_equal_texts_are_near_duplicates(docs):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[6] == found[7] == 6
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("least", [1 << 12, 60])
def test_nearest_codes_equal_brute_force(spark, monkeypatch, least):
    monkeypatch.setattr(binary_search, "LEAST", least)
    rng = random.Random(4)
    codes = [(i, rng.getrandbits(63) if i % 3 else 5) for i in range(200)]
    table = spark.createDataFrame(codes, "id long, code long")
    got = binary_search.top_k(table, table.where("id % 20 = 0").withColumnRenamed("id", "query_id"), 4).collect()
    want = [(q, n + 1, i, d) for q, c in codes if q % 20 == 0 for n, (d, i) in
            enumerate(sorted(((c ^ o).bit_count(), i) for i, o in codes if i != q)[:4])]
    assert sorted(map(tuple, got)) == want


def test_archives_survive_records_inside_pages(spark):
    trick = "x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(1, "a://b", trick * 5), (2, None, None), (3, "c\r\nWARC-Type: z", trick), (4, "", trick * 5),
             (5, "é", "WARC/1.0\r\n"), (6, "", "é漢\r\n\r\n"), (7, "", "")]
    got = {r.page_id: r for r in warc.archived(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for page, _, html in pages:
        body = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 1) if page == 4 else ("response", None))


def test_repeated_pages_without_an_id_or_with_the_same_one(spark):
    pages = [(None, "a" * 100), (3, "a" * 100), (4, "a" * 100), (3, "a" * 100), (None, "b" * 100), (None, "b" * 100),
             (1, "c" * 99), (2, "c" * 99)]
    got = warc.archived(spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit("a://b")))
    assert sorted(((r.page_id or 0, r.record_type, r.refers_to or 0) for r in got.collect())) == [
        (0, "response", 0), (0, "response", 0), (0, "revisit", 3), (1, "response", 0), (2, "response", 0),
        (3, "response", 0), (3, "response", 0), (4, "revisit", 3)]


def test_languages_are_learned_and_texts_without_letters_are_not_guessed(spark):
    rng = random.Random(6)
    words = {"aa": ["banu", "tiko", "melu"], "bb": ["schra", "wurtz", "pfelk"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(12)), lang)
            for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(0, "banu tiko melu"), (1, "wurtz pfelk"), (2, "12 %"), (3, None)],
                                "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.accepted) for r in language.identify(odd, model).collect()}
    assert (found[0][0], found[1][0]) == ("aa", "bb") and found[2] == found[3] == ("und", False)


def test_training_takes_a_bounded_part_of_a_long_varied_text():
    rng = random.Random(3)
    text = "ever " * 50_000 + "".join(chr(rng.randrange(0x4e00, 0x9f00)) for _ in range(200_000))
    assert len(np.unique(np.concatenate(list(language.subwords(text))))) > 50_000
    buckets, shares = language._frequent(text)
    assert len(buckets) == len(shares) == language.TRAINING_SUBWORDS and abs(shares.sum() - 1) < 1e-3
    assert set(np.concatenate(list(language.subwords("ever ever")))) <= set(buckets)
    assert [len(x) for x in language._frequent("")] == [0, 0]


def test_one_wrong_label_rejects_no_clean_text():
    rng = random.Random(9)
    held = [(i % 2, np.array([1.0, -1.0]) * (-1) ** i * rng.uniform(4, 8)) for i in range(100)]
    # Made up for the test: a text as sure as most others has the wrong label.
    held[0] = (1, np.array([6.0, -6.0]))
    model = language._calibrate(language.Model(["aa", "bb"], np.zeros((1, 2))), held, 0.005)
    assert all(language._softmax(x, model.temperature)[1] >= model.threshold for _, x in held)


def test_url_rules_and_reputations(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    pages = [(1, "http://A.example.NET/en/1?x", None), (2, "http://b.net/de", None), (3, None, None),
             (4, "http://b.net", None)] + [(10 + i, f"http://bad.org/{i}", 1) for i in range(60)] + [
                 (100 + i, f"http://h{i}.com/", 0) for i in range(60)]
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in urls.judge(
        spark.createDataFrame(pages, "page_id long, url string, bad int"), rules).collect()}
    assert found[1] == ("a.example.net", "example.net/en/", "allow") and found[2] == ("b.net", "net/", "block")
    assert found[3] == ("", None, "allow") and found[4][1] is None
    assert found[10][2] == "block" and found[100][2] == "allow"


def test_notices_are_found_when_wrapped_and_repeated(spark, docs):
    known = [licenses.Notice(n, t) for n, t in licenses.NOTICES.items()]
    for name, text in licenses.NOTICES.items():
        found = licenses.find_notices(f"under the {text}\nof the " + text.upper().replace(" ", "\n * "), known)
        assert [f[0] for f in found] == [name, name]
    assert licenses.scan(docs).count() == 0


def test_secrets_are_replaced_and_numbers_stay(spark):
    # Made up for the test: random hexadecimal values that open nothing.
    rng = random.Random(8)
    keys = [f"{rng.getrandbits(160):040x}" for _ in range(40)]
    rows = [(i, f'some words token = "{k}" and 9807915762804490 more', "src") for i, k in enumerate(keys)]
    rows += [(100, None, None), (101, "", "src")]
    clean = {r.doc_id: r.text for r in secrets.redact(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(clean) == 42 and clean[100] is None
    assert all(clean[i] == 'some words token = "[SECRET]" and 9807915762804490 more' for i in range(40))


def test_short_and_joined_credentials_are_replaced_and_code_stays(spark):
    # Made up for the test: none of these credentials opens anything.
    texts = {
        'password = "Zx81kQpw" # Zx81': 'password = "[SECRET]" # Zx81',
        "db_password: 'two  words' ok": "db_password: '[SECRET]' ok",
        "see postgres://ann:s3cret@db.example.org/x1": "see postgres://ann:[SECRET]@db.example.org/x1",
        "token:ghp_a1B2c3D4e5F6g7H8i9J0": "token:[SECRET]",
        "github:ghp_a1B2c3D4e5F6g7H8i9J0 b": "github:[SECRET] b",
        "?user=a&token=k9&pwd=12345678&x=1": "?user=a&token=[SECRET]&pwd=[SECRET]&x=1",
        "token = get_token() or self.token": "token = get_token() or self.token",
        "max_tokens=4096, password: str": "max_tokens=4096, password: str",
        "at https://example.org:8080/a/b/c123 now": "at https://example.org:8080/a/b/c123 now",
    }
    rows = [(i, t, "src") for i, t in enumerate(texts)]
    clean = {r.doc_id: r.text for r in secrets.redact(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [clean[i] for i in range(len(rows))] == list(texts.values())


def test_dictionary_counts_the_words_of_all_texts(spark):
    names = ["".join("abcdefghij"[int(d)] for d in f"{i:04}") for i in range(1500)]
    rows = [(i, names[i % 1500]) for i in range(3000)]
    assert secrets.dictionary(spark.createDataFrame(rows, "doc_id long, text string")) == names


def test_license_texts_are_found_when_reworded_or_cut():
    known, texts = licenses.known_notices(), {}
    for name, text in licenses.TEXTS:
        texts.setdefault(name, []).append(text)
        assert [f[0] for f in licenses.find_notices(f"Copyright 2020 A. This file {text} and more", known)] == [name]
    mit, bsd = texts["MIT"][0], texts["BSD-3-Clause"][0]
    for name, text in [("MIT", mit.replace("any person", "anybody").replace("Software", "Library")),
                       ("MIT", mit[:-60]), ("BSD-3-Clause", bsd.replace("copyright holder nor", "University nor")),
                       ("BSD-3-Clause", bsd[:-70]),
                       ("GPL-3.0", "Licensed under the GNU General Public License, version 3")]:
        assert [f[0] for f in licenses.find_notices(text, known)] == [name]


def test_texts_with_noncharacters_change_only_where_a_secret_stood(spark):
    # Made up for the test: this credential opens nothing.
    texts = {'a\ufdd0b password = "Zx81kQpw12" \ufdd1 end': 'a\ufdd0b password = "[SECRET]" \ufdd1 end',
             "\ufdd2\ufdd3 pwd=Zx\ufdd081kQ\\E12 and Zx\ufdd081kQ\\E12": "\ufdd2\ufdd3 pwd=[SECRET] and [SECRET]",
             "no \ufdd0\ufdd1\ufdd2\ufdd4 secret": "no \ufdd0\ufdd1\ufdd2\ufdd4 secret",
             "password = 'k8Jw02mQxPz4' then k8Jw02mQxPz4, not ak8Jw02mQxPz4": "password = '[SECRET]' then [SECRET], not ak8Jw02mQxPz4"}
    rows = [(i, t, "src") for i, t in enumerate(texts)]
    clean = {r.doc_id: r.text for r in secrets.redact(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [clean[i] for i in range(len(rows))] == list(texts.values())


def test_the_forest_decides_every_finding(spark, monkeypatch):
    # Made up for the test: random values that open nothing. No pattern labels the last two kinds.
    rng, signs = random.Random(4), "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    keys = ["".join(rng.choice(signs) for _ in range(40)) for _ in range(60)]
    texts = [('token = "{}"', "see https://example.org/{}", "key {} here")[i % 3].format(k) for i, k in enumerate(keys)]
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], "doc_id long, text string, path string")
    found = {r.doc_id: r for r in secrets.judged(docs).collect()}
    assert all(found[i].is_secret == (i % 3 != 1) for i in range(60))
    train = secrets.train
    monkeypatch.setattr(secrets, "train", lambda sample: train(sample.withColumn("label", 1 - F.col("label"))))
    assert {r.doc_id: not r.is_secret for r in secrets.judged(docs).collect()} == {i: r.is_secret for i, r in found.items()}
