"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its subwords: runs of three and
four bytes that lie in one word, with the blank before or after it, hashed
into :data:`BUCKETS` buckets. A linear softmax over that average gives the
languages. Both parts are trained together by stochastic gradient descent on a
bounded sample of labelled documents.

The scores are calibrated on a part of the sample that training doesn't see:
one temperature makes them agree with how often a prediction is right. Documents
are rejected whose score is less than a third of the way from a blind guess to
certainty: with four languages, those more likely wrong than right.
That threshold is lowered where it would cost more than ``most_lost`` of the
right predictions. Wrong labels can't raise it.

Since the model is linear, the embedding and the softmax's weights are
multiplied once. Each subword then adds one score for each language, and the
whole text of every document is read, in slices, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import bounded_sample

BUCKETS = 1 << 16
WIDTHS = (3, 4)
SLICE = 1 << 20
# Labelled documents that the model is trained and calibrated on, at most.
TRAINING_ROWS = 5_000
# Different subwords that training takes from one text, at most: the most frequent ones. With 8 bytes for each, the
# sample takes up to 160 MB on the driver, however long its texts are.
TRAINING_SUBWORDS = 4_000
UNKNOWN = "und"

# ASCII letters in lower case and all bytes of other characters stay; what else ASCII has is a blank.
FOLDED = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256)], np.uint32)


def subwords(text: str) -> Iterator[np.ndarray]:
    """The buckets of a text's subwords, slice by slice."""
    folded = np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)
    for start in range(0, len(folded), SLICE):
        part = FOLDED[folded[start:start + SLICE + max(WIDTHS) - 1]]
        for width in WIDTHS:
            n = min(SLICE, len(part) - width + 1)
            if n <= 0:
                continue
            grams, inner = np.full(n, width, np.uint32), np.ones(n, bool)
            for i in range(width):
                letter = part[i:i + n]
                grams = (grams ^ letter) * np.uint32(16777619)
                if 0 < i < width - 1:
                    inner &= letter != 32
            yield (grams[inner] ^ (grams[inner] >> np.uint32(15))) & np.uint32(BUCKETS - 1)


@dataclass
class Model:
    """Scores of each bucket for each language, with the temperature and the threshold of the calibration."""

    languages: list[str]
    scores: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subwords(text or ""):
            total += self.scores[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        best, score = _softmax(total / max(n, 1), self.temperature)
        return self.languages[best], score


def _softmax(logits: np.ndarray, temperature: float) -> tuple[int, float]:
    p = np.exp((logits - logits.max()) / temperature)
    return int(p.argmax()), float(p.max() / p.sum())


def _frequent(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent subwords of a whole text, and how large a share of them each is."""
    counts = np.zeros(BUCKETS, np.int64)
    for buckets in subwords(text):
        counts += np.bincount(buckets, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    if len(found) > TRAINING_SUBWORDS:
        found = np.sort(found[np.argsort(-counts[found], kind="stable")[:TRAINING_SUBWORDS]])
    return found.astype(np.int32), (counts[found] / max(counts[found].sum(), 1)).astype(np.float32)


def _counted(docs: DataFrame) -> DataFrame:
    """``(lang, buckets, shares)``: which subwords each labelled text has, and how large a share each is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                counts = [_frequent(t.as_py()) for t in rows.column(1)]
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array([b for b, _ in counts], pa.list_(pa.int32())),
                    pa.array([shares for _, shares in counts], pa.list_(pa.float32()))], ["lang", "buckets", "shares"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, buckets array<int>, shares array<float>")


def train(docs: DataFrame, rows: int = TRAINING_ROWS, size: int = 16, epochs: int = 6, rate: float = 2.0,
          most_lost: float = 0.005, seed: int = 7) -> Model:
    """A model from ``docs(doc_id, text, lang)``; rows without a text or a lang don't count.

    A fifth of the sample is kept for calibration.
    """
    labelled = docs.where("doc_id is not null and lang is not null")
    chosen = bounded_sample(labelled.select("doc_id"), "doc_id", rows).distinct()
    sample = _counted(labelled.where("text is not null").join(F.broadcast(chosen), "doc_id")).toArrow()
    sample = sample.take(np.random.default_rng(seed).permutation(sample.num_rows))
    known = sample["lang"].to_pylist()
    languages = sorted(set(known))
    if not languages:
        return Model([UNKNOWN], np.zeros((BUCKETS, 1), np.float32))
    texts = [(languages.index(lang), b.values.to_numpy(), s.values.to_numpy())
             for lang, b, s in zip(known, sample["buckets"], sample["shares"], strict=True)]
    held, seen = texts[::5], [x for i, x in enumerate(texts) if i % 5] or texts
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    weights = rng.normal(0, 0.1, (size, len(languages))).astype(np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(seen)):
            lang, buckets, shares = seen[i]
            mean = shares @ embeddings[buckets]
            logits = mean @ weights
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[lang] -= 1
            embeddings[buckets] -= step * 10 * shares[:, None] * (weights @ error)
            weights -= step * 0.1 * np.outer(mean, error)
    model = Model(languages, embeddings @ weights)
    return _calibrate(model, [(lang, shares @ model.scores[buckets]) for lang, buckets, shares in held], most_lost)


def _calibrate(model: Model, held: list[tuple[int, np.ndarray]], most_lost: float) -> Model:
    """Choose the temperature with the least log loss, then the threshold, which few right predictions may miss."""
    def loss(temperature: float) -> float:
        return sum(np.logaddexp.reduce(x / temperature) - x[lang] / temperature for lang, x in held)

    model.temperature = float(min(np.geomspace(0.5, 20, 40), key=loss))
    right = sorted(p for lang, x in held for best, p in [_softmax(x, model.temperature)] if best == lang)
    if right:
        # A little less than the score itself, which is rounded differently when whole texts are read.
        model.threshold = min((1 + 2 / len(model.languages)) / 3, right[int(most_lost * len(right))] - 1e-4)
    return model


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``, judged by nothing but ``text``.

    A null text or one without a letter is ``und`` with score 0 and is
    rejected, and so are texts whose score is under the model's threshold.
    Columns of ``docs`` with these names are replaced.
    """
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
             T.StructField("accepted", T.BooleanType())]
    docs = docs.drop(*(f.name for f in added), "_letters").withColumn(
        "_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    text, letters = docs.columns.index("text"), docs.columns.index("_letters")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) if any_letter.as_py() else (UNKNOWN, 0.0)
                     for t, any_letter in zip(batch.column(text), batch.column(letters), strict=True)]
            langs, scores = [x for x, _ in found], [s for _, s in found]
            kept = [lang != UNKNOWN and s >= model.threshold for lang, s in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:letters], pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(kept, pa.bool_())], [*batch.schema.names[:letters], *(f.name for f in added)])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields[:letters], *added]))


def held_out() -> Column:
    """True for the fifth of the documents that training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def model_for(docs: DataFrame) -> Model:
    """A model trained on the documents that aren't held out."""
    return train(docs.select("doc_id", "text", "lang").where(~held_out()))
