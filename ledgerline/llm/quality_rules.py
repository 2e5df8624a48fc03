"""Quality rules: decision lists learned from labelled documents.

Fixed rules reject texts that are too short or repeat themselves. What they
leave is judged by a decision list: an ordered list of threshold conjunctions
such as ``symbol_share > 0.08 and n_words > 31``. The list is learned by
sequential covering. A rule grows one threshold at a time, picking the one
with the best information gain on two thirds of the labelled documents, and is
then cut back to the prefix that separates best on the other third. The
documents it covers are set aside and the next rule is grown from the rest.
Spark computes every count; the driver only compares a histogram of a few
dozen bins for each statistic. The finished list is one conditional Spark
expression, so judging a corpus is a single pass without a shuffle.

Null and blank texts have no words and fail the fixed rules. Without labels
the list is empty and only the fixed rules decide.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import bind, bounded_sample, stored, unused, words_of

WINDOW = 8
SYMBOLS = "#*$%&|<>"
MARKS = "!?"
# Labelled documents that rules are learned from, at most.
TRAINING_ROWS = 20_000
# Thresholds lie midway between neighbouring quantiles of a statistic: even steps, and finer ones at both ends.
QUANTILES = sorted({*(i / 20 for i in range(21)), *(x for p in (0.005, 0.01, 0.02) for x in (p, 1 - p))})

COUNTS = ("n_words", "word_chars", "n_symbols", "n_upper", "n_marks", "n_dup_lines", "n_lines", "n_repeat_words")
STATISTICS = ("n_words", "symbol_share", "upper_share", "mark_share", "repeat_share",
              "dup_line_share", "word_length")


@dataclass(frozen=True)
class Condition:
    """``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each run of WINDOW words, built by doubling the run: 1, 2, 4, 8."""
    def doubled(step: int):
        return lambda h: F.zip_with(h, F.slice(h, F.lit(step + 1), F.size(h)),
                                    lambda a, b: F.xxhash64(a, b))

    hashes, step = F.transform(words, lambda w: F.xxhash64(w)), 1
    while step < WINDOW:
        hashes, step = bind(hashes, doubled(step)), 2 * step
    whole = F.greatest(F.size(words) - F.lit(WINDOW - 1), F.lit(0))
    return F.slice(hashes, F.lit(1), whole)


def _covered(hashes: Column) -> Column:
    """Words that lie in windows whose hash occurs twice or more."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = bind(placed, lambda s: F.filter(s, lambda x, i: F.coalesce(
        x["h"] == F.get(s, i - 1)["h"], F.lit(False)) | F.coalesce(
        x["h"] == F.get(s, i + 1)["h"], F.lit(False))))
    starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
    steps = bind(starts, lambda s: F.zip_with(
        s, F.slice(s, F.lit(2), F.size(s)), lambda a, b: F.least(b - a, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts and shares that rules are written in.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in 8-word windows found twice or more) count the
    whole text. The shares put them in relation to its length. Columns of
    ``docs`` with these names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    words, hashes, lines, signs = (unused(docs, n) for n in ("_words", "_hashes", "_lines", "_signs"))
    docs = docs.drop(*COUNTS, *STATISTICS)
    parts = (
        docs.withColumn(words, words_of(F.col(text)))
        .withColumn(hashes, _window_hashes(F.col(words)))
        .withColumn(lines, F.filter(F.split(t, "\n"), lambda x: x.rlike("[^ \\t-\\r]")))
        .withColumn(signs, F.regexp_replace(t, f"[^A-Z{SYMBOLS}{MARKS}]+", "")))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(signs) - _without(F.col(signs), SYMBOLS),
        "n_upper": _without(F.col(signs), SYMBOLS + MARKS),
        "n_marks": F.length(signs) - _without(F.col(signs), MARKS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_lines": F.size(lines),
        "n_repeat_words": F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
        .otherwise(_covered(F.col(hashes))),
    }
    # A filter on generated columns stays above them. On plain ones Spark would count twice: to filter and to return.
    counted = parts.select(*docs.columns, F.inline(F.array(F.struct(
        *[count.cast("long").alias(name) for name, count in counts.items()]))))
    chars, n = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return counted.withColumns({
        "symbol_share": F.col("n_symbols") / chars,
        "upper_share": F.col("n_upper") / chars,
        "mark_share": F.col("n_marks") / n,
        "repeat_share": F.col("n_repeat_words") / n,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "word_length": F.col("word_chars") / n,
    })


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _matches(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information gain of a narrower rule, weighted by the bad documents it still covers."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _grow(rows: DataFrame, thresholds: dict[str, list[float]], longest: int) -> Rule:
    """Add the condition with the best gain until the rule covers no good document."""
    rule: Rule = ()
    while len(rule) < longest:
        bins = F.array(*[F.struct(F.lit(name).alias("statistic"), sum(
            (F.when(F.col(name) > t, 1).otherwise(0) for t in thresholds[name]), F.lit(0)).alias("bin"))
            for name in thresholds])
        counts = (rows.where(_matches(rule)).select("_bad", F.explode(bins).alias("b"))
                  .groupBy("b.statistic", "b.bin")
                  .agg(F.sum("_bad").alias("bad"), F.sum(1 - F.col("_bad")).alias("good")).collect())
        first = [r for r in counts if r["statistic"] == next(iter(thresholds))]
        bad, good = sum(r["bad"] for r in first), sum(r["good"] for r in first)
        if not bad or not good:
            return rule
        options = []
        for name, cuts in thresholds.items():
            own = [r for r in counts if r["statistic"] == name]
            for i, cut in enumerate(cuts):
                b = sum(r["bad"] for r in own if r["bin"] > i)
                g = sum(r["good"] for r in own if r["bin"] > i)
                options += [(_gain(b, g, bad, good), Condition(name, True, cut)),
                            (_gain(bad - b, good - g, bad, good), Condition(name, False, cut))]
        gain, best = max(options, key=lambda o: (o[0], str(o[1])), default=(0.0, None))
        if gain <= 0:
            return rule
        rule += (best,)
    return rule


def learn_rules(labelled: DataFrame, most_rules: int = 6, longest: int = 3,
                precision: float = 0.9, least_covered: int = 5) -> list[Rule]:
    """Rules that pick out low-quality documents, from rows with the statistics and ``_bad`` 0 or 1.

    A rule is accepted if, on documents it wasn't grown from, at least
    ``precision`` of what it covers is bad and that is at least
    ``least_covered`` documents in all. Learning ends with the first rule that fails.
    """
    found = labelled.agg(*[F.percentile_approx(name, QUANTILES, 10_000).alias(name)
                           for name in STATISTICS]).first()
    if found[0] is None:
        return []
    values = {name: sorted(set(map(float, found[name]))) for name in STATISTICS}
    thresholds = {name: [(a + b) / 2 for a, b in pairwise(v)] for name, v in values.items()}
    rules: list[Rule] = []
    left = labelled
    while len(rules) < most_rules:
        rule = _grow(left.where("_part > 0"), thresholds, longest)
        if not rule:
            break
        prefixes = [rule[:n] for n in range(1, len(rule) + 1)]
        held = left.where("_part = 0").agg(*[
            F.coalesce(F.sum(F.when(_matches(p), value)), F.lit(0)).alias(f"{kind}{len(p)}")
            for p in prefixes for kind, value in (("bad", F.col("_bad")), ("all", F.lit(1)))]).first()
        worth = [((2 * held[f"bad{len(p)}"] - held[f"all{len(p)}"]) / max(held[f"all{len(p)}"], 1),
                  held[f"all{len(p)}"], p) for p in prefixes]
        _, covered, rule = max(worth, key=lambda w: (w[0], w[1]))
        if covered < least_covered or held[f"bad{len(rule)}"] < precision * covered:
            break
        rules.append(rule)
        left = left.where(~_matches(rule))
    return rules


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Statistics of at most ``rows`` labelled documents that pass the fixed rules.

    The ids are few enough to be broadcast, so only labelled texts are read
    further. Of repeated labels of a document the lowest quality counts.
    """
    chosen = bounded_sample(
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("_quality")), "doc_id", rows)
    found = with_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return stored(found.where(~base_failed()).select(
        *STATISTICS, (F.col("_quality") == 0).cast("int").alias("_bad"),
        F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("_part")).repartition(1), "quality-training").coalesce(1)


def rules_for(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """The decision list learned from the documents that ``labels`` covers."""
    return learn_rules(training_rows(docs, labels))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with their statistics, ``base_failed``, ``kept`` and the number of the ``rule`` that fired.

    Rules are tried in order. ``rule`` is null where none fired.
    """
    fired = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        fired = F.when(_matches(rule), F.lit(number)).otherwise(fired)
    judged = with_statistics(docs).withColumn("base_failed", base_failed()).withColumn(
        "rule", F.when(~F.col("base_failed"), fired))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
