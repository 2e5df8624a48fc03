"""Secret scans: credentials in texts, with false alarms removed by a random forest.

A finding is a value of any length assigned to a credential's name, the password
in a web address, or a run of at least 16 letters, digits and signs with a digit
in it. Most such runs are harmless: numbers, addresses, paths, version strings. A
random forest tells them apart by their length, how often the kind of character
changes in them, how much of them dictionary words cover, the path they came
from and the words before them.

The forest is trained on labelled findings. :func:`sure_label` labels those that
need no judgement: a value in quotes or with a digit that is
assigned to a credential's name, a web address's password, or an issuer's
well-known prefix, is a secret; an e-mail address, a web address, a number or an
expression in code is not. :data:`EXAMPLES` adds some of each kind, so that small
tables can be judged too. The labels are used for training only. There are
two forests, each trained on half of all values, and every finding is scored by
the forest that never saw its value.
"""

from __future__ import annotations

import random
import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import bind, bounded_sample, stored, unused, words_of

# The look behind lets a run be tried only from its start, so long runs take linear time.
CANDIDATE = r"(?<![A-Za-z0-9+/_.@:~-])(?=[A-Za-z+/_.@:~-]*[0-9])[A-Za-z0-9+/_.@:~-]{16,}={0,2}"
NAME = r"(?i:(?:token|secret|passw(?:or)?d|pwd|api_?key|access_?key|auth|credential)s?)"
SIGN = r"(?::=|=>|[:=](?![:=]))"
ASSIGNS = rf"""["']?\s*{SIGN}\s*["']?$"""
# How keys of well-known issuers begin.
ISSUED = r"(?:AKIA|ASIA|ghp_|gho_|glpat-|xox[abprs]-|sk_live_|AIza|npm_|eyJ)[A-Za-z0-9]"
HARMLESS = r"^[^@]+@[^@]+\.[A-Za-z]{2,}$|^[a-z]+://|^www\.|^[0-9.:+/=_~-]+$"
URL_USER = r"""[A-Za-z][A-Za-z0-9+.-]*+://[^\s/:@"']*+:"""
# Unquoted values that are code or counts: constants, types, calls, attributes, variables, numbers of tokens.
CODE = (r"^(?i:none|null|nil|true|false|undefined|str|string|bytes|int|bool)$|^[A-Za-z_][\w.]*[(\[]"
        r"|^[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+$|^[$<{%]")
COUNT = r"(?i)(?:token|auth|credential)s?" + ASSIGNS
# Each alternative has a group for what leads to a candidate and one for the candidate: passwords in web addresses,
# values of credentials' names (a whole string in quotes, or what stands before a blank, quote or separator),
# issuers' keys after a colon, and other runs.
PARTS = "|".join([
    rf"""(?<![A-Za-z0-9+.-])({URL_USER})([^\s/"']+)(?=@)""",
    rf"""(?<![\w.-])([\w.-]*?{NAME}["']?[ \t]*+{SIGN}[ \t]*+["']?+)"""
    r"""((?<=")(?:[^"\\\r\n]++|\\.)++(?=")|(?<=')(?:[^'\\\r\n]++|\\.)++(?=')|[^\s"'&,;]*[^\s"'&,;)\]}>.])""",
    rf"(?<![A-Za-z0-9+/_.@:~-])([\w.-]+:)({ISSUED}[A-Za-z0-9+/_.~-]+={{0,2}})",
    f"()({CANDIDATE})"])
# Noncharacters that stand before and after each candidate. Where a text holds them itself, ESCAPE and one of
# CODES stand for them until the candidates have been found.
START, END, ESCAPE = "\ufdd0", "\ufdd1", "\ufdd2"
CODES = {ESCAPE: ESCAPE + "\ufdd3", START: ESCAPE + "\ufdd4", END: ESCAPE + "\ufdd5"}
# Findings that the forest is trained on, and words in its dictionary, at most.
TRAINING_ROWS, DICTIONARY_WORDS = 20_000, 2_000
FEATURES = ("length", "changes", "digit_share", "hex_share", "upper_share", "sign_share", "dictionary_share",
            "test_path", "quoted", "assigned", "named", "issued", "url_user", "address", "code", "count")
# Made up to train on: X stands for random letters and digits, w for a word, 9 for a random number.
EXAMPLES = """
token = "X" | password = "X" | secret: 'X' | api_key=X | db_password: "w w X" | pwd=X& | auth = 'X' | token=9X
password: "w-9" | access_key: X | credential = "X" | TOKEN="X" | client_secret=X | passwd = 'w9w' | pwd=9& | ?token=wX&
&pwd=99& | password=999 | passwd: 99 | secret=9 | ?user=w&pwd=999&w=9 | api_key=99999 | password = "9" | pwd='99'
see postgres://w:X@w.example.org/w | amqp://w:w9@w.example.com | https://w:X@w.example.net/ | key ghp_X | use AKIAX
w:ghp_X | token:ghp_X | glpat-X | xoxb-9-X | sk_live_X | id X | w X w | at X9X w | npm_XX | AIzaXX
mail w@w9.example.org | mail w.w.w9@w.example.com | see https://w.example.org/w/w/9 | at https://w.example.com:8080/w9/w
at www.w.example.org/w9 | 9999 | no 99999999 w | tel +9-9-9-9999 | 9.9.9.9:9999/99 | on 2024-01-01T00:00:00 | 99-99-99-99
token = w_w() | password = None | secret = self.w | auth = w.w.w | password: str | tokens = 9 | max_tokens=9, | token: 9
password = w(w) | secret = ${w} | token = <w> | api_key = true | total_tokens: 99 | auth_token = w[9] | secret: null
"""


def marked(text: Column) -> Column:
    """``text`` with START and END around each candidate, and its own START and END escaped."""
    for sign, code in CODES.items():
        text = F.replace(text, F.lit(sign), F.lit(code))
    return F.regexp_replace(text, F.lit(PARTS), F.lit(f"$1$3$5$7{START}$2$4$6$8{END}"))


def unescaped(text: Column) -> Column:
    """A part of a marked text as it was."""
    for sign, code in reversed(CODES.items()):
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text


def findings(docs: DataFrame) -> DataFrame:
    """``(doc_id, path, place, found, before, after)`` for each candidate in ``docs(doc_id, text, path)``.

    ``place`` counts the words before the one in which the candidate begins,
    ``before`` is what stands before it: up to three words and the start of its own.
    """
    def starts(words: Column) -> Column:
        held = F.filter(F.transform(words, lambda w, i: F.struct(
            i.cast("long").alias("place"), w.alias("word"), F.when(w.contains(START), F.array_join(
                F.slice(words, F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))), " ")).alias("context"))),
            lambda hit: hit["context"].isNotNull())
        return F.flatten(F.transform(held, lambda hit: F.transform(
            F.sequence(F.lit(1), F.size(F.split(hit["word"], START)) - 1), lambda n: F.struct(
                hit["place"].alias("place"), F.translate(F.concat_ws(" ", hit["context"], F.array_join(
                    F.slice(F.split(hit["word"], START), F.lit(1), n), "")), START + END, "").alias("before")))))

    # The n-th start in the words belongs to the n-th candidate in the text, which can hold blanks.
    values = F.split("text", START)
    each = (docs.withColumn("text", marked(F.col("text"))).where(F.col("text").contains(START))
            .select("doc_id", "path", F.explode_outer(F.arrays_zip(
                bind(words_of(F.col("text")), starts).alias("start"),
                F.slice(values, F.lit(2), F.size(values)).alias("value"))).alias("hit")).where("hit is not null"))
    return each.select("doc_id", "path", "hit.start.place", unescaped(F.substring_index("hit.value", END, 1)).alias("found"),
                       "hit.start.before", F.substring(F.substring_index("hit.value", END, -1), 1, 8).alias("after"))


def sure_label() -> Column:
    """1 for findings that are surely secrets, 0 for those that surely aren't, else null."""
    found, before = F.col("found"), F.col("before")
    quoted, named = before.rlike("[\"']$"), before.rlike(NAME + ASSIGNS)
    code = named & ~quoted & (found.rlike(CODE) | found.rlike("^[0-9.]+$") & before.rlike(COUNT))
    secret = found.rlike("^" + ISSUED) | before.rlike(URL_USER + "$") | named & (quoted | found.rlike("[0-9]"))
    harmless = found.rlike(HARMLESS) & ~found.rlike(NAME + SIGN)
    return F.when(code, 0.0).when(secret, 1.0).when(harmless, 0.0)


def dictionary(docs: DataFrame) -> list[str]:
    """The most frequent words of at least four letters in all texts of ``docs``."""
    words = docs.select(F.explode(words_of(F.lower("text"))).alias("word"))
    counts = words.where(F.col("word").rlike(r"^\p{L}{4,}$")).groupBy("word").count()
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """Findings with the features that the forest judges."""
    text, size = F.col("found"), F.length("found")

    def share(characters: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{characters}]+", "")) / size

    runs = text
    for kind, mark in (("a-z", "a"), ("A-Z", "A"), ("0-9", "0")):
        runs = F.regexp_replace(runs, f"[{kind}]+", mark)
    known = F.array(*map(F.lit, words)).cast("array<string>")
    covered = F.aggregate(
        F.filter(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{4,}"), F.lit(0)),
                 lambda run: F.array_contains(known, run)), F.lit(0), lambda total, run: total + F.length(run))
    flags = {
        "test_path": F.coalesce(F.col("path").rlike("(?i)test|example|sample|fixture|doc"), F.lit(False)),
        "quoted": F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']"),
        "assigned": F.col("before").rlike(ASSIGNS),
        "named": F.col("before").rlike(NAME),
        "issued": text.rlike("^" + ISSUED),
        "url_user": F.col("before").rlike(URL_USER + "$"),
        "address": text.rlike(HARMLESS),
        "code": text.rlike(CODE),
        "count": text.rlike("^[0-9.]+$") & F.col("before").rlike(COUNT),
    }
    return found.withColumns({
        "length": size.cast("double"), "changes": F.length(runs) / size, "digit_share": share("0-9"),
        "hex_share": share("0-9a-fA-F"), "upper_share": share("A-Z"), "sign_share": 1 - share("0-9a-zA-Z"),
        "dictionary_share": covered / size, **{name: flag.cast("double") for name, flag in flags.items()}})


def examples(spark: SparkSession, times: int = 12, seed: int = 7) -> DataFrame:
    """Texts from :data:`EXAMPLES`, each pattern filled in several ways."""
    rng, words = random.Random(seed), ["item", "main", "value", "north", "data", "user", "river", "config"]
    signs = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"

    def fill(sign: str) -> str:
        if sign == "X":
            hexadecimal = rng.random() < 0.5
            return "".join(rng.choice("0123456789abcdef" if hexadecimal else signs) for _ in range(rng.randint(14, 48))) + "7"
        return rng.choice(words) if sign == "w" else str(rng.randint(10, 99999))

    texts = [re.sub(r"X|(?<![A-Za-z])w(?![A-Za-z])|9", lambda m: fill(m[0]), pattern.strip())
             for _ in range(times) for pattern in re.split(r" \| |\n", EXAMPLES.strip())]
    return spark.range(1).select("id", F.explode(F.split(F.lit("\n".join(texts)), "\n")).alias("text")).select(
        F.col("id").alias("doc_id"), "text", F.lit(None).cast("string").alias("path"))


def train(labelled: DataFrame, trees: int = 24, depth: int = 8, seed: int = 7) -> PipelineModel:
    """A forest from findings with features and a ``label`` of 1 or 0; both must occur."""
    forest = RandomForestClassifier(featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed,
                                    featureSubsetStrategy="0.7")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(labelled)


def judged(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, place, found, score, is_secret)`` for each finding in ``docs(doc_id, text, path)``.

    ``score`` is a forest's probability that the finding is a secret; the forest was trained without its
    value. Null and empty texts have no findings.
    """
    words, half = dictionary(docs), F.pmod(F.xxhash64("found"), F.lit(2))
    found = stored(with_features(findings(docs), words).withColumn("half", half), "findings")
    labelled = bounded_sample(found.withColumn("label", sure_label()).where("label is not null"), "found", TRAINING_ROWS)
    made_up = with_features(findings(examples(docs.sparkSession)), words).withColumn("half", half).withColumn(
        "label", sure_label()).where("label is not null")
    columns = [*FEATURES, "label", "half"]
    sample = stored(labelled.select(*columns).unionByName(made_up.select(*columns)), "labelled-findings")
    scored = [train(sample.where(F.col("half") != n)).transform(found.where(F.col("half") == n)) for n in (0, 1)]
    return scored[0].unionByName(scored[1]).withColumn("score", vector_to_array("probability")[1]).select(
        "doc_id", "place", "found", "score", (F.col("score") > threshold).alias("is_secret"))


def redact(docs: DataFrame, path: str = "source", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``.

    Secrets of 16 characters or more are replaced wherever they stand, those of 8 or more wherever they
    are words of their own, and shorter ones only where they are candidates. Only texts with a candidate are matched with findings. They are matched by
    a hash of the text, so rows need no id, and rows with equal texts are
    treated alike.
    """
    key, secrets = unused(docs, "_text_hash"), unused(docs, "_secrets")
    hashed = F.xxhash64("text")
    found = judged(docs.select(hashed.alias("doc_id"), "text", F.col(path).alias("path")))
    by_text = stored(found.where("is_secret").groupBy(F.col("doc_id").alias(key)).agg(
        F.sort_array(F.collect_set(F.struct(F.length("found").alias("n"), "found")), asc=False)["found"]
        .alias(secrets)), "secrets")
    holds = F.coalesce(F.col("text").rlike(PARTS), F.lit(False))
    known = F.coalesce(secrets, F.array().cast("array<string>"))
    in_place = unescaped(F.array_join(F.transform(F.split(marked(F.col("text")), START), lambda part, i: F.when(
        (i > 0) & F.array_contains(known, unescaped(F.substring_index(part, END, 1))),
        F.concat(F.lit(mark), F.substring_index(part, END, -1))).otherwise(F.replace(part, F.lit(END), F.lit("")))), ""))

    def as_word(secret: Column) -> Column:
        quoted = F.replace(secret, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
        return F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), quoted, F.lit(r"\E(?![\p{L}\p{N}])"))

    clean = F.when(F.size(known) == 0, F.col("text")).otherwise(F.aggregate(
        F.filter(known, lambda secret: F.length(secret) >= 8), in_place, lambda text, secret: F.when(
            F.length(secret) >= 16, F.replace(text, secret, F.lit(mark))).otherwise(
            F.regexp_replace(text, as_word(secret), F.lit(mark)))))
    changed = docs.where(holds).withColumn(key, hashed).join(by_text, key, "left").withColumn("text", clean)
    return docs.where(~holds).unionByName(changed.select(*docs.columns))
