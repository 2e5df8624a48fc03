"""The text operators applied to whole tables.

Each job takes ``(spark, root)``, the folder that holds ``documents``,
``labels``, ``pages``, ``benchmark`` and ``embeddings``, and returns a DataFrame. Jobs that
tokenize read the vocabulary in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    binary_search,
    bpe,
    collocations,
    decontamination,
    hard_negatives,
    language,
    licenses,
    packing,
    quality_rules,
    secrets,
    simhash,
    urls,
    warc,
)
from ledgerline.llm.common import stored, table


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge each document by fixed rules and a decision list learned from the labels."""
    docs = table(spark, root, "documents", "doc_id", "text")
    rules = quality_rules.rules_for(docs, table(spark, root, "labels", "doc_id", "quality"))
    return quality_rules.judge(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rule")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of each document with a model trained on four fifths of them."""
    docs = table(spark, root, "documents", "doc_id", "text", "lang")
    model = language.model_for(docs)
    return language.identify(docs.select("doc_id", "text", language.held_out().alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode each document to token ids and back, and return what both sides hash to."""
    return bpe.digests(table(spark, root, "documents", "doc_id", "text"), bpe.rank_file())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences; one row for each piece of a document."""
    pieces = packing.pack(table(spark, root, "documents", "doc_id", "text"), bpe.rank_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step_id")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents whose fingerprints are linked by steps of at most 3 bits."""
    found = simhash.near_duplicates(table(spark, root, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


# Hosts and path starts that are judged by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the url of each page by fixed rules, else by its host's reputation.

    A page counts as labelled if the last number in its url names a labelled
    document, and as bad if that document is toxic or of low quality.
    """
    pages = table(spark, root, "pages", "page_id", "url").withColumn(
        "doc_id", F.regexp_extract("url", r"/(\d{1,18})[^\d/]*/?[^/]*$", 1).try_cast("long"))
    labels = table(spark, root, "labels", "doc_id", "quality", "toxic").groupBy("doc_id").agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    return urls.judge(pages.join(stored(labels, "page-labels"), "doc_id", "left"), URL_RULES)


def nearest_codes(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest embeddings by sign code, for each one whose id is divisible by 20."""
    codes = stored(table(spark, root, "embeddings", "vec_id", "embedding").select(
        F.col("vec_id").alias("id"), binary_search.sign_code(F.col("embedding")).alias("code")), "sign-codes")
    return binary_search.top_k(codes, codes.where("id % 20 = 0").withColumnRenamed("id", "query_id"), 10)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and list what each record holds."""
    return warc.archived(table(spark, root, "pages", "page_id", "url", "html"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Find the license notices in all documents."""
    return licenses.scan(table(spark, root, "documents", "doc_id", "text"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Judge everything in the documents that looks like a credential; findings are shown as hashes."""
    docs = table(spark, root, "documents", "doc_id", "text", "source").withColumnRenamed("source", "path")
    return secrets.judged(docs).select(
        "doc_id", "place", F.length("found").alias("length"), F.sha2("found", 256).alias("found_sha256"), "score",
        "is_secret")


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases whose words occur together most out of proportion, for each language of the documents."""
    return collocations.collocations(table(spark, root, "documents", "lang", "text"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Count the words of each document that repeat passages of benchmark items, and name these items by a hash."""
    found = decontamination.contamination(table(spark, root, "documents", "doc_id", "text"),
                                          table(spark, root, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def training_triples(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; vectors are rounded down to 256ths.

    Every seventh row gets a wrong label on purpose, so that labels and clusters differ.
    """
    rows = table(spark, root, "embeddings", "vec_id", "label", "embedding").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(rows.select(
        F.col("vec_id").alias("id"), label.alias("label"), (F.col("vec_id") % 50 == 0).alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
