"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them in order. A stage takes ``(spark, docs, root)``, where
``root`` is the folder of the ``labels`` table, and returns the documents it
keeps with all their columns; the last one returns packed sequences. ``run``
applies all of them and writes what each returns before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, language, packing, quality_rules, secrets, simhash
from ledgerline.llm.common import stored, table, unused


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the fixed rules or the learned quality rules reject; null texts go too."""
    rules = quality_rules.rules_for(docs, table(spark, root, "labels", "doc_id", "quality"))
    return quality_rules.judge(docs.select(F.struct("*").alias("row"), "text"), rules).where("kept").select("row.*")


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those whose language can't be told with confidence."""
    model = language.model_for(docs)
    return language.identify(docs.select(F.struct("*").alias("row"), "text"), model).where("accepted").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows are told apart by their id and a hash of all their columns, so texts that share an id are judged
    one by one, and reruns keep the same rows. Rows without an id come last. Of rows that are equal in all columns one
    stays. The rows to drop are written first: Spark then knows their size before it plans the join, and
    moves the texts only if they are too many to broadcast.
    """
    row = unused(docs, "_row")
    marked = docs.withColumn(row, F.xxhash64(*docs.columns))
    found = stored(simhash.near_duplicates(marked, shingle=3, distance=3, carry=[row])
                   .groupBy("group", "doc_id", row).agg(F.count(F.lit(1)).alias("copies")), "near-duplicates")
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", row)
    crowded = stored(found.groupBy("group").agg(F.min(key).alias("kept"), F.sum("copies").alias("copies"))
                     .where("copies > 1").select("group", "kept"), "groups-of-copies")
    copies = stored(found.join(crowded, "group").where(key != F.col("kept")).select("doc_id", row), "rows-to-drop")

    def among(rows: DataFrame) -> Column:
        return marked["doc_id"].eqNullSafe(rows["doc_id"]) & (marked[row] == rows[row])

    repeated = stored(found.join(crowded, "group").where((key == F.col("kept")) & (F.col("copies") > 1))
                      .select("doc_id", row), "repeated-rows")
    kept = marked.join(copies, among(copies), "left_anti")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    once = kept.join(repeated, among(repeated), "left_semi").dropDuplicates(["doc_id", row])
    return kept.join(repeated, among(repeated), "left_anti").unionByName(once).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts and count their characters anew; every document stays."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack all documents into training sequences: one row with its token ids for each piece of a document."""
    return packing.pack(docs, bpe.rank_file())


STAGES = [
    ("quality rules", keep_good),
    ("language identification", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = table(spark, root, "documents", "*")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
