"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.sinks import run_folder
from ledgerline.sources.tables import table_path

def table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table under ``root``."""
    return spark.read.parquet(table_path(root, name)).select(*columns)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back, which cuts its lineage."""
    folder = run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def unused(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have, compared without case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def words_of(text: Column) -> Column:
    """The words of a text in order, parted by space, tab, \\n, \\v, \\f and \\r; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda word: word != "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def bounded_sample(df: DataFrame, key: str, rows: int, seed: int = 7) -> DataFrame:
    """At most ``rows`` rows, those with the smallest seeded hash of ``key``: the same ones each run."""
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(rows)
