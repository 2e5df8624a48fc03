"""Table layouts that let repeated joins skip their shuffle.

Order headers, order lines and the order change feed are joined on
``sales_order_id`` by many jobs. Written as bucketed tables with the same
bucket count on that key, Spark reads them already hash-partitioned and
sorted, and a join between them needs no exchange. Bucketing is recorded in
the session catalog, so each session registers the tables once (the data
stays where it was written).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_bucketed(df: DataFrame, name: str, key: str, buckets: int, path: str) -> str:
    """Write ``df`` at ``path`` as catalog table ``name``, bucketed and sorted by ``key``."""
    if buckets < 1:
        raise ValueError("buckets must be >= 1")
    (df.write.mode("overwrite")
     .format("parquet")
     .bucketBy(buckets, key)
     .sortBy(key)
     .option("path", path)
     .saveAsTable(name))
    return name


def buckets_for(table_bytes: int, target_bytes: int = 512 << 20) -> int:
    """A bucket count giving buckets of about ``target_bytes``, at least one."""
    return max(1, -(-table_bytes // target_bytes))


def bucketed(spark: SparkSession, name: str) -> DataFrame:
    """Read a bucketed catalog table so its bucketing reaches the planner."""
    return spark.table(name)
