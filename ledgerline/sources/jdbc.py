"""Parallel extracts from a live relational database over JDBC.

The table's key range is split into p contiguous ranges, one WHERE
predicate each; the first range also takes null keys, so every row is read
exactly once whatever the key distribution. Spark opens one connection per
predicate, so at most p connections reach the source, and only SELECT
statements are sent. Types are mapped to the declared schema with the
``customSchema`` option and timestamps are read as ``timestamp_ntz``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.tables import check_schema


def key_range_predicates(key: str, lo: int | None, hi: int | None, partitions: int) -> list[str]:
    """p WHERE clauses that together cover every key value, null included, exactly once."""
    if partitions < 1:
        raise ValueError("partitions must be >= 1")
    if lo is None or hi is None:
        return [f"{key} IS NULL OR {key} IS NOT NULL"]
    span = hi - lo + 1
    p = max(1, min(partitions, span))
    bounds = [lo + (span * i) // p for i in range(p + 1)]
    preds = []
    for i in range(p):
        lower = f"{key} >= {bounds[i]}" if i > 0 else None
        upper = f"{key} < {bounds[i + 1]}" if i < p - 1 else None
        cond = " AND ".join(c for c in (lower, upper) if c) or f"{key} IS NOT NULL"
        if i == 0:
            cond = f"({cond}) OR {key} IS NULL"
        preds.append(cond)
    return preds


def _custom_schema(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields
                     if not isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)))


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, partitions: int,
              schema: T.StructType, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` key ranges, checked against ``schema``."""
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
              .options(**props).load().first())
    lo = int(bounds[0]) if bounds[0] is not None else None
    hi = int(bounds[1]) if bounds[1] is not None else None
    props.setdefault("customSchema", _custom_schema(schema))
    props.setdefault("preferTimestampNTZ", "true")
    df = spark.read.jdbc(url, table, predicates=key_range_predicates(key, lo, hi, partitions),
                         properties=props)
    lowered = {c.lower(): c for c in df.columns}
    df = df.select(*[F.col(lowered[f.name.lower()]).alias(f.name) for f in schema.fields
                     if f.name.lower() in lowered])
    check_schema(df.schema, schema, f"{url} {table}")
    return df
