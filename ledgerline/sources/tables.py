"""Reading tables with a declared schema.

A table is a Parquet file or folder. :func:`read_table` checks the file's
own schema against the declared one before any data is read and fails with
a clear message when a declared column is missing or has another type, so a
job never runs on a silently coerced or inferred schema. The returned frame
projects the declared columns (or a narrower list), which Catalyst pushes
into the scan as its ``ReadSchema``; filters given as ``where`` reach the
Parquet reader as ``PushedFilters``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str,
                 columns: Sequence[str] | None = None) -> None:
    have = {f.name: f.dataType for f in actual.fields}
    wanted = declared.fields if columns is None else [declared[c] for c in columns]
    problems = []
    for field in wanted:
        if field.name not in have:
            problems.append(f"column {field.name!r} is missing")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read a Parquet table, checked against ``schema``, projected and filtered."""
    raw = spark.read.parquet(path)
    check_schema(raw.schema, schema, path, columns)
    cols = list(columns) if columns is not None else schemas.column_names(schema)
    df = raw.select(*cols)
    if where is not None:
        df = df.where(where)
    return df


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str,
         columns: Sequence[str] | None = None, where: Column | str | None = None) -> DataFrame:
    """Read one of the known tables from ``root`` with its declared schema."""
    return read_table(spark, table_path(root, name), schemas.TABLES[name], columns, where)
