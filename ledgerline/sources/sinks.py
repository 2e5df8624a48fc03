"""Writing table versions, partitions, appends and bookkeeping rows.

Parquet has no UPDATE, DELETE or MERGE, so a job that changes a table
returns a new DataFrame and writes it as a new table version in a new
folder, never the folder it reads. Appends add files without rewriting
existing ones, and partitioned rebuilds overwrite only the partitions they
produce. Writes to several tables are not atomic together; each job writes
its outputs from the same inputs, so a failed job is rerun whole.

Scratch output (stream checkpoints, intermediate tables, run folders) goes
under the shared folder the session names in ``spark.checkpoint.dir`` so
that every executor can read it; a machine-local folder is never used.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class OutputOverlapsInput(ValueError):
    """A job was asked to overwrite a table it is reading."""


def work_dir(spark: SparkSession) -> str:
    """The shared scratch folder named by ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: ledgerline needs a folder that all "
            "executors share for checkpoints and intermediate tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared scratch folder for one run of a job."""
    return f"{work_dir(spark)}/ledgerline/{purpose}-{uuid.uuid4().hex[:12]}"


def _local_form(path: str) -> str:
    """``file:///a/b``, ``file:/a/b`` and ``/a/b`` all become ``/a/b``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path.rstrip("/")


def _same_location(path: str, files: Sequence[str]) -> bool:
    p = _local_form(path)
    for f in files:
        f = _local_form(f)
        if f == p or f.startswith(p + "/"):
            return True
    return False


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a complete new table version at ``path``."""
    if _same_location(path, df.inputFiles()):
        raise OutputOverlapsInput(f"refusing to overwrite {path}: the job reads it")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Rewrite only the partitions present in ``df``; other partitions stay."""
    (df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path))
    return path


def record_mark(spark: SparkSession, path: str, name: str, value,
                dtype: T.DataType | None = None) -> None:
    """Write a one-row bookkeeping table (a high-water mark or a receipt)."""
    dtype = dtype or T.TimestampNTZType()
    schema = T.StructType([
        T.StructField(name, dtype, True),
        T.StructField("recorded_at", T.TimestampType(), False),
    ])
    row = (value, dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([row], schema).coalesce(1).write.mode("overwrite").parquet(path)


def read_mark(spark: SparkSession, path: str, name: str):
    rows = spark.read.parquet(path).select(name).collect()
    return rows[0][0] if rows else None


def write_receipt(spark: SparkSession, path: str, counts: dict[str, int],
                  executed_at: dt.datetime) -> DataFrame:
    """Append one job receipt row: named counts and the job's as-of time."""
    fields = [T.StructField(k, T.LongType(), False) for k in counts]
    fields.append(T.StructField("ExecutedAt", T.TimestampNTZType(), False))
    df = spark.createDataFrame([tuple(counts.values()) + (executed_at,)], T.StructType(fields))
    df.coalesce(1).write.mode("append").parquet(path)
    return df


def materialized(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` once and read it back: one job, lineage cut.

    Cheaper than ``checkpoint()``, which computes the data once to count it
    and again to save it.
    """
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)
