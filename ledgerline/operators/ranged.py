"""A table kept in ranges of its key, of which a change feed rewrites only those it touches.

Under the table's folder lie ``columns`` (an empty file with the schema),
``rows/<write>/key_range=<n>`` (the rows of range n as one write left them) and
``ranges``, which names the newest write of every range. That entry is added
last, in one file. Until then readers see the table as it was, and a write that
failed leaves nothing but files that no entry names. No file is ever changed or
removed, so readers aren't disturbed either.

Each row keeps the ``_seq`` it was last changed by, and deleted keys stay as
marked rows. So feeds may overlap, be applied again or arrive late: the table
is the same as if one feed with all changes had been applied.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.changes import key_range, latest_changes, merge_tracked, with_marks
from ledgerline.sources.sinks import materialized, run_folder

RANGES = "step bigint, key_range bigint, write string"


@dataclass(frozen=True)
class RangedTable:
    """The table under ``path``, cut into ranges of ``width`` values of the whole number ``key``.

    ``width`` has to stay as it was when the table was made; another one finds no table. One job may write at a time.
    """

    spark: SparkSession
    path: str
    key: str
    width: int = 1 << 20

    @property
    def _ranges(self) -> str:
        return f"{self.path}/ranges-of-{self.width}"

    def _range(self) -> Column:
        """Rows without a key lie in range 0, where no change reaches them."""
        return F.coalesce(key_range(self.key, self.width), F.lit(0).cast("bigint"))

    def exists(self) -> bool:
        try:
            return self.spark.read.schema(RANGES).parquet(self._ranges).limit(1).count() >= 0
        except AnalysisException:
            return False

    def folders(self) -> dict[int, str]:
        """The folder of each range that has rows. There are as many as ranges, however many rows they hold."""
        newest = self.spark.read.schema(RANGES).parquet(self._ranges).groupBy("key_range").agg(
            F.max_by("write", "step").alias("write"))
        return {r["key_range"]: f"{self.path}/rows/{r['write']}/key_range={r['key_range']}" for r in newest.collect()}

    def create(self, table: DataFrame) -> None:
        """Write ``table`` as the first state; it must not exist yet."""
        if self.exists():
            raise ValueError(f"there is a table in {self.path} already")
        stored = with_marks(table)
        stored.limit(0).write.mode("ignore").parquet(f"{self.path}/columns")
        self._write(stored, 0)

    def rows(self, folders: list[str] | None = None) -> DataFrame:
        """All rows with ``_seq`` and ``_deleted``, deleted ones too."""
        columns = self.spark.read.parquet(f"{self.path}/columns")
        folders = list(self.folders().values()) if folders is None else folders
        return self.spark.read.schema(columns.schema).parquet(*folders) if folders else columns

    def read(self) -> DataFrame:
        """The table as it is now."""
        return self.rows().where(~F.col("_deleted")).drop("_seq", "_deleted")

    def apply(self, changes: DataFrame) -> list[int]:
        """Apply a change feed; returns the ranges that were rewritten.

        The newest change of each key is found once and stored. Then the
        ranges with such keys are read, merged and written, and no others.
        """
        latest = materialized(latest_changes(changes, self.key), run_folder(self.spark, "newest-changes"))
        touched = sorted(r[0] for r in latest.select(self._range()).distinct().collect())
        if touched:
            folders = self.folders()
            stored = self.rows([folders[n] for n in touched if n in folders])
            step = self.spark.read.schema(RANGES).parquet(self._ranges).agg(F.max("step")).first()[0]
            self._write(merge_tracked(stored, latest, self.key), (step or 0) + 1)
        return touched

    def _write(self, stored: DataFrame, step: int) -> None:
        write = uuid.uuid4().hex
        folder = f"{self.path}/rows/{write}"
        placed = stored.withColumn("key_range", self._range())
        placed.hint("rebalance", "key_range").write.partitionBy("key_range").parquet(folder)
        written = self.spark.read.schema(placed.schema).parquet(folder).select("key_range").distinct()
        written.select(F.lit(step).cast("bigint").alias("step"), "key_range", F.lit(write).alias("write")).coalesce(
            1).write.mode("append").parquet(self._ranges)
