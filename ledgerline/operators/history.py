"""Questions to the past of a table: what changed in a row, and which version held at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.changes import BUYER_SCD2_HISTORY_SQL, distinct_changes, op_rank, scd2_history
from ledgerline.sources.schemas import OP_INSERT, OP_UPDATE_AFTER, OP_UPDATE_BEFORE


def audit_trail(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row for each column that an update changed, with its old and new value as text.

    The old image is the update's own before-image or, where that was lost, the
    newest image with a lower ``_seq``. An update with neither gives no rows.
    Both are found in one window over the key's changes in the order of ``_seq``.
    """
    image = F.struct(*columns)
    by_seq = Window.partitionBy(key).orderBy("_seq")
    own = F.max(F.when(F.col("_op") == OP_UPDATE_BEFORE, image)).over(by_seq.rangeBetween(0, 0))
    earlier = F.max(F.when(F.col("_op").isin(OP_INSERT, OP_UPDATE_AFTER), F.struct("_seq", op_rank(), image.alias(
        "image")))).over(by_seq.rangeBetween(Window.unboundedPreceding, -1))["image"]
    updates = (distinct_changes(changes, key).withColumn("_old", F.coalesce(own, earlier))
               .where((F.col("_op") == OP_UPDATE_AFTER) & F.col("_old").isNotNull()))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(c)), F.struct(
            F.lit(c).alias("column_name"), F.col(f"_old.{c}").cast("string").alias("old_value"),
            F.col(c).cast("string").alias("new_value"))) for c in columns]))
    return updates.select(key, "_seq", F.inline(changed), F.col("_ts").alias("changed_at")).select(
        key, "_seq", "column_name", "old_value", "new_value", "changed_at")


def versions_with_unchanged(rows: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The type-2 history of a feed, with a version 1 that always holds for each row of ``rows`` without changes."""
    history = scd2_history(changes, key, columns).select(key, *columns, "version", "valid_from", "valid_to")
    always = F.lit(None).cast("timestamp")
    unchanged = rows.join(changes.select(key), key, "left_anti").select(
        key, *columns, F.lit(1).alias("version"), always.alias("valid_from"), always.alias("valid_to"))
    return history.unionByName(unchanged)


def version_in_force(facts: DataFrame, fact_key: str, at: Column, versions: DataFrame, key: str,
                     columns: Sequence[str], version_name: str = "version") -> DataFrame:
    """Each fact once, with the version of its ``key`` that held at the instant ``at``; nulls where none did.

    Of several versions that held, the one with the highest number counts.
    ``fact_key`` identifies a fact. Facts meet the few versions of their own key
    only. Write ``versions`` to a table first: then Spark can broadcast them if
    they are small, and split a key that many facts share if they aren't.
    """
    held = F.struct(F.col("version").alias(version_name), *columns)
    v = versions.select(F.col(key).alias("_key"), "valid_from", "valid_to", held.alias("_held"))
    f = facts.withColumn("_at", at)
    holds = ((F.col("_key") == F.col(key)) & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("_at")))
             & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to"))))
    others = [c for c in facts.columns if c != fact_key]
    return (f.join(v, holds, "left").groupBy(fact_key)
            .agg(*[F.first(c).alias(c) for c in others], F.max("_held").alias("_held"))
            .select(*facts.columns, "_held.*"))


# DuckDB statement for the version of each order's customer.
ORDERS_WITH_BUYER_VERSION_SQL = f"""
WITH v AS (
  SELECT customer_id, version, valid_from, valid_to, first_name, last_name, company_name, sales_person, phone
  FROM ({BUYER_SCD2_HISTORY_SQL})
  UNION ALL
  SELECT customer_id, 1, NULL, NULL, first_name, last_name, company_name, sales_person, phone
  FROM buyers b WHERE NOT EXISTS (SELECT 1 FROM buyer_changes c WHERE c.customer_id = b.customer_id))
SELECT h.sales_order_id, h.customer_id, h.order_date, CAST(v.version AS INT) AS buyer_version,
       v.first_name, v.last_name, v.company_name, v.sales_person, v.phone
FROM order_headers h LEFT JOIN v ON v.customer_id = h.customer_id
  AND (v.valid_from IS NULL OR v.valid_from <= timezone('UTC', h.order_date))
  AND (v.valid_to IS NULL OR timezone('UTC', h.order_date) < v.valid_to)
QUALIFY row_number() OVER (PARTITION BY h.sales_order_id ORDER BY v.version DESC NULLS LAST) = 1
"""
