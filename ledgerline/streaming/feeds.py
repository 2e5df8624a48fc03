"""Structured Streaming jobs over change feeds.

* :func:`applicable_changes` passes the changes that can set or remove a row.
  The job that keeps a table current writes them out and merges them when the
  table is read, so the stream itself holds no state.
* :func:`activity_stream` and :func:`distinct_buyers_stream` count changes
  per event-time window with a watermark, after dropping redelivered copies
  within the watermark.
* :func:`status_totals_stream` maintains running signed totals.
* :func:`dedupe_stream` passes each distinct change once.
* :func:`follow_orders` keeps when each order was placed and settled, from
  which the job in :mod:`ledgerline.streaming.jobs` finds those that are stuck.
* :func:`required_violation` names the first missing required value, which
  the landing job in :mod:`ledgerline.streaming.jobs` uses to quarantine rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.changes import op_rank, sign
from ledgerline.operators.reports import THETA_LG_ENTRIES
from ledgerline.sources.schemas import OP_DELETE, OP_INSERT, OP_UPDATE_AFTER


def applicable_changes(stream: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Inserts, after-images and deletes with a key and a ``_seq``; before-images change nothing."""
    return stream.where(F.col("_op").isin(OP_INSERT, OP_UPDATE_AFTER, OP_DELETE)
                        & F.col(key).isNotNull() & F.col("_seq").isNotNull()).select(*columns, "_op", "_seq", "_ts")


def activity_stream(stream: DataFrame, lateness: str, every: str = "5 minutes") -> DataFrame:
    """Per event-time window: created, shipped, cancelled, pending and shipped deltas."""
    rows = (stream.where("_ts is not null").withWatermark("_ts", lateness)
            .dropDuplicatesWithinWatermark(["sales_order_id", "_seq", "_op"]))
    s = sign()
    return (rows.groupBy(F.window("_ts", every).alias("w"))
            .agg(F.count_if(F.col("_op") == OP_INSERT).alias("created"),
                 F.count_if((F.col("_op") == OP_UPDATE_AFTER) & (F.col("status") == 5)).alias("shipped"),
                 F.count_if(F.col("_op") == OP_DELETE).alias("cancelled"),
                 F.sum(F.when(F.col("status") == 1, s).otherwise(0)).alias("pending_delta"),
                 F.sum(F.when(F.col("status") == 5, s).otherwise(0)).alias("shipped_delta"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col("created").cast("bigint"), F.col("shipped").cast("bigint"),
                    F.col("cancelled").cast("bigint"),
                    F.coalesce("pending_delta", F.lit(0)).cast("bigint").alias("pending_delta"),
                    F.coalesce("shipped_delta", F.lit(0)).cast("bigint").alias("shipped_delta")))


def distinct_buyers_stream(stream: DataFrame, lateness: str, every: str = "1 hour") -> DataFrame:
    """Per event-time window holding an insert: estimated distinct customers of its inserts.

    The insert condition sits inside the aggregation rather than in a filter,
    which Catalyst would push below the watermark.
    """
    rows = (stream.where("_ts is not null").withWatermark("_ts", lateness)
            .dropDuplicatesWithinWatermark(["sales_order_id", "_seq", "_op"]))
    is_insert = F.col("_op") == OP_INSERT
    est = F.theta_sketch_estimate(F.theta_sketch_agg(F.when(is_insert, F.col("customer_id")),
                                                     THETA_LG_ENTRIES))
    return (rows.groupBy(F.window("_ts", every).alias("w"))
            .agg(F.coalesce(est, F.lit(0)).cast("bigint").alias("buyers_estimate"),
                 F.count_if(is_insert).alias("_inserts"))
            .where(F.col("_inserts") > 0)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "buyers_estimate"))


def status_totals_stream(stream: DataFrame) -> DataFrame:
    """Signed sums: orders (inserts and deletes), pending (status 1), shipped (status 5).

    Copies are dropped against every identity seen so far (kept in the state
    store without expiry), so the totals do not depend on how late a copy
    arrives or how the feed is batched.
    """
    rows = dedupe_stream(stream, ["sales_order_id", "_seq", "_op"])
    s = sign()
    return rows.agg(
        F.coalesce(F.sum(F.when(F.col("_op").isin(OP_INSERT, OP_DELETE), s).otherwise(0)), F.lit(0))
        .cast("bigint").alias("total_orders"),
        F.coalesce(F.sum(F.when(F.col("status") == 1, s).otherwise(0)), F.lit(0))
        .cast("bigint").alias("pending_orders"),
        F.coalesce(F.sum(F.when(F.col("status") == 5, s).otherwise(0)), F.lit(0))
        .cast("bigint").alias("shipped_orders"))


def dedupe_stream(stream: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Each distinct identity once; rows with a null identity part pass through.

    Seen identities live in the checkpointed state store with no expiry, so
    a copy is suppressed however late it arrives.
    """
    has_null = F.lit(False)
    for c in identity:
        has_null = has_null | F.col(c).isNull()
    complete = stream.where(~has_null).dropDuplicates(list(identity))
    partial = stream.where(has_null)
    return complete.unionByName(partial)


FOLLOWED_ORDERS = T.StructType([T.StructField(c, T.LongType()) for c in (
    "sales_order_id", "seq", "placed_us", "customer_id", "settled_us")])


def follow_orders(known: DataFrame, changes: DataFrame) -> DataFrame:
    """When each order was placed and first settled: ``known`` (:data:`FOLLOWED_ORDERS`) with ``changes`` taken in.

    An order is placed by its insert (the one with the lowest ``_seq``) and settled by a delete or by an update to
    another status than pending. Copies of a row change nothing.
    """
    placing = F.col("_op") == OP_INSERT
    settling = (F.col("_op") == OP_DELETE) | ((F.col("_op") == OP_UPDATE_AFTER) & (F.col("status") != 1))
    at = F.unix_micros("_ts")
    new = changes.where(F.col("sales_order_id").isNotNull() & at.isNotNull() & (placing | settling)).select(
        "sales_order_id", F.when(placing, F.coalesce("_seq", F.lit((1 << 63) - 1))).alias("seq"),
        F.when(placing, at).alias("placed_us"), F.when(placing, F.col("customer_id")).alias("customer_id"),
        F.when(settling, at).alias("settled_us"))
    placed = F.when(F.col("placed_us").isNotNull(), F.struct("seq", "placed_us", "customer_id"))
    return (known.unionByName(new).groupBy("sales_order_id")
            .agg(F.min(placed).alias("first"), F.min("settled_us").alias("settled_us"))
            .select("sales_order_id", "first.*", "settled_us"))


def required_violation(schema: T.StructType, required: Sequence[str]) -> F.Column:
    """Name of the first required column that is null, or null when the row fits."""
    reason = F.lit(None).cast("string")
    for c in reversed(list(required)):
        reason = F.when(F.col(c).isNull(), F.lit(f"null:{c}")).otherwise(reason)
    return reason
