"""Restartable streaming jobs over change files, with their sinks.

Each job takes the feed location, a work folder that holds its checkpoint
and output tables, and returns the job's current result as a batch
DataFrame read from its sink. Calling a job again with the same work folder
resumes from the checkpoint: files already processed are not read again and
no row is counted twice. Stopping a job at any point and resuming gives the
same result as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerline.operators.changes import apply_changes, latest_changes, merge_tracked
from ledgerline.operators.ranged import RangedTable
from ledgerline.sources.schemas import ORDER_CHANGES
from ledgerline.streaming.feeds import (FOLLOWED_ORDERS, activity_stream, applicable_changes, dedupe_stream,
                                        distinct_buyers_stream, follow_orders, required_violation,
                                        status_totals_stream)
from ledgerline.streaming.runner import (CORRUPT_RECORD, BatchTable, drain, feed_stream,
                                         prefer_rocksdb_state, text_feed_stream)

STUCK_ORDERS = T.StructType([T.StructField("sales_order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
                             T.StructField("placed_at", T.TimestampType()), T.StructField("alert_at", T.TimestampType())])
# Microseconds before any time that a feed can hold.
BEFORE_ALL = -(1 << 62)


def _schema_of(df: DataFrame) -> T.StructType:
    return df.schema


def _folded_through(spark: SparkSession, work: str) -> int:
    """The last micro-batch that the base under ``work`` includes, or -1."""
    try:
        last = spark.read.schema("through_batch bigint").parquet(f"{work}/folded").agg(F.max("through_batch"))
    except AnalysisException:
        return -1
    return last.first()[0]


def apply_feed(spark: SparkSession, feed_path: str, feed_schema: T.StructType,
               target: DataFrame, key: str, work: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``target`` current from the feed; returns the current table.

    The stream has no state: each micro-batch writes its changes to a folder
    of its own. The current table is the base (or ``target`` before the first
    compaction) with the changes of later micro-batches merged in by ``_seq``.
    The base keeps the last ``_seq`` of every changed key, deleted ones too, so
    a late change never wins. :func:`compact_applied_feed` folds the batches
    into the base, so that reading stays proportional to the table, not the feed.
    """
    usable = applicable_changes(feed_stream(spark, feed_path, feed_schema, max_files_per_trigger), key, target.columns)
    deltas = BatchTable(f"{work}/changes", _schema_of(usable))
    drain(usable, f"{work}/checkpoint", deltas.write)
    pending = deltas.read(spark).where(F.col("batch_id") > _folded_through(spark, work)).drop("batch_id")
    base = RangedTable(spark, f"{work}/base", key)
    if not base.exists():
        return apply_changes(target, pending, key)
    return merge_tracked(base.rows(), latest_changes(pending, key), key).where(
        ~F.col("_deleted")).select(*target.columns)


def compact_applied_feed(spark: SparkSession, work: str, target: DataFrame, key: str) -> int:
    """Fold the micro-batches into the base; returns the last batch id it includes.

    Only the key ranges that these batches touch are rewritten. If a run ends
    before it notes how far it came, the next one folds the same batches again,
    which changes nothing.
    """
    deltas, through = spark.read.parquet(f"{work}/changes"), _folded_through(spark, work)
    last = deltas.agg(F.max("batch_id")).first()[0]
    if last is None or last <= through:
        return through
    base = RangedTable(spark, f"{work}/base", key)
    if not base.exists():
        base.create(target)
    base.apply(deltas.where((F.col("batch_id") > through) & (F.col("batch_id") <= last)).drop("batch_id"))
    spark.createDataFrame([(last,)], "through_batch bigint").coalesce(1).write.mode("append").parquet(f"{work}/folded")
    return last


def _windowed(spark: SparkSession, feed_path: str, feed_schema: T.StructType, work: str,
              build, max_files_per_trigger: int | None,
              state_partitions: int | None = None) -> DataFrame:
    """Run a windowed aggregation over the available feed and return the current state of every window.

    Each micro-batch writes the windows it changed, so the result is complete
    after every run, and a later run with the same work folder goes on from there.
    """
    prefer_rocksdb_state(spark)
    windows = build(feed_stream(spark, feed_path, feed_schema, max_files_per_trigger))
    out = BatchTable(f"{work}/windows", _schema_of(windows))
    drain(windows, f"{work}/checkpoint", out.write, output_mode="update",
          state_partitions=state_partitions)
    columns = windows.columns
    newest = out.read(spark).groupBy("window_start").agg(
        F.max_by(F.struct(*columns), "batch_id").alias("newest"))
    return newest.select(*[F.col(f"newest.{c}").alias(c) for c in columns])


def order_activity(spark: SparkSession, feed_path: str, work: str, lateness: str = "2 days",
                   every: str = "5 minutes", max_files_per_trigger: int | None = None,
                   state_partitions: int | None = None) -> DataFrame:
    """Five-minute activity windows of everything read so far."""
    return _windowed(spark, feed_path, ORDER_CHANGES, work,
                     lambda s: activity_stream(s, lateness, every), max_files_per_trigger,
                     state_partitions)


def final_order_activity(spark: SparkSession, feed_path: str, work: str, lateness: str = "2 days",
                         every: str = "5 minutes", max_files_per_trigger: int | None = None,
                         state_partitions: int | None = None) -> DataFrame:
    """Activity windows that no row can change any more, each written once.

    A window appears when the watermark passes its end. Use :func:`order_activity`, with a work folder of
    its own, for windows that are still open.
    """
    prefer_rocksdb_state(spark)
    windows = activity_stream(feed_stream(spark, feed_path, ORDER_CHANGES, max_files_per_trigger), lateness, every)
    out = BatchTable(f"{work}/final-windows", _schema_of(windows))
    drain(windows, f"{work}/checkpoint", out.write, output_mode="append", state_partitions=state_partitions)
    return out.read(spark).drop("batch_id")


def hourly_distinct_buyers(spark: SparkSession, feed_path: str, work: str,
                           lateness: str = "2 days", max_files_per_trigger: int | None = None,
                           state_partitions: int | None = None) -> DataFrame:
    """Hourly windows of everything read so far with their estimated distinct ordering customers."""
    return _windowed(spark, feed_path, ORDER_CHANGES, work,
                     lambda s: distinct_buyers_stream(s, lateness), max_files_per_trigger,
                     state_partitions)


def status_totals(spark: SparkSession, feed_path: str, work: str, base_total: int = 0,
                  base_pending: int = 0, base_shipped: int = 0,
                  max_files_per_trigger: int | None = None,
                  state_partitions: int | None = None) -> DataFrame:
    """The running totals after everything read so far, plus the base counts."""
    prefer_rocksdb_state(spark)
    feed = feed_stream(spark, feed_path, ORDER_CHANGES, max_files_per_trigger)
    totals = status_totals_stream(feed)
    out = BatchTable(f"{work}/totals", _schema_of(totals))
    drain(totals, f"{work}/checkpoint", out.write, output_mode="complete",
          state_partitions=state_partitions)
    snapshots = out.read(spark)
    last = snapshots.agg(F.max("batch_id").alias("batch_id"))
    current = snapshots.join(last, "batch_id")
    return current.agg(
        (F.lit(base_total) + F.coalesce(F.sum("total_orders"), F.lit(0))).cast("bigint")
        .alias("total_orders"),
        (F.lit(base_pending) + F.coalesce(F.sum("pending_orders"), F.lit(0))).cast("bigint")
        .alias("pending_orders"),
        (F.lit(base_shipped) + F.coalesce(F.sum("shipped_orders"), F.lit(0))).cast("bigint")
        .alias("shipped_orders"))


def dedupe_feed(spark: SparkSession, feed_path: str, work: str,
                identity: Sequence[str] = ("sales_order_id", "_seq", "_op"),
                max_files_per_trigger: int | None = None,
                state_partitions: int | None = None) -> DataFrame:
    """The deduplicated feed appended so far, in arrival (batch) order."""
    prefer_rocksdb_state(spark)
    feed = feed_stream(spark, feed_path, ORDER_CHANGES, max_files_per_trigger)
    unique = dedupe_stream(feed, identity)
    out = BatchTable(f"{work}/unique", _schema_of(unique))
    drain(unique, f"{work}/checkpoint", out.write, output_mode="append",
          state_partitions=state_partitions)
    return out.read(spark)


def stuck_orders(spark: SparkSession, feed_path: str, work: str, wait: dt.timedelta = dt.timedelta(days=1),
                 lateness: str = "2 days", max_files_per_trigger: int | None = None,
                 state_partitions: int | None = None) -> DataFrame:
    """All alerts raised so far for orders that stayed pending for ``wait``, each once.

    An alert is certain when the feed has come ``lateness`` further than its time: by then every settling row that
    may still count has been read. Each micro-batch writes the alerts that became certain, the orders that are
    still undecided and how far the feed has come; the next one goes on from there. Rows that are later than
    ``lateness`` are dropped, so copies of a decided order's rows raise nothing. An id that returns after that is
    a new order.
    """
    feed = feed_stream(spark, feed_path, ORDER_CHANGES, max_files_per_trigger).select(
        "sales_order_id", "customer_id", "status", "_op", "_seq", "_ts")
    undecided = BatchTable(f"{work}/undecided", FOLLOWED_ORDERS)
    reached = BatchTable(f"{work}/reached", T.StructType([T.StructField("at_us", T.LongType())]))
    alerts = BatchTable(f"{work}/alerts", STUCK_ORDERS)
    late_us = F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL '{lateness}'"))
    alert_us = F.coalesce("placed_us", "settled_us") + wait // dt.timedelta(microseconds=1)

    def follow(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = reached.read_batch(session, batch_id - 1).first()[0] if batch_id else BEFORE_ALL
        newest = batch.agg(F.max(F.unix_micros("_ts"))).first()[0]
        now = before if newest is None else max(before, newest)
        orders = follow_orders(undecided.read_batch(session, batch_id - 1),
                               batch.where(F.unix_micros("_ts") >= before - late_us)).persist()
        certain = alert_us + late_us < now
        undecided.write(orders.where(~certain), batch_id)
        stuck = F.col("placed_us").isNotNull() & (F.col("settled_us").isNull() | (F.col("settled_us") > alert_us))
        alerts.write(orders.where(certain & stuck).select(
            "sales_order_id", "customer_id", F.timestamp_micros("placed_us").alias("placed_at"),
            F.timestamp_micros(alert_us).alias("alert_at")), batch_id)
        reached.write(session.range(1).coalesce(1).select(F.lit(now).alias("at_us")), batch_id)
        orders.unpersist()

    drain(feed, f"{work}/checkpoint", follow, state_partitions=state_partitions)
    return alerts.read(spark).drop("batch_id")


def land_feed(spark: SparkSession, feed_path: str, work: str, schema: T.StructType,
              required: Sequence[str], max_files_per_trigger: int | None = None,
              fmt: str = "parquet") -> DataFrame:
    """Bronze rows landed so far with their ``ingest_batch``; misfits go to quarantine.

    Parquet files are read with the declared schema (a file with other types
    fails the read). JSON or CSV files are read line by line: a line that
    does not parse under the schema, or a row missing a ``required`` value,
    goes to the quarantine table with its reason and, for text, its raw line.
    """
    if fmt == "parquet":
        feed = feed_stream(spark, feed_path, schema, max_files_per_trigger)
        unreadable = F.lit(None).cast("string")
        raw = F.lit(None).cast("string")
    else:
        feed = text_feed_stream(spark, feed_path, schema, fmt, max_files_per_trigger)
        unreadable = F.when(F.col(CORRUPT_RECORD).isNotNull(), F.lit("unreadable"))
        raw = F.col(CORRUPT_RECORD)
    reason = F.coalesce(unreadable, required_violation(schema, required))
    bronze = BatchTable(f"{work}/bronze", schema, batch_column="ingest_batch")
    quarantine = BatchTable(f"{work}/quarantine", _quarantine_schema(schema),
                            batch_column="ingest_batch")

    def land(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reject_reason", reason).withColumn("raw_record", raw).persist()
        bronze.write(tagged.where(F.col("reject_reason").isNull()), batch_id)
        quarantine.write(tagged.where(F.col("reject_reason").isNotNull()), batch_id)
        tagged.unpersist()

    drain(feed, f"{work}/checkpoint", land, output_mode="append")
    return bronze.read(spark)


def _quarantine_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields)
                        + [T.StructField("reject_reason", T.StringType(), True),
                           T.StructField("raw_record", T.StringType(), True)])


def landed_quarantine(spark: SparkSession, work: str, schema: T.StructType) -> DataFrame:
    return BatchTable(f"{work}/quarantine", _quarantine_schema(schema),
                      batch_column="ingest_batch").read(spark)
