"""Change data: snapshot diffs, incremental extracts and change-feed merges.

A change feed has the table's columns plus ``_op`` (insert, update_before,
update_after, delete), ``_seq`` (increases per key; both images of one
update share it) and ``_ts`` (commit time). A row's sign is +1 for insert
and update_after and -1 otherwise, so counts can be maintained by summing.

Feeds are redelivered and arrive late, so every job first makes rows
distinct on their identity (key, ``_seq``, ``_op``) and orders changes by
``_seq``, never by arrival or by ``_ts``. "Newest change per key" is a
``row_number() = 1`` over the key, which Spark runs with a partial
``WindowGroupLimit`` before the shuffle, so a key with many changes sends
one row per map task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timeutil import instant, ntz
from ledgerline.sources.schemas import (OP_DELETE, OP_INSERT, OP_UPDATE_AFTER,
                                        OP_UPDATE_BEFORE)

FEED_META = ("_op", "_seq", "_ts")


class AmbiguousIncrement(ValueError):
    """An increment holds two different rows for one key at the same time."""


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def op_rank(op: Column | None = None) -> Column:
    """Order of operations that share a ``_seq``: before-image, insert, after-image, delete."""
    op = F.col("_op") if op is None else op
    return (F.when(op == OP_UPDATE_BEFORE, 0).when(op == OP_INSERT, 1)
            .when(op == OP_UPDATE_AFTER, 2).when(op == OP_DELETE, 3).otherwise(-1))


def sign(op: Column | None = None) -> Column:
    op = F.col("_op") if op is None else op
    return (F.when(op.isin(OP_INSERT, OP_UPDATE_AFTER), F.lit(1))
            .when(op.isin(OP_UPDATE_BEFORE, OP_DELETE), F.lit(-1)).otherwise(F.lit(0)))


def distinct_changes(changes: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per change identity (key, ``_seq``, ``_op``); redelivered copies collapse."""
    return changes.dropDuplicates(_cols(key) + ["_seq", "_op"])


def latest_changes(changes: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Per key, the insert, update_after or delete with the highest ``_seq``."""
    keys = _cols(key)
    usable = changes.where(F.col("_op").isin(OP_INSERT, OP_UPDATE_AFTER, OP_DELETE)
                           & F.col("_seq").isNotNull())
    for k in keys:
        usable = usable.where(F.col(k).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col("_seq").desc(), op_rank().desc(),
                                          F.col("_ts").desc_nulls_last())
    return usable.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def apply_changes(target: DataFrame, changes: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Merge a feed into a table: the newest change per key wins, deletes remove.

    Keys without changes keep their target row; the feed always wins for its
    keys. Feed order, batching and replaying the same feed do not matter.
    """
    return apply_latest(target, latest_changes(changes, key), key)


def apply_latest(target: DataFrame, latest: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """:func:`apply_changes` for the result of :func:`latest_changes`.

    ``latest`` is read twice. Where finding it is dear, pass it written out:
    Spark then also knows whether it is small enough to broadcast.
    """
    keys = _cols(key)
    kept = target.join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest.where(F.col("_op") != OP_DELETE).select(*target.columns))


def apply_changes_tracked(target: DataFrame, applied: DataFrame | None, changes: DataFrame,
                          key: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Apply one batch of a feed, remembering each key's last applied ``_seq``.

    ``applied`` (key columns, ``_seq``, ``_deleted``) is what earlier batches
    left behind, or None before the first batch. A change is applied only if
    its ``_seq`` is above the key's last applied one, so a late change never
    overrides a newer one and a deleted key is not revived: splitting a feed
    into batches, in any order, gives the same table as applying it whole.
    Returns the new table and the new applied-state table.
    """
    keys = _cols(key)
    latest = latest_changes(changes, keys).select(*keys, "_seq", "_op",
                                                  *[c for c in target.columns if c not in keys])
    if applied is not None:
        prior = applied.select(*keys, F.col("_seq").alias("_prior_seq"))
        latest = (latest.join(prior, keys, "left")
                  .where(F.col("_prior_seq").isNull() | (F.col("_seq") > F.col("_prior_seq")))
                  .drop("_prior_seq"))
    table = target.join(latest.select(*keys), keys, "left_anti").unionByName(
        latest.where(F.col("_op") != OP_DELETE).select(*target.columns))
    marks = latest.select(*keys, "_seq", (F.col("_op") == OP_DELETE).alias("_deleted"))
    if applied is not None:
        marks = applied.join(marks.select(*keys), keys, "left_anti").unionByName(marks)
    return table, marks


def with_marks(table: DataFrame) -> DataFrame:
    """``table`` with the columns ``_seq`` and ``_deleted`` of rows that no change has touched yet."""
    return table.withColumn("_seq", F.lit(None).cast("bigint")).withColumn("_deleted", F.lit(False))


def merge_tracked(stored: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """Merge the newest change of each key into a table whose rows carry their own marks.

    ``stored`` has ``_seq`` and ``_deleted`` (see :func:`with_marks`), deleted
    keys included, and ``latest`` comes from :func:`latest_changes`. For each
    key the higher ``_seq`` wins, at equal ones the delete; a row without a
    ``_seq`` loses. The result doesn't depend on how a feed was cut or in which
    order its parts came.
    """
    columns = [c for c in stored.columns if c not in ("_seq", "_deleted")]
    new = latest.select(*columns, "_seq", (F.col("_op") == OP_DELETE).alias("_deleted")).select(stored.columns)

    def ranks(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("_seq").isNotNull()).select(
            F.col(key).alias("_key"), F.col("_seq").alias("_other_seq"), F.col("_deleted").alias("_other_deleted"))

    same = F.col(key) == F.col("_key")
    later = F.col("_other_seq") > F.col("_seq")
    equal = F.col("_other_seq") == F.col("_seq")
    outdone = F.col("_seq").isNull() | later | (equal & F.col("_other_deleted") & ~F.col("_deleted"))
    no_news = later | (equal & (F.col("_other_deleted") | ~F.col("_deleted")))
    return stored.join(ranks(new), same & outdone, "left_anti").unionByName(
        new.join(ranks(stored), same & no_news, "left_anti"))


def state_as_of(changes: DataFrame, key: str | Sequence[str], columns: Sequence[str],
                t: dt.datetime | Column) -> DataFrame:
    """The table as it stood at ``t``, rebuilt from the feed alone."""
    cut = changes.where(F.col("_ts") <= (t if isinstance(t, Column) else instant(t)))
    return latest_changes(cut, key).where(F.col("_op") != OP_DELETE).select(*columns)


def _null_safe_equal(columns: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def net_changes(changes: DataFrame, key: str, columns: Sequence[str],
                t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """One net change per key between the states at t1 and t2.

    Both states come from one aggregation per key (one shuffle of the feed):
    ``max_by`` picks the winning change among rows up to t1 and among rows
    up to t2, ignoring rows outside each bound, and the two images are
    compared in the same row, so no join is needed.
    """
    if not t1 < t2:
        raise ValueError("t1 must be earlier than t2")
    usable = changes.where(F.col("_op").isin(OP_INSERT, OP_UPDATE_AFTER, OP_DELETE)
                           & F.col(key).isNotNull() & F.col("_seq").isNotNull())
    image = F.struct(*[F.col(c) for c in columns], F.col("_op"))
    rank = F.struct(F.col("_seq"), op_rank(), F.col("_ts"))

    def winner(t: dt.datetime) -> Column:
        return F.max_by(image, F.when(F.col("_ts") <= instant(t), rank))

    states = usable.groupBy(key).agg(winner(t1).alias("a"), winner(t2).alias("b"))
    a_absent = F.coalesce(F.col("a._op") == OP_DELETE, F.lit(True))
    b_absent = F.coalesce(F.col("b._op") == OP_DELETE, F.lit(True))
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    op = (F.when(a_absent & b_absent, F.lit(None))
          .when(a_absent, F.lit(OP_INSERT)).when(b_absent, F.lit(OP_DELETE))
          .when(~same, F.lit(OP_UPDATE_AFTER)))
    out = [F.when(b_absent, F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in columns]
    return states.select(*out, op.alias("_op")).where(F.col("_op").isNotNull())


def diff_snapshots(old: DataFrame, new: DataFrame, key: str, seq: int,
                   as_of: dt.datetime) -> DataFrame:
    """Change feed turning ``old`` into ``new``: inserts, update pairs, deletes.

    One full outer join on the key; columns compare null-safely, decimals by
    value and text exactly. Every row gets ``_seq = seq`` and ``_ts = as_of``.
    """
    columns = old.columns
    j = old.alias("o").join(new.alias("n"), F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    before = F.struct(*[F.col(f"o.{c}").alias(c) for c in columns])
    after = F.struct(*[F.col(f"n.{c}").alias(c) for c in columns])
    only_new = F.col(f"o.{key}").isNull() & F.col(f"n.{key}").isNotNull()
    only_old = F.col(f"n.{key}").isNull() & F.col(f"o.{key}").isNotNull()
    changed = ~_null_safe_equal(columns, "o", "n")

    def entry(op: str, image: Column) -> Column:
        return F.struct(F.lit(op).alias("_op"), image.alias("image"))

    rows = (F.when(only_new, F.array(entry(OP_INSERT, after)))
            .when(only_old, F.array(entry(OP_DELETE, before)))
            .when(changed, F.array(entry(OP_UPDATE_BEFORE, before), entry(OP_UPDATE_AFTER, after))))
    return (j.select(F.explode(rows).alias("e"))
            .select(*[F.col(f"e.image.{c}").alias(c) for c in columns],
                    F.col("e._op").alias("_op"),
                    F.lit(seq).cast("bigint").alias("_seq"),
                    ntz(as_of).alias("_ts")))


def differing_ranges(old: DataFrame, new: DataFrame, key: str, width: int) -> DataFrame:
    """``(key_range)``: the ranges of ``width`` key values in which the two snapshots differ.

    Each range is summed up as its number of rows and two sums of row hashes, so
    the shuffle carries one row for each range and task. Which values are null
    is hashed as well, since Spark's hash passes over nulls.
    """
    def sums(df: DataFrame, name: str) -> DataFrame:
        cells = [F.col(c) for c in old.columns] + [F.col(c).isNull() for c in old.columns]
        parts = [F.sum(F.xxhash64(F.lit(salt), *cells).cast("decimal(20,0)")) for salt in (1, 2)]
        return df.where(F.col(key).isNotNull()).groupBy(key_range(key, width).alias("key_range")).agg(
            F.struct(F.count(F.lit(1)), *parts).alias(name))

    both = sums(old, "_old").join(sums(new, "_new"), "key_range", "full_outer")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select("key_range")


def key_range(key: str, width: int) -> Column:
    """The number of the range of ``width`` values that holds a whole-number key."""
    return F.floor(F.col(key) / F.lit(width)).cast("bigint")


def rows_in_ranges(df: DataFrame, key: str, width: int, ranges: DataFrame) -> DataFrame:
    """The rows whose key lies in one of ``ranges(key_range)``, found without a shuffle of ``df``.

    The ranges are broadcast: 8 bytes for each ``width`` key values.
    """
    return df.withColumn("key_range", key_range(key, width)).join(F.broadcast(ranges), "key_range", "left_semi").drop(
        "key_range")


def extract_incremental(df: DataFrame, since: dt.datetime, until: dt.datetime,
                        cursor: str = "modified_date") -> DataFrame:
    """Rows with since < cursor <= until; the range reaches the scan as pushed filters."""
    lo = ntz(since)
    hi = ntz(until)
    return df.where((F.col(cursor) > lo) & (F.col(cursor) <= hi))


def next_high_water_mark(extract: DataFrame, since: dt.datetime,
                         cursor: str = "modified_date") -> dt.datetime:
    """Largest cursor value among extracted rows, or ``since`` when there are none."""
    value = extract.agg(F.max(cursor)).first()[0]
    return value if value is not None else since


def merge_increment(target: DataFrame, source: DataFrame, key: str,
                    watermark: dt.datetime | None = None,
                    cursor: str = "modified_date") -> DataFrame:
    """Upsert the rows of ``source`` stamped after ``watermark`` into ``target``.

    The watermark defaults to the target's largest cursor value. A key twice
    in the increment keeps its later row; two different rows at the same
    latest time raise :class:`AmbiguousIncrement`. Deletes are invisible to
    an extract, so deleted keys stay.
    """
    if watermark is None:
        watermark = target.agg(F.max(cursor)).first()[0]
    increment = source if watermark is None else source.where(
        F.col(cursor) > ntz(watermark))
    increment = increment.dropDuplicates()
    w = Window.partitionBy(key).orderBy(F.col(cursor).desc_nulls_last())
    ranked = increment.withColumn("_rk", F.rank().over(w))
    ties = ranked.where(F.col("_rk") == 1).groupBy(key).count().where(F.col("count") > 1)
    if not ties.isEmpty():
        raise AmbiguousIncrement(
            f"the increment holds different rows for one {key} at the same {cursor}")
    winners = ranked.where(F.col("_rk") == 1).drop("_rk")
    kept = target.join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners.select(*target.columns))


def version_history(changes: DataFrame, key: str, image_columns: Sequence[str]) -> DataFrame:
    """Versions of each key: one per insert or update_after, with validity and a deleted flag."""
    events = (distinct_changes(changes, key)
              .where(F.col("_op").isin(OP_INSERT, OP_UPDATE_AFTER, OP_DELETE)
                     & F.col(key).isNotNull()))
    order = Window.partitionBy(key).orderBy(F.col("_seq").asc_nulls_first(), op_rank().asc())
    is_version = F.col("_op") != OP_DELETE
    stepped = (events
               .withColumn("_next_ts", F.lead("_ts").over(order))
               .withColumn("_next_op", F.lead("_op").over(order))
               .withColumn("version", F.sum(is_version.cast("int")).over(
                   order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
               .withColumn("_last", F.max(F.when(is_version, F.col("_seq"))).over(
                   Window.partitionBy(key))))
    return (stepped.where(is_version)
            .select(key, "version", *image_columns,
                    F.col("_ts").alias("valid_from"),
                    F.col("_next_ts").alias("valid_to"),
                    F.coalesce((F.col("_next_op") == OP_DELETE) & (F.col("_seq") == F.col("_last")),
                               F.lit(False)).alias("is_deleted"),
                    F.col("_next_ts").isNull().alias("is_current")))


def scd2_history(changes: DataFrame, key: str, image_columns: Sequence[str]) -> DataFrame:
    """Type-2 history: one version per insert or update_after, validity interval, current flag.

    When a key's lowest-``_seq`` row is an update_before (the key predates the
    feed), that image becomes version 1 with a null ``valid_from``. A delete
    closes the open version and adds none.
    """
    events = distinct_changes(changes, key).where(F.col(key).isNotNull())
    order = Window.partitionBy(key).orderBy(F.col("_seq").asc_nulls_first(), op_rank().asc())
    first = F.row_number().over(order) == 1
    marked = events.withColumn("_first", first)
    kept = marked.where(F.col("_op").isin(OP_INSERT, OP_UPDATE_AFTER, OP_DELETE)
                        | ((F.col("_op") == OP_UPDATE_BEFORE) & F.col("_first")))
    is_version = F.col("_op") != OP_DELETE
    stepped = (kept
               .withColumn("_next_ts", F.lead("_ts").over(order))
               .withColumn("version", F.sum(is_version.cast("int")).over(
                   order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    return (stepped.where(is_version)
            .select(key, *image_columns, "version",
                    F.when(F.col("_op") == OP_UPDATE_BEFORE, F.lit(None))
                    .otherwise(F.col("_ts")).cast("timestamp").alias("valid_from"),
                    F.col("_next_ts").cast("timestamp").alias("valid_to"),
                    F.col("_next_ts").isNull().alias("is_current")))


def classify_changes(changes: DataFrame, key: str) -> DataFrame:
    """Every arriving feed row with ``reject_reason``: its first failing check, or null.

    Checks in order: null_key, null_seq, null_ts, bad_op, unpaired_update (an
    update image whose other image is absent for the same key and ``_seq``).
    The image flags per (key, ``_seq``) are an aggregation, combined map-side
    before the shuffle, so a change redelivered many times costs one row per
    task; joining them back is a join on a possibly hot key, which adaptive
    execution splits.
    """
    basic = (F.when(F.col(key).isNull(), "null_key")
             .when(F.col("_seq").isNull(), "null_seq")
             .when(F.col("_ts").isNull(), "null_ts")
             .when(~F.coalesce(F.col("_op").isin(OP_INSERT, OP_UPDATE_BEFORE, OP_UPDATE_AFTER,
                                                 OP_DELETE), F.lit(False)), "bad_op"))
    staged = changes.withColumn("_basic", basic)
    images = (staged.where(F.col("_basic").isNull()
                           & F.col("_op").isin(OP_UPDATE_BEFORE, OP_UPDATE_AFTER))
              .groupBy(key, "_seq")
              .agg(F.max((F.col("_op") == OP_UPDATE_BEFORE).cast("int")).alias("_has_before"),
                   F.max((F.col("_op") == OP_UPDATE_AFTER).cast("int")).alias("_has_after")))
    joined = staged.join(images, [key, "_seq"], "left")
    unpaired = (((F.col("_op") == OP_UPDATE_BEFORE) & (F.col("_has_after") == 0))
                | ((F.col("_op") == OP_UPDATE_AFTER) & (F.col("_has_before") == 0)))
    reason = F.coalesce(F.col("_basic"), F.when(unpaired, F.lit("unpaired_update")))
    return joined.withColumn("reject_reason", reason).select(*changes.columns, "reject_reason")


def reconcile(earlier: DataFrame, changes: DataFrame, current: DataFrame, key: str,
              cut: dt.datetime) -> DataFrame:
    """Keys where earlier + feed (up to ``cut``) disagrees with the current extract."""
    columns = earlier.columns
    replay = apply_changes(earlier, changes.where(F.col("_ts") <= instant(cut)), key)
    j = replay.alias("r").join(current.alias("c"), F.col(f"r.{key}") == F.col(f"c.{key}"), "full_outer")
    in_r = F.col(f"r.{key}").isNotNull()
    in_c = F.col(f"c.{key}").isNotNull()
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")), F.lit(c)) for c in sorted(columns)
    ]))
    mismatch = (F.when(in_r & ~in_c, "missing_in_snapshot")
                .when(in_c & ~in_r, "missing_in_replay")
                .when(F.size(diffs) > 0, "values_differ"))
    return (j.select(F.coalesce(F.col(f"r.{key}"), F.col(f"c.{key}")).alias(key),
                     mismatch.alias("mismatch"),
                     F.when(in_r & in_c, diffs).otherwise(F.array().cast("array<string>"))
                     .alias("differing_columns"))
            .where(F.col("mismatch").isNotNull()))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def daily_outcomes(changes: DataFrame, key: str = "sales_order_id") -> DataFrame:
    """Per creation day: orders created, later shipped, cancelled and still open."""
    # min and max ignore redelivered copies, so no separate dedupe is needed.
    per_order = (changes.where(F.col(key).isNotNull())
                 .groupBy(key).agg(
                     F.min(F.when(F.col("_op") == OP_INSERT, F.col("_ts"))).alias("_created"),
                     F.max(((F.col("_op") == OP_UPDATE_AFTER) & (F.col("status") == 5)).cast("int"))
                     .alias("_shipped"),
                     F.max((F.col("_op") == OP_DELETE).cast("int")).alias("_deleted")))
    return (per_order.where(F.col("_created").isNotNull())
            .groupBy(utc_date("_created").alias("order_day"))
            .agg(F.count(F.lit(1)).alias("created"),
                 F.count_if((F.col("_shipped") == 1) & (F.col("_deleted") == 0)).alias("shipped"),
                 F.count_if(F.col("_deleted") == 1).alias("cancelled"))
            .withColumn("still_open", F.col("created") - F.col("shipped") - F.col("cancelled")))


def cycle_receipts(order_changes: DataFrame, buyer_changes: DataFrame,
                   every: str = "5 minutes") -> DataFrame:
    """Per five-minute window of ``_ts``: the receipts of the five activity jobs."""
    # A shipment is an after-image of status 5 whose before-image (same key
    # and _seq) is absent or not yet shipped. Placing both images together first
    # lets removing copies and pairing share one shuffle of the feed.
    pair = Window.partitionBy("sales_order_id", "_seq")
    op, shipped = F.col("_op"), F.coalesce(F.col("status") == 5, F.lit(False))
    was_shipped = F.coalesce(F.max(F.when(op == OP_UPDATE_BEFORE, shipped)).over(pair), F.lit(False))
    orders = (distinct_changes(order_changes.repartition("sales_order_id", "_seq"), "sales_order_id")
              .withColumn("_was_shipped", was_shipped)
              .select("_ts", F.col("sales_order_id").alias("_key"),
                      F.when(op == OP_INSERT, "orders_created").when(op == OP_DELETE, "orders_cancelled")
                      .when((op == OP_UPDATE_AFTER) & shipped & ~F.col("_was_shipped"), "orders_shipped")
                      .alias("_kind")))
    buyers = distinct_changes(buyer_changes, "customer_id").select(
        "_ts", F.col("customer_id").alias("_key"),
        F.when(op == OP_INSERT, "customers_created").when(op == OP_UPDATE_AFTER, "customers_updated").alias("_kind"))
    facts = (orders.unionByName(buyers).where(F.col("_ts").isNotNull())
             .select(F.window("_ts", every).alias("_w"), "_kind", F.when(F.col("_kind").isNotNull(), F.col("_key"))
                     .alias("_key")).distinct())
    names = ["orders_created", "orders_shipped", "orders_cancelled", "customers_created",
             "customers_updated"]
    return (facts.groupBy("_w")
            .agg(*[F.count_if((F.col("_kind") == n) & F.col("_key").isNotNull()).alias(n)
                   for n in names])
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    *names))


def pending_backlog_by_cycle(changes: DataFrame, every: str = "5 minutes",
                             key: str = "sales_order_id") -> DataFrame:
    """Pending orders at the end of every cycle window, from the feed alone.

    pending_delta is the signed count of status-1 rows in the window (after
    dropping redelivered copies) and pending_backlog its running total from
    the start of the feed. The running total is a two-level prefix sum: per
    day first (a few hundred rows per year, whatever the data volume), then
    within each day, so no single task sees every window.
    """
    d = distinct_changes(changes, key).where(F.col("_ts").isNotNull())
    s = sign()
    per_window = (d.groupBy(F.window("_ts", every).alias("w"))
                  .agg(F.sum(F.when(F.col("status") == 1, s).otherwise(0)).cast("bigint")
                       .alias("pending_delta"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "pending_delta")
                  .withColumn("_day", utc_date("window_start")))
    day_totals = per_window.groupBy("_day").agg(F.sum("pending_delta").alias("_day_delta"))
    before_day = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    day_offsets = day_totals.select(
        "_day", F.coalesce(F.sum("_day_delta").over(before_day), F.lit(0)).alias("_offset"))
    within_day = Window.partitionBy("_day").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, 0)
    return (per_window.join(day_offsets, "_day")
            .withColumn("pending_backlog",
                        (F.col("_offset") + F.sum("pending_delta").over(within_day)).cast("bigint"))
            .select("window_start", "window_end", "pending_delta", "pending_backlog"))


def change_counts(changes: DataFrame, key: str) -> DataFrame:
    """Receipt of a change set: rows created, updated (a pair counts once) and deleted."""
    d = distinct_changes(changes, key)
    return d.agg(F.count_if(F.col("_op") == OP_INSERT).alias("created"),
                 F.count_if(F.col("_op") == OP_UPDATE_AFTER).alias("updated"),
                 F.count_if(F.col("_op") == OP_DELETE).alias("deleted"))


# DuckDB statements that state the same results, used as test oracles. Each
# is built from the table's column list.
_HEADER_COLS = ("sales_order_id, revision_number, order_date, due_date, ship_date, status, "
                "online_order_flag, purchase_order_number, account_number, customer_id, "
                "ship_to_address_id, bill_to_address_id, ship_method, credit_card_approval_code, "
                "sub_total, tax_amt, freight, comment, modified_date")
_BUYER_COLS = ("customer_id, name_style, title, first_name, middle_name, last_name, company_name, "
               "sales_person, email_address, phone, password_hash, password_salt, modified_date")
_OP_RANK_SQL = ("CASE _op WHEN 'update_before' THEN 0 WHEN 'insert' THEN 1 "
                "WHEN 'update_after' THEN 2 WHEN 'delete' THEN 3 ELSE -1 END")


def _latest_sql(feed: str, key: str, where: str = "TRUE") -> str:
    return f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}
                                 ORDER BY _seq DESC, {_OP_RANK_SQL} DESC, _ts DESC NULLS LAST) AS rn
    FROM {feed}
    WHERE _op IN ('insert', 'update_after', 'delete') AND {key} IS NOT NULL AND _seq IS NOT NULL
      AND {where}) WHERE rn = 1"""


def _apply_sql(target: str, feed: str, key: str, cols: str) -> str:
    return f"""
WITH latest AS ({_latest_sql(feed, key)})
SELECT {cols} FROM {target} t
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.{key} = t.{key})
UNION ALL
SELECT {cols} FROM latest WHERE _op <> 'delete'
"""


APPLY_ORDER_CHANGES_SQL = _apply_sql("order_headers_earlier", "order_changes", "sales_order_id",
                                     _HEADER_COLS)
APPLY_BUYER_CHANGES_SQL = _apply_sql("buyers", "buyer_changes", "customer_id", _BUYER_COLS)

ORDER_STATE_AS_OF_SQL = f"""
WITH latest AS ({_latest_sql("order_changes", "sales_order_id",
                             "_ts <= TIMESTAMPTZ '2024-12-05 00:00:00+00'")})
SELECT {_HEADER_COLS} FROM latest WHERE _op <> 'delete'
"""

_NULL_SAFE_SAME = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _HEADER_COLS.split(", "))
_NET_IMAGE = ", ".join(f"CASE WHEN b.sales_order_id IS NULL THEN a.{c} ELSE b.{c} END AS {c}"
                       for c in _HEADER_COLS.split(", "))

NET_ORDER_CHANGES_SQL = f"""
WITH s1 AS ({_latest_sql("order_changes", "sales_order_id",
                         "_ts <= TIMESTAMPTZ '2024-12-05 00:00:00+00'")}),
s2 AS ({_latest_sql("order_changes", "sales_order_id",
                    "_ts <= TIMESTAMPTZ '2024-12-31 18:00:00+00'")}),
a AS (SELECT * FROM s1 WHERE _op <> 'delete'),
b AS (SELECT * FROM s2 WHERE _op <> 'delete'),
j AS (
  SELECT {_NET_IMAGE},
         CASE WHEN a.sales_order_id IS NULL THEN 'insert'
              WHEN b.sales_order_id IS NULL THEN 'delete'
              WHEN NOT ({_NULL_SAFE_SAME}) THEN 'update_after' END AS _op
  FROM a FULL OUTER JOIN b ON a.sales_order_id = b.sales_order_id)
SELECT * FROM j WHERE _op IS NOT NULL
"""

DAILY_ORDER_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT ON (sales_order_id, _seq, _op) * FROM order_changes
           WHERE sales_order_id IS NOT NULL),
o AS (
  SELECT sales_order_id,
         min(_ts) FILTER (WHERE _op = 'insert') AS created,
         bool_or(_op = 'update_after' AND status = 5) AS shipped,
         bool_or(_op = 'delete') AS deleted
  FROM d GROUP BY sales_order_id)
SELECT CAST(timezone('UTC', created) AS DATE) AS order_day, count(*) AS created,
       count(*) FILTER (WHERE coalesce(shipped, false) AND NOT deleted) AS shipped,
       count(*) FILTER (WHERE deleted) AS cancelled,
       count(*) - count(*) FILTER (WHERE coalesce(shipped, false) AND NOT deleted)
                - count(*) FILTER (WHERE deleted) AS still_open
FROM o WHERE created IS NOT NULL GROUP BY 1
"""

QUARANTINE_BAD_CHANGES_SQL = """
WITH b AS (
  SELECT *, CASE WHEN sales_order_id IS NULL THEN 'null_key' WHEN _seq IS NULL THEN 'null_seq'
                 WHEN _ts IS NULL THEN 'null_ts'
                 WHEN _op IS NULL OR _op NOT IN ('insert', 'update_before', 'update_after', 'delete')
                 THEN 'bad_op' END AS basic
  FROM order_changes),
img AS (
  SELECT sales_order_id, _seq, bool_or(_op = 'update_before') AS has_before,
         bool_or(_op = 'update_after') AS has_after
  FROM b WHERE basic IS NULL AND _op IN ('update_before', 'update_after') GROUP BY 1, 2)
SELECT b.* EXCLUDE (basic),
       coalesce(basic, CASE WHEN (b._op = 'update_before' AND NOT i.has_after)
                              OR (b._op = 'update_after' AND NOT i.has_before)
                            THEN 'unpaired_update' END) AS reject_reason
FROM b LEFT JOIN img i ON b.sales_order_id = i.sales_order_id AND b._seq = i._seq
WHERE coalesce(basic, CASE WHEN (b._op = 'update_before' AND NOT i.has_after)
                             OR (b._op = 'update_after' AND NOT i.has_before)
                           THEN 'unpaired_update' END) IS NOT NULL
"""

CYCLE_RECEIPTS_SQL = """
WITH o AS (SELECT DISTINCT ON (sales_order_id, _seq, _op) *,
                  time_bucket(INTERVAL 5 MINUTE, timezone('UTC', _ts)) AS w FROM order_changes),
b AS (SELECT DISTINCT ON (customer_id, _seq, _op) *,
             time_bucket(INTERVAL 5 MINUTE, timezone('UTC', _ts)) AS w FROM buyer_changes),
bef AS (SELECT sales_order_id, _seq, bool_or(coalesce(status = 5, false)) AS was_shipped
        FROM o WHERE _op = 'update_before' GROUP BY 1, 2),
f AS (
  SELECT w, 'orders_created' AS k, sales_order_id AS id FROM o WHERE _op = 'insert'
  UNION ALL SELECT o.w, 'orders_shipped', o.sales_order_id FROM o
    LEFT JOIN bef ON bef.sales_order_id = o.sales_order_id AND bef._seq = o._seq
    WHERE o._op = 'update_after' AND o.status = 5 AND NOT coalesce(bef.was_shipped, false)
  UNION ALL SELECT w, 'orders_cancelled', sales_order_id FROM o WHERE _op = 'delete'
  UNION ALL SELECT w, 'customers_created', customer_id FROM b WHERE _op = 'insert'
  UNION ALL SELECT w, 'customers_updated', customer_id FROM b WHERE _op = 'update_after'
  UNION ALL SELECT w, 'any', NULL FROM o
  UNION ALL SELECT w, 'any', NULL FROM b)
SELECT w AS window_start, w + INTERVAL 5 MINUTE AS window_end,
       count(DISTINCT id) FILTER (WHERE k = 'orders_created') AS orders_created,
       count(DISTINCT id) FILTER (WHERE k = 'orders_shipped') AS orders_shipped,
       count(DISTINCT id) FILTER (WHERE k = 'orders_cancelled') AS orders_cancelled,
       count(DISTINCT id) FILTER (WHERE k = 'customers_created') AS customers_created,
       count(DISTINCT id) FILTER (WHERE k = 'customers_updated') AS customers_updated
FROM f WHERE w IS NOT NULL GROUP BY w
"""

ORDER_VERSION_HISTORY_SQL = f"""
WITH e AS (SELECT DISTINCT ON (sales_order_id, _seq, _op) * FROM order_changes
           WHERE _op IN ('insert', 'update_after', 'delete') AND sales_order_id IS NOT NULL),
s AS (
  SELECT *, lead(_ts) OVER w AS next_ts, lead(_op) OVER w AS next_op,
         CAST(sum(CASE WHEN _op <> 'delete' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED
              PRECEDING AND CURRENT ROW) AS INTEGER) AS version,
         max(CASE WHEN _op <> 'delete' THEN _seq END) OVER (PARTITION BY sales_order_id) AS last_seq
  FROM e WINDOW w AS (PARTITION BY sales_order_id ORDER BY _seq ASC NULLS FIRST, {_OP_RANK_SQL}))
SELECT sales_order_id, version, status, revision_number, ship_date, sub_total, modified_date,
       _ts AS valid_from, next_ts AS valid_to,
       coalesce(next_op = 'delete' AND _seq = last_seq, false) AS is_deleted,
       next_ts IS NULL AS is_current
FROM s WHERE _op <> 'delete'
"""

PENDING_BACKLOG_BY_CYCLE_SQL = """
WITH d AS (SELECT DISTINCT ON (sales_order_id, _seq, _op) * FROM order_changes WHERE _ts IS NOT NULL),
w AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', _ts)) AS window_start,
         CAST(sum(CASE WHEN status = 1 THEN (CASE WHEN _op IN ('insert', 'update_after') THEN 1
                                                  ELSE -1 END) ELSE 0 END) AS BIGINT) AS pending_delta
  FROM d GROUP BY 1)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, pending_delta,
       CAST(sum(pending_delta) OVER (ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING
                                     AND CURRENT ROW) AS BIGINT) AS pending_backlog
FROM w
"""

BUYER_SCD2_HISTORY_SQL = f"""
WITH e AS (SELECT DISTINCT ON (customer_id, _seq, _op) * FROM buyer_changes
           WHERE customer_id IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY _seq ASC NULLS FIRST, {_OP_RANK_SQL}) = 1 AS first_row
      FROM e),
k AS (SELECT * FROM f WHERE _op IN ('insert', 'update_after', 'delete')
                         OR (_op = 'update_before' AND first_row)),
s AS (
  SELECT *, lead(_ts) OVER w AS next_ts,
         CAST(sum(CASE WHEN _op <> 'delete' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED
              PRECEDING AND CURRENT ROW) AS INTEGER) AS version
  FROM k WINDOW w AS (PARTITION BY customer_id ORDER BY _seq ASC NULLS FIRST, {_OP_RANK_SQL}))
SELECT {_BUYER_COLS}, version,
       CASE WHEN _op = 'update_before' THEN NULL ELSE _ts END AS valid_from,
       next_ts AS valid_to, next_ts IS NULL AS is_current
FROM s WHERE _op <> 'delete'
"""
