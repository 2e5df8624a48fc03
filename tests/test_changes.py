"""Change-feed laws: diff round trip, replay, ordering by _seq, extract windows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from ledgerline.operators import changes
from ledgerline.sources.schemas import column_names, ORDER_HEADERS
from ledgerline.sources.tables import load

KEY = "sales_order_id"
COLS = column_names(ORDER_HEADERS)


def _same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_diff_then_apply_gives_new(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    old = load(spark, path, "order_headers_earlier")
    new = load(spark, path, "order_headers")
    feed = changes.diff_snapshots(old, new, KEY, 1, dt.datetime(2025, 1, 1))
    rebuilt = changes.apply_changes(old, feed.withColumn("_ts", F.col("_ts").cast("timestamp")), KEY)
    _same(rebuilt.where(F.col(KEY).isNotNull()), new.where(F.col(KEY).isNotNull()))


def test_diff_emits_each_kind(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k long, v string")
    new = spark.createDataFrame([(1, "a"), (3, "c"), (4, "d")], "k long, v string")
    got = sorted((r.k, r._op, r.v) for r in changes.diff_snapshots(old, new, "k", 1, dt.datetime(2025, 1, 1))
                 .collect())
    assert got == [(2, "delete", "b"), (3, "update_after", "c"), (3, "update_before", None),
                   (4, "insert", "d")]


def test_replaying_a_feed_changes_nothing(spark, sf):
    target = load(spark, sf, "order_headers_earlier")
    feed = load(spark, sf, "order_changes")
    once = changes.apply_changes(target, feed, KEY)
    twice = changes.apply_changes(once, feed, KEY)
    _same(once, twice)


def test_batching_and_order_do_not_matter_with_tracked_state(spark, sf):
    target = load(spark, sf, "order_headers_earlier")
    feed = load(spark, sf, "order_changes")
    whole = changes.apply_changes(target, feed, KEY)
    # Split by commit time, then apply the later half first.
    cut = F.lit("2024-10-01").cast("timestamp")
    late, early = feed.where(F.col("_ts") >= cut), feed.where(F.col("_ts") < cut)
    table, marks = changes.apply_changes_tracked(target, None, late, KEY)
    table, marks = changes.apply_changes_tracked(table, marks, early, KEY)
    _same(table, whole)


def test_delete_with_higher_seq_keeps_key_deleted(spark):
    schema = "k long, v string, _op string, _seq long, _ts timestamp"
    target = spark.createDataFrame([(1, "t")], "k long, v string")
    batch1 = spark.createDataFrame([(1, "i", "insert", 1, dt.datetime(2024, 1, 1)),
                                    (1, "i", "delete", 3, dt.datetime(2024, 1, 3))], schema)
    batch2 = spark.createDataFrame([(1, "u", "update_after", 2, dt.datetime(2024, 1, 2))], schema)
    after = changes.apply_changes(changes.apply_changes(target, batch1, "k"),
                                  batch1.unionByName(batch2), "k")
    assert after.count() == 0


def test_extract_windows_are_disjoint_and_cover(spark, sf):
    headers = load(spark, sf, "order_headers")
    a, b, c = dt.datetime(2024, 6, 1), dt.datetime(2024, 9, 1), dt.datetime(2024, 12, 31, 20)
    w1 = changes.extract_incremental(headers, a, b)
    w2 = changes.extract_incremental(headers, b, c)
    whole = changes.extract_incremental(headers, a, c)
    assert w1.join(w2, KEY, "inner").count() == 0
    _same(w1.unionByName(w2), whole)
    assert changes.next_high_water_mark(w1, a) <= b
    empty = changes.extract_incremental(headers, c, c + dt.timedelta(days=1))
    assert changes.next_high_water_mark(empty, c) == c


def test_merge_increment_rejects_ambiguous_keys(spark):
    schema = "k long, v string, modified_date timestamp_ntz"
    target = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 1))], schema)
    source = spark.createDataFrame([(1, "b", dt.datetime(2024, 2, 1)),
                                    (1, "c", dt.datetime(2024, 2, 1))], schema)
    with pytest.raises(changes.AmbiguousIncrement):
        changes.merge_increment(target, source, "k")
    later = spark.createDataFrame([(1, "b", dt.datetime(2024, 2, 1)),
                                   (1, "c", dt.datetime(2024, 3, 1)),
                                   (2, "n", dt.datetime(2024, 3, 1))], schema)
    got = sorted((r.k, r.v) for r in changes.merge_increment(target, later, "k").collect())
    assert got == [(1, "c"), (2, "n")]


def test_state_at_end_equals_feed_applied_to_empty(spark, sf):
    feed = load(spark, sf, "order_changes")
    end = changes.state_as_of(feed, KEY, COLS, dt.datetime(2100, 1, 1))
    empty = load(spark, sf, "order_headers").limit(0)
    _same(end, changes.apply_changes(empty, feed, KEY))


def test_net_changes_applied_to_t1_give_t2(spark, sf):
    feed = load(spark, sf, "order_changes")
    t1 = dt.datetime(2024, 12, 5, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 12, 31, 18, tzinfo=dt.timezone.utc)
    s1 = changes.state_as_of(feed, KEY, COLS, t1)
    s2 = changes.state_as_of(feed, KEY, COLS, t2)
    net = changes.net_changes(feed, KEY, COLS, t1, t2)
    assert net.groupBy(KEY).count().where(F.col("count") > 1).count() == 0
    applied = changes.apply_changes(
        s1, net.withColumn("_seq", F.lit(1).cast("long")).withColumn("_ts", F.current_timestamp()), KEY)
    _same(applied, s2)


def test_daily_outcomes_add_up(spark, sf):
    out = changes.daily_outcomes(load(spark, sf, "order_changes"))
    assert out.where(F.col("created") != F.col("shipped") + F.col("cancelled") + F.col("still_open")
                     ).count() == 0


def test_reconcile_finds_only_real_disagreements(spark, sf):
    feed = load(spark, sf, "order_changes")
    earlier = load(spark, sf, "order_headers_earlier")
    cut = dt.datetime(2024, 12, 31, 18, tzinfo=dt.timezone.utc)
    replay = changes.apply_changes(earlier, feed.where(F.col("_ts") <= F.lit(cut)), KEY)
    assert changes.reconcile(earlier, feed, replay, KEY, cut).count() == 0
    got = changes.reconcile(earlier, feed, load(spark, sf, "order_headers"), KEY, cut).collect()
    assert all(r.mismatch in ("missing_in_snapshot", "missing_in_replay", "values_differ") for r in got)
    assert all((r.mismatch == "values_differ") == (len(r.differing_columns) > 0) for r in got)


def test_change_counts_count_an_update_pair_once(spark):
    schema = "k long, v string, _op string, _seq long, _ts timestamp"
    ts = dt.datetime(2024, 1, 1)
    feed = spark.createDataFrame([(1, "a", "insert", 1, ts), (1, "a", "insert", 1, ts),
                                  (2, "b", "update_before", 4, ts), (2, "c", "update_after", 4, ts),
                                  (3, "d", "delete", 2, ts)], schema)
    got = changes.change_counts(feed, "k").first()
    assert (got.created, got.updated, got.deleted) == (1, 1, 1)
