"""Work on key ranges and runs: only what differs is read or written, and the result equals that of the whole job."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from ledgerline.operators import changes
from ledgerline.operators.ranged import RangedTable
from ledgerline.plans import activity, loading
from ledgerline.sources.tables import load

FEED = "k bigint, v string, _op string, _seq bigint, _ts timestamp"


def files_under(folder: str) -> dict[str, float]:
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def feed_of(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], FEED)


def test_a_small_feed_rewrites_only_its_ranges(spark, scratch):
    table = RangedTable(spark, f"{scratch}/t", "k", 100)
    start = spark.range(-50, 1000).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    table.create(start)
    folders, files = table.folders(), files_under(scratch)
    assert len(folders) == 11
    feed = feed_of(spark, [(5, "new", "update_after", 1), (7, "old", "delete", 1), (2005, "far", "insert", 1)])
    assert table.apply(feed) == [0, 20]
    assert {n for n, folder in table.folders().items() if folders.get(n) != folder} == {0, 20}
    assert files.items() <= files_under(scratch).items()
    assert rows_of_spark(table.read()) == rows_of_spark(changes.apply_changes(start, feed, "k"))


def test_late_and_repeated_feeds_change_nothing(spark, scratch):
    table = RangedTable(spark, f"{scratch}/t", "k", 10)
    table.create(spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d")], "k bigint, v string"))
    table.apply(feed_of(spark, [(1, "a", "delete", 5), (2, "B", "update_after", 5)]))
    late = feed_of(spark, [(1, "revived", "update_after", 4), (2, "older", "update_after", 4),
                           (1, "same time", "insert", 5), (None, "no key", "insert", 9)])
    for _ in range(2):
        table.apply(late)
        assert rows_of_spark(table.read()) == rows_of_spark(
            spark.createDataFrame([(2, "B"), (3, "c"), (None, "d")], "k bigint, v string"))
    table.apply(feed_of(spark, [(2, "B", "delete", 5), (1, "again", "insert", 6)]))
    assert sorted(r.v for r in table.read().collect()) == ["again", "c", "d"]


def test_an_empty_table_and_an_empty_feed(spark, scratch):
    table = RangedTable(spark, f"{scratch}/t", "k")
    assert not table.exists()
    table.create(spark.createDataFrame([], "k bigint, v string"))
    assert table.exists() and table.read().columns == ["k", "v"] and table.read().count() == 0
    assert table.apply(feed_of(spark, [])) == []
    table.apply(feed_of(spark, [(1, "a", "insert", 1)]))
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    with pytest.raises(ValueError):
        table.create(table.read())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_maintained_headers_equal_a_full_rewrite(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    want = rows_of_spark(changes.apply_changes(load(spark, tables, "order_headers_earlier"),
                                               load(spark, tables, "order_changes"), "sales_order_id"))
    for _ in range(2):
        assert rows_of_spark(loading.maintain_order_headers(spark, tables, f"{scratch}/headers")) == want


def test_only_differing_ranges_are_compared(spark):
    old = spark.range(1000).select(F.col("id").alias("k"), F.lit(None).cast("long").alias("a"), F.col("id").alias("b"))
    # The one value of row 205 moves to the other column; row 999 is gone, and so is a copy of row 1.
    new = old.where("k < 999").withColumn("a", F.when(F.col("k") == 205, F.col("b"))).withColumn(
        "b", F.when(F.col("k") != 205, F.col("b")))
    old = old.union(old.where("k = 1"))
    ranges = changes.differing_ranges(old, new, "k", 100)
    assert sorted(r.key_range for r in ranges.collect()) == [0, 2, 9]
    parts = [changes.rows_in_ranges(side, "k", 100, ranges) for side in (old, new)]
    assert [part.count() for part in parts] == [301, 299]
    at = dt.datetime(2025, 1, 1)
    assert rows_of_spark(changes.diff_snapshots(*parts, "k", 1, at)) == rows_of_spark(
        changes.diff_snapshots(old, new, "k", 1, at))
    assert changes.differing_ranges(old, old, "k", 100).count() == 0


def test_a_repeated_append_adds_its_rows_once(spark, sf, scratch):
    once = rows_of_spark(loading.append_order_rows(spark, sf, folder=f"{scratch}/a"))
    files = files_under(f"{scratch}/a/run=0")
    assert rows_of_spark(loading.append_order_rows(spark, sf, folder=f"{scratch}/a", run=1)) == once
    assert files == files_under(f"{scratch}/a/run=0")
    assert rows_of_spark(loading.append_order_rows(spark, sf, folder=f"{scratch}/a")) == once


def test_runs_of_new_orders_follow_each_other(spark, sf, scratch):
    runs = [{r.sales_order_id: r.sub_total for r in activity.generate_orders(
        spark, sf, 20, folder=f"{scratch}/new", run=run).collect()} for run in (0, 1, 0)]
    assert runs[0] == runs[2] and min(runs[1]) == max(runs[0]) + 1 and len(runs[1]) == 20
    lines = spark.read.parquet(f"{scratch}/new/order_lines")
    assert lines.select("sales_order_detail_id").distinct().count() == lines.count()
    assert lines.select("sales_order_id").distinct().count() == 40
