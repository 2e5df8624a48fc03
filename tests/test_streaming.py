"""Streaming jobs equal their batch forms, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from ledgerline.operators import changes
from ledgerline.plans import streams
from ledgerline.sources import schemas
from ledgerline.sources.tables import load, table_path
from ledgerline.streaming import jobs

KEY = "sales_order_id"


def split_feed(src: str, folder: str, parts: int) -> list[str]:
    """Cut a feed file into ``parts`` files in arrival (file) order."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def staged(paths, folder, upto):
    """Expose the first ``upto`` files in ``folder`` (links, so nothing is copied)."""
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        dest = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(dest):
            os.symlink(p, dest)
    return folder


@pytest.fixture(scope="module")
def order_parts(sf, tmp_path_factory):
    return split_feed(table_path(sf, "order_changes"), str(tmp_path_factory.mktemp("order_parts")), 6)


@pytest.fixture(scope="module")
def buyer_parts(sf, tmp_path_factory):
    return split_feed(table_path(sf, "buyer_changes"), str(tmp_path_factory.mktemp("buyer_parts")), 4)


def test_stream_apply_orders_equals_batch_after_restart(spark, sf, order_parts, scratch):
    target = load(spark, sf, "order_headers_earlier")
    src = f"{scratch}/src"
    staged(order_parts, src, 3)
    jobs.apply_feed(spark, src, schemas.ORDER_CHANGES, target, KEY, f"{scratch}/work",
                    max_files_per_trigger=1)
    staged(order_parts, src, 6)
    got = jobs.apply_feed(spark, src, schemas.ORDER_CHANGES, target, KEY, f"{scratch}/work",
                          max_files_per_trigger=2)
    want = changes.apply_changes(target, load(spark, sf, "order_changes"), KEY)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_apply_buyers_equals_batch(spark, sf, buyer_parts, scratch):
    target = load(spark, sf, "buyers")
    src = staged(buyer_parts, f"{scratch}/src", 4)
    got = jobs.apply_feed(spark, src, schemas.BUYER_CHANGES, target, "customer_id",
                          f"{scratch}/work", max_files_per_trigger=1)
    want = changes.apply_changes(target, load(spark, sf, "buyer_changes"), "customer_id")
    assert rows_of_spark(got) == rows_of_spark(want)


def _batch_activity(feed):
    d = changes.distinct_changes(feed, KEY)
    s = changes.sign()
    return (d.groupBy(F.window("_ts", "5 minutes").alias("w"))
            .agg(F.count_if(F.col("_op") == "insert").alias("created"),
                 F.count_if((F.col("_op") == "update_after") & (F.col("status") == 5)).alias("shipped"),
                 F.count_if(F.col("_op") == "delete").alias("cancelled"),
                 F.sum(F.when(F.col("status") == 1, s).otherwise(0)).cast("bigint").alias("pending_delta"),
                 F.sum(F.when(F.col("status") == 5, s).otherwise(0)).cast("bigint").alias("shipped_delta"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "created", "shipped", "cancelled", "pending_delta", "shipped_delta"))


def test_stream_activity_equals_batch_counts_after_restart(spark, sf, order_parts, scratch):
    src = f"{scratch}/src"
    staged(order_parts, src, 2)
    jobs.order_activity(spark, src, f"{scratch}/work", max_files_per_trigger=1)
    staged(order_parts, src, 6)
    got = jobs.order_activity(spark, src, f"{scratch}/work", max_files_per_trigger=2)
    assert got.groupBy("window_start").count().where(F.col("count") > 1).count() == 0
    want = _batch_activity(load(spark, sf, "order_changes"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_status_totals_equal_batch_sums(spark, sf, order_parts, scratch):
    src = staged(order_parts, f"{scratch}/src", 6)
    got = jobs.status_totals(spark, src, f"{scratch}/work", base_total=10,
                             max_files_per_trigger=2).first()
    d = changes.distinct_changes(load(spark, sf, "order_changes"), KEY)
    s = changes.sign()
    want = d.agg(F.sum(F.when(F.col("_op").isin("insert", "delete"), s).otherwise(0)).alias("t"),
                 F.sum(F.when(F.col("status") == 1, s).otherwise(0)).alias("p"),
                 F.sum(F.when(F.col("status") == 5, s).otherwise(0)).alias("s")).first()
    assert (got.total_orders, got.pending_orders, got.shipped_orders) == (want.t + 10, want.p, want.s)


def test_stream_dedupe_passes_each_change_once(spark, sf, order_parts, scratch):
    src = f"{scratch}/src"
    staged(order_parts, src, 3)
    jobs.dedupe_feed(spark, src, f"{scratch}/work", max_files_per_trigger=1)
    staged(order_parts, src, 6)
    got = jobs.dedupe_feed(spark, src, f"{scratch}/work", max_files_per_trigger=1)
    want = load(spark, sf, "order_changes").distinct()
    cols = schemas.column_names(schemas.ORDER_CHANGES)
    assert rows_of_spark(got.select(*cols)) == rows_of_spark(want)


def test_stream_landing_is_exactly_once(spark, sf, order_parts, scratch):
    src = f"{scratch}/src"
    staged(order_parts, src, 4)
    jobs.land_feed(spark, src, f"{scratch}/work", schemas.ORDER_CHANGES, (), max_files_per_trigger=2)
    staged(order_parts, src, 6)
    got = jobs.land_feed(spark, src, f"{scratch}/work", schemas.ORDER_CHANGES, (),
                         max_files_per_trigger=2)
    cols = schemas.column_names(schemas.ORDER_CHANGES)
    assert rows_of_spark(got.select(*cols)) == rows_of_spark(load(spark, sf, "order_changes"))
    assert got.select("ingest_batch").distinct().count() >= 3


def test_stream_landing_quarantines_rows_missing_required_values(spark, sf, order_parts, scratch):
    src = staged(order_parts, f"{scratch}/src", 6)
    bronze = jobs.land_feed(spark, src, f"{scratch}/work", schemas.ORDER_CHANGES, ("comment",))
    quarantine = jobs.landed_quarantine(spark, f"{scratch}/work", schemas.ORDER_CHANGES)
    feed = load(spark, sf, "order_changes")
    assert bronze.count() == feed.where(F.col("comment").isNotNull()).count()
    assert quarantine.count() == feed.where(F.col("comment").isNull()).count()


def test_stream_hourly_distinct_buyers_close_to_exact(spark, sf, order_parts, scratch):
    src = staged(order_parts, f"{scratch}/src", 6)
    got = {r.window_start: r.buyers_estimate
           for r in jobs.hourly_distinct_buyers(spark, src, f"{scratch}/work",
                                                max_files_per_trigger=3).collect()}
    exact = (changes.distinct_changes(load(spark, sf, "order_changes"), KEY)
             .where(F.col("_op") == "insert")
             .groupBy(F.window("_ts", "1 hour").alias("w"))
             .agg(F.countDistinct("customer_id").alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        est = got[r.w.start]
        assert est == r.n if r.n < 100 else abs(est - r.n) <= 0.05 * r.n


def test_stream_apply_on_odd_rows_equals_batch(spark, odd, scratch):
    target = load(spark, odd, "order_headers_earlier")
    got = jobs.apply_feed(spark, table_path(odd, "order_changes"), schemas.ORDER_CHANGES, target,
                          KEY, f"{scratch}/work")
    want = changes.apply_changes(target, load(spark, odd, "order_changes"), KEY)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_activity_on_odd_rows_equals_batch(spark, odd, scratch):
    got = jobs.order_activity(spark, table_path(odd, "order_changes"), f"{scratch}/work")
    want = _batch_activity(load(spark, odd, "order_changes").where(F.col("_ts").isNotNull()))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_compaction_keeps_the_table_and_bounds_the_read(spark, sf, order_parts, scratch):
    target = load(spark, sf, "order_headers_earlier")
    src = f"{scratch}/src"
    work = f"{scratch}/work"
    staged(order_parts, src, 3)
    jobs.apply_feed(spark, src, schemas.ORDER_CHANGES, target, KEY, work, max_files_per_trigger=1)
    assert jobs.compact_applied_feed(spark, work, target, KEY) >= 0
    staged(order_parts, src, 6)
    got = jobs.apply_feed(spark, src, schemas.ORDER_CHANGES, target, KEY, work,
                          max_files_per_trigger=1)
    want = changes.apply_changes(target, load(spark, sf, "order_changes"), KEY)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_landing_of_text_quarantines_unreadable_lines(spark, sf, scratch):
    import json
    src = f"{scratch}/json"
    os.makedirs(src)
    rows = load(spark, sf, "order_changes").limit(50)
    rows.write.mode("overwrite").json(f"{scratch}/good")
    good = [p for p in os.listdir(f"{scratch}/good") if p.endswith(".json")]
    for i, p in enumerate(good):
        os.symlink(f"{scratch}/good/{p}", f"{src}/part-{i}.json")
    # made-up damaged delivery: one line is cut off, one has text where a number belongs
    with open(f"{src}/damaged.json", "w") as fh:
        fh.write('{"sales_order_id": 1, "_op": "insert", "_seq": \n')
        fh.write(json.dumps({"sales_order_id": "not-a-number", "_op": "insert", "_seq": 1}) + "\n")
    bronze = jobs.land_feed(spark, src, f"{scratch}/work", schemas.ORDER_CHANGES, (), fmt="json")
    quarantine = jobs.landed_quarantine(spark, f"{scratch}/work", schemas.ORDER_CHANGES)
    assert bronze.count() == 50
    assert quarantine.where(F.col("reject_reason") == "unreadable").count() == 2


def test_stuck_orders_wait_for_late_settling_rows_and_alert_once(spark, scratch):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    fields = {f.name: None for f in schemas.ORDER_CHANGES.fields}

    def deliver(number, *rows):
        full = [fields | {"sales_order_id": o, "_op": op, "_seq": seq, "status": status, "customer_id": 7 * o,
                          "_ts": start + dt.timedelta(hours=hours)} for o, op, seq, status, hours in rows]
        spark.createDataFrame([tuple(r.values()) for r in full], schemas.ORDER_CHANGES).coalesce(1).write.parquet(
            f"{scratch}/made-{number}")
        for name in os.listdir(f"{scratch}/made-{number}"):
            if name.endswith(".parquet"):
                os.makedirs(f"{scratch}/src", exist_ok=True)
                os.symlink(f"{scratch}/made-{number}/{name}", f"{scratch}/src/{number}-{name}")
        found = jobs.stuck_orders(spark, f"{scratch}/src", f"{scratch}/work", state_partitions=2).collect()
        assert all(r.customer_id == 7 * r.sales_order_id and r.alert_at == r.placed_at + dt.timedelta(days=1) for r in found)
        return sorted(r.sales_order_id for r in found)

    # 1 is never settled, 2 in time, 3 too late, 4 in time by a row that comes a day and a half late, 5 is deleted.
    assert deliver(1, *[(o, "insert", 1, 1, 0) for o in (1, 2, 3, 4, 5)], (2, "update_after", 2, 5, 20),
                   (3, "update_after", 2, 1, 3), (5, "delete", 2, 1, 24)) == []
    # 72 hours have passed since they were placed, but not more: nothing is certain yet.
    assert deliver(2, (6, "insert", 1, 1, 72), (3, "update_after", 3, 5, 25), (4, "update_after", 2, 5, 24)) == []
    assert deliver(3, (1, "insert", 1, 1, 0), (7, "insert", 1, 1, 73)) == [1, 3]
    # A copy of an old row and a late settling raise or withdraw nothing.
    assert deliver(4, (1, "update_after", 9, 5, 74), (2, "insert", 1, 1, 0), (8, "insert", 1, 1, 150)) == [1, 3, 6, 7]


def test_stuck_orders_are_the_same_in_any_batches(spark, sf, order_parts, scratch):
    src = staged(order_parts, f"{scratch}/src", 3)
    first = jobs.stuck_orders(spark, src, f"{scratch}/work", max_files_per_trigger=1, state_partitions=2).count()
    staged(order_parts, src, 6)
    got = rows_of_spark(jobs.stuck_orders(spark, src, f"{scratch}/work", max_files_per_trigger=2, state_partitions=2))
    assert 0 < first < len(got)
    assert got == rows_of_spark(streams.stream_stuck_orders(spark, sf))


def test_ready_made_streams_go_on_in_their_folder(spark, sf, order_parts, scratch):
    tables = f"{scratch}/tables"
    staged(order_parts, f"{tables}/order_changes.parquet", 3)
    first = streams.stream_order_status_totals(spark, tables, base_total=5, work=f"{scratch}/work").first()
    staged(order_parts, f"{tables}/order_changes.parquet", 6)
    second = streams.stream_order_status_totals(spark, tables, base_total=5, work=f"{scratch}/work").first()
    whole = streams.stream_order_status_totals(spark, sf).first()
    assert first != second and (second.total_orders, second.pending_orders) == (whole.total_orders + 5, whole.pending_orders)


def test_final_windows_are_written_once_across_restarts(spark, sf, order_parts, scratch):
    src = staged(order_parts, f"{scratch}/src", 3)
    first = jobs.final_order_activity(spark, src, f"{scratch}/work", state_partitions=2).count()
    staged(order_parts, src, 6)
    got = rows_of_spark(jobs.final_order_activity(spark, src, f"{scratch}/work", state_partitions=2))
    feed = load(spark, sf, "order_changes")
    last = feed.agg(F.max("_ts") - F.expr("INTERVAL 2 DAYS")).first()[0]
    assert 0 < first < len(got)
    assert got == rows_of_spark(_batch_activity(feed).where(F.col("window_end") <= F.lit(last)))
