"""Ready-made loading and change-data jobs over a folder of order-entry tables.

Jobs that write (extracts, merges, feeds) put their output in a fresh run
folder under the session's shared checkpoint folder and return what they
wrote; marks such as the next high-water mark are recorded only after the
rows are written, so a failed run never advances a cursor.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timeutil import ntz
from ledgerline.operators import changes, history, pricing, quality
from ledgerline.operators.mutations import append_rows
from ledgerline.operators.ranged import RangedTable
from ledgerline.plans.defaults import (AS_OF, CURRENT_EXTRACT, EARLIER_EXTRACT, EXTRACT_SINCE,
                                       EXTRACT_UNTIL)
from ledgerline.sources import schemas
from ledgerline.sources.sinks import materialized, record_mark, run_folder, write_version
from ledgerline.sources.tables import load
from ledgerline.streaming.runner import BatchTable

HEADER_COLUMNS = schemas.column_names(schemas.ORDER_HEADERS)
BUYER_COLUMNS = schemas.column_names(schemas.BUYERS)

# Insert defaults of a new order header.
HEADER_DEFAULTS = {"revision_number": 0, "status": 1, "online_order_flag": True,
                   "sub_total": 0, "tax_amt": 0, "freight": 0}


def scan_sellable_products(spark: SparkSession, tables: str) -> DataFrame:
    """Products priced above zero, narrow projection, read with the declared schema."""
    return load(spark, tables, "products", ["product_id", "name", "list_price"],
                where=F.col("list_price") > 0)


def scan_pending_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Pending orders (status 1), narrow projection, read with the declared schema."""
    return load(spark, tables, "order_headers",
                ["sales_order_id", "customer_id", "order_date", "modified_date", "status"],
                where=F.col("status") == 1).drop("status")


def extract_window(spark: SparkSession, df: DataFrame, name: str, since: dt.datetime,
                   until: dt.datetime) -> tuple[DataFrame, dt.datetime]:
    """Write the rows of one cursor window to its own folder, then record the next mark."""
    out = run_folder(spark, f"extract-{name}")
    window = f"{out}/window={since:%Y%m%dT%H%M%S}-{until:%Y%m%dT%H%M%S}"
    rows = changes.extract_incremental(df, since, until)
    write_version(rows, window)
    written = spark.read.parquet(window)
    mark = changes.next_high_water_mark(written, since)
    record_mark(spark, f"{out}/high_water_mark", "modified_date", mark)
    return written.select(*df.columns), mark


LOADED_TABLES = ("product_categories", "products", "buyers", "street_addresses", "buyer_address_links",
                 "order_headers", "order_lines")
LOAD_UNTILS = tuple(dt.datetime(2024, month, 1) for month in (4, 7, 10)) + (dt.datetime(2025, 1, 1),)
MARKS = ("table_name string, run int, since timestamp_ntz, until timestamp_ntz, rows_loaded bigint, "
         "mark timestamp_ntz")


def continue_incremental_load(spark: SparkSession, tables: str, untils: Sequence[dt.datetime] = LOAD_UNTILS,
                              work: str | None = None) -> DataFrame:
    """Load every table up to each instant in turn, from where its last run stopped; returns all runs so far.

    Rows go to ``work/rows``, one folder per table and run. A run counts once
    its mark is in ``work/marks``, which happens after its rows are written, so
    a run that failed is repeated in the same folder. Instants that a table has
    already reached are skipped: a later call with the same ``work`` continues.
    """
    work = work or run_folder(spark, "incremental_load")
    marks = f"{work}/marks"
    spark.createDataFrame([], MARKS).write.mode("append").partitionBy("table_name", "run").parquet(marks)
    stored = {}
    for row in spark.read.schema(MARKS).parquet(marks).orderBy("run").collect():
        stored[row["table_name"]] = row
    for name in LOADED_TABLES:
        source, last = load(spark, tables, name), stored.get(name)
        run, since, reached = (last["run"], last["mark"], last["until"]) if last else (0, None, None)
        for until in untils:
            if reached is not None and until <= reached:
                continue
            run, reached = run + 1, until
            rows = (source.where(F.col("modified_date") <= ntz(until)) if since is None
                    else changes.extract_incremental(source, since, until))
            folder = write_version(rows, f"{work}/rows/{name}/run={run}")
            count, newest = spark.read.schema(source.schema).parquet(folder).agg(
                F.count(F.lit(1)), F.max("modified_date")).first()
            mark = newest or since
            spark.createDataFrame([(name, run, since, until, count, mark)], MARKS).coalesce(1).write.mode(
                "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table_name", "run").parquet(marks)
            since = mark
    return spark.read.schema(MARKS).parquet(marks).select("table_name", "run", "since", "until", "rows_loaded", "mark")


def incremental_extract_orders(spark: SparkSession, tables: str, since: dt.datetime = EXTRACT_SINCE,
                               until: dt.datetime = EXTRACT_UNTIL) -> DataFrame:
    """Order headers changed in the cursor window; records the next high-water mark."""
    return extract_window(spark, load(spark, tables, "order_headers"), "order_headers",
                          since, until)[0]


def incremental_extract_buyers(spark: SparkSession, tables: str, since: dt.datetime = EXTRACT_SINCE,
                               until: dt.datetime = EXTRACT_UNTIL) -> DataFrame:
    """Customers changed in the cursor window; records the next high-water mark."""
    return extract_window(spark, load(spark, tables, "buyers"), "buyers",
                          since, until)[0]


def incremental_extract_lines(spark: SparkSession, tables: str, since: dt.datetime = EXTRACT_SINCE,
                              until: dt.datetime = EXTRACT_UNTIL) -> DataFrame:
    """Order lines changed in the cursor window; records the next high-water mark."""
    return extract_window(spark, load(spark, tables, "order_lines"), "order_lines",
                          since, until)[0]


def merge_order_increment(spark: SparkSession, tables: str,
                          watermark: dt.datetime | None = None) -> DataFrame:
    """Upsert the headers changed since the earlier copy's watermark; write a new version."""
    target = load(spark, tables, "order_headers_earlier")
    watermark = watermark or target.agg(F.max("modified_date")).first()[0]
    merged = changes.merge_increment(target, load(spark, tables, "order_headers"),
                                     "sales_order_id", watermark)
    out = run_folder(spark, "merged_order_headers")
    write_version(merged, f"{out}/table")
    record_mark(spark, f"{out}/watermark", "modified_date",
                spark.read.parquet(f"{out}/table").agg(F.max("modified_date")).first()[0])
    return spark.read.parquet(f"{out}/table")


def _applied(target: DataFrame, feed: DataFrame, key: str, out: str) -> DataFrame:
    """``target`` with the feed applied, written to ``out``; the feed is read once."""
    latest = materialized(changes.latest_changes(feed, key), f"{out}/newest_changes")
    return target.sparkSession.read.parquet(write_version(changes.apply_latest(target, latest, key), f"{out}/table"))


def apply_order_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the order feed into the earlier header copy; writes a new version."""
    return _applied(load(spark, tables, "order_headers_earlier"), load(spark, tables, "order_changes"),
                    "sales_order_id", run_folder(spark, "order_headers_applied"))


def maintain_order_headers(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Keep the header table in key ranges under ``work`` and apply the order feed to those that it touches.

    The first call starts from the earlier header copy. Later calls with the same
    ``work`` go on from the table that is there, whichever part of the feed they are given.
    """
    table = RangedTable(spark, work or run_folder(spark, "maintained_order_headers"), "sales_order_id")
    if not table.exists():
        table.create(load(spark, tables, "order_headers_earlier"))
    table.apply(load(spark, tables, "order_changes"))
    return table.read()


def apply_buyer_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Bring the customer table up to date from its change feed; writes a new version."""
    return _applied(load(spark, tables, "buyers"), load(spark, tables, "buyer_changes"), "customer_id",
                    run_folder(spark, "buyers_applied"))


def diff_order_snapshots(spark: SparkSession, tables: str, seq: int = 1,
                         as_of: dt.datetime = AS_OF, width: int = 1 << 16) -> DataFrame:
    """Feed from the earlier to the current header extract, written for apply jobs.

    Checksums of ``width`` keys each tell where the extracts differ; only the
    orders of those ranges are joined.
    """
    old, new = load(spark, tables, "order_headers_earlier"), load(spark, tables, "order_headers")
    out = run_folder(spark, "order_header_diff")
    ranges = materialized(changes.differing_ranges(old, new, "sales_order_id", width), f"{out}/ranges")
    old, new = (changes.rows_in_ranges(side, "sales_order_id", width, ranges) for side in (old, new))
    write_version(changes.diff_snapshots(old, new, "sales_order_id", seq, as_of), f"{out}/feed")
    return spark.read.parquet(f"{out}/feed")


def append_order_rows(spark: SparkSession, tables: str, as_of: dt.datetime = AS_OF, folder: str | None = None,
                      run: int = 0) -> DataFrame:
    """Append the earlier extract's orders missing from the current one, with insert defaults.

    ``folder`` holds the rows appended to the table so far, a part for each run.
    Repeating a run writes its own part again, so its rows are there once.
    """
    original = load(spark, tables, "order_headers")
    parts = BatchTable(folder or run_folder(spark, "order_headers_appended"), original.schema, "run")
    present = original.select("sales_order_id").union(
        parts.read(spark).where(F.col("run") < run).select("sales_order_id"))
    earlier = load(spark, tables, "order_headers_earlier")
    rows = (earlier.join(present, "sales_order_id", "left_anti")
            .select("sales_order_id", "order_date", "due_date", "customer_id", "ship_to_address_id",
                    "bill_to_address_id", "account_number", "ship_method"))
    parts.write(append_rows(original.limit(0), rows, HEADER_DEFAULTS, as_of), run)
    return original.unionByName(parts.read(spark).drop("run"))


def order_audit_trail(spark: SparkSession, tables: str) -> DataFrame:
    """Every single field change made to an order, with old and new value and time."""
    columns = [c for c in schemas.column_names(schemas.ORDER_HEADERS) if c != "sales_order_id"]
    return history.audit_trail(load(spark, tables, "order_changes"), "sales_order_id", columns)


VERSIONED_BUYER_COLUMNS = ["first_name", "last_name", "company_name", "sales_person", "phone"]


def orders_with_buyer_version(spark: SparkSession, tables: str) -> DataFrame:
    """Each order with the version of its customer that was in force when it was placed."""
    versions = history.versions_with_unchanged(load(spark, tables, "buyers"), load(spark, tables, "buyer_changes"),
                                               "customer_id", VERSIONED_BUYER_COLUMNS)
    out = run_folder(spark, "buyer_versions")
    write_version(versions, out)
    placed = F.concat(F.col("order_date").cast("string"), F.lit("Z")).cast("timestamp")
    return history.version_in_force(load(spark, tables, "order_headers", ["sales_order_id", "customer_id", "order_date"]),
                                    "sales_order_id", placed, spark.read.parquet(out), "customer_id",
                                    VERSIONED_BUYER_COLUMNS, "buyer_version")


def price_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines priced from the catalogue, with exact line amounts."""
    return pricing.price_lines(load(spark, tables, "order_lines"), load(spark, tables, "products"))


def rollup_order_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Recomputed totals; the headers with the totals written back go to a new version."""
    headers = load(spark, tables, "order_headers")
    lines = load(spark, tables, "order_lines")
    out = run_folder(spark, "order_headers_totalled")
    write_version(pricing.rollup_totals(headers, lines, keep_columns=True), out)
    return spark.read.parquet(out).select("sales_order_id", "sub_total", "tax_amt", "freight")


def audit_order_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose stored totals differ from the totals recomputed from lines."""
    return pricing.audit_totals(load(spark, tables, "order_headers"),
                                load(spark, tables, "order_lines"))


def order_state_as_of(spark: SparkSession, tables: str,
                      t: dt.datetime = EARLIER_EXTRACT) -> DataFrame:
    """The order header table at an instant, rebuilt from the feed."""
    return changes.state_as_of(load(spark, tables, "order_changes"), "sales_order_id",
                               HEADER_COLUMNS, t)


def net_order_changes(spark: SparkSession, tables: str, t1: dt.datetime = EARLIER_EXTRACT,
                      t2: dt.datetime = CURRENT_EXTRACT) -> DataFrame:
    """One net change per order between two instants of the feed."""
    return changes.net_changes(load(spark, tables, "order_changes"), "sales_order_id",
                               HEADER_COLUMNS, t1, t2)


def order_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Versions of every order with validity intervals and a deleted flag."""
    return changes.version_history(load(spark, tables, "order_changes"), "sales_order_id",
                                   ["status", "revision_number", "ship_date", "sub_total",
                                    "modified_date"])


def buyer_scd2_history(spark: SparkSession, tables: str) -> DataFrame:
    """Type-2 customer dimension, written as a new version of the dimension table."""
    history = changes.scd2_history(load(spark, tables, "buyer_changes"), "customer_id",
                                   [c for c in BUYER_COLUMNS if c != "customer_id"])
    out = run_folder(spark, "buyer_dimension")
    write_version(history, out)
    return spark.read.parquet(out)


def daily_order_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Per creation day: orders created and later shipped, cancelled or still open."""
    return changes.daily_outcomes(load(spark, tables, "order_changes"))


def pending_backlog_by_cycle(spark: SparkSession, tables: str) -> DataFrame:
    """Pending orders at the end of every five-minute cycle, from the feed."""
    return changes.pending_backlog_by_cycle(load(spark, tables, "order_changes"))


def cycle_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """Per five-minute cycle: orders created, shipped, cancelled; customers created, updated."""
    return changes.cycle_receipts(load(spark, tables, "order_changes"),
                                  load(spark, tables, "buyer_changes"))


def _rejected(checked: DataFrame, out: str) -> DataFrame:
    """Write accepted and rejected rows in one pass, to ``accepted=true`` and ``accepted=false``; returns the latter."""
    parted = checked.withColumn("accepted", F.col("reject_reason").isNull())
    write_version(parted, out, ["accepted"])
    return checked.sparkSession.read.schema(parted.schema).parquet(out).where(~F.col("accepted")).drop("accepted")


def quarantine_bad_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected feed rows with reasons; accepted rows go onward unchanged."""
    checked = changes.classify_changes(load(spark, tables, "order_changes"), "sales_order_id")
    return _rejected(checked, run_folder(spark, "order_changes_checked"))


def reconcile_feed_with_snapshot(spark: SparkSession, tables: str,
                                 cut: dt.datetime = CURRENT_EXTRACT) -> DataFrame:
    """Orders where earlier extract plus feed disagrees with the current extract."""
    return changes.reconcile(load(spark, tables, "order_headers_earlier"),
                             load(spark, tables, "order_changes"),
                             load(spark, tables, "order_headers"), "sales_order_id", cut)


def validate_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected lines with reasons; accepted lines are written onward."""
    checked = quality.validate_order_lines(load(spark, tables, "order_lines"),
                                           load(spark, tables, "order_headers"),
                                           load(spark, tables, "products"))
    return _rejected(checked, run_folder(spark, "order_lines_checked"))


def check_integrity(spark: SparkSession, tables: str) -> DataFrame:
    """Duplicate keys and orphaned references for every key and foreign-key rule."""
    names = ["product_categories", "products", "buyers", "street_addresses",
             "buyer_address_links", "order_headers", "order_lines"]
    return quality.check_integrity({n: load(spark, tables, n) for n in names})


def orders_without_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Order headers that have no line."""
    return quality.orders_without_lines(load(spark, tables, "order_headers"),
                                        load(spark, tables, "order_lines", ["sales_order_id"]))


def buyers_without_address(spark: SparkSession, tables: str) -> DataFrame:
    """Customers with no customer-address link."""
    return quality.buyers_without_address(load(spark, tables, "buyers"),
                                          load(spark, tables, "buyer_address_links"))


def duplicate_buyer_emails(spark: SparkSession, tables: str) -> DataFrame:
    """E-mail addresses shared by two or more customers."""
    return quality.duplicate_emails(load(spark, tables, "buyers", ["customer_id", "email_address"]))


def distinct_sales_persons(spark: SparkSession, tables: str) -> DataFrame:
    """Sales person values compared without case and trailing spaces, with counts."""
    return quality.distinct_values(load(spark, tables, "buyers", ["sales_person"]), "sales_person",
                                   "sales_person_key", "sales_person", "n_customers")


# DuckDB statements that state the same results as the ready-made jobs above
# with their default parameters, used as test oracles.
def _extract_sql(table: str) -> str:
    return (f"SELECT * FROM {table} WHERE modified_date > TIMESTAMP '{EXTRACT_SINCE:%Y-%m-%d %H:%M:%S}' "
            f"AND modified_date <= TIMESTAMP '{EXTRACT_UNTIL:%Y-%m-%d %H:%M:%S}'")


INCREMENTAL_EXTRACT_ORDERS_SQL = _extract_sql("order_headers")
INCREMENTAL_EXTRACT_BUYERS_SQL = _extract_sql("buyers")
INCREMENTAL_EXTRACT_LINES_SQL = _extract_sql("order_lines")

SCAN_SELLABLE_PRODUCTS_SQL = "SELECT product_id, name, list_price FROM products WHERE list_price > 0"
SCAN_PENDING_ORDERS_SQL = ("SELECT sales_order_id, customer_id, order_date, modified_date "
                           "FROM order_headers WHERE status = 1")

MERGE_ORDER_INCREMENT_SQL = """
WITH inc AS (SELECT DISTINCT * FROM order_headers
             WHERE modified_date > (SELECT max(modified_date) FROM order_headers_earlier)),
latest AS (SELECT * EXCLUDE (rk) FROM (
  SELECT *, rank() OVER (PARTITION BY sales_order_id ORDER BY modified_date DESC NULLS LAST) AS rk
  FROM inc) WHERE rk = 1)
SELECT * FROM order_headers_earlier t
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.sales_order_id = t.sales_order_id)
UNION ALL SELECT * FROM latest
"""

_DIFF_COLS = ", ".join(HEADER_COLUMNS)
_DIFF_SAME = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in HEADER_COLUMNS)

DIFF_ORDER_SNAPSHOTS_SQL = f"""
WITH o AS (SELECT * FROM order_headers_earlier), n AS (SELECT * FROM order_headers),
both_keys AS (
  SELECT o.sales_order_id FROM o JOIN n ON o.sales_order_id = n.sales_order_id WHERE NOT ({_DIFF_SAME}))
SELECT {_DIFF_COLS}, 'insert' AS _op, CAST(1 AS BIGINT) AS _seq, TIMESTAMP '2025-01-01 00:00:00' AS _ts
FROM n WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.sales_order_id = n.sales_order_id)
UNION ALL
SELECT {_DIFF_COLS}, 'delete', 1, TIMESTAMP '2025-01-01 00:00:00'
FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.sales_order_id = o.sales_order_id)
UNION ALL
SELECT {_DIFF_COLS}, 'update_before', 1, TIMESTAMP '2025-01-01 00:00:00'
FROM o WHERE sales_order_id IN (SELECT sales_order_id FROM both_keys)
UNION ALL
SELECT {_DIFF_COLS}, 'update_after', 1, TIMESTAMP '2025-01-01 00:00:00'
FROM n WHERE sales_order_id IN (SELECT sales_order_id FROM both_keys)
"""

APPEND_ORDER_ROWS_SQL = f"""
SELECT * FROM order_headers
UNION ALL
SELECT sales_order_id, 0, order_date, due_date, NULL, 1, true, NULL, account_number, customer_id,
       ship_to_address_id, bill_to_address_id, ship_method, NULL, 0, 0, 0, NULL,
       TIMESTAMP '2025-01-01 00:00:00'
FROM order_headers_earlier e
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.sales_order_id = e.sales_order_id)
"""

VALIDATE_ORDER_LINES_SQL = """
SELECT * FROM (
  SELECT l.*, CASE
    WHEN order_qty IS NULL OR order_qty <= 0 THEN 'bad_quantity'
    WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
    WHEN unit_price_discount IS NULL OR unit_price_discount < 0 OR unit_price_discount >= 1
      THEN 'bad_discount'
    WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) THEN 'unknown_product'
    WHEN NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.sales_order_id = l.sales_order_id)
      THEN 'orphan_line'
    END AS reject_reason
  FROM order_lines l) WHERE reject_reason IS NOT NULL
"""

_RECONCILE_DIFFS = ", ".join(
    f"CASE WHEN r.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in sorted(HEADER_COLUMNS))

RECONCILE_FEED_WITH_SNAPSHOT_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sales_order_id
      ORDER BY _seq DESC, CASE _op WHEN 'update_before' THEN 0 WHEN 'insert' THEN 1
                                   WHEN 'update_after' THEN 2 WHEN 'delete' THEN 3 ELSE -1 END DESC,
               _ts DESC NULLS LAST) AS rn
    FROM order_changes
    WHERE _op IN ('insert', 'update_after', 'delete') AND sales_order_id IS NOT NULL
      AND _seq IS NOT NULL AND _ts <= TIMESTAMPTZ '2024-12-31 18:00:00+00') WHERE rn = 1),
r AS (
  SELECT {_DIFF_COLS} FROM order_headers_earlier t
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.sales_order_id = t.sales_order_id)
  UNION ALL SELECT {_DIFF_COLS} FROM latest WHERE _op <> 'delete'),
j AS (
  SELECT coalesce(r.sales_order_id, c.sales_order_id) AS sales_order_id,
         r.sales_order_id IS NOT NULL AS in_r, c.sales_order_id IS NOT NULL AS in_c,
         list_filter([{_RECONCILE_DIFFS}], lambda x: x IS NOT NULL) AS diffs
  FROM r FULL OUTER JOIN order_headers c ON r.sales_order_id = c.sales_order_id)
SELECT sales_order_id,
       CASE WHEN in_r AND NOT in_c THEN 'missing_in_snapshot'
            WHEN in_c AND NOT in_r THEN 'missing_in_replay'
            ELSE 'values_differ' END AS mismatch,
       CASE WHEN in_r AND in_c THEN diffs ELSE CAST([] AS VARCHAR[]) END AS differing_columns
FROM j
WHERE NOT (in_r AND in_c) OR len(diffs) > 0
"""
