"""Ready-made streaming jobs over a folder of order-entry tables.

Each job reads a change feed as a stream with its declared schema, runs to
the end of the available input and returns what its sink holds. Its
checkpoint and tables are kept in ``work``: a later call with the same folder
goes on with the files that have arrived since. Without ``work`` a job starts
anew in a fresh folder under the shared checkpoint folder.

``state_partitions`` is how many parts a job's state is dealt into. The first
run fixes it for the life of the stream, so choose it for the size that the
stream will reach: about one per million keys that are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.defaults import LATENESS, STATE_PARTITIONS, WAIT
from ledgerline.sources import schemas
from ledgerline.sources.sinks import run_folder
from ledgerline.sources.tables import load, table_path
from ledgerline.streaming import jobs

# Columns the ready-made landing job requires to be non-null. Parquet rows that
# read under the declared types all fit, so none is required here; a caller
# landing a feed with stricter rules passes its own list to jobs.land_feed.
ORDER_FEED_REQUIRED: tuple[str, ...] = ()

FEED_COLUMNS = schemas.column_names(schemas.ORDER_CHANGES)


def stream_apply_order_changes(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Keep the header table current from the order feed read as a stream."""
    return jobs.apply_feed(spark, table_path(tables, "order_changes"), schemas.ORDER_CHANGES,
                           load(spark, tables, "order_headers_earlier"), "sales_order_id",
                           work or run_folder(spark, "stream_apply_orders"))


def stream_apply_buyer_changes(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Keep the customer table current from its feed read as a stream."""
    return jobs.apply_feed(spark, table_path(tables, "buyer_changes"), schemas.BUYER_CHANGES,
                           load(spark, tables, "buyers"), "customer_id",
                           work or run_folder(spark, "stream_apply_buyers"))


def stream_order_activity(spark: SparkSession, tables: str, lateness: str = LATENESS, work: str | None = None,
                          state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Order activity per five-minute event-time window, streamed."""
    return jobs.order_activity(spark, table_path(tables, "order_changes"),
                               work or run_folder(spark, "stream_activity"), lateness,
                               state_partitions=state_partitions)


def stream_approx_distinct_buyers_hourly(spark: SparkSession, tables: str, lateness: str = LATENESS,
                                         work: str | None = None,
                                         state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Estimated distinct ordering customers per event-time hour, streamed."""
    return jobs.hourly_distinct_buyers(spark, table_path(tables, "order_changes"),
                                       work or run_folder(spark, "stream_buyers_hourly"), lateness,
                                       state_partitions=state_partitions)


def stream_order_status_totals(spark: SparkSession, tables: str, base_total: int = 0, base_pending: int = 0,
                               base_shipped: int = 0, work: str | None = None,
                               state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Running order, pending and shipped totals from the streamed feed, on top of the counts before it."""
    return jobs.status_totals(spark, table_path(tables, "order_changes"), work or run_folder(spark, "stream_totals"),
                              base_total, base_pending, base_shipped, state_partitions=state_partitions)


def stream_stuck_orders(spark: SparkSession, tables: str, wait: dt.timedelta = WAIT, lateness: str = LATENESS,
                        work: str | None = None, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """An alert for every order that stayed pending for ``wait``, from the streamed feed."""
    return jobs.stuck_orders(spark, table_path(tables, "order_changes"), work or run_folder(spark, "stream_stuck"),
                             wait, lateness, state_partitions=state_partitions)


def dedupe_order_changes(spark: SparkSession, tables: str, work: str | None = None,
                         state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """The order feed with redelivered rows removed, read as a stream."""
    return jobs.dedupe_feed(spark, table_path(tables, "order_changes"), work or run_folder(spark, "stream_dedupe"),
                            state_partitions=state_partitions).select(*FEED_COLUMNS)


def stream_land_order_changes(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Land the order feed files in a bronze table, exactly once."""
    bronze = jobs.land_feed(spark, table_path(tables, "order_changes"), work or run_folder(spark, "stream_land"),
                            schemas.ORDER_CHANGES, ORDER_FEED_REQUIRED)
    return bronze.select(*FEED_COLUMNS, "ingest_batch")


# DuckDB statements that state the same results as the streaming jobs above
# when nothing arrives later than the lateness bound, used as test oracles.
STREAM_ORDER_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT ON (sales_order_id, _seq, _op) *,
                  CASE WHEN _op IN ('insert', 'update_after') THEN 1 ELSE -1 END AS sgn
           FROM order_changes WHERE _ts IS NOT NULL)
SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', _ts)) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, timezone('UTC', _ts)) + INTERVAL 5 MINUTE AS window_end,
       count(*) FILTER (WHERE _op = 'insert') AS created,
       count(*) FILTER (WHERE _op = 'update_after' AND status = 5) AS shipped,
       count(*) FILTER (WHERE _op = 'delete') AS cancelled,
       CAST(coalesce(sum(CASE WHEN status = 1 THEN sgn ELSE 0 END), 0) AS BIGINT) AS pending_delta,
       CAST(coalesce(sum(CASE WHEN status = 5 THEN sgn ELSE 0 END), 0) AS BIGINT) AS shipped_delta
FROM d GROUP BY 1
"""

STREAM_ORDER_STATUS_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT ON (sales_order_id, _seq, _op) *,
                  CASE WHEN _op IN ('insert', 'update_after') THEN 1 ELSE -1 END AS sgn
           FROM order_changes
           WHERE sales_order_id IS NOT NULL AND _seq IS NOT NULL AND _op IS NOT NULL
           UNION ALL
           SELECT *, CASE WHEN _op IN ('insert', 'update_after') THEN 1 ELSE -1 END
           FROM order_changes
           WHERE sales_order_id IS NULL OR _seq IS NULL OR _op IS NULL)
SELECT CAST(coalesce(sum(CASE WHEN _op IN ('insert', 'delete') THEN sgn ELSE 0 END), 0) AS BIGINT)
         AS total_orders,
       CAST(coalesce(sum(CASE WHEN status = 1 THEN sgn ELSE 0 END), 0) AS BIGINT) AS pending_orders,
       CAST(coalesce(sum(CASE WHEN status = 5 THEN sgn ELSE 0 END), 0) AS BIGINT) AS shipped_orders
FROM d
"""

DEDUPE_ORDER_CHANGES_SQL = """
SELECT DISTINCT ON (sales_order_id, _seq, _op) * FROM order_changes
WHERE sales_order_id IS NOT NULL AND _seq IS NOT NULL AND _op IS NOT NULL
UNION ALL
SELECT * FROM order_changes WHERE sales_order_id IS NULL OR _seq IS NULL OR _op IS NULL
"""

STREAM_STUCK_ORDERS_SQL = """
WITH placed AS (SELECT DISTINCT ON (sales_order_id) sales_order_id, customer_id, _ts AS placed_at,
                       _ts + INTERVAL 1 DAY AS alert_at
                FROM order_changes WHERE _op = 'insert' AND sales_order_id IS NOT NULL AND _ts IS NOT NULL
                ORDER BY sales_order_id, _seq, _ts)
SELECT * FROM placed p
WHERE alert_at + INTERVAL 2 DAY < (SELECT max(_ts) FROM order_changes)
  AND NOT EXISTS (SELECT 1 FROM order_changes c
                  WHERE c.sales_order_id = p.sales_order_id AND c._ts <= p.alert_at
                    AND (c._op = 'delete' OR c._op = 'update_after' AND c.status <> 1))
"""
