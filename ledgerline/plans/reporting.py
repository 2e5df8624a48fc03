"""Ready-made reporting jobs over a folder of order-entry tables.

Each function takes a SparkSession and the folder holding the tables
(``<name>.parquet``) and returns the job's result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import baskets, categories, reports, sales
from ledgerline.plans.defaults import AS_OF, EXTRACT_SINCE, EXTRACT_UNTIL
from ledgerline.sources.sinks import overwrite_partitions, run_folder
from ledgerline.sources.tables import load

FACT_COLUMNS = ["sales_order_detail_id", "sales_order_id", "order_day", "customer_id", "status",
                "product_id", "product_name", "product_category_id", "root_category_id",
                "ship_country", "order_qty", "unit_price", "unit_price_discount", "line_amount"]


def database_status(spark: SparkSession, tables: str) -> DataFrame:
    """One-row status report of table and order counts."""
    return reports.database_status(
        load(spark, tables, "buyers", ["customer_id"]),
        load(spark, tables, "street_addresses", ["address_id"]),
        load(spark, tables, "order_headers", ["status"]),
        load(spark, tables, "order_lines", ["sales_order_id"]),
        AS_OF)


def daily_order_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per order day: orders, customers, lines and summed stored totals."""
    return reports.daily_order_summary(load(spark, tables, "order_headers"),
                                       load(spark, tables, "order_lines", ["sales_order_id"]))


def buyer_order_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer: orders, pending orders, first and last order, subtotal."""
    return reports.buyer_order_summary(load(spark, tables, "buyers", ["customer_id"]),
                                       load(spark, tables, "order_headers"))


def fulfilment_delay_by_method(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean and largest order-to-ship delay per ship method."""
    return reports.fulfilment_delay_by_method(load(spark, tables, "order_headers"))


def pending_backlog_age(spark: SparkSession, tables: str) -> DataFrame:
    """Pending orders by age bucket at the report time."""
    return reports.pending_backlog_age(load(spark, tables, "order_headers"), AS_OF)


def approx_daily_distinct_buyers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct ordering customers per order day (theta sketch)."""
    return reports.approx_daily_distinct_buyers(load(spark, tables, "order_headers"))


def approx_order_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of subtotal per month."""
    return reports.approx_order_value_quantiles(load(spark, tables, "order_headers"))


def top_products_by_revenue(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ten products with the highest line revenue."""
    return reports.top_products_by_revenue(load(spark, tables, "order_lines"),
                                           load(spark, tables, "products"), k)


def top_products_per_category(spark: SparkSession, tables: str, n: int = 3) -> DataFrame:
    """The three best-selling products of every category."""
    return reports.top_products_per_category(load(spark, tables, "order_lines"),
                                             load(spark, tables, "products"), n)


def category_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Root, depth and name path of every product category."""
    return categories.category_paths(load(spark, tables, "product_categories"))


def revenue_by_category_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Own and subtree revenue of every product category."""
    return categories.revenue_by_category_tree(load(spark, tables, "order_lines"),
                                               load(spark, tables, "products"),
                                               load(spark, tables, "product_categories"))


def order_line_fact(spark: SparkSession, tables: str) -> DataFrame:
    """The denormalised order line fact, before it is written."""
    roots = categories.category_paths(load(spark, tables, "product_categories"))
    return reports.order_line_fact(load(spark, tables, "order_lines"),
                                   load(spark, tables, "order_headers"),
                                   load(spark, tables, "products"), roots,
                                   load(spark, tables, "street_addresses"))


def write_order_line_fact(fact: DataFrame, path: str) -> str:
    """Write the fact partitioned by order_day, replacing only the days being rebuilt.

    Rows are range-partitioned by (order_day, sales_order_id) first, so each
    task writes a contiguous run of days: a large day is split over several
    tasks and small days share one, giving few files per day and balanced
    tasks instead of one file per task per day.
    """
    parts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = fact.repartitionByRange(parts, "order_day", "sales_order_id")
    return overwrite_partitions(laid_out, path, ["order_day"])


def build_order_line_fact(spark: SparkSession, tables: str) -> DataFrame:
    """Build and write the order line fact; returns the written table."""
    out = run_folder(spark, "order_line_fact")
    write_order_line_fact(order_line_fact(spark, tables), out)
    written = spark.read.parquet(out)
    return written.select(*[F.col(c).cast("date").alias(c) if c == "order_day" else F.col(c)
                            for c in FACT_COLUMNS])


def clear_days(spark: SparkSession, fact_path: str, days: DataFrame) -> None:
    """Leave no rows in the partitions of ``days``, one row for each day of a cursor window at most."""
    written = spark.read.parquet(fact_path)
    rows = written.drop("order_day").limit(0)
    present = written.select(F.col("order_day").cast("date").alias("order_day")).distinct()
    for day in days.join(present, "order_day", "left_semi").collect():
        rows.write.mode("overwrite").parquet(f"{fact_path}/order_day={day['order_day']}")


def rebuild_order_line_fact_days(spark: SparkSession, tables: str, fact_path: str,
                                 since=EXTRACT_SINCE, until=EXTRACT_UNTIL) -> DataFrame:
    """Rewrite the fact's order_day partitions touched by changes in (since, until].

    Only those partitions are replaced; the others stay as written. Returns
    the rebuilt rows.
    """
    headers = load(spark, tables, "order_headers")
    lines = load(spark, tables, "order_lines")
    days = reports.touched_order_days(headers, lines, load(spark, tables, "order_changes"), since, until)
    roots = categories.category_paths(load(spark, tables, "product_categories"))
    fact = reports.order_line_fact_for_days(lines, headers, load(spark, tables, "products"), roots,
                                            load(spark, tables, "street_addresses"), days)
    write_order_line_fact(fact, fact_path)
    clear_days(spark, fact_path, days.join(fact.select("order_day").distinct(), "order_day", "left_anti"))
    written = spark.read.parquet(fact_path)
    rebuilt = written.join(days, written["order_day"].cast("date") == days["order_day"], "left_semi")
    return rebuilt.select(*[F.col(c).cast("date").alias(c) if c == "order_day" else F.col(c)
                            for c in FACT_COLUMNS])


def order_line_fact_incremental(spark: SparkSession, tables: str) -> DataFrame:
    """Incremental rebuild of the order line fact for the default cursor window."""
    return rebuild_order_line_fact_days(spark, tables, run_folder(spark, "order_line_fact"))


def customer_lifetime_value(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's revenue per month and accumulated, with first and last order."""
    return reports.customer_lifetime_value(
        load(spark, tables, "order_headers", ["sales_order_id", "customer_id", "order_date"]),
        load(spark, tables, "order_lines"))


def sales_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Sales by month, top product category and ship-to country, with every subtotal and the grand total."""
    return sales.sales_cube(order_line_fact(spark, tables))


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of products that were bought in one order, with how often and the lift over chance."""
    return baskets.bought_together(load(spark, tables, "order_lines", ["sales_order_id", "product_id"]))
