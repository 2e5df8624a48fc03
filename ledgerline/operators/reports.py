"""Status and analysis reports over the order-entry tables.

Every report aggregates the large tables before joining them, so joins
carry one row per order, product or customer rather than one per line, and
partial aggregation runs before each shuffle (a hot customer or product is
combined map-side). Approximate reports use mergeable sketches: a theta
sketch for distinct counts (exact below its nominal size of 16,384 entries,
about 0.8% relative error above) and ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import MONEY, MONEY_SUM, line_amount
from ledgerline.functions.text import upper_trim
from ledgerline.functions.timeutil import ntz
from ledgerline.operators.categories import CATEGORY_WALK_CTE
from ledgerline.operators.pricing import order_line_sums

PENDING = 1
SHIPPED = 5
THETA_LG_ENTRIES = 14
QUANTILE_ACCURACY = 10_000


def database_status(buyers: DataFrame, addresses: DataFrame, headers: DataFrame,
                    lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row of table counts; each table is scanned once with a partial count.

    Each table yields one row of counts (zeros in the other tables' columns);
    the rows are summed, so empty inputs give 0 and no join is needed.
    """
    names = ["total_customers", "total_addresses", "total_orders", "pending_orders",
             "shipped_orders", "total_order_lines"]

    def counts(df: DataFrame, **cols) -> DataFrame:
        return df.agg(*[cols.get(n, F.lit(0)).cast("bigint").alias(n) for n in names])

    every = F.count(F.lit(1))
    parts = (counts(buyers, total_customers=every)
             .unionByName(counts(addresses, total_addresses=every))
             .unionByName(counts(headers, total_orders=every,
                                 pending_orders=F.count_if(F.col("status") == PENDING),
                                 shipped_orders=F.count_if(F.col("status") == SHIPPED)))
             .unionByName(counts(lines, total_order_lines=every)))
    return parts.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names],
                     ntz(as_of).alias("status_time"))


def _sum_money(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def daily_order_summary(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order day: orders, distinct customers, lines and summed stored totals."""
    day_headers = headers.where(F.col("order_date").isNotNull()).withColumn(
        "order_day", F.to_date("order_date"))
    line_counts = (lines.where(F.col("sales_order_id").isNotNull())
                   .groupBy("sales_order_id").agg(F.count(F.lit(1)).alias("_lines")))
    keyed = (day_headers.select("order_day", "sales_order_id").distinct()
             .join(line_counts, "sales_order_id")
             .groupBy("order_day").agg(F.sum("_lines").alias("lines")))
    per_day = day_headers.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        _sum_money("sub_total").alias("sub_total"),
        _sum_money("tax_amt").alias("tax_amt"),
        _sum_money("freight").alias("freight"),
    )
    return (per_day.join(keyed, "order_day", "left")
            .select("order_day", "orders", "customers",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    "sub_total", "tax_amt", "freight"))


def buyer_order_summary(buyers: DataFrame, headers: DataFrame) -> DataFrame:
    """Per buyer row: order count, pending count, first and last order, subtotal."""
    per_customer = (headers.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(
                        F.count(F.lit(1)).alias("orders"),
                        F.count_if(F.col("status") == PENDING).alias("pending"),
                        F.min("order_date").alias("first_order"),
                        F.max("order_date").alias("last_order"),
                        F.sum("sub_total").alias("_sub")))
    return (buyers.select("customer_id").join(per_customer, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
                    "first_order", "last_order",
                    F.coalesce("_sub", F.lit(0)).cast(MONEY_SUM).alias("sub_total")))


def fulfilment_delay_by_method(headers: DataFrame) -> DataFrame:
    """Shipped orders per normalised ship method: count, mean and largest delay."""
    shipped = headers.where((F.col("status") == SHIPPED) & F.col("ship_date").isNotNull()
                            & F.col("order_date").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("ship_date"))
    return (shipped.withColumn("ship_method_key", upper_trim("ship_method"))
            .withColumn("_delay", micros)
            .groupBy("ship_method_key").agg(
                F.count(F.lit(1)).alias("shipped"),
                (F.avg("_delay") / F.lit(1_000_000.0)).alias("avg_delay_seconds"),
                F.floor(F.max("_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds")))


def pending_backlog_age(headers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Pending orders by age bucket at ``as_of``."""
    age = F.timestamp_diff("MICROSECOND", F.col("order_date"), ntz(as_of))
    hour = 3_600_000_000
    bucket = (F.when(F.col("order_date").isNull(), "unknown")
              .when(age < hour, "<1h")
              .when(age < 24 * hour, "1h-1d")
              .when(age < 7 * 24 * hour, "1d-7d")
              .otherwise(">=7d"))
    return (headers.where(F.col("status") == PENDING)
            .groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("orders"), _sum_money("sub_total").alias("sub_total")))


def distinct_estimate(col: str) -> F.Column:
    """Mergeable distinct-count estimate: exact below 16,384 values."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), THETA_LG_ENTRIES)).cast("bigint")


def approx_daily_distinct_buyers(headers: DataFrame) -> DataFrame:
    return (headers.where(F.col("order_date").isNotNull())
            .groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.coalesce(distinct_estimate("customer_id"), F.lit(0)).cast("bigint")
                 .alias("buyers_estimate")))


def approx_order_value_quantiles(headers: DataFrame) -> DataFrame:
    q = F.percentile_approx("sub_total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (headers.where(F.col("sub_total").isNotNull() & F.col("order_date").isNotNull())
            .groupBy(F.trunc(F.to_date("order_date"), "month").alias("order_month"))
            .agg(q.alias("_q"))
            .select("order_month",
                    F.col("_q")[0].cast(MONEY).alias("p50"),
                    F.col("_q")[1].cast(MONEY).alias("p90"),
                    F.col("_q")[2].cast(MONEY).alias("p99")))


def product_sales(lines: DataFrame) -> DataFrame:
    """Per product: revenue (sum of line amounts) and units (sum of quantities)."""
    return (lines.groupBy("product_id")
            .agg(F.sum(line_amount()).cast(MONEY_SUM).alias("revenue"),
                 F.sum(F.col("order_qty").cast("bigint")).alias("units")))


def top_products_by_revenue(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue; ties go to the smaller product_id.

    Per-product totals are tiny next to the lines; ``orderBy().limit(k)``
    plans as a top-k that keeps k rows per task, so no task sorts them all.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    top = (product_sales(lines)
           .orderBy(F.col("revenue").desc(), F.col("product_id").asc_nulls_last())
           .limit(k))
    names = products.select("product_id", "name").dropDuplicates(["product_id"])
    ranked = top.withColumn("rank_no", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc_nulls_last())).cast("int"))
    return (ranked.join(names, "product_id", "left")
            .select("rank_no", "product_id", "name", "revenue", "units"))


def top_products_per_category(lines: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """Per category, the n products with the most units; ties to the smaller id."""
    units = lines.groupBy("product_id").agg(F.sum(F.col("order_qty").cast("bigint")).alias("units"))
    cats = (products.where(F.col("product_category_id").isNotNull())
            .select("product_id", "product_category_id").dropDuplicates(["product_id"]))
    w = Window.partitionBy("product_category_id").orderBy(F.col("units").desc(), F.col("product_id").asc())
    return (units.join(cats, "product_id")
            .withColumn("rank_no", F.row_number().over(w).cast("int"))
            .where(F.col("rank_no") <= n)
            .select("product_category_id", "rank_no", "product_id", "units"))


def order_line_fact(lines: DataFrame, headers: DataFrame, products: DataFrame,
                    category_roots: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each line with its order day, customer, status, product, category root and ship country.

    Headers meet their ship-to address first (one row per order; a hot
    address such as a house account is a skewed key that adaptive execution
    splits, since addresses are unique and reach the join as they are), then lines meet headers on the order key, which is spread
    evenly. The catalogue and category roots are small dimensions; Spark
    broadcasts them when their measured size is under the broadcast
    threshold and shuffles them otherwise.
    """
    head = headers.select("sales_order_id", F.to_date("order_date").alias("order_day"),
                          "customer_id", "status", "ship_to_address_id")
    countries = addresses.select(F.col("address_id").alias("ship_to_address_id"),
                                 F.col("country_region").alias("ship_country"))
    head = head.join(countries, "ship_to_address_id", "left").drop("ship_to_address_id")
    prods = (products.select("product_id", F.col("name").alias("product_name"), "product_category_id")
             .dropDuplicates(["product_id"]))
    roots = category_roots.select("product_category_id", "root_category_id")
    return (lines.join(head, "sales_order_id", "inner")
            .join(prods, "product_id", "left")
            .join(roots, "product_category_id", "left")
            .select("sales_order_detail_id", "sales_order_id", "order_day", "customer_id", "status",
                    "product_id", "product_name", "product_category_id", "root_category_id",
                    "ship_country", "order_qty", "unit_price", "unit_price_discount",
                    line_amount().alias("line_amount")))


def touched_order_days(headers: DataFrame, lines: DataFrame, changes: DataFrame, since: dt.datetime,
                       until: dt.datetime) -> DataFrame:
    """Order days holding a header or a line stamped, or an order changed, in (since, until].

    The change feed adds the days of cancelled orders, which have no row left,
    and the old days of orders that moved.

    A changed line points to its order's day through the header; the result
    is one row per day, so it stays small whatever the data volume.
    """
    lo, hi = ntz(since), ntz(until)
    stamped = (F.col("modified_date") > lo) & (F.col("modified_date") <= hi)
    head_days = headers.where(stamped).select(F.to_date("order_date").alias("order_day"))
    changed_orders = lines.where(stamped).select("sales_order_id").distinct()
    line_days = (headers.select("sales_order_id", F.to_date("order_date").alias("order_day"))
                 .join(changed_orders, "sales_order_id", "left_semi").select("order_day"))
    changed = F.col("_ts").cast("timestamp_ntz")
    feed_days = changes.where((changed > lo) & (changed <= hi)).select(F.to_date("order_date").alias("order_day"))
    return head_days.unionByName(line_days).unionByName(feed_days).where(F.col("order_day").isNotNull()).distinct()


def order_line_fact_for_days(lines: DataFrame, headers: DataFrame, products: DataFrame,
                             category_roots: DataFrame, addresses: DataFrame,
                             days: DataFrame) -> DataFrame:
    """The order line fact restricted to the orders of the given days, every line of them."""
    in_days = headers.join(days, F.to_date("order_date") == days["order_day"], "left_semi")
    return order_line_fact(lines, in_days, products, category_roots, addresses)


# DuckDB statements that state the same results, used as test oracles.
ORDER_LINE_FACT_SQL = f"""
WITH RECURSIVE {CATEGORY_WALK_CTE}
SELECT l.sales_order_detail_id, l.sales_order_id, CAST(h.order_date AS DATE) AS order_day,
       h.customer_id, h.status, l.product_id, p.name AS product_name, p.product_category_id,
       pa.root_category_id, a.country_region AS ship_country, l.order_qty, l.unit_price,
       l.unit_price_discount,
       CAST(round(CAST(l.order_qty AS DECIMAL(5,0)) * l.unit_price * (1 - l.unit_price_discount), 4)
            AS DECIMAL(19,4)) AS line_amount
FROM order_lines l
JOIN order_headers h ON h.sales_order_id = l.sales_order_id
LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM products) p ON p.product_id = l.product_id
LEFT JOIN paths pa ON pa.product_category_id = p.product_category_id
LEFT JOIN (SELECT DISTINCT ON (address_id) * FROM street_addresses) a
  ON a.address_id = h.ship_to_address_id
"""

DATABASE_STATUS_SQL = """
SELECT (SELECT count(*) FROM buyers) AS total_customers,
       (SELECT count(*) FROM street_addresses) AS total_addresses,
       (SELECT count(*) FROM order_headers) AS total_orders,
       (SELECT count(*) FILTER (WHERE status = 1) FROM order_headers) AS pending_orders,
       (SELECT count(*) FILTER (WHERE status = 5) FROM order_headers) AS shipped_orders,
       (SELECT count(*) FROM order_lines) AS total_order_lines,
       TIMESTAMP '2025-01-01 00:00:00' AS status_time
"""

DAILY_ORDER_SUMMARY_SQL = """
WITH h AS (SELECT *, CAST(order_date AS DATE) AS order_day FROM order_headers WHERE order_date IS NOT NULL),
l AS (SELECT h.order_day, count(*) AS lines
      FROM (SELECT DISTINCT order_day, sales_order_id FROM h) h
      JOIN order_lines ol ON ol.sales_order_id = h.sales_order_id GROUP BY 1)
SELECT h.order_day, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(max(l.lines), 0) AS lines,
       CAST(coalesce(sum(sub_total), 0) AS DECIMAL(38,4)) AS sub_total,
       CAST(coalesce(sum(tax_amt), 0) AS DECIMAL(38,4)) AS tax_amt,
       CAST(coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS freight
FROM h LEFT JOIN l ON h.order_day = l.order_day GROUP BY h.order_day
"""

BUYER_ORDER_SUMMARY_SQL = """
WITH h AS (
  SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE status = 1) AS p,
         min(order_date) AS f, max(order_date) AS l, sum(sub_total) AS s
  FROM order_headers WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT b.customer_id, coalesce(h.n, 0) AS orders, coalesce(h.p, 0) AS pending,
       h.f AS first_order, h.l AS last_order, CAST(coalesce(h.s, 0) AS DECIMAL(38,4)) AS sub_total
FROM buyers b LEFT JOIN h ON b.customer_id = h.customer_id
"""

FULFILMENT_DELAY_BY_METHOD_SQL = """
SELECT upper(trim(ship_method)) AS ship_method_key, count(*) AS shipped,
       avg(epoch_us(ship_date) - epoch_us(order_date)) / 1e6 AS avg_delay_seconds,
       CAST(floor(max(epoch_us(ship_date) - epoch_us(order_date)) / 1e6) AS BIGINT) AS max_delay_seconds
FROM order_headers
WHERE status = 5 AND ship_date IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1
"""

PENDING_BACKLOG_AGE_SQL = """
SELECT CASE WHEN order_date IS NULL THEN 'unknown'
            WHEN TIMESTAMP '2025-01-01 00:00:00' - order_date < INTERVAL 1 HOUR THEN '<1h'
            WHEN TIMESTAMP '2025-01-01 00:00:00' - order_date < INTERVAL 1 DAY THEN '1h-1d'
            WHEN TIMESTAMP '2025-01-01 00:00:00' - order_date < INTERVAL 7 DAY THEN '1d-7d'
            ELSE '>=7d' END AS bucket,
       count(*) AS orders, CAST(coalesce(sum(sub_total), 0) AS DECIMAL(38,4)) AS sub_total
FROM order_headers WHERE status = 1 GROUP BY 1
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH s AS (
  SELECT product_id,
         CAST(sum(CAST(round(CAST(order_qty AS DECIMAL(5,0)) * unit_price * (1 - unit_price_discount), 4)
                       AS DECIMAL(19,4))) AS DECIMAL(38,4)) AS revenue,
         CAST(sum(order_qty) AS BIGINT) AS units
  FROM order_lines GROUP BY product_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id ASC NULLS LAST) AS INTEGER) AS rank_no, *
      FROM s)
SELECT r.rank_no, r.product_id, p.name, r.revenue, r.units
FROM r LEFT JOIN products p ON p.product_id = r.product_id
WHERE r.rank_no <= 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH u AS (SELECT product_id, CAST(sum(order_qty) AS BIGINT) AS units FROM order_lines GROUP BY product_id),
j AS (SELECT p.product_category_id, u.product_id, u.units FROM u JOIN products p ON p.product_id = u.product_id
      WHERE p.product_category_id IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_category_id ORDER BY units DESC, product_id) AS INTEGER)
      AS rank_no FROM j)
SELECT product_category_id, rank_no, product_id, units FROM r WHERE rank_no <= 3
"""


def customer_lifetime_value(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer and month with an order: orders and revenue, then and since the customer's first order.

    Lines are summed per order before they meet the headers, and orders per
    month before the running sums, so a window holds a customer's months only.
    """
    revenue = "decimal(38,4)"
    monthly = headers.join(order_line_sums(lines), "sales_order_id", "left").groupBy(
        "customer_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_sum"), F.lit(0)).cast(revenue).alias("revenue"),
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    months = Window.partitionBy("customer_id")
    so_far = months.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "customer_id", "order_month", "orders", "revenue",
        F.sum("orders").over(so_far).alias("lifetime_orders"),
        F.sum("revenue").over(so_far).cast(revenue).alias("lifetime_revenue"),
        F.min("_first").over(months).alias("first_order"), F.max("_last").over(months).alias("last_order"))
