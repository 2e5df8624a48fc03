"""Sales summed up over several dimensions at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.reports import ORDER_LINE_FACT_SQL

DIMENSIONS = {"by_month": "order_month", "by_category": "root_category_id", "by_country": "ship_country"}


def sales_cube(fact: DataFrame) -> DataFrame:
    """Lines, orders, units and revenue for every subset of month, top category and country.

    A flag such as ``by_month`` tells whether a row is broken down by that
    dimension, so a null with the flag set stands for lines without a value.
    The grand total is there even without lines.

    Lines are summed per order and category first. A month and a country belong
    to the whole order, so distinct orders can be counted by adding up: one per
    row where categories are kept apart, else one per order.
    """
    per_order = (fact.withColumn("order_month", F.trunc("order_day", "month"))
                 .groupBy("sales_order_id", *DIMENSIONS.values())
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("order_qty").cast("bigint")).alias("units"),
                      F.sum("line_amount").alias("revenue")))
    in_order = Window.partitionBy("sales_order_id").orderBy("root_category_id")
    first = (F.row_number().over(in_order) == 1).cast("bigint")
    flags = [(F.grouping(column) == 0).alias(flag) for flag, column in DIMENSIONS.items()]
    cube = (per_order.withColumn("first", first).cube(*DIMENSIONS.values())
            .agg(*flags, F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("order_categories"),
                 F.sum("first").alias("first_rows"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
            .select(*DIMENSIONS, *DIMENSIONS.values(), "lines",
                    F.when(F.col("by_category"), F.col("order_categories")).otherwise(F.col("first_rows"))
                    .alias("orders"), "units", F.col("revenue").cast("decimal(38,4)").alias("revenue")))
    no_sales = fact.sparkSession.range(1).select(
        *[F.lit(False).alias(flag) for flag in DIMENSIONS],
        *[F.lit(None).cast(cube.schema[column].dataType).alias(column) for column in DIMENSIONS.values()],
        *[F.lit(0).cast(cube.schema[name].dataType).alias(name) for name in ("lines", "orders", "units", "revenue")])
    return (cube.unionByName(no_sales).groupBy(*DIMENSIONS, *DIMENSIONS.values())
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(cube.schema[name].dataType).alias(name)
                   for name in ("lines", "orders", "units", "revenue")]))


# DuckDB statement that states the same result for tables with at least one line.
SALES_CUBE_SQL = f"""
SELECT grouping(order_month) = 0 AS by_month, grouping(root_category_id) = 0 AS by_category,
       grouping(ship_country) = 0 AS by_country, order_month, root_category_id, ship_country,
       count(*) AS lines, count(DISTINCT sales_order_id) AS orders,
       CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38,4)) AS revenue
FROM (SELECT *, CAST(date_trunc('month', order_day) AS DATE) AS order_month FROM ({ORDER_LINE_FACT_SQL}))
GROUP BY CUBE (order_month, root_category_id, ship_country)
"""
