"""Products bought together: pairs of products in the same order.

Each order becomes one row with its distinct products in order. Products are
paired block by block, so an order with a great many products is spread over many tasks,
each with at most ``BLOCK`` squared pairs of it at a time. Pairs are counted
where they arise before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of an order that are paired with each other, or with as many others, at a time.
BLOCK = 100


def _pairs(blocks: DataFrame) -> DataFrame:
    """One row per pair of a product in ``left`` and a larger one in ``right``."""
    each = F.transform("left", lambda a: F.transform(
        F.filter("right", lambda b: b > a), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    return blocks.select(F.explode(F.flatten(each)).alias("pair")).select("pair.*")


def bought_together(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products that at least one order contains, with its lift.

    ``orders_together`` counts the orders with both products, ``orders_a`` and ``orders_b`` those with each
    of them. ``lift`` compares ``orders_together`` with what chance would give: 1 means no relation.
    A product counts once per order. Lines without an order or a product pair with nothing.
    """
    orders = (lines.where(F.col("sales_order_id").isNotNull()).groupBy("sales_order_id")
              .agg(F.sort_array(F.collect_set("product_id")).alias("items")))
    size = F.size("items")
    small = orders.where((size > 1) & (size <= block)).select(F.col("items").alias("left"), F.col("items").alias("right"))
    starts = F.sequence(F.lit(1), size, F.lit(block))
    large = (orders.where(size > block)
             .select("sales_order_id", "items", F.explode(starts).alias("i"), starts.alias("starts"))
             .select("sales_order_id", "items", "i", F.explode(F.filter("starts", lambda j: j >= F.col("i"))).alias("j"))
             .select("sales_order_id", "i", "j", F.slice("items", F.col("i"), block).alias("left"),
                     F.slice("items", F.col("j"), block).alias("right"))
             .repartition("sales_order_id", "i", "j").select("left", "right"))
    together = (_pairs(small).unionByName(_pairs(large)).groupBy("product_a", "product_b")
                .agg(F.count(F.lit(1)).alias("orders_together")))
    counts = orders.select(F.explode("items").alias("product_id")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"))
    total = orders.agg(F.count(F.lit(1)).alias("_orders"))
    for side in "ab":
        together = together.join(counts.select(F.col("product_id").alias(f"product_{side}"),
                                               F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = (F.col("orders_together").cast("double") * F.col("_orders")
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return together.crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT sales_order_id, product_id FROM order_lines
                WHERE sales_order_id IS NOT NULL AND product_id IS NOT NULL),
     counts AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
     pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
               FROM bought a JOIN bought b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
               GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, ca.n AS orders_a, cb.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT sales_order_id) FROM order_lines)
         / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM pairs JOIN counts ca ON ca.product_id = product_a JOIN counts cb ON cb.product_id = product_b
"""
