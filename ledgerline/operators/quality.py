"""Data-quality checks: keys, references, rejected rows and near-duplicates.

Files enforce no key or foreign key, so these jobs count and list the
violations. Every check is an aggregation or a semi/anti join on the rule's
key; nothing compares rows pairwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import rtrim_lower, trim_lower

# Key rules: table -> key columns.
KEY_RULES: dict[str, tuple[str, ...]] = {
    "product_categories": ("product_category_id",),
    "products": ("product_id",),
    "buyers": ("customer_id",),
    "street_addresses": ("address_id",),
    "order_headers": ("sales_order_id",),
    "order_lines": ("sales_order_detail_id",),
    "buyer_address_links": ("customer_id", "address_id"),
}

# Reference rules: (table, column, referenced table, referenced key).
REFERENCE_RULES: tuple[tuple[str, str, str, str], ...] = (
    ("buyer_address_links", "customer_id", "buyers", "customer_id"),
    ("buyer_address_links", "address_id", "street_addresses", "address_id"),
    ("order_headers", "customer_id", "buyers", "customer_id"),
    ("order_headers", "ship_to_address_id", "street_addresses", "address_id"),
    ("order_headers", "bill_to_address_id", "street_addresses", "address_id"),
    ("order_lines", "sales_order_id", "order_headers", "sales_order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("products", "product_category_id", "product_categories", "product_category_id"),
    ("product_categories", "parent_product_category_id", "product_categories", "product_category_id"),
)


def _key_values(table: str, df: DataFrame) -> DataFrame:
    """``(rule, value, second, n, known)``: what each rule needs to know of a table's rows, from one scan.

    ``n`` is 1 for a row that the rule checks, ``known`` is true for a value that it may refer to.
    """
    def entry(rule: str, columns: Sequence[str], n: int, known: bool) -> Column:
        value, second = [*columns, None][:2]
        return F.struct(F.lit(rule).alias("rule"), F.col(value).cast("bigint").alias("value"),
                        (F.lit(None) if second is None else F.col(second)).cast("bigint").alias("second"),
                        F.lit(n).cast("bigint").alias("n"), F.lit(known).alias("known"))

    entries = [entry(f"duplicate_key:{table}", KEY_RULES[table], 1, False)]
    for source, column, target, key in REFERENCE_RULES:
        rule = f"orphan:{source}.{column}"
        entries += [entry(rule, [column], 1, False)] if source == table else []
        entries += [entry(rule, [key], 0, True)] if target == table else []
    return df.select(F.inline(F.array(*entries)))


def check_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per key and reference rule with its violation count.

    A key rule counts the values that occur more than once, and each row with a
    null in its key. A reference rule counts the rows whose value isn't null and
    isn't a key of the table that it refers to.

    Each table is read once. Rows are counted per value before they are
    shuffled, so a value that most rows share is no more work than any other.
    """
    rules = [f"duplicate_key:{table}" for table in KEY_RULES]
    rules += [f"orphan:{table}.{column}" for table, column, _, _ in REFERENCE_RULES]
    spark = next(iter(tables.values())).sparkSession
    # A value that violates nothing gives each rule a row, also where its tables are empty.
    every_rule = spark.range(1).select(F.explode(F.array(*map(F.lit, rules))).alias("rule")).select(
        "rule", F.lit(None).cast("bigint").alias("value"), F.lit(None).cast("bigint").alias("second"),
        F.lit(0).cast("bigint").alias("n"), F.lit(False).alias("known"))
    values = reduce(DataFrame.unionByName, [_key_values(t, tables[t]) for t in KEY_RULES], every_rule)
    counted = values.groupBy("rule", "value", "second").agg(F.sum("n").alias("n"), F.max("known").alias("known"))
    pairs = [f"duplicate_key:{table}" for table, key in KEY_RULES.items() if len(key) == 2]
    null_key = F.col("value").isNull() | (F.col("rule").isin(pairs) & F.col("second").isNull())
    violations = (F.when(F.col("rule").startswith("orphan:"),
                         F.when(F.col("value").isNotNull() & ~F.col("known"), F.col("n")))
                  .when(null_key, F.col("n"))
                  .when(F.col("n") > 1, 1))
    return counted.groupBy("rule").agg(F.coalesce(F.sum(violations), F.lit(0)).cast("bigint").alias("violations"))


def validate_order_lines(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with ``reject_reason``: the first failing rule, or null when it passes."""
    known_products = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    known_orders = headers.select("sales_order_id").where(F.col("sales_order_id").isNotNull()).distinct()
    flagged = (lines
               .join(known_products.withColumn("_has_product", F.lit(True)), "product_id", "left")
               .join(known_orders.withColumn("_has_order", F.lit(True)), "sales_order_id", "left"))
    reason = (F.when(F.col("order_qty").isNull() | (F.col("order_qty") <= 0), "bad_quantity")
              .when(F.col("unit_price").isNull() | (F.col("unit_price") <= 0), "bad_price")
              .when(F.col("unit_price_discount").isNull() | (F.col("unit_price_discount") < 0)
                    | (F.col("unit_price_discount") >= 1), "bad_discount")
              .when(F.col("_has_product").isNull(), "unknown_product")
              .when(F.col("_has_order").isNull(), "orphan_line"))
    return flagged.withColumn("reject_reason", reason).select(*lines.columns, "reject_reason")


def orders_without_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Header rows whose key occurs in no line; a null key is listed."""
    keys = lines.select("sales_order_id").where(F.col("sales_order_id").isNotNull())
    return (headers.join(keys, "sales_order_id", "left_anti")
            .select("sales_order_id", "status", "order_date", "sub_total"))


def buyers_without_address(buyers: DataFrame, links: DataFrame) -> DataFrame:
    """Buyer rows whose customer_id has no link (a link counts even without its address)."""
    keys = links.select("customer_id").where(F.col("customer_id").isNotNull())
    return (buyers.join(keys, "customer_id", "left_anti")
            .select("customer_id", "last_name", "modified_date"))


def duplicate_emails(buyers: DataFrame) -> DataFrame:
    """E-mail keys (trimmed, lower-cased) held by two or more distinct customers."""
    keyed = (buyers.select(trim_lower("email_address").alias("email_key"), "customer_id")
             .where(F.col("email_key").isNotNull() & (F.col("email_key") != "")
                    & F.col("customer_id").isNotNull())
             .distinct())
    return (keyed.groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("n_customers") >= 2))


def distinct_values(df: DataFrame, column: str, key_name: str, value_name: str,
                    count_name: str = "n") -> DataFrame:
    """Classes of ``column`` under case folding and trailing-space trimming.

    One row per class: the class key, one stored spelling (the smallest, so
    the choice is fixed) and the number of rows. Nulls are left out.
    """
    return (df.where(F.col(column).isNotNull())
            .groupBy(rtrim_lower(column).alias(key_name))
            .agg(F.min(column).alias(value_name), F.count(F.lit(1)).alias(count_name)))


# DuckDB statements that state the same results, used as test oracles.
ORDERS_WITHOUT_LINES_SQL = """
SELECT h.sales_order_id, h.status, h.order_date, h.sub_total FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.sales_order_id = h.sales_order_id)
"""

BUYERS_WITHOUT_ADDRESS_SQL = """
SELECT b.customer_id, b.last_name, b.modified_date FROM buyers b
WHERE NOT EXISTS (SELECT 1 FROM buyer_address_links l WHERE l.customer_id = b.customer_id)
"""

DUPLICATE_BUYER_EMAILS_SQL = r"""
WITH k AS (SELECT DISTINCT lower(regexp_replace(email_address, '^\s+|\s+$', '', 'g')) AS email_key, customer_id
           FROM buyers WHERE email_address IS NOT NULL AND customer_id IS NOT NULL)
SELECT email_key, count(*) AS n_customers, list_sort(list(customer_id)) AS customer_ids
FROM k WHERE email_key <> '' GROUP BY email_key HAVING count(*) >= 2
"""

DISTINCT_SALES_PERSONS_SQL = """
SELECT lower(rtrim(sales_person)) AS sales_person_key, min(sales_person) AS sales_person,
       count(*) AS n_customers
FROM buyers WHERE sales_person IS NOT NULL GROUP BY 1
"""

CHECK_INTEGRITY_SQL = """
WITH dup AS (
  SELECT 'duplicate_key:product_categories' AS rule,
         (SELECT count(*) FROM product_categories WHERE product_category_id IS NULL)
       + (SELECT count(*) FROM (SELECT product_category_id FROM product_categories
          WHERE product_category_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'duplicate_key:products',
         (SELECT count(*) FROM products WHERE product_id IS NULL)
       + (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL
          GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'duplicate_key:buyers',
         (SELECT count(*) FROM buyers WHERE customer_id IS NULL)
       + (SELECT count(*) FROM (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL
          GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'duplicate_key:street_addresses',
         (SELECT count(*) FROM street_addresses WHERE address_id IS NULL)
       + (SELECT count(*) FROM (SELECT address_id FROM street_addresses WHERE address_id IS NOT NULL
          GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'duplicate_key:order_headers',
         (SELECT count(*) FROM order_headers WHERE sales_order_id IS NULL)
       + (SELECT count(*) FROM (SELECT sales_order_id FROM order_headers WHERE sales_order_id IS NOT NULL
          GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'duplicate_key:order_lines',
         (SELECT count(*) FROM order_lines WHERE sales_order_detail_id IS NULL)
       + (SELECT count(*) FROM (SELECT sales_order_detail_id FROM order_lines
          WHERE sales_order_detail_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'duplicate_key:buyer_address_links',
         (SELECT count(*) FROM buyer_address_links WHERE customer_id IS NULL OR address_id IS NULL)
       + (SELECT count(*) FROM (SELECT customer_id, address_id FROM buyer_address_links
          WHERE customer_id IS NOT NULL AND address_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
),
orphan AS (
  SELECT 'orphan:buyer_address_links.customer_id' AS rule, count(*) AS violations FROM buyer_address_links t
   WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'orphan:buyer_address_links.address_id', count(*) FROM buyer_address_links
   WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM street_addresses WHERE address_id IS NOT NULL)
  UNION ALL SELECT 'orphan:order_headers.customer_id', count(*) FROM order_headers
   WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'orphan:order_headers.ship_to_address_id', count(*) FROM order_headers
   WHERE ship_to_address_id IS NOT NULL AND ship_to_address_id NOT IN (SELECT address_id FROM street_addresses WHERE address_id IS NOT NULL)
  UNION ALL SELECT 'orphan:order_headers.bill_to_address_id', count(*) FROM order_headers
   WHERE bill_to_address_id IS NOT NULL AND bill_to_address_id NOT IN (SELECT address_id FROM street_addresses WHERE address_id IS NOT NULL)
  UNION ALL SELECT 'orphan:order_lines.sales_order_id', count(*) FROM order_lines
   WHERE sales_order_id IS NOT NULL AND sales_order_id NOT IN (SELECT sales_order_id FROM order_headers WHERE sales_order_id IS NOT NULL)
  UNION ALL SELECT 'orphan:order_lines.product_id', count(*) FROM order_lines
   WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'orphan:products.product_category_id', count(*) FROM products
   WHERE product_category_id IS NOT NULL AND product_category_id NOT IN (SELECT product_category_id FROM product_categories WHERE product_category_id IS NOT NULL)
  UNION ALL SELECT 'orphan:product_categories.parent_product_category_id', count(*) FROM product_categories
   WHERE parent_product_category_id IS NOT NULL AND parent_product_category_id NOT IN (SELECT product_category_id FROM product_categories WHERE product_category_id IS NOT NULL)
)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM dup
UNION ALL SELECT rule, CAST(violations AS BIGINT) FROM orphan
"""
