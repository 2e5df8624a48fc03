"""Ready-made sampling, mutation and activity jobs over a folder of order-entry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.timeutil import ntz
from ledgerline.operators import activity, joins, keys, masking, mutations, sampling
from ledgerline.operators.changes import distinct_changes
from ledgerline.operators.quality import check_integrity, distinct_values
from ledgerline.plans.defaults import AS_OF, SEED, SHIP_CUTOFF
from ledgerline.sources.sinks import (run_folder, write_receipt,
                                      write_version)
from ledgerline.sources.tables import load
from ledgerline.streaming.runner import BatchTable


def sample_pending_fraction(spark: SparkSession, tables: str, percent: float = 50,
                            seed: int = SEED) -> DataFrame:
    """Each pending order kept with probability one half, repeatably."""
    headers = load(spark, tables, "order_headers")
    return sampling.sample_fraction(headers, "sales_order_id", percent, seed,
                                    where=F.col("status") == 1, tag="pending")


def sample_buyers_n(spark: SparkSession, tables: str, n: int = 20, seed: int = SEED) -> DataFrame:
    """Exactly twenty customers chosen uniformly, repeatably."""
    return sampling.sample_n(load(spark, tables, "buyers"), "customer_id", n, seed, tag="buyers")


def pick_address_per_buyer(spark: SparkSession, tables: str, n: int = 1,
                           seed: int = SEED) -> DataFrame:
    """One random linked address per customer."""
    links = load(spark, tables, "buyer_address_links")
    return sampling.sample_per_group(links, "customer_id", ["customer_id", "address_id"], n, seed,
                                     tag="address")


def assign_sales_person(spark: SparkSession, tables: str, seed: int = SEED) -> DataFrame:
    """One sales person per customer, drawn from the distinct existing values."""
    buyers = load(spark, tables, "buyers", ["customer_id", "sales_person"])
    pool = distinct_values(buyers, "sales_person", "_key", "_person").select(
        F.col("_person").alias("sales_person"))
    return joins.pick_from_pool(buyers.select("customer_id"), "customer_id", pool,
                                ["sales_person"], seed, "sales_person", required=False)


def assign_city_and_street(spark: SparkSession, tables: str, seed: int = SEED) -> DataFrame:
    """A synthetic street address per customer from the street and city pools."""
    return activity.assign_street_addresses(load(spark, tables, "buyers", ["customer_id"]), seed)


def choose_ship_address(spark: SparkSession, tables: str, seed: int = SEED) -> DataFrame:
    """Each order's ship-to address from its customer's links, else any address."""
    orders = load(spark, tables, "order_headers", ["sales_order_id", "customer_id"])
    addresses = load(spark, tables, "street_addresses", ["address_id"])
    if addresses.isEmpty():
        raise joins.EmptyPool("street_addresses is empty: there is no address to fall back on")
    return joins.lookup_with_fallback(orders, "sales_order_id", "customer_id",
                                      load(spark, tables, "buyer_address_links"), "address_id",
                                      addresses, "address_id", seed)


def split_orders_by_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Every order header flagged by whether it has lines."""
    return joins.in_key_set(load(spark, tables, "order_headers"),
                            load(spark, tables, "order_lines", ["sales_order_id"]),
                            "sales_order_id")


def expand_order_lines(spark: SparkSession, tables: str, lo: int = 1, hi: int = 5,
                       seed: int = SEED) -> DataFrame:
    """One to five numbered line slots per order."""
    orders = load(spark, tables, "order_headers", ["sales_order_id"])
    return joins.expand_children(orders, "sales_order_id", lo, hi, seed).select(
        "sales_order_id", F.col("line_number").cast("int"))


def assign_dense_keys(spark: SparkSession, tables: str, start_after: int = 0) -> DataFrame:
    """Dense new keys for order lines in modified-date, order, line order."""
    lines = load(spark, tables, "order_lines",
                 ["modified_date", "sales_order_id", "sales_order_detail_id"])
    return keys.assign_dense_keys(lines, ["modified_date", "sales_order_id", "sales_order_detail_id"],
                                  start_after).select("sales_order_detail_id", "new_id")


def update_orders_where(spark: SparkSession, tables: str, cutoff=SHIP_CUTOFF,
                        as_of=AS_OF) -> DataFrame:
    """Ship pending orders placed up to the cutoff, in one projection."""
    headers = load(spark, tables, "order_headers")
    t = ntz(as_of)
    cond = (F.col("status") == 1) & (F.col("order_date") <= ntz(cutoff))
    return mutations.update_where(headers, cond, {
        "status": F.lit(5), "ship_date": t,
        "revision_number": F.col("revision_number") + 1, "modified_date": t})


def update_buyers_from(spark: SparkSession, tables: str, as_of=AS_OF) -> DataFrame:
    """Phones from each customer's newest update_after in the customer feed."""
    feed = distinct_changes(load(spark, tables, "buyer_changes"), "customer_id")
    top = Window.partitionBy("customer_id").orderBy(F.col("_seq").desc())
    # Every distinct phone at a customer's highest _seq is kept, so two
    # different updates for one key reach update_from and are refused there.
    newest = (feed.where((F.col("_op") == "update_after") & F.col("customer_id").isNotNull())
              .withColumn("_rank", F.rank().over(top)).where(F.col("_rank") == 1)
              .select("customer_id", "phone"))
    return mutations.update_from(load(spark, tables, "buyers"), newest, "customer_id", ["phone"],
                                 as_of=as_of)


def delete_orders_cascade(spark: SparkSession, tables: str) -> DataFrame:
    """Delete orders with an unusual status or a feed delete, and their lines."""
    headers = load(spark, tables, "order_headers")
    lines = load(spark, tables, "order_lines")
    odd = headers.where(~F.col("status").isin(1, 5)).select("sales_order_id")
    deleted = (load(spark, tables, "order_changes", ["sales_order_id", "_op"])
               .where(F.col("_op") == "delete").select("sales_order_id"))
    kept, children = mutations.delete_cascade(headers, {"order_lines": lines}, "sales_order_id",
                                              odd.unionByName(deleted))
    out = run_folder(spark, "orders_cascade")
    write_version(children["order_lines"], f"{out}/order_lines")
    write_version(kept, f"{out}/order_headers")
    return spark.read.parquet(f"{out}/order_headers")


def mask_buyer_contacts(spark: SparkSession, tables: str, seed: int = SEED) -> DataFrame:
    """A shareable customer table: phones replaced, e-mails pseudonymised."""
    return masking.mask_contacts(load(spark, tables, "buyers"), seed)


def _tables(spark: SparkSession, tables: str, names) -> dict[str, DataFrame]:
    return {n: load(spark, tables, n) for n in names}


def generate_orders(spark: SparkSession, tables: str, n: int = 100, seed: int = SEED,
                    as_of=AS_OF, folder: str | None = None, run: int = 0) -> DataFrame:
    """New orders and lines, appended to the order tables, with a receipt; returns the new headers.

    ``folder`` holds what was appended to each table so far, a part for each
    run, and new keys follow on the largest of earlier runs. Repeating a run
    makes the same orders again, in place of its own part, and leaves another receipt.
    """
    t = _tables(spark, tables, ["buyers", "buyer_address_links", "street_addresses", "products",
                                "order_headers", "order_lines"])
    out = folder or run_folder(spark, "generate_orders")
    parts = {name: BatchTable(f"{out}/{name}", t[name].schema, "run") for name in ("order_headers", "order_lines")}
    for name, part in parts.items():
        t[name] = t[name].unionByName(part.read(spark).where(F.col("run") < run).drop("run"))
    made = activity.build_orders(spark, n, t["buyers"], t["buyer_address_links"],
                                 t["street_addresses"], t["products"], t["order_headers"],
                                 t["order_lines"], seed, as_of)
    for name, part in parts.items():
        part.write(made.tables[name], run)
    headers = parts["order_headers"].read(spark).where(F.col("run") == run).drop("run")
    write_receipt(spark, f"{out}/receipts", {"OrdersCreated": headers.count()}, as_of)
    return headers


def ship_pending_orders(spark: SparkSession, tables: str, seed: int = SEED, as_of=AS_OF,
                        percent: float = 50) -> DataFrame:
    """Ship about half of the pending orders; writes a new version and a receipt."""
    headers = load(spark, tables, "order_headers")
    shipped = activity.ship_orders(headers, seed, as_of, percent)
    out = run_folder(spark, "ship_orders")
    write_version(shipped, f"{out}/order_headers")
    write_receipt(spark, f"{out}/receipts",
                  {"OrdersShipped": activity.shipped_count(headers, seed, percent)}, as_of)
    return spark.read.parquet(f"{out}/order_headers")


def update_customer_phones(spark: SparkSession, tables: str, n: int = 20, seed: int = SEED,
                           as_of=AS_OF) -> DataFrame:
    """New synthetic phones for twenty random customers; writes a new version."""
    buyers = load(spark, tables, "buyers")
    updated = activity.replace_phones(buyers, n, seed, as_of)
    out = run_folder(spark, "update_phones")
    write_version(updated, f"{out}/buyers")
    distinct_ids = buyers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    write_receipt(spark, f"{out}/receipts", {"CustomersUpdated": min(n, distinct_ids.count())},
                  as_of)
    return spark.read.parquet(f"{out}/buyers")


def generate_customers(spark: SparkSession, tables: str, seed: int = SEED, as_of=AS_OF,
                       min_count: int = 10, max_count: int = 20,
                       domain: str = "example.com") -> DataFrame:
    """New customers with one address and link each; writes new table versions."""
    t = _tables(spark, tables, ["buyers", "street_addresses", "buyer_address_links"])
    made = activity.onboard_customers(spark, t["buyers"], t["street_addresses"],
                                      t["buyer_address_links"], seed, as_of, min_count, max_count,
                                      domain)
    out = run_folder(spark, "generate_customers")
    for name, df in made.tables.items():
        write_version(df, f"{out}/new_{name}")
    created = spark.read.parquet(f"{out}/new_buyers")
    write_receipt(spark, f"{out}/receipts", {"CustomersCreated": created.count()}, as_of)
    return created


def cancel_pending_orders(spark: SparkSession, tables: str, seed: int = SEED,
                          percent: float = 10, as_of=AS_OF) -> DataFrame:
    """Cancel about a tenth of the pending orders with their lines; writes new versions."""
    headers = load(spark, tables, "order_headers")
    lines = load(spark, tables, "order_lines")
    kept, kept_lines, chosen = activity.cancel_orders(headers, lines, seed, percent)
    out = run_folder(spark, "cancel_orders")
    write_version(kept_lines, f"{out}/order_lines")
    write_version(kept, f"{out}/order_headers")
    remaining = spark.read.parquet(f"{out}/order_headers")
    write_receipt(spark, f"{out}/receipts",
                  {"OrdersCancelled": headers.count() - remaining.count()}, as_of)
    return remaining


def simulation_cycle(spark: SparkSession, tables: str, seed: int = SEED,
                     as_of=AS_OF) -> DataFrame:
    """One activity cycle; writes new versions of all tables and returns the receipts."""
    t = _tables(spark, tables, ["buyers", "street_addresses", "buyer_address_links", "products",
                                "order_headers", "order_lines"])
    out = run_folder(spark, "cycle")
    result = activity.run_cycle(spark, t, seed, as_of, work=f"{out}/steps")
    for name in ("buyers", "street_addresses", "buyer_address_links", "order_headers",
                 "order_lines"):
        write_version(result.tables[name], f"{out}/{name}")
    return write_receipt(spark, f"{out}/receipts", result.receipt, as_of)


def bulk_generate_dataset(spark: SparkSession, tables: str, seed: int = SEED,
                          as_of=AS_OF) -> DataFrame:
    """Generate as many customers and orders as the given tables hold, with valid keys.

    Returns the row count of every generated table next to its integrity
    violations, which must all be zero.
    """
    customers = load(spark, tables, "buyers", ["customer_id"]).count()
    orders = load(spark, tables, "order_headers", ["sales_order_id"]).count()
    products = load(spark, tables, "products")
    made = activity.bulk_generate(spark, products, customers, orders, seed, as_of)
    out = run_folder(spark, "bulk")
    for name, df in made.tables.items():
        write_version(df, f"{out}/{name}")
    written = {name: spark.read.parquet(f"{out}/{name}") for name in made.tables}
    written["products"] = products
    written["product_categories"] = load(spark, tables, "product_categories")
    checks = check_integrity(written)
    counts = None
    for name in made.tables:
        c = written[name].agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(f"rows:{name}").alias("rule"), "violations")
        counts = c if counts is None else counts.unionByName(c)
    return counts.unionByName(checks)


# DuckDB statements that state the same results as the ready-made jobs above
# with their default parameters, used as test oracles. Seeded draws are
# reproduced with the same md5 expression.
def _draw_sql(seed: int, tag: str, *keys: str) -> str:
    parts = ", ".join([f"'{seed}'", f"'{tag}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"CAST(('0x' || substr(md5(concat_ws('|', {parts})), 1, 15)) AS BIGINT)"


_HALF = 1 << 59  # draw threshold of a 50% chance

SAMPLE_PENDING_FRACTION_SQL = f"""
SELECT * FROM order_headers
WHERE status = 1 AND {_draw_sql(SEED, "pending", "sales_order_id")} < {_HALF}
"""

SAMPLE_BUYERS_N_SQL = f"""
SELECT * FROM buyers
ORDER BY {_draw_sql(SEED, "buyers", "customer_id")}, customer_id NULLS FIRST
LIMIT 20
"""

PICK_ADDRESS_PER_BUYER_SQL = f"""
SELECT customer_id, address_id, address_type, modified_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY {_draw_sql(SEED, "address", "customer_id", "address_id")},
             customer_id NULLS FIRST, address_id NULLS FIRST) AS rn
  FROM buyer_address_links) WHERE rn = 1
"""

EXPAND_ORDER_LINES_SQL = f"""
SELECT sales_order_id, CAST(unnest(generate_series(1, 1 + {_draw_sql(SEED, "children", "sales_order_id")} % 5))
                            AS INTEGER) AS line_number
FROM order_headers
"""

MASK_BUYER_CONTACTS_SQL = f"""
SELECT customer_id, name_style, title, first_name, middle_name, last_name, company_name,
       sales_person,
       CASE WHEN email_address IS NULL THEN NULL
            ELSE sha256(lower(regexp_replace(email_address, '^\\s+|\\s+$', '', 'g'))) || '@masked.invalid'
       END AS email_address,
       ['415', '650', '510', '408', '925', '707', '831', '209'][
           1 + {_draw_sql(SEED, "mask_phone:area", "customer_id")} % 8]
       || '-' || lpad(CAST({_draw_sql(SEED, "mask_phone:mid", "customer_id")} % 1000 AS VARCHAR), 3, '0')
       || '-' || lpad(CAST({_draw_sql(SEED, "mask_phone:last", "customer_id")} % 10000 AS VARCHAR), 4, '0')
       AS phone,
       modified_date
FROM buyers
"""

SPLIT_ORDERS_BY_KEYS_SQL = """
SELECT h.*, EXISTS (SELECT 1 FROM order_lines l WHERE l.sales_order_id = h.sales_order_id) AS in_set
FROM order_headers h
"""

UPDATE_ORDERS_WHERE_SQL = """
WITH m AS (SELECT *, coalesce(status = 1 AND order_date <= TIMESTAMP '2024-12-20 00:00:00', false) AS hit
           FROM order_headers)
SELECT sales_order_id,
       CASE WHEN hit THEN revision_number + 1 ELSE revision_number END AS revision_number,
       order_date, due_date,
       CASE WHEN hit THEN TIMESTAMP '2025-01-01 00:00:00' ELSE ship_date END AS ship_date,
       CASE WHEN hit THEN 5 ELSE status END AS status,
       online_order_flag, purchase_order_number, account_number, customer_id, ship_to_address_id,
       bill_to_address_id, ship_method, credit_card_approval_code, sub_total, tax_amt, freight, comment,
       CASE WHEN hit THEN TIMESTAMP '2025-01-01 00:00:00' ELSE modified_date END AS modified_date
FROM m
"""

DELETE_ORDERS_CASCADE_SQL = """
WITH k AS (
  SELECT sales_order_id FROM order_headers WHERE status NOT IN (1, 5) AND sales_order_id IS NOT NULL
  UNION SELECT sales_order_id FROM order_changes WHERE _op = 'delete' AND sales_order_id IS NOT NULL)
SELECT * FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.sales_order_id = h.sales_order_id)
"""

ASSIGN_SALES_PERSON_SQL = f"""
WITH pool AS (SELECT min(sales_person) AS sp FROM buyers WHERE sales_person IS NOT NULL
              GROUP BY lower(rtrim(sales_person))),
numbered AS (SELECT sp, row_number() OVER (ORDER BY sp) - 1 AS idx FROM pool),
size AS (SELECT count(*) AS m FROM pool)
SELECT b.customer_id, n.sp AS sales_person
FROM buyers b CROSS JOIN size
LEFT JOIN numbered n ON size.m > 0 AND n.idx = {_draw_sql(SEED, "sales_person", "b.customer_id")} % size.m
"""

CHOOSE_SHIP_ADDRESS_SQL = f"""
WITH links AS (
  SELECT customer_id, address_id,
         row_number() OVER (PARTITION BY customer_id ORDER BY address_id NULLS FIRST) - 1 AS idx,
         count(*) OVER (PARTITION BY customer_id) AS n
  FROM buyer_address_links WHERE customer_id IS NOT NULL),
counts AS (SELECT DISTINCT customer_id, n FROM links),
pool AS (SELECT address_id, row_number() OVER (ORDER BY address_id NULLS FIRST) - 1 AS idx
         FROM street_addresses),
size AS (SELECT count(*) AS m FROM pool),
o AS (SELECT h.sales_order_id, h.customer_id, c.n FROM order_headers h
      LEFT JOIN counts c ON c.customer_id = h.customer_id)
SELECT o.sales_order_id, o.customer_id, l.address_id, false AS from_fallback
FROM o JOIN links l ON l.customer_id = o.customer_id
 AND l.idx = {_draw_sql(SEED, "link", "o.sales_order_id")} % o.n
WHERE o.n IS NOT NULL
UNION ALL
SELECT o.sales_order_id, o.customer_id, p.address_id, true
FROM o CROSS JOIN size
JOIN pool p ON p.idx = {_draw_sql(SEED, "link:fallback", "o.sales_order_id")} % size.m
WHERE o.n IS NULL
"""

_HEADER_SELECT = ("sales_order_id, revision_number, order_date, due_date, ship_date, status, "
                  "online_order_flag, purchase_order_number, account_number, customer_id, "
                  "ship_to_address_id, bill_to_address_id, ship_method, credit_card_approval_code, "
                  "sub_total, tax_amt, freight, comment, modified_date")

SHIP_PENDING_ORDERS_SQL = f"""
WITH m AS (SELECT *, coalesce(status = 1 AND {_draw_sql(SEED, "ship", "sales_order_id")} < {_HALF}, false)
                    AS hit FROM order_headers)
SELECT sales_order_id,
       CASE WHEN hit THEN revision_number + 1 ELSE revision_number END AS revision_number,
       order_date, due_date,
       CASE WHEN hit THEN TIMESTAMP '2025-01-01 00:00:00' ELSE ship_date END AS ship_date,
       CASE WHEN hit THEN 5 ELSE status END AS status,
       online_order_flag, purchase_order_number, account_number, customer_id, ship_to_address_id,
       bill_to_address_id, ship_method, credit_card_approval_code, sub_total, tax_amt, freight, comment,
       CASE WHEN hit THEN TIMESTAMP '2025-01-01 00:00:00' ELSE modified_date END AS modified_date
FROM m
"""

CANCEL_PENDING_ORDERS_SQL = f"""
WITH chosen AS (
  SELECT sales_order_id FROM order_headers
  WHERE status = 1 AND {_draw_sql(SEED, "cancel", "sales_order_id")} < {int(round(0.1 * (1 << 60)))})
SELECT {_HEADER_SELECT} FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.sales_order_id = h.sales_order_id)
"""

_BUYER_SELECT_PHONE = ("customer_id, name_style, title, first_name, middle_name, last_name, "
                       "company_name, sales_person, email_address, {phone} AS phone, "
                       "password_hash, password_salt, {stamp} AS modified_date")

UPDATE_CUSTOMER_PHONES_SQL = f"""
WITH chosen AS (
  SELECT customer_id FROM (SELECT DISTINCT customer_id FROM buyers WHERE customer_id IS NOT NULL)
  ORDER BY {_draw_sql(SEED, "phones", "customer_id")}, customer_id LIMIT 20),
b AS (SELECT *, customer_id IN (SELECT customer_id FROM chosen) AS hit FROM buyers)
SELECT {_BUYER_SELECT_PHONE.format(
    phone="CASE WHEN hit THEN ['415', '650', '510', '408', '925', '707', '831', '209']["
          f"1 + {_draw_sql(SEED, 'phones:new:area', 'customer_id')} % 8] || '-' || "
          f"lpad(CAST({_draw_sql(SEED, 'phones:new:mid', 'customer_id')} % 1000 AS VARCHAR), 3, '0') "
          f"|| '-' || lpad(CAST({_draw_sql(SEED, 'phones:new:last', 'customer_id')} % 10000 AS VARCHAR), "
          "4, '0') ELSE phone END",
    stamp="CASE WHEN hit THEN TIMESTAMP '2025-01-01 00:00:00' ELSE modified_date END")}
FROM b
"""

UPDATE_BUYERS_FROM_SQL = f"""
WITH f AS (SELECT DISTINCT ON (customer_id, _seq, _op) * FROM buyer_changes
           WHERE _op = 'update_after' AND customer_id IS NOT NULL),
top AS (SELECT DISTINCT customer_id, phone FROM (
          SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY _seq DESC) AS rk FROM f)
        WHERE rk = 1),
b AS (SELECT b.*, t.phone AS new_phone, t.customer_id IS NOT NULL AS hit
      FROM buyers b LEFT JOIN top t ON t.customer_id = b.customer_id)
SELECT {_BUYER_SELECT_PHONE.format(
    phone="CASE WHEN hit THEN new_phone ELSE phone END",
    stamp="CASE WHEN hit THEN TIMESTAMP '2025-01-01 00:00:00' ELSE modified_date END")}
FROM b
"""

ASSIGN_DENSE_KEYS_SQL = """
SELECT sales_order_detail_id,
       row_number() OVER (ORDER BY modified_date NULLS FIRST, sales_order_id NULLS FIRST,
                                   sales_order_detail_id NULLS FIRST) AS new_id
FROM order_lines
"""

ASSIGN_CITY_AND_STREET_SQL = f"""
WITH c AS (SELECT customer_id,
                  [{", ".join(f"'{s}'" for s in activity.STREETS)}][
                      1 + {_draw_sql(SEED, "address:street", "customer_id")} % {len(activity.STREETS)}] AS street,
                  [{", ".join(f"{{'city': '{c}', 'state': '{st}', 'zip': '{z}'}}" for c, st, z in activity.CITIES)}][
                      1 + {_draw_sql(SEED, "address:city", "customer_id")} % {len(activity.CITIES)}] AS place,
                  100 + {_draw_sql(SEED, "address:house", "customer_id")} % 9900 AS house
           FROM buyers)
SELECT customer_id, CAST(house AS VARCHAR) || ' ' || street AS address_line1, place.city AS city,
       place.state AS state_province, place.zip AS postal_code, 'United States' AS country_region
FROM c
"""
