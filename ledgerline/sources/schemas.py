"""Declared schemas of the order-entry tables and their change feeds.

Files enforce no schema, key or constraint, so every read states the schema
it expects (see :mod:`ledgerline.sources.tables`). Money is
``decimal(19,4)``, rates ``decimal(5,4)``, table datetimes are
``timestamp_ntz`` (UTC wall clock) and the feed's commit time ``_ts`` is a
``timestamp`` (UTC instant).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
RATE = T.DecimalType(5, 4)
NTZ = T.TimestampNTZType()


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


PRODUCT_CATEGORIES = T.StructType([
    _f("product_category_id", T.LongType()),
    _f("parent_product_category_id", T.LongType()),
    _f("name", T.StringType()),
    _f("modified_date", NTZ),
])

PRODUCTS = T.StructType([
    _f("product_id", T.LongType()),
    _f("name", T.StringType()),
    _f("product_number", T.StringType()),
    _f("color", T.StringType()),
    _f("standard_cost", MONEY),
    _f("list_price", MONEY),
    _f("size", T.StringType()),
    _f("weight", T.DecimalType(8, 2)),
    _f("product_category_id", T.LongType()),
    _f("sell_start_date", NTZ),
    _f("sell_end_date", NTZ),
    _f("discontinued_date", NTZ),
    _f("modified_date", NTZ),
])

BUYERS = T.StructType([
    _f("customer_id", T.LongType()),
    _f("name_style", T.BooleanType()),
    _f("title", T.StringType()),
    _f("first_name", T.StringType()),
    _f("middle_name", T.StringType()),
    _f("last_name", T.StringType()),
    _f("company_name", T.StringType()),
    _f("sales_person", T.StringType()),
    _f("email_address", T.StringType()),
    _f("phone", T.StringType()),
    _f("password_hash", T.StringType()),
    _f("password_salt", T.StringType()),
    _f("modified_date", NTZ),
])

STREET_ADDRESSES = T.StructType([
    _f("address_id", T.LongType()),
    _f("address_line1", T.StringType()),
    _f("address_line2", T.StringType()),
    _f("city", T.StringType()),
    _f("state_province", T.StringType()),
    _f("country_region", T.StringType()),
    _f("postal_code", T.StringType()),
    _f("modified_date", NTZ),
])

BUYER_ADDRESS_LINKS = T.StructType([
    _f("customer_id", T.LongType()),
    _f("address_id", T.LongType()),
    _f("address_type", T.StringType()),
    _f("modified_date", NTZ),
])

ORDER_HEADERS = T.StructType([
    _f("sales_order_id", T.LongType()),
    _f("revision_number", T.IntegerType()),
    _f("order_date", NTZ),
    _f("due_date", NTZ),
    _f("ship_date", NTZ),
    _f("status", T.IntegerType()),
    _f("online_order_flag", T.BooleanType()),
    _f("purchase_order_number", T.StringType()),
    _f("account_number", T.StringType()),
    _f("customer_id", T.LongType()),
    _f("ship_to_address_id", T.LongType()),
    _f("bill_to_address_id", T.LongType()),
    _f("ship_method", T.StringType()),
    _f("credit_card_approval_code", T.StringType()),
    _f("sub_total", MONEY),
    _f("tax_amt", MONEY),
    _f("freight", MONEY),
    _f("comment", T.StringType()),
    _f("modified_date", NTZ),
])

ORDER_LINES = T.StructType([
    _f("sales_order_detail_id", T.LongType()),
    _f("sales_order_id", T.LongType()),
    _f("order_qty", T.ShortType()),
    _f("product_id", T.LongType()),
    _f("unit_price", MONEY),
    _f("unit_price_discount", RATE),
    _f("modified_date", NTZ),
])

FEED_COLUMNS = T.StructType([
    _f("_op", T.StringType()),
    _f("_seq", T.LongType()),
    _f("_ts", T.TimestampType()),
])


def feed_schema(table: T.StructType) -> T.StructType:
    """A table's columns followed by ``_op``, ``_seq`` and ``_ts``."""
    return T.StructType(list(table.fields) + list(FEED_COLUMNS.fields))


ORDER_CHANGES = feed_schema(ORDER_HEADERS)
BUYER_CHANGES = feed_schema(BUYERS)

# Feed operations and the sign each row carries when counts are maintained by summing.
OP_INSERT = "insert"
OP_UPDATE_BEFORE = "update_before"
OP_UPDATE_AFTER = "update_after"
OP_DELETE = "delete"
FEED_OPS = (OP_INSERT, OP_UPDATE_BEFORE, OP_UPDATE_AFTER, OP_DELETE)

TABLES: dict[str, T.StructType] = {
    "product_categories": PRODUCT_CATEGORIES,
    "products": PRODUCTS,
    "buyers": BUYERS,
    "street_addresses": STREET_ADDRESSES,
    "buyer_address_links": BUYER_ADDRESS_LINKS,
    "order_headers": ORDER_HEADERS,
    "order_headers_earlier": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "order_changes": ORDER_CHANGES,
    "buyer_changes": BUYER_CHANGES,
}

KEYS: dict[str, tuple[str, ...]] = {
    "product_categories": ("product_category_id",),
    "products": ("product_id",),
    "buyers": ("customer_id",),
    "street_addresses": ("address_id",),
    "buyer_address_links": ("customer_id", "address_id"),
    "order_headers": ("sales_order_id",),
    "order_headers_earlier": ("sales_order_id",),
    "order_lines": ("sales_order_detail_id",),
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
