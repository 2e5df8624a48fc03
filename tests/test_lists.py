"""Imports and decisions from the user's own lists, incremental loads and lifetime value, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.reports import customer_lifetime_value
from ledgerline.plans import lists, loading
from ledgerline.sources.tables import load

AS_OF = dt.datetime(2025, 1, 1)


def test_import_orders_prices_accepted_requests_and_names_the_first_fault(spark, sf, scratch):
    t = {n: load(spark, sf, n) for n in ("buyers", "street_addresses", "products", "order_headers", "order_lines")}
    buyer, address = t["buyers"].first()["customer_id"], t["street_addresses"].first()["address_id"]
    good = t["products"].where("list_price > 0").orderBy("product_id").first()
    free = t["products"].where("list_price = 0").first()["product_id"]
    requests = spark.createDataFrame(
        [(1, buyer, address, "own van"), (2, -1, -1, None), (3, buyer, -1, None), (4, buyer, address, None),
         (5, buyer, address, None), (6, buyer, address, None)],
        "request_id long, customer_id long, ship_to_address_id long, ship_method string")
    items = spark.createDataFrame(
        [(1, good["product_id"], 2, Decimal("0.1")), (1, good["product_id"], 1, Decimal(0)), (5, free, 1, Decimal(0)),
         (6, good["product_id"], 1, Decimal(0))],
        "request_id long, product_id long, order_qty int, unit_price_discount decimal(5,4)")
    got = {r["request_id"]: r for r in lists.import_orders(requests, items, t, as_of=AS_OF, out=scratch).collect()}
    assert [got[i]["rejected"] for i in range(1, 7)] == [
        None, "unknown_customer", "unknown_address", "no_items", "unsellable_product", None]
    assert got[1]["sub_total"] == (good["list_price"] * Decimal("2.8")).quantize(Decimal("0.0001"))
    assert got[1]["ship_method"] == "own van" and got[6]["ship_method"] is None and got[4]["items"] == 0
    assert abs(got[1]["sales_order_id"] - got[6]["sales_order_id"]) == 1
    headers = spark.read.parquet(f"{scratch}/new_order_headers")
    assert headers.where("status = 1 and bill_to_address_id = ship_to_address_id").count() == 2
    assert spark.read.parquet(f"{scratch}/new_order_lines").join(headers, "sales_order_id", "left_semi").count() == 3
    assert spark.read.parquet(f"{scratch}/rejected_requests").count() == 4


def test_import_customers_keeps_what_entries_supply(spark, sf, scratch):
    t = {n: load(spark, sf, n) for n in ("buyers", "street_addresses")}
    entries = spark.createDataFrame([(1, " Zoë ", None), (2, " Zoë ", None), (3, None, "x@example.com")],
                                    "entry int, first_name string, email_address string")
    got = lists.import_customers(entries, t, ["entry"], as_of=AS_OF, out=scratch).orderBy("entry").collect()
    last = t["buyers"].agg(F.max("customer_id")).first()[0]
    assert [r["customer_id"] for r in got] == [last + 1, last + 2, last + 3]
    made = spark.read.parquet(f"{scratch}/new_buyers").orderBy("customer_id").collect()
    assert [(r["first_name"], r["email_address"]) for r in made] == [(" Zoë ", None), (" Zoë ", None), (None, "x@example.com")]
    assert all(r["last_name"] and r["phone"] for r in made)
    assert spark.read.parquet(f"{scratch}/new_buyer_address_links").where("address_type = 'Main Office'").count() == 3


def test_settling_again_changes_nothing(spark, sf, scratch):
    headers, lines = load(spark, sf, "order_headers_earlier"), load(spark, sf, "order_lines")
    pending = [r[0] for r in headers.where("status = 1").orderBy("sales_order_id").select("sales_order_id").take(2)]
    done = headers.where("status = 5").first()["sales_order_id"]
    wanted = spark.createDataFrame([(pending[0], "ship"), (pending[0], "ship"), (pending[1], "cancel"), (done, "cancel"),
                                    (-5, "ship")], "sales_order_id long, decision string")
    got = {r["sales_order_id"]: r["outcome"] for r in
           lists.settle_orders(headers, lines, wanted, AS_OF, f"{scratch}/1").collect()}
    assert got == {pending[0]: "shipped", pending[1]: "cancelled", done: "not_pending", -5: "unknown"}
    first = [spark.read.parquet(f"{scratch}/1/{n}") for n in ("order_headers", "order_lines")]
    assert first[0].count() == headers.count() - 1
    assert first[1].where(F.col("sales_order_id") == pending[1]).count() == 0
    lists.settle_orders(*first, wanted, dt.datetime(2026, 1, 1), f"{scratch}/2")
    for before, name in zip(first, ("order_headers", "order_lines")):
        after = spark.read.parquet(f"{scratch}/2/{name}")
        assert after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty()
    both = spark.createDataFrame([(1, "ship"), (1, "cancel")], "sales_order_id long, decision string")
    with pytest.raises(ValueError):
        lists.settle_orders(headers, lines, both, AS_OF)


def test_load_continues_from_stored_marks(spark, sf, scratch):
    first, last = dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1)
    assert loading.continue_incremental_load(spark, sf, [first], scratch).count() == 7
    runs = loading.continue_incremental_load(spark, sf, [first, last], scratch)
    assert runs.count() == 14
    by_run = {r["run"]: r for r in runs.where("table_name = 'order_lines'").collect()}
    assert by_run[1]["since"] is None and by_run[2]["since"] == by_run[1]["mark"]
    source = load(spark, sf, "order_lines").where(F.col("modified_date") <= F.lit(last))
    loaded = spark.read.parquet(f"{scratch}/rows/order_lines").select(*source.columns)
    assert loaded.exceptAll(source).isEmpty() and source.exceptAll(loaded).isEmpty()


def test_lifetime_value_accumulates_by_month(spark):
    headers = spark.createDataFrame(
        [(1, 7, dt.datetime(2024, 1, 5)), (2, 7, dt.datetime(2024, 1, 9)), (3, 7, dt.datetime(2024, 3, 1))],
        "sales_order_id long, customer_id long, order_date timestamp_ntz")
    lines = spark.createDataFrame(
        [(1, 2, Decimal("1.5"), Decimal("0.1")), (3, 1, Decimal(4), Decimal(0)), (9, 1, Decimal(4), Decimal(0))],
        "sales_order_id long, order_qty short, unit_price decimal(19,4), unit_price_discount decimal(5,4)")
    got = [tuple(r)[1:6] for r in customer_lifetime_value(headers, lines).orderBy("order_month").collect()]
    assert got == [(dt.date(2024, 1, 1), 2, Decimal("2.7"), 2, Decimal("2.7")),
                   (dt.date(2024, 3, 1), 1, Decimal(4), 3, Decimal("6.7"))]
