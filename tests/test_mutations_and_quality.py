"""Keyed updates, deletes, appends and data-quality checks on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import mutations, quality
from ledgerline.sources.tables import SchemaMismatch, load, read_table
from ledgerline.sources import schemas

AS_OF = dt.datetime(2025, 1, 1)


def test_update_where_sees_old_values_and_null_means_no_match(spark):
    df = spark.createDataFrame([(1, 1, 0), (2, None, 0), (3, 5, 2)], "k long, status int, rev int")
    out = mutations.update_where(df, F.col("status") == 1,
                                 {"status": F.lit(5), "rev": F.col("rev") + F.col("status")})
    assert sorted(tuple(r) for r in out.collect()) == [(1, 5, 1), (2, None, 0), (3, 5, 2)]


def test_update_from_can_set_null_and_stamps_only_matches(spark):
    # made-up phone values for the test
    df = spark.createDataFrame([(1, "555", dt.datetime(2024, 1, 1)), (2, "666", dt.datetime(2024, 1, 2))],
                               "k long, phone string, modified_date timestamp_ntz")
    upd = spark.createDataFrame([(1, None), (9, "x")], "k long, phone string")
    out = {r.k: r for r in mutations.update_from(df, upd, "k", ["phone"], AS_OF).collect()}
    assert out[1].phone is None and out[1].modified_date == AS_OF
    assert out[2].phone == "666" and out[2].modified_date == dt.datetime(2024, 1, 2)
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "k long, phone string")
    with pytest.raises(mutations.DuplicateUpdateKey):
        mutations.update_from(df, dup, "k", ["phone"], AS_OF)


def test_delete_cascade_uses_one_key_set(spark):
    parents = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    kids = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (3, 30)], "k long, c long")
    keys = spark.createDataFrame([(1,), (1,), (None,)], "k long")
    kept, children = mutations.delete_cascade(parents, {"kids": kids}, "k", keys)
    assert sorted(r.k for r in kept.collect()) == [2, 3]
    assert sorted(r.c for r in children["kids"].collect()) == [20, 30]


def test_append_rows_fills_defaults_and_stamps(spark, sf):
    target = load(spark, sf, "order_headers").limit(0)
    rows = spark.createDataFrame([(77, None), (78, "EXPRESS")], "sales_order_id long, ship_method string")
    out = mutations.append_rows(target, rows, {"status": 1, "revision_number": 0}, AS_OF).collect()
    assert [r.status for r in out] == [1, 1]
    assert out[0].ship_method is None and out[1].ship_method == "EXPRESS"
    assert all(r.modified_date == AS_OF and r.comment is None for r in out)


def test_distinct_values_fold_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("Ab",), ("ab ",), ("AB",), ("áb",), (None,)], "sales_person string")
    got = {r.k: r.n for r in quality.distinct_values(df, "sales_person", "k", "v", "n").collect()}
    assert got == {"ab": 3, "áb": 1}


def test_duplicate_emails_ignore_case_and_spaces(spark):
    # made-up addresses for the test
    df = spark.createDataFrame([(1, "A@x.org "), (2, " a@X.org"), (3, "b@x.org"), (3, "B@x.org"),
                                (4, None), (5, "  ")], "customer_id long, email_address string")
    got = [(r.email_key, r.n_customers, r.customer_ids) for r in quality.duplicate_emails(df).collect()]
    assert got == [("a@x.org", 2, [1, 2])]


def test_integrity_counts_duplicates_nulls_and_orphans(spark):
    rows = {
        "product_categories": ("product_category_id long, parent_product_category_id long", [(1, None), (2, 1), (3, 8)]),
        "products": ("product_id long, product_category_id long", []),
        "buyers": ("customer_id long", [(7,)]),
        "street_addresses": ("address_id long", [(5,), (5,)]),
        "order_headers": ("sales_order_id long, customer_id long, ship_to_address_id long, bill_to_address_id long",
                          [(1, 9, 5, 5), (1, 9, 5, 6), (None, 9, 5, None), (2, None, 5, 5), (3, 7, 5, 5)]),
        "order_lines": ("sales_order_detail_id long, sales_order_id long, product_id long", [(1, 1, 4), (2, None, 4)]),
        "buyer_address_links": ("customer_id long, address_id long", [(7, 5), (7, 5), (7, None), (None, 5), (7, 6)]),
    }
    got = {r.rule: r.violations for r in quality.check_integrity(
        {name: spark.createDataFrame(data, schema) for name, (schema, data) in rows.items()}).collect()}
    assert len(got) == 16
    assert {rule: n for rule, n in got.items() if n} == {
        "duplicate_key:street_addresses": 1, "duplicate_key:order_headers": 2, "duplicate_key:buyer_address_links": 3,
        "orphan:order_headers.customer_id": 3, "orphan:order_headers.bill_to_address_id": 1,
        "orphan:order_lines.product_id": 2, "orphan:buyer_address_links.address_id": 1,
        "orphan:product_categories.parent_product_category_id": 1}


def test_validate_lines_first_failing_reason(spark, sf):
    headers = load(spark, sf, "order_headers")
    products = load(spark, sf, "products")
    lines = load(spark, sf, "order_lines")
    checked = quality.validate_order_lines(lines, headers, products)
    assert checked.count() == lines.count()
    bad = checked.where(F.col("reject_reason") == "bad_quantity")
    assert bad.where(F.col("order_qty") > 0).count() == 0


def test_read_table_fails_clearly_on_wrong_types(spark, sf, scratch):
    wrong = spark.createDataFrame([(1, "x")], "product_id string, name string")
    wrong.write.parquet(f"{scratch}/products.parquet")
    with pytest.raises(SchemaMismatch, match="product_id"):
        read_table(spark, f"{scratch}/products.parquet", schemas.PRODUCTS, ["product_id", "name"])
    with pytest.raises(SchemaMismatch, match="list_price"):
        read_table(spark, f"{scratch}/products.parquet", schemas.PRODUCTS)
