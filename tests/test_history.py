"""Field changes and empty sales, on rows small enough to work out by hand."""

from __future__ import annotations

from ledgerline.operators.history import audit_trail
from ledgerline.operators.sales import sales_cube


def test_audit_trail_uses_own_image_then_newest_earlier_one(spark):
    rows = [(1, "insert", 1, "a", 1.0), (1, "update_before", 2, "b", 1.0), (1, "update_after", 2, "B", 1.0),
            (1, "update_after", 2, "B", 1.0), (1, "update_after", 5, None, 2.5), (1, "update_after", 6, None, 2.5),
            (1, "delete", 7, None, 2.5), (2, "update_after", 4, "x", 0.0), (3, "insert", 1, "n", 0.0)]
    feed = spark.createDataFrame(rows, "id long, _op string, _seq long, name string, amount double").selectExpr(
        "id", "_op", "_seq", "name", "cast(amount as decimal(19,4)) amount", "timestamp_seconds(_seq) _ts")
    got = sorted(tuple(r)[:5] for r in audit_trail(feed, "id", ["name", "amount"]).collect())
    assert got == [(1, 2, "name", "b", "B"), (1, 5, "amount", "1.0000", "2.5000"), (1, 5, "name", "B", None)]


def test_no_sales_give_a_grand_total_of_zero(spark):
    fact = spark.createDataFrame([], "sales_order_id long, order_day date, root_category_id long, ship_country string,"
                                     " order_qty short, line_amount decimal(19,4)")
    row, = sales_cube(fact).collect()
    assert tuple(row) == (False, False, False, None, None, None, 0, 0, 0, 0)
