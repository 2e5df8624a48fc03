"""Products bought together, against pairs counted one by one."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from ledgerline.operators.baskets import bought_together


@pytest.mark.parametrize("block", [3, 100])
def test_pairs_equal_brute_force_with_a_very_large_order(spark, block):
    rng = random.Random(1)
    lines = [(rng.randrange(60), rng.randrange(12)) for _ in range(300)] + [(99, p) for p in range(25)] * 2
    lines += [(None, 1), (100, None), (101, 5), (101, None)]
    orders = {}
    for order, product in lines:
        if order is not None:
            orders.setdefault(order, set()).update([] if product is None else [product])
    alone = Counter(p for items in orders.values() for p in items)
    pairs = Counter(pair for items in orders.values() for pair in combinations(sorted(items), 2))
    got = {(r.product_a, r.product_b): r for r in bought_together(
        spark.createDataFrame(lines, "sales_order_id long, product_id long"), block).collect()}
    assert got.keys() == pairs.keys()
    for (a, b), n in pairs.items():
        row = got[a, b]
        assert (row.orders_together, row.orders_a, row.orders_b) == (n, alone[a], alone[b])
        assert row.lift == pytest.approx(n * len(orders) / (alone[a] * alone[b]))


def test_no_lines_have_no_pairs(spark):
    assert bought_together(spark.createDataFrame([], "sales_order_id long, product_id long")).count() == 0
