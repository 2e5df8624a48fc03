"""Seeded sampling and dense keys: exact counts, bounds and partition independence."""

from __future__ import annotations

import math
from pyspark.sql import functions as F

from ledgerline.functions.draws import draw
from ledgerline.operators.sampling import sample_fraction, sample_n, sample_per_group
from ledgerline.sources.tables import load


def _ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_draw_matches_documented_values(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "k long")
    got = [r[0] for r in df.select(draw(42, "ship", ["k"])).orderBy("k").collect()]
    assert got == [49012290315231936, 924779953798753017, 504223096896600039]


def test_sample_n_exact_and_partition_independent(spark, sf):
    buyers = load(spark, sf, "buyers")
    total = buyers.count()
    a = _ids(sample_n(buyers, "customer_id", 37, seed=7), "customer_id")
    b = _ids(sample_n(buyers.repartition(13), "customer_id", 37, seed=7), "customer_id")
    assert len(a) == 37 and a == b
    assert _ids(sample_n(buyers, "customer_id", 37, seed=8), "customer_id") != a
    assert sample_n(buyers, "customer_id", total + 5, seed=7).count() == total
    assert sample_n(buyers, "customer_id", 0, seed=7).count() == 0


def test_sample_n_small_input(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    assert _ids(sample_n(df, "k", 20, seed=1), "k") == [1, 2, 3]


def test_sample_n_is_the_n_smallest_draws(spark, sf):
    buyers = load(spark, sf, "buyers")
    brute = (buyers.withColumn("_d", draw(3, "buyers", ["customer_id"]))
             .orderBy("_d", "customer_id").limit(50))
    assert _ids(sample_n(buyers, "customer_id", 50, seed=3, tag="buyers"), "customer_id") == \
        _ids(brute, "customer_id")


def test_sample_fraction_within_binomial_bounds(spark, sf):
    headers = load(spark, sf, "order_headers")
    n = headers.where(F.col("status") == 5).count()
    got = sample_fraction(headers, "sales_order_id", 30, seed=1, where=F.col("status") == 5)
    k = got.count()
    assert abs(k - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7)
    assert got.where(F.col("status") != 5).count() == 0
    again = sample_fraction(headers.repartition(11), "sales_order_id", 30, seed=1,
                            where=F.col("status") == 5)
    assert _ids(got, "sales_order_id") == _ids(again, "sales_order_id")


def test_sample_per_group_takes_min_n(spark):
    # made-up links: customer 1 has three, customer 2 one, and a null customer two
    links = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 20), (None, 30), (None, 31)],
                                  "customer_id long, address_id long")
    got = sample_per_group(links, "customer_id", ["customer_id", "address_id"], 2, seed=5)
    counts = {r[0]: r[1] for r in got.groupBy("customer_id").count().collect()}
    assert counts == {1: 2, 2: 1, None: 2}
