"""Activity jobs: seeded choices, counts within bounds, valid references, column rules."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import  masking, reports
from ledgerline.plans import activity as plans
from ledgerline.sources.tables import load

AS_OF = dt.datetime(2025, 1, 1)


def test_bulk_generation_has_no_integrity_violations(spark, sf):
    out = {r.rule: r.violations for r in plans.bulk_generate_dataset(spark, sf).collect()}
    assert out["rows:buyers"] == load(spark, sf, "buyers").count()
    assert out["rows:order_headers"] == load(spark, sf, "order_headers").count()
    assert all(v == 0 for k, v in out.items()
               if not k.startswith("rows:") and k != "orphan:product_categories.parent_product_category_id"
               and k != "orphan:products.product_category_id")


def test_mask_contacts(spark, sf):
    buyers = load(spark, sf, "buyers")
    masked = masking.mask_contacts(buyers, seed=1)
    assert "password_hash" not in masked.columns and masked.count() == buyers.count()
    rows = masked.collect()
    assert all(r.email_address is None or re.match(r"^[0-9a-f]{64}@masked\.invalid$", r.email_address)
               for r in rows)
    assert all(re.match(r"^\d{3}-\d{3}-\d{4}$", r.phone) for r in rows)


def test_approx_distinct_buyers_within_bounds(spark, sf):
    headers = load(spark, sf, "order_headers")
    got = {r.order_day: r.buyers_estimate for r in reports.approx_daily_distinct_buyers(headers).collect()}
    exact = (headers.where(F.col("order_date").isNotNull())
             .groupBy(F.to_date("order_date").alias("d")).agg(F.countDistinct("customer_id").alias("n"))
             .collect())
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.d] == r.n if r.n < 100 else abs(got[r.d] - r.n) <= 0.05 * r.n


def test_approx_quantiles_rank_within_tolerance(spark, sf):
    headers = load(spark, sf, "order_headers")
    got = reports.approx_order_value_quantiles(headers).collect()
    vals = (headers.where(F.col("sub_total").isNotNull())
            .select(F.trunc(F.to_date("order_date"), "month").alias("m"), "sub_total").collect())
    by_month = {}
    for r in vals:
        by_month.setdefault(r.m, []).append(r.sub_total)
    for r in got:
        xs = sorted(by_month[r.order_month])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)
