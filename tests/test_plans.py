"""Physical plans stay JVM-side and never pair every row with every row."""

from __future__ import annotations

import pytest
from ledgerline.plans import activity, loading, reporting

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [reporting.daily_order_summary, reporting.buyer_order_summary,
        reporting.revenue_by_category_tree, reporting.order_line_fact,
        reporting.top_products_per_category, reporting.database_status,
        loading.apply_order_changes, loading.net_order_changes, loading.reconcile_feed_with_snapshot,
        loading.order_version_history, loading.buyer_scd2_history, loading.cycle_receipts,
        loading.quarantine_bad_changes, loading.check_integrity, loading.audit_order_totals,
        loading.pending_backlog_by_cycle, activity.choose_ship_address, activity.sample_buyers_n,
        activity.assign_dense_keys, activity.pick_address_per_buyer, activity.update_buyers_from,
        activity.mask_buyer_contacts, activity.assign_sales_person]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_cartesian_operators(spark, sf, job):
    plan = plan_text(job(spark, sf))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_scan_pushes_filter_and_prunes_columns(spark, sf):
    plan = plan_text(loading.scan_pending_orders(spark, sf))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,1)]" in plan
    assert "comment" not in plan


@pytest.mark.parametrize("job,tables", [(loading.cycle_receipts, 2), (loading.check_integrity, 7)])
def test_each_table_is_read_once(spark, sf, job, tables):
    assert plan_text(job(spark, sf)).count("FileScan parquet") == tables
