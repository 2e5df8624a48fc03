"""Jobs compared with DuckDB statements that state the same results."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_for
from ledgerline.operators import  changes
from ledgerline.plans import loading, reporting

CHANGE_CASES = [
    (loading.apply_order_changes, changes.APPLY_ORDER_CHANGES_SQL),
    (loading.apply_buyer_changes, changes.APPLY_BUYER_CHANGES_SQL),
    (loading.order_state_as_of, changes.ORDER_STATE_AS_OF_SQL),
    (loading.net_order_changes, changes.NET_ORDER_CHANGES_SQL),
    (loading.daily_order_outcomes, changes.DAILY_ORDER_OUTCOMES_SQL),
    (loading.quarantine_bad_changes, changes.QUARANTINE_BAD_CHANGES_SQL),
    (loading.cycle_receipts, changes.CYCLE_RECEIPTS_SQL),
    (loading.order_version_history, changes.ORDER_VERSION_HISTORY_SQL),
    (loading.buyer_scd2_history, changes.BUYER_SCD2_HISTORY_SQL),
    (loading.pending_backlog_by_cycle, changes.PENDING_BACKLOG_BY_CYCLE_SQL),
]


@pytest.mark.parametrize("job,sql", CHANGE_CASES, ids=[c[0].__name__ for c in CHANGE_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_jobs_match_duckdb(spark, data_root, job, sql, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), duck_for(path), sql)


def test_incremental_fact_rebuild_matches_full_build(spark, sf, scratch):
    import datetime as dt
    from pyspark.sql import functions as F
    from conftest import rows_of_spark
    full = reporting.build_order_line_fact(spark, sf)
    fact_path = f"{scratch}/fact"
    reporting.write_order_line_fact(reporting.order_line_fact(spark, sf), fact_path)
    before = rows_of_spark(spark.read.parquet(fact_path).select(*full.columns))
    rebuilt = reporting.rebuild_order_line_fact_days(
        spark, sf, fact_path, dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 31, 20))
    days = [r[0] for r in rebuilt.select("order_day").distinct().collect()]
    assert days
    assert rows_of_spark(rebuilt) == rows_of_spark(full.where(F.col("order_day").isin(days)))
    after = rows_of_spark(spark.read.parquet(fact_path).select(*full.columns))
    assert after == before
