"""The command line lists the ready-made jobs and writes a job's result."""

from __future__ import annotations

from ledgerline.__main__ import jobs, main


def test_every_listed_job_takes_only_spark_and_tables():
    found = jobs()
    assert "database_status" in found and "stream_order_activity" in found
    assert "rebuild_order_line_fact_days" not in found


def test_running_a_job_writes_parquet(spark, data_root, scratch):
    out = f"{scratch}/status"
    assert main(["database_status", f"{data_root}/sf0.001", "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.total_orders > 0 and row.pending_orders + row.shipped_orders <= row.total_orders
