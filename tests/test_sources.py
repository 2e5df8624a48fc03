"""Sources and sinks: key-range extracts, writes that refuse to overwrite their input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.sources.jdbc import key_range_predicates
from ledgerline.sources.layout import bucketed, save_bucketed
from ledgerline.sources.sinks import OutputOverlapsInput, write_version
from ledgerline.sources.tables import load, table_path


@pytest.mark.parametrize("parts", [1, 2, 3, 7, 50])
def test_key_ranges_cover_every_row_once(spark, sf, parts):
    headers = load(spark, sf, "order_headers", ["sales_order_id"])
    with_null = headers.unionByName(spark.createDataFrame([(None,)], "sales_order_id long"))
    lo, hi = headers.agg(F.min("sales_order_id"), F.max("sales_order_id")).first()
    preds = key_range_predicates("sales_order_id", lo, hi, parts)
    assert 1 <= len(preds) <= parts
    hits = [with_null.where(p).count() for p in preds]
    assert sum(hits) == with_null.count()
    joined = None
    for p in preds:
        part = with_null.where(p)
        joined = part if joined is None else joined.unionByName(part)
    assert joined.distinct().count() == with_null.distinct().count()


def test_key_ranges_for_an_empty_table():
    assert key_range_predicates("k", None, None, 4) == ["k IS NULL OR k IS NOT NULL"]


def test_write_version_refuses_its_own_input(spark, sf, scratch):
    df = spark.read.parquet(table_path(sf, "products"))
    copy = write_version(df, f"{scratch}/products")
    again = spark.read.parquet(copy)
    with pytest.raises(OutputOverlapsInput):
        write_version(again, copy)


def test_bucketed_tables_join_without_a_shuffle(spark, sf, scratch):
    headers = load(spark, sf, "order_headers")
    lines = load(spark, sf, "order_lines")
    save_bucketed(headers, "headers_by_order", "sales_order_id", 4, f"{scratch}/headers")
    save_bucketed(lines, "lines_by_order", "sales_order_id", 4, f"{scratch}/lines")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = bucketed(spark, "lines_by_order").join(bucketed(spark, "headers_by_order"),
                                                        "sales_order_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == lines.join(headers, "sales_order_id").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
