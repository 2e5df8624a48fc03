"""Seeded and keyed jobs compared row for row with DuckDB statements.

The md5 draws that make the random jobs repeatable are reproduced in
DuckDB, so samples, fan-outs, masks and address picks are exact oracles.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from ledgerline.operators import quality
from ledgerline.plans import activity, loading, streams

CASES = [
    (activity.sample_pending_fraction, activity.SAMPLE_PENDING_FRACTION_SQL),
    (activity.sample_buyers_n, activity.SAMPLE_BUYERS_N_SQL),
    (activity.pick_address_per_buyer, activity.PICK_ADDRESS_PER_BUYER_SQL),
    (activity.expand_order_lines, activity.EXPAND_ORDER_LINES_SQL),
    (activity.mask_buyer_contacts, activity.MASK_BUYER_CONTACTS_SQL),
    (activity.split_orders_by_keys, activity.SPLIT_ORDERS_BY_KEYS_SQL),
    (activity.update_orders_where, activity.UPDATE_ORDERS_WHERE_SQL),
    (activity.delete_orders_cascade, activity.DELETE_ORDERS_CASCADE_SQL),
    (activity.assign_sales_person, activity.ASSIGN_SALES_PERSON_SQL),
    (activity.choose_ship_address, activity.CHOOSE_SHIP_ADDRESS_SQL),
    (loading.incremental_extract_orders, loading.INCREMENTAL_EXTRACT_ORDERS_SQL),
    (loading.incremental_extract_buyers, loading.INCREMENTAL_EXTRACT_BUYERS_SQL),
    (loading.incremental_extract_lines, loading.INCREMENTAL_EXTRACT_LINES_SQL),
    (loading.scan_sellable_products, loading.SCAN_SELLABLE_PRODUCTS_SQL),
    (loading.scan_pending_orders, loading.SCAN_PENDING_ORDERS_SQL),
    (loading.merge_order_increment, loading.MERGE_ORDER_INCREMENT_SQL),
    (loading.diff_order_snapshots, loading.DIFF_ORDER_SNAPSHOTS_SQL),
    (loading.append_order_rows, loading.APPEND_ORDER_ROWS_SQL),
    (loading.validate_order_lines, loading.VALIDATE_ORDER_LINES_SQL),
    (loading.distinct_sales_persons, quality.DISTINCT_SALES_PERSONS_SQL),
    (activity.ship_pending_orders, activity.SHIP_PENDING_ORDERS_SQL),
    (activity.cancel_pending_orders, activity.CANCEL_PENDING_ORDERS_SQL),
    (activity.update_customer_phones, activity.UPDATE_CUSTOMER_PHONES_SQL),
    (activity.update_buyers_from, activity.UPDATE_BUYERS_FROM_SQL),
    (streams.stream_order_activity, streams.STREAM_ORDER_ACTIVITY_SQL),
    (streams.stream_order_status_totals, streams.STREAM_ORDER_STATUS_TOTALS_SQL),
    (streams.dedupe_order_changes, streams.DEDUPE_ORDER_CHANGES_SQL),
    (activity.assign_dense_keys, activity.ASSIGN_DENSE_KEYS_SQL),
    (activity.assign_city_and_street, activity.ASSIGN_CITY_AND_STREET_SQL),
    (loading.reconcile_feed_with_snapshot, loading.RECONCILE_FEED_WITH_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, duck, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)
