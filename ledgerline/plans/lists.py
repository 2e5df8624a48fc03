"""Jobs on the user's own lists: orders to import, customers to import, orders to settle.

Each takes DataFrames, writes the new rows or table versions under ``out`` (a
fresh folder in the shared scratch folder unless given) and returns one row
per entry of the list that says what became of it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import FREIGHT_RATE, MONEY, TAX_RATE, line_amount, rated
from ledgerline.functions.timeutil import ntz
from ledgerline.operators.activity import PENDING, SHIPPED, complete_customers, complete_headers
from ledgerline.operators.keys import assign_dense_keys, max_key
from ledgerline.operators.mutations import update_where
from ledgerline.plans.defaults import AS_OF, SEED
from ledgerline.sources.schemas import ORDER_HEADERS, ORDER_LINES
from ledgerline.sources.sinks import materialized, run_folder, write_version


def _known(df: DataFrame, key: str, name: str, flag: str, out: str) -> DataFrame:
    """The distinct keys of a table, written first: Spark then knows their size and can split a hot key's join."""
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).alias(name)).distinct()
    return materialized(keys, f"{out}/{flag}").withColumn(flag, F.lit(True))


def import_orders(requests: DataFrame, items: DataFrame, tables: Mapping[str, DataFrame],
                  seed: int = SEED, as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """Turn order requests into priced pending orders and set invalid ones aside with a reason.

    ``requests`` has a unique request_id, customer_id, ship_to_address_id and
    any other header columns to keep; ``items`` has request_id, product_id,
    order_qty and unit_price_discount. Writes ``new_order_headers``,
    ``new_order_lines`` and ``rejected_requests``.
    """
    spark = requests.sparkSession
    out = out or run_folder(spark, "import_orders")
    catalogue = tables["products"].where("list_price > 0").groupBy("product_id").agg(
        F.max("list_price").cast(MONEY).alias("unit_price"))
    priced = items.select("request_id", "product_id", "order_qty", "unit_price_discount").join(
        catalogue, "product_id", "left")
    sums = priced.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum(line_amount()).cast(MONEY).alias("_sum"),
        F.max(F.col("unit_price").isNull()).alias("_unsellable"))
    reason = (F.when(F.col("_customer").isNull(), "unknown_customer").when(F.col("_address").isNull(), "unknown_address")
              .when(F.col("_items").isNull(), "no_items").when(F.col("_unsellable"), "unsellable_product"))
    checked = materialized(
        requests.join(_known(tables["buyers"], "customer_id", "customer_id", "_customer", out), "customer_id", "left")
        .join(_known(tables["street_addresses"], "address_id", "ship_to_address_id", "_address", out),
              "ship_to_address_id", "left")
        .join(sums, "request_id", "left").withColumn("rejected", reason), f"{out}/checked_requests")
    last = max(max_key(tables["order_headers"], "sales_order_id"), max_key(tables["order_lines"], "sales_order_id"))
    accepted = assign_dense_keys(checked.where("rejected is null").drop("sales_order_id"), ["request_id"], last,
                                 "sales_order_id")
    keyed = materialized(accepted.select("request_id", "sales_order_id"), f"{out}/order_keys")
    headers = complete_headers(accepted, seed, as_of).join(
        accepted.select("sales_order_id", "_sum"), "sales_order_id").withColumns({
            "sub_total": F.col("_sum"), "tax_amt": rated("_sum", TAX_RATE), "freight": rated("_sum", FREIGHT_RATE)})
    write_version(headers.select(*[F.col(f.name).cast(f.dataType) for f in ORDER_HEADERS.fields]),
                  f"{out}/new_order_headers")
    lines = assign_dense_keys(
        priced.join(keyed, "request_id").withColumn("modified_date", ntz(as_of)), ["sales_order_id", "product_id"],
        max_key(tables["order_lines"], "sales_order_detail_id"), "sales_order_detail_id")
    write_version(lines.select(*[F.col(f.name).cast(f.dataType) for f in ORDER_LINES.fields]),
                  f"{out}/new_order_lines")
    write_version(checked.where("rejected is not null").select(*requests.columns, "rejected"),
                  f"{out}/rejected_requests")
    totals = spark.read.parquet(f"{out}/new_order_headers").select(
        "sales_order_id", "ship_method", "sub_total", "tax_amt", "freight")
    made = keyed.join(totals, "sales_order_id").withColumnRenamed("ship_method", "_ship_method")
    given = F.col("ship_method") if "ship_method" in requests.columns else F.col("_ship_method")
    return checked.drop("sales_order_id", "sub_total", "tax_amt", "freight").join(made, "request_id", "left").select(
        "request_id", "rejected", "sales_order_id", "customer_id", "ship_to_address_id", given.alias("ship_method"),
        F.coalesce("_items", F.lit(0)).cast("long").alias("items"), "sub_total", "tax_amt", "freight")


def import_customers(entries: DataFrame, tables: Mapping[str, DataFrame], order_by: list[str],
                     seed: int = SEED, as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """Add one customer, address and link per entry and return the entries with their new keys.

    Columns that the entries have are kept exactly as given. Entries are never
    merged. ``order_by`` names the columns that new keys follow. Writes
    ``new_buyers``, ``new_street_addresses`` and ``new_buyer_address_links``.
    """
    spark = entries.sparkSession
    out = out or run_folder(spark, "import_customers")
    last = max_key(tables["buyers"], "customer_id")
    shift = max_key(tables["street_addresses"], "address_id") - last
    keyed = materialized(assign_dense_keys(entries, order_by, last, "customer_id").withColumn(
        "address_id", F.col("customer_id") + F.lit(shift)), f"{out}/keyed_entries")
    for name, rows in complete_customers(keyed, tables["buyers"], seed, as_of).items():
        write_version(rows, f"{out}/new_{name}")
    return keyed


def settle_orders(headers: DataFrame, lines: DataFrame, decisions: DataFrame,
                  as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """Ship or cancel the pending orders in ``decisions(sales_order_id, decision)``.

    Writes new versions of ``order_headers`` and ``order_lines``. Orders that
    aren't pending, or not there, stay as they are, so a repeated run changes
    nothing. An order with both decisions, or another one, is an error.
    """
    spark = headers.sparkSession
    out = out or run_folder(spark, "settle_orders")
    listed = materialized(decisions.where("sales_order_id is not null").groupBy("sales_order_id").agg(
        F.min("decision").alias("decision"), F.max("decision").alias("_last")), f"{out}/decisions")
    clear = (F.col("decision") == F.col("_last")) & F.col("decision").isin("ship", "cancel")
    if not listed.where(~F.coalesce(clear, F.lit(False))).isEmpty():
        raise ValueError("each listed order needs one decision, ship or cancel")
    listed = listed.drop("_last")
    # Of repeated headers a pending one decides.
    state = headers.groupBy("sales_order_id").agg(F.min(F.struct(
        F.coalesce(F.col("status") != PENDING, F.lit(True)).alias("settled"), "status", "revision_number")).alias("was"))
    outcome = (F.when(F.col("was").isNull(), "unknown").when(F.col("was.settled"), "not_pending")
               .when(F.col("decision") == "ship", "shipped").otherwise("cancelled"))
    found = listed.join(state, "sales_order_id", "left").withColumn("outcome", outcome)
    shipped, stays = F.col("outcome") == "shipped", F.col("outcome") == "not_pending"
    report = materialized(found.select(
        "sales_order_id", "decision", "outcome",
        F.when(shipped, SHIPPED).when(stays, F.col("was.status")).cast("int").alias("status"),
        F.when(shipped, F.col("was.revision_number") + 1).when(stays, F.col("was.revision_number")).cast("int")
        .alias("revision_number")), f"{out}/outcomes")
    chosen = headers.join(listed.withColumnRenamed("decision", "_decision"), "sales_order_id", "left")
    pending = F.col("status") == PENDING
    left = chosen.where(~F.coalesce(pending & (F.col("_decision") == "cancel"), F.lit(False)))
    changed = update_where(left, pending & (F.col("_decision") == "ship"), {
        "status": F.lit(SHIPPED), "ship_date": ntz(as_of), "revision_number": F.col("revision_number") + 1,
        "modified_date": ntz(as_of)})
    write_version(changed.select(*headers.columns), f"{out}/order_headers")
    cancelled = report.where("outcome = 'cancelled'").select("sales_order_id")
    write_version(lines.join(cancelled, "sales_order_id", "left_anti").select(*lines.columns), f"{out}/order_lines")
    return report
