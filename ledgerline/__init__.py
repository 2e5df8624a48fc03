"""ledgerline: Spark jobs for order-entry tables that change over time.

The package works on an order-entry schema (customers, addresses, a product
catalogue, order headers and order lines) and on change feeds of those
tables. It offers repeatable sampling, keyed inserts, updates and cascading
deletes, exact decimal order pricing, status reports, snapshot diffs,
incremental extracts, change-feed merges in batch and with Structured
Streaming, data-quality checks and bulk generation of consistent test data.

Every job is a function from DataFrames to DataFrames built from Spark's
public DataFrame API, so Catalyst plans it and executors run it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
