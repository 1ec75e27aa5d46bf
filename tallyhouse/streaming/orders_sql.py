"""DuckDB reference query that computes the order stream's expected output from the raw tables."""

from tallyhouse.plans.orders_sql import ORDER_FACTS_SQL

STREAM_ORDER_FACTS_SQL = ORDER_FACTS_SQL
