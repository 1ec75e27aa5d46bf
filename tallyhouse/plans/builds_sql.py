"""DuckDB reference queries over the raw tables for the expected build reports of a new warehouse."""

from tallyhouse.plans import customers_sql, interest_sql, orders_sql

_RELATIONS = {
    "view": {
        "staged_orders": orders_sql.STAGED_ORDERS_SQL,
        "staged_line_items": orders_sql.STAGED_LINE_ITEMS_SQL,
        "order_items": orders_sql.ORDER_ITEMS_SQL,
        "order_item_summary": orders_sql.ORDER_ITEM_SUMMARY_SQL,
    },
    "table": {
        "order_facts": orders_sql.ORDER_FACTS_SQL,
        "account_interest": interest_sql.ACCOUNT_INTEREST_SQL,
        "interest_even": interest_sql.INTEREST_EVEN_SQL,
        "interest_odd": interest_sql.INTEREST_ODD_SQL,
        "customer_details": "FROM customer_detail",
        "customer_run_log": "FROM customer_detail",
        "customers_tagged": "FROM raw_customer",
        "customers_numbered": "FROM raw_customer",
        "customers_clustered": "FROM raw_customer",
        "customer_daily_load": customers_sql.customers_sql("true"),
        "customer_address_load": customers_sql.CUSTOMER_ADDRESS_FULL_REFRESH_SQL,
        "run_date": "SELECT 1",
    },
}

WAREHOUSE_FULL_BUILD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS relation_name, '{kind}' AS kind, count(*) AS row_count FROM ({query})"
    for kind, relations in _RELATIONS.items()
    for name, query in relations.items()
)

WAREHOUSE_INCREMENTAL_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS relation_name, count(*) AS row_count FROM ({_RELATIONS['table'][name]})"
    for name in ("customer_run_log", "customer_daily_load", "customer_address_load")
)
