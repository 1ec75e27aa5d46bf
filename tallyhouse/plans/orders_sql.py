"""DuckDB reference queries that compute the order jobs' expected output from the raw tables."""

STAGED_ORDERS_SQL = """
SELECT * FROM (SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate FROM orders)
    AS staged(order_key, customer_key, status_code, total_price, order_date)
"""

STAGED_LINE_ITEMS_SQL = """
SELECT md5(order_key || '-' || coalesce(line_number::VARCHAR, '_surrogate_key_null_')) AS order_item_key, *
FROM (SELECT l_orderkey, l_partkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax FROM lineitem)
    AS staged(order_key, part_key, line_number, quantity, extended_price, discount_percentage, tax_rate)
"""

_JOINED = (
    f"({STAGED_LINE_ITEMS_SQL}) AS l JOIN ({STAGED_ORDERS_SQL}) AS o USING (order_key)"
)

ORDER_ITEMS_SQL = f"""
SELECT order_item_key, part_key, line_number, extended_price, order_key, customer_key, order_date FROM {_JOINED}
"""

ORDER_DISCOUNT_FACTS_SQL = f"""
SELECT order_key, customer_key, status_code, total_price, order_date,
       sum(extended_price) AS gross_item_sales_amount,
       coalesce(sum(extended_price * discount_percentage), 0) AS item_discount_amount
FROM {_JOINED}
GROUP BY ALL
"""

ORDER_FACTS_SQL = (
    f"SELECT * EXCLUDE (item_discount_amount) FROM ({ORDER_DISCOUNT_FACTS_SQL})"
)

ORDER_ITEM_SUMMARY_SQL = (
    f"SELECT order_key, gross_item_sales_amount FROM ({ORDER_FACTS_SQL})"
)

ORDER_FACTS_INCREMENTAL_SQL = f"""
SELECT *, if(order_key IN (SELECT l_orderkey FROM lineitem WHERE l_shipdate >= '2001-07-01'), 2, 1) AS last_run
FROM ({ORDER_FACTS_SQL})
"""

ORDER_MART_CHECKS_SQL = f"""
WITH facts AS ({ORDER_FACTS_SQL}),
results(check_name, rows_checked, failures, severity) AS (
    SELECT 'orders_key_unique', count(*),
           (SELECT count(o_orderkey) FROM (SELECT o_orderkey FROM orders GROUP BY 1 HAVING count(*) > 1)), 'error'
    FROM orders
    UNION ALL SELECT 'orders_key_not_null', count(*), count(*) - count(o_orderkey), 'error' FROM orders
    UNION ALL SELECT 'lineitem_order_exists', count(*),
           (SELECT count(l_orderkey) FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey), 'error'
    FROM lineitem
    UNION ALL SELECT 'facts_key_unique', count(*),
           (SELECT count(order_key) FROM (SELECT order_key FROM facts GROUP BY 1 HAVING count(*) > 1)), 'error'
    FROM facts
    UNION ALL SELECT 'facts_key_not_null', count(*), count(*) - count(order_key), 'error' FROM facts
    UNION ALL SELECT 'facts_order_exists', count(*),
           (SELECT count(order_key) FROM facts ANTI JOIN orders ON order_key = o_orderkey), 'warn'
    FROM facts
    UNION ALL SELECT 'facts_status_accepted', count(*),
           count(DISTINCT status_code) FILTER (status_code NOT IN ('P', 'O', 'F')), 'error'
    FROM facts
)
SELECT check_name, rows_checked, failures, if(failures = 0, 'pass', severity) AS status FROM results
"""

ORDER_ITEM_KEY_DUPLICATES_SQL = f"""
SELECT order_item_key, min(order_key) AS order_key, min(line_number) AS line_number, count(*) AS occurrences
FROM ({STAGED_LINE_ITEMS_SQL})
GROUP BY order_item_key
HAVING count(*) > 1
"""

ORDER_MART_RECONCILIATION_SQL = """
WITH per_key AS (
    SELECT date_trunc('month', o_orderdate)::DATE AS order_month, o_totalprice,
           CASE WHEN o_orderkey IS NULL THEN 'no_order' WHEN l_orderkey IS NULL THEN 'no_lines'
                ELSE 'in_mart' END AS coverage,
           count(l_orderkey) AS line_count, sum(l_extendedprice) AS sales
    FROM orders FULL JOIN lineitem ON l_orderkey = o_orderkey
    GROUP BY o_orderkey, l_orderkey, o_orderdate, o_totalprice
)
SELECT order_month, coverage, count(*) AS order_count, sum(line_count)::BIGINT AS line_count,
       coalesce(sum(o_totalprice), 0) AS total_price, coalesce(sum(sales), 0) AS gross_item_sales_amount
FROM per_key
GROUP BY ALL
"""
