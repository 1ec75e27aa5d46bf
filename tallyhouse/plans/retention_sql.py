"""DuckDB reference queries that compute the expected purge and erasure reports from the raw tables."""

from tallyhouse.plans.customers_sql import CUSTOMER_DAILY_BACKFILL_SQL
from tallyhouse.plans.governance_sql import CUSTOMER_DETAILS_MASKED_SQL

WAREHOUSE_STORAGE_PURGE_SQL = f"""
SELECT relation_name, n AS rows_before, n AS rows_after, n AS file_rows
FROM (
    SELECT 'customer_details' AS relation_name, count(*) AS n FROM customer_detail
    UNION ALL SELECT 'customer_daily_backfill', count(*) FROM ({CUSTOMER_DAILY_BACKFILL_SQL})
    UNION ALL SELECT 'stage_customer_load', 0
)
"""

CUSTOMER_ERASURE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS relation_name, count(*) FILTER (customerid IN (1, 19)) AS rows_erased,
           count(*) - rows_erased AS rows_left, 0::BIGINT AS erased_rows_in_files
    FROM {source_relation}
    """
    for name, source_relation in (
        ("customer_details", "customer_detail"),
        ("customer_details_masked", f"({CUSTOMER_DETAILS_MASKED_SQL})"),
        ("customers_tagged", "raw_customer"),
        ("customers_clustered", "raw_customer"),
        ("customers_numbered", "raw_customer"),
    )
)
