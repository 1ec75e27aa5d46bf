"""DuckDB reference queries that compute the ledger streams' expected output from the raw tables."""

from tallyhouse.plans.ledger_sql import UPLOADED_RECORDS_SQL

STREAM_LEDGER_FILES_SQL = f"SELECT * EXCLUDE (line_no, line_text, good) FROM ({UPLOADED_RECORDS_SQL}) WHERE good"

STREAM_LEDGER_DEDUP_SQL = "SELECT DISTINCT * FROM transaction_data"

STREAM_LEDGER_CHECKS_SQL = """
SELECT transaction_date, count(*) AS row_count, count(*) - count(customer_id) AS null_customers,
       count(*) - count(amount) AS null_amounts,
       count(*) FILTER (transaction_type NOT IN ('credit', 'debit')) AS bad_types,
       count(customer_id) FILTER (NOT is_known) AS orphan_rows
FROM (SELECT *, EXISTS (SELECT 1 FROM raw_customer WHERE customerid = customer_id) AS is_known FROM transaction_data)
GROUP BY transaction_date
"""
