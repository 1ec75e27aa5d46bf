"""DuckDB reference queries that compute the customer publishing jobs' expected output from the raw tables."""

CUSTOMER_DETAILS_SQL = "SELECT * FROM customer_detail"

CUSTOMERS_CLUSTERED_SQL = "SELECT * FROM raw_customer"

CUSTOMER_RUN_LOG_SQL = "SELECT unnest(['False', 'True', 'True']) AS is_incremental_check FROM customer_detail"

CUSTOMER_DETAIL_DELETE_SQL = "SELECT * FROM customer_detail WHERE customerid IS NULL OR customerid NOT IN (1, 19)"

PYTHON_MODEL_TABLE_SQL = """
WITH cards AS (SELECT *, reverse(regexp_replace(creditcard, '[ -]', '', 'g')) AS digits FROM customer_detail),
weighted AS (
    SELECT *, [try_cast(digits[i] AS INT) * (2 - i % 2) FOR i IN generate_series(1, length(digits))] AS products
    FROM cards
)
SELECT customerid, DATE '2024-04-02' AS run_date,
       if(dateofbirth <= run_date, year(age(run_date::TIMESTAMP, dateofbirth::TIMESTAMP)), NULL)::INT AS age_years,
       regexp_full_match(digits, '[0-9]+') AND list_sum([p // 10 + p % 10 FOR p IN products]) % 10 = 0 AS card_valid
FROM weighted
"""
