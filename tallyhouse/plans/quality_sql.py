"""DuckDB reference queries that compute the data quality jobs' expected output from the raw tables."""

_CHANGE_TIMES = {
    "dim_product": "load_dt",
    "customer_data": "ifnull(update_dt, load_dt)",
    "customer_address_data": "ifnull(update_dt, load_dt)",
    "stage_customer_feed": "load_dt",
}


def status_sql(
    loaded_at: str, as_of: str, warn_hours: int = 12, error_hours: int = 24
) -> str:
    """Build a SQL expression for the freshness status, based on the time from ``loaded_at`` to ``as_of``."""
    return f"""
    CASE WHEN {loaded_at} IS NULL OR {loaded_at} + INTERVAL {error_hours} HOURS < {as_of} THEN 'error'
         WHEN {loaded_at} + INTERVAL {warn_hours} HOURS < {as_of} THEN 'warn' ELSE 'pass' END
    """


def _freshness_sql(table: str, column: str = "load_dt", *hours: int) -> str:
    return f"""
    SELECT '{table}' AS source_name, max_load_dt,
           floor((epoch_us(checked) - epoch_us(max_load_dt)) / 1e6)::BIGINT AS age_seconds,
           {status_sql("max_load_dt", "checked", *hours)} AS status
    FROM (SELECT max({column}) AS max_load_dt, TIMESTAMP '2024-04-02 12:00:00' AS checked FROM {table})
    """


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS occurrences, count(DISTINCT t) AS distinct_rows
    FROM {table} AS t GROUP BY {key} HAVING count({key}) > 1
    """
    for table, key in (
        ("transaction_data", "transaction_id"),
        ("raw_customer", "customerid"),
        ("customer_detail", "customerid"),
    )
)

CHECK_NOT_NULL_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS null_column, * FROM transaction_data WHERE {column} IS NULL"
    for column in ("customer_id", "transaction_date", "amount", "transaction_type")
)

CHECK_RELATIONSHIPS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, {column} AS missing_key, count(*) AS child_rows
    FROM {child} ANTI JOIN {parent} ON {column} = {key} WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for child, column, parent, key in (
        ("transaction_data", "customer_id", "raw_customer", "customerid"),
        ("upstream_amounts", "customer_id", "raw_customer", "customerid"),
        (
            "customer_data",
            "c_current_addr_sk",
            "customer_address_data",
            "ca_address_sk",
        ),
    )
)

CHECK_ACCEPTED_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS bad_value, count(*) AS occurrences
    FROM {table} WHERE {column} NOT IN ({accepted}) GROUP BY {column}
    """
    for table, column, accepted in (
        ("transaction_data", "transaction_type", "'credit', 'debit'"),
        (
            "raw_customer",
            "customer_region",
            "'Central', 'Coast', 'Uplands', 'Lakes', 'Delta', 'Islands', 'Frontier'",
        ),
        ("orders", "o_orderstatus", "'P', 'O', 'F'"),
    )
)

CUSTOMER_SOURCE_DISAGREEMENTS_SQL = " UNION ALL ".join(
    f"""
    SELECT customerid, '{column}' AS column_name,
           len(ours) - len(list_intersect(ours, theirs)) AS only_in_contacts,
           len(theirs) - len(list_intersect(ours, theirs)) AS only_in_details
    FROM (SELECT customerid, list_distinct(list({column})) AS ours FROM raw_customer GROUP BY 1)
    JOIN (SELECT customerid, list_distinct(list({column.removeprefix("customer_")})) AS theirs
          FROM customer_detail GROUP BY 1) USING (customerid)
    WHERE len(ours) > 0 AND len(theirs) > 0 AND list_sort(ours) <> list_sort(theirs)
    """
    for column in (
        "customername",
        "contactnumber",
        "email",
        "address",
        "customer_region",
    )
)

SOURCE_CHECK_REPORT_SQL = f"""
WITH repeats AS ({CHECK_UNIQUE_KEYS_SQL}),
results(check_name, rows_checked, failures) AS (
    SELECT 'ledger_id_unique', count(*), (SELECT count(*) FROM repeats WHERE table_name = 'transaction_data')
    FROM transaction_data
    UNION ALL SELECT 'ledger_date_not_null', count(*), count(*) - count(transaction_date) FROM transaction_data
    UNION ALL SELECT 'ledger_amount_not_null', count(*), count(*) - count(amount) FROM transaction_data
    UNION ALL SELECT 'ledger_type_accepted', count(*),
           count(DISTINCT transaction_type) FILTER (transaction_type NOT IN ('credit', 'debit'))
    FROM transaction_data
    UNION ALL SELECT 'ledger_customer_exists', count(*),
           (SELECT count(customer_id) FROM transaction_data ANTI JOIN raw_customer ON customer_id = customerid)
    FROM transaction_data
    UNION ALL SELECT 'customer_id_unique', count(*), (SELECT count(*) FROM repeats WHERE table_name = 'raw_customer')
    FROM raw_customer
    UNION ALL SELECT 'customer_id_not_null', count(*), count(*) - count(customerid) FROM raw_customer
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN check_name LIKE '%exists' THEN 'warn' ELSE 'error' END AS status
FROM results
"""

LEDGER_VALIDATED_PUBLISH_SQL = """
SELECT *, CASE WHEN transaction_id IS NULL OR customer_id IS NULL OR transaction_date IS NULL OR amount IS NULL
                    OR transaction_type IS NULL THEN 'missing_value'
               WHEN transaction_type NOT IN ('credit', 'debit') THEN 'bad_type'
               WHEN NOT EXISTS (SELECT 1 FROM raw_customer WHERE customerid = customer_id) THEN 'unknown_customer'
               WHEN count(*) OVER (PARTITION BY transaction_id) > 1 THEN 'conflicting_id'
               ELSE 'accepted' END AS outcome
FROM (SELECT *, count(*) AS copies FROM transaction_data GROUP BY ALL)
"""

SOURCE_FRESHNESS_SQL = " UNION ALL ".join(map(_freshness_sql, _CHANGE_TIMES))

NAMED_SOURCE_FRESHNESS_SQL = f"""
{_freshness_sql("dim_product")} UNION ALL {_freshness_sql("stage_customer_feed", "load_dt", 48, 72)}
UNION ALL {_freshness_sql("events", "ts")} UNION ALL SELECT 'retired_feed', NULL, NULL, 'missing'
"""

FRESHNESS_HISTORY_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_name, calendar_date, count(*) FILTER (load_dt::DATE = calendar_date) AS rows_loaded,
           max(load_dt) AS max_load_dt, {status_sql("max(load_dt)", "calendar_date + 1")} AS status
    FROM (SELECT unnest(generate_series(min(load_dt)::DATE, max(load_dt)::DATE, INTERVAL 1 DAY))::DATE AS calendar_date
          FROM {table})
    JOIN {table} ON load_dt < calendar_date + 1
    GROUP BY calendar_date
    """ for table in _CHANGE_TIMES)

HIGH_WATER_MARKS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_name, min({changed_at}) AS first_change,
           ifnull(max({changed_at}), TIMESTAMP '1900-01-01') AS high_water_mark,
           count(*) - count({changed_at}) AS unstamped_rows
    FROM {table}
    """ for table, changed_at in _CHANGE_TIMES.items())
