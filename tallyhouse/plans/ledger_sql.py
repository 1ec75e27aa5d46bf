"""DuckDB reference queries over the raw tables for the ledger jobs."""

COUNTED_SQL = "SELECT * FROM transaction_data WHERE transaction_date IS NOT NULL AND amount IS NOT NULL"


def balances_sql(transactions_sql: str) -> str:
    """Build a query that computes end-of-day balances from ``transactions_sql``."""
    return f"""
    SELECT customer_id, transaction_date,
           (sum(sum(amount)) OVER (PARTITION BY customer_id ORDER BY transaction_date))::DECIMAL(28,2) AS running_total
    FROM ({transactions_sql})
    GROUP BY customer_id, transaction_date
    """


def intervals_sql(transactions_sql: str) -> str:
    """Build a query that computes constant-balance intervals from ``transactions_sql``."""
    return f"""
    SELECT *, coalesce(min(transaction_date) OVER later, DATE '2024-04-01') AS next_transaction_date,
           date_diff('day', transaction_date, next_transaction_date) AS difference_days
    FROM ({balances_sql(transactions_sql)})
    WINDOW later AS (PARTITION BY customer_id ORDER BY transaction_date
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    """


RUNNING_BALANCES_SQL = balances_sql(COUNTED_SQL)

BALANCE_INTERVALS_SQL = intervals_sql(COUNTED_SQL)

_DATE_RANGE = """
SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE AS calendar_date
"""

DATE_SPINE_SQL = f"""
SELECT calendar_date, count(transaction_date) AS transaction_count
FROM ({_DATE_RANGE} FROM transaction_data) LEFT JOIN transaction_data ON transaction_date = calendar_date
GROUP BY calendar_date
"""

CUSTOMER_DAY_GRID_SQL = f"""
SELECT customer_id, unnest((SELECT list(calendar_date) FROM ({DATE_SPINE_SQL}))) AS calendar_date
FROM (SELECT customer_id FROM transaction_data GROUP BY customer_id)
"""

DAILY_BALANCES_SQL = f"""
WITH counted AS ({COUNTED_SQL}),
days AS (
    SELECT customer_id,
           unnest(generate_series(min(transaction_date), (SELECT max(transaction_date) FROM counted),
                                  INTERVAL 1 DAY))::DATE AS balance_date
    FROM counted GROUP BY customer_id
),
moves AS (
    SELECT days.*, coalesce(sum(amount), 0)::DECIMAL(28,2) AS day_amount
    FROM days LEFT JOIN counted
        ON counted.customer_id IS NOT DISTINCT FROM days.customer_id AND transaction_date = balance_date
    GROUP BY ALL
)
SELECT *, (sum(day_amount) OVER (PARTITION BY customer_id ORDER BY balance_date))::DECIMAL(28,2) AS balance FROM moves
"""

LEDGER_CLUSTERED_SQL = "SELECT * FROM transaction_data"

LEDGER_CLOSED_DAYS_SQL = "SELECT * FROM transaction_data QUALIFY transaction_date < max(transaction_date) OVER ()"

_FIELD_PATTERNS = [
    r"-?\d{1,18}",
    r"-?\d{1,18}",
    r"\d{4}-\d\d-\d\d",
    r"-?\d{1,16}(\.\d\d?)?",
]
_VALID_LINE_PATTERN = (
    ",".join(f'(({pattern})?|"({pattern})?")' for pattern in _FIELD_PATTERNS)
    + ',([^",]*|"([^"]|"")*")'
)

UPLOADED_RECORDS_SQL = f"""
WITH fields AS (
    SELECT DISTINCT *, string_split(replace(line_text, '"', ''), ',') AS field,
           regexp_extract(line_text, '^(?:[^,]*,){{4}}(.*)$', 1) AS rest
    FROM ledger_csv_lines WHERE line_no <> 1 AND line_text <> ''
)
SELECT file_name, line_no, line_text,
       try_cast(field[1] AS BIGINT) AS transaction_id, try_cast(field[2] AS BIGINT) AS customer_id,
       try_cast(field[3] AS DATE) AS transaction_date, try_cast(field[4] AS DECIMAL(18,2)) AS amount,
       nullif(if(rest LIKE '"%', replace(rest[2:-2], '""', '"'), rest), '') AS transaction_type,
       regexp_full_match(line_text, '{_VALID_LINE_PATTERN}')
           AND (field[3] = '' OR coalesce(transaction_date >= DATE '0001-01-01', false)) AS good
FROM fields
"""

LEDGER_SEED_LOAD_SQL = f"""
SELECT * EXCLUDE (file_name, line_no, line_text, good) FROM ({UPLOADED_RECORDS_SQL}) WHERE good
"""

LEDGER_SEED_FILE_GATE_SQL = f"""
SELECT file_name, count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines,
       min(line_no) FILTER (NOT good) AS first_bad_line, bad_lines = 0 AS loaded,
       if(loaded, coalesce(sum(amount), 0), 0)::DECIMAL(28,2) AS loaded_amount
FROM (SELECT DISTINCT file_name FROM ledger_csv_lines) LEFT JOIN ({UPLOADED_RECORDS_SQL}) USING (file_name)
GROUP BY file_name
"""

_FIVE_FIELDS_PATTERN = ",".join(['([^",]*|"(?:[^"]|"")*")'] * 5)
_INVALID_FIELD_CONDITIONS = [
    f"NOT regexp_full_match(regexp_extract(line_text, '^{_FIVE_FIELDS_PATTERN}$', {group_index}), '({pattern})?|\"({pattern})?\"')"
    for group_index, pattern in enumerate(_FIELD_PATTERNS, start=1)
]

LEDGER_UPLOAD_REJECTS_SQL = f"""
SELECT file_name, line_no, line_text,
       CASE WHEN NOT regexp_full_match(line_text, '{_FIVE_FIELDS_PATTERN}') THEN 'not 5 fields'
            WHEN {_INVALID_FIELD_CONDITIONS[0]} THEN 'bad transaction_id'
            WHEN {_INVALID_FIELD_CONDITIONS[1]} THEN 'bad customer_id'
            WHEN {_INVALID_FIELD_CONDITIONS[2]} OR (trim(split_part(line_text, ',', 3), '"') <> ''
                AND coalesce(transaction_date < DATE '0001-01-01', true)) THEN 'bad transaction_date'
            ELSE 'bad amount' END AS problem
FROM ({UPLOADED_RECORDS_SQL})
WHERE NOT good
"""
