"""DuckDB reference queries over the raw tables for the interest jobs."""

from tallyhouse.plans.ledger_sql import (
    BALANCE_INTERVALS_SQL,
    COUNTED_SQL,
    intervals_sql,
)

_IN_BAND = "min_balance <= running_total AND running_total <= max_balance"
_INTEREST_EARNED = "sum(interest_rate * running_total * difference_days)::DOUBLE"


def account_summary_sql(transactions_sql: str) -> str:
    """Build a query for the transaction count, final balance and interest per account in ``transactions_sql``."""
    return f"""
    SELECT totals.*, interest_earned
    FROM (SELECT customer_id, count(*) AS transaction_count, sum(amount)::DECIMAL(28,2) AS final_balance
          FROM ({transactions_sql}) GROUP BY customer_id) AS totals
    JOIN (SELECT customer_id, {_INTEREST_EARNED} AS interest_earned
          FROM ({intervals_sql(transactions_sql)}) LEFT JOIN interest_rates ON {_IN_BAND}
          GROUP BY customer_id) AS earnings
        ON earnings.customer_id IS NOT DISTINCT FROM totals.customer_id
    """


COMPUTED_INTEREST_SQL = f"""
SELECT customer_id, interest_earned FROM ({account_summary_sql(COUNTED_SQL)}) WHERE interest_earned IS NOT NULL
"""

ACCOUNT_INTEREST_SQL = f"{COMPUTED_INTEREST_SQL} UNION ALL SELECT customer_id, amount::DOUBLE FROM upstream_amounts"

INTEREST_EVEN_SQL = (
    f"SELECT * FROM ({ACCOUNT_INTEREST_SQL}) WHERE (customer_id & 1) = 0"
)

INTEREST_ODD_SQL = f"SELECT * FROM ({ACCOUNT_INTEREST_SQL}) WHERE (customer_id & 1) = 1"

INTEREST_BY_TIER_SQL = f"""
SELECT rate_id, count(DISTINCT [customer_id]) FILTER (transaction_date IS NOT NULL) AS accounts,
       count(transaction_date) AS intervals, coalesce(sum(difference_days), 0)::BIGINT AS account_days,
       coalesce({_INTEREST_EARNED}, 0) AS interest_earned
FROM interest_rates LEFT JOIN ({BALANCE_INTERVALS_SQL}) ON {_IN_BAND}
GROUP BY rate_id
"""

UNRATED_BALANCES_SQL = f"""
SELECT customer_id, transaction_date, running_total, difference_days,
       CASE WHEN running_total < ALL (SELECT min_balance FROM interest_rates) THEN 'below'
            WHEN running_total > ALL (SELECT max_balance FROM interest_rates) THEN 'above'
            ELSE 'gap' END AS reason
FROM ({BALANCE_INTERVALS_SQL})
WHERE NOT EXISTS (SELECT 1 FROM interest_rates WHERE {_IN_BAND})
"""

INTEREST_RECONCILIATION_SQL = f"""
SELECT coalesce(c.customer_id, u.customer_id) AS customer_id, interest_earned AS computed_interest,
       coalesce(booked_rows, 0) AS upstream_rows, booked::DECIMAL(28,2) AS upstream_amount,
       CASE WHEN booked_rows IS NULL THEN 'computed' WHEN interest_earned IS NULL THEN 'upstream'
            ELSE 'both' END AS origin
FROM ({COMPUTED_INTEREST_SQL}) AS c
FULL JOIN (SELECT customer_id, count(*) AS booked_rows, sum(amount) AS booked FROM upstream_amounts GROUP BY 1) AS u
    ON c.customer_id IS NOT DISTINCT FROM u.customer_id
"""

_SIGNED_TRANSACTIONS = f"""
SELECT * REPLACE (if(regexp_full_match(transaction_type, ' *[dD][eE][bB][iI][tT] *'), -amount, amount) AS amount)
FROM ({COUNTED_SQL})
"""

SIGNED_INTEREST_SQL = f"""
SELECT customer_id, final_balance, coalesce(interest_earned, 0) AS interest_earned FROM ({account_summary_sql(_SIGNED_TRANSACTIONS)})
"""

MONTHLY_STATEMENTS_SQL = f"""
WITH counted AS ({COUNTED_SQL} AND transaction_date < DATE '2024-04-01'),
days AS (
    SELECT customer_id,
           unnest(generate_series(min(transaction_date), DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS today
    FROM counted GROUP BY customer_id
),
balances AS (
    SELECT days.customer_id, today, coalesce(sum(amount), 0) AS moved,
           (sum(moved) OVER (PARTITION BY days.customer_id ORDER BY today))::DECIMAL(28,2) AS running_total
    FROM days LEFT JOIN counted
        ON counted.customer_id IS NOT DISTINCT FROM days.customer_id AND transaction_date = today
    GROUP BY days.customer_id, today
),
rated AS (
    SELECT *, (SELECT sum(interest_rate)::DECIMAL(10,4) FROM interest_rates WHERE {_IN_BAND}) AS rate FROM balances
)
SELECT customer_id, date_trunc('month', today)::DATE AS statement_month,
       (arg_max(running_total, today) - sum(moved))::DECIMAL(28,2) AS opening_balance,
       sum(moved)::DECIMAL(28,2) AS net_amount, arg_max(running_total, today) AS closing_balance,
       coalesce(sum(running_total * rate), 0)::DOUBLE AS interest_accrued
FROM rated
GROUP BY customer_id, statement_month
"""

_TRANSACTIONS_WITH_LATE_FLAG = f"""
SELECT *, coalesce(transaction_date < max(transaction_date) OVER
    (ORDER BY transaction_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS backdated
FROM ({COUNTED_SQL})
"""

INTEREST_RESTATEMENT_SQL = f"""
WITH flagged AS ({_TRANSACTIONS_WITH_LATE_FLAG})
SELECT late.*, earlier.interest_earned AS interest_before, restated.interest_earned AS interest_after
FROM (SELECT customer_id, count(*) AS backdated_rows FROM flagged WHERE backdated GROUP BY 1) AS late
LEFT JOIN ({account_summary_sql("SELECT * FROM flagged WHERE NOT backdated")}) AS earlier
    ON earlier.customer_id IS NOT DISTINCT FROM late.customer_id
LEFT JOIN ({COMPUTED_INTEREST_SQL}) AS restated ON restated.customer_id IS NOT DISTINCT FROM late.customer_id
"""
