"""DuckDB reference queries over the raw tables for the estimation jobs that have an exact result."""

from tallyhouse.plans.ledger_sql import RUNNING_BALANCES_SQL

APPROX_HEAVY_ACCOUNTS_SQL = """
SELECT customer_id, count(*) AS rows_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM transaction_data
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY 100 * rows_estimate >= total_rows
"""

BALANCE_TREND_FORECAST_SQL = f"""
SELECT customer_id, count(*) AS point_count, regr_slope(rise, days) AS slope_per_day,
       regr_intercept(rise, days) + min(lowest)::DOUBLE AS projected_balance
FROM (
    SELECT customer_id, transaction_date - DATE '2024-04-30' AS days,
           min(running_total) OVER (PARTITION BY customer_id) AS lowest, running_total - lowest AS rise
    FROM ({RUNNING_BALANCES_SQL}) WHERE transaction_date < DATE '2024-04-01'
)
GROUP BY customer_id
HAVING count(*) >= 3
"""
