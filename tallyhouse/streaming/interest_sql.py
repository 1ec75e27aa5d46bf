"""DuckDB reference query that computes the interest stream's expected output from the raw tables."""

from tallyhouse.plans.interest_sql import account_summary_sql
from tallyhouse.plans.ledger_sql import COUNTED_SQL

STREAM_ACCOUNT_INTEREST_SQL = account_summary_sql(COUNTED_SQL)
