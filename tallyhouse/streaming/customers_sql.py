"""DuckDB reference queries that compute the customer streams' expected output from the raw tables."""

from tallyhouse.plans.customers_sql import (
    CUSTOMER_ADDRESS_FULL_REFRESH_SQL,
    customers_sql,
    dimension_sql,
)
from tallyhouse.plans.governance_sql import mask_sql

STREAM_CUSTOMER_UPSERT_SQL = customers_sql("c_customer_sk IS NOT NULL")

STREAM_CUSTOMER_ADDRESSES_SQL = (
    f"SELECT * FROM ({CUSTOMER_ADDRESS_FULL_REFRESH_SQL}) WHERE customer_sk IS NOT NULL"
)

STREAM_MASKED_PUBLISH_SQL = f"""
SELECT * REPLACE ({", ".join(f"{mask_sql(name)} AS {name}" for name in ("first_name", "last_name", "email_address"))})
FROM ({dimension_sql("SELECT * FROM customer_data")})
"""
