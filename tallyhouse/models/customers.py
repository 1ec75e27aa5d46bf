"""The customer dimension, with and without addresses, built from versioned source records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.changes import (
    change_time,
    deduplicate_merge_batch,
    latest_per_key,
    struct_field_paths,
    version,
)
from tallyhouse.operators.ordering import with_next_value, with_quantile_block
from tallyhouse.operators.skew import hot_keys, salted_join

RAW_KEY = "c_customer_sk"
RAW_ADDRESS_KEY = "ca_address_sk"
ADDRESS_FOREIGN_KEY = "c_current_addr_sk"
KEY = "customer_sk"
ADDRESS_KEY = "customer_address_sk"

# Mappings from raw customer and address column names to dimension column names.
CUSTOMER_COLUMNS = {
    "c_customer_sk": "customer_sk",
    "c_customer_id": "customer_id",
    "c_salutation": "customer_salutation",
    "c_first_name": "first_name",
    "c_last_name": "last_name",
    "c_birth_country": "birth_country",
    "c_email_address": "email_address",
}
ADDRESS_COLUMNS = {
    "ca_address_sk": "customer_address_sk",
    "ca_street_name": "street_name",
    "ca_city": "city",
    "ca_state": "state",
    "ca_country": "country",
}
CUSTOMER_TIMESTAMP_COLUMNS = {
    "load_dt": "customer_load_dt",
    "update_dt": "customer_update_dt",
}
ADDRESS_TIMESTAMP_COLUMNS = {
    "load_dt": "address_load_dt",
    "update_dt": "address_update_dt",
}

CUSTOMER_RENAMES = CUSTOMER_COLUMNS | CUSTOMER_TIMESTAMP_COLUMNS
ADDRESS_RENAMES = ADDRESS_COLUMNS | ADDRESS_TIMESTAMP_COLUMNS


def to_dimension_schema(customers: DataFrame) -> DataFrame:
    """Select and rename raw customer columns to match the dimension schema."""
    return customers.select(*CUSTOMER_RENAMES).toDF(*CUSTOMER_RENAMES.values())


def join_addresses(
    customers: DataFrame,
    addresses: DataFrame,
    hot_addresses: Sequence,
    how: str = "left",
) -> DataFrame:
    """Join raw customer rows to their matching address, if any. ``addresses`` must have one row per key."""
    address_lookup = addresses.withColumnsRenamed(ADDRESS_RENAMES).withColumn(
        ADDRESS_FOREIGN_KEY, col(ADDRESS_KEY)
    )
    joined = salted_join(
        customers.withColumnsRenamed(CUSTOMER_RENAMES),
        address_lookup,
        ADDRESS_FOREIGN_KEY,
        hot_addresses,
        how,
    )
    mappings = (
        CUSTOMER_COLUMNS,
        ADDRESS_COLUMNS,
        CUSTOMER_TIMESTAMP_COLUMNS,
        ADDRESS_TIMESTAMP_COLUMNS,
    )
    return joined.select([name for mapping in mappings for name in mapping.values()])


def build_dimension_batch(customers: DataFrame) -> DataFrame:
    """Build the deduplicated batch to merge into the customer dimension."""
    return to_dimension_schema(deduplicate_merge_batch(customers, RAW_KEY))


def build_address_batch(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build the deduplicated batch to merge into the customer dimension with addresses."""
    latest_addresses = latest_per_key(addresses, RAW_ADDRESS_KEY)
    return join_addresses(
        deduplicate_merge_batch(customers, RAW_KEY),
        latest_addresses,
        hot_keys(customers, ADDRESS_FOREIGN_KEY),
    )


def join_latest_versions(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Join the latest version of each customer with a non-null key to the latest version of their address."""
    latest_addresses = latest_per_key(addresses, RAW_ADDRESS_KEY)
    return join_addresses(
        latest_per_key(customers, RAW_KEY),
        latest_addresses,
        hot_keys(customers, ADDRESS_FOREIGN_KEY),
    )


def filter_changed_pairs(pairs: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Keep the pairs whose customer or address last changed between ``start`` and ``end``, inclusive."""
    customer_changed, address_changed = (
        coalesce(timestamp_cols["update_dt"], timestamp_cols["load_dt"]).between(
            timestamp_literal(start), timestamp_literal(end)
        )
        for timestamp_cols in (CUSTOMER_TIMESTAMP_COLUMNS, ADDRESS_TIMESTAMP_COLUMNS)
    )
    return pairs.filter(customer_changed | address_changed)


def build_scd2_history(customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per key and change time, valid until the key's next change."""
    valid_customers = customers.filter(
        col(RAW_KEY).isNotNull() & change_time().isNotNull()
    )
    seconds = (change_time() - timestamp_literal(datetime(2000, 1, 1))).cast(
        "decimal(20,6)"
    )
    versions = (
        with_quantile_block(valid_customers, seconds, "era")
        .groupBy(col(RAW_KEY).alias(KEY), "era", change_time().alias("valid_from"))
        .agg(F.max(version(customers)).alias("newest"))
    )
    history = with_next_value(versions, KEY, "era", "valid_from", "valid_to")
    history = history.select(
        *struct_field_paths("newest", CUSTOMER_COLUMNS), "valid_from", "valid_to"
    )
    return history.withColumnsRenamed(CUSTOMER_COLUMNS).withColumn(
        "is_current", col("valid_to").isNull()
    )
