"""Streaming jobs for customer and address changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.folders import ScratchFolder
from tallyhouse.models.customers import (
    ADDRESS_FOREIGN_KEY,
    KEY,
    RAW_ADDRESS_KEY,
    RAW_KEY,
    to_dimension_schema,
    join_addresses,
)
from tallyhouse.operators.changes import (
    build_key_range_filter,
    newer_than_stored,
    latest_per_key,
    filter_by_batch_keys,
)
from tallyhouse.operators.skew import hot_keys, broadcast_or_salted_join
from tallyhouse.operators.tags import Tags, mask_tagged, with_tags
from tallyhouse.plans.governance import PII_TAG
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Target, open_target
from tallyhouse.sources.tables import Source
from tallyhouse.streaming.feeding import stream_or_replay
from tallyhouse.streaming.runner import (
    from_stored_batch,
    get_state_table,
    start_table_stream,
)

PII_COLUMN_TAGS = dict.fromkeys(("first_name", "last_name", "email_address"), PII_TAG)


def keep_customers(
    table: Table, customers: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each customer. Streaming state tracks it, so the table is never read."""
    latest_customers = to_dimension_schema(latest_per_key(customers, RAW_KEY))
    table.create_if_missing(latest_customers.schema)

    def write_batch(batch: DataFrame, run_id: str) -> None:
        table.merge(batch, [KEY], unique=True, run_id=run_id)

    return start_table_stream(
        table, latest_customers, write_batch, mode="update", every=every
    )


def keep_customers_with_addresses(
    table: Table,
    customers: DataFrame,
    addresses: DataFrame,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each customer, joined to the latest version of their address.

    A stream-stream join would require a watermark. Instead, each side's latest rows are stored in a
    state table, and each batch rewrites the customers whose record or address changed.
    Only batches with an address change scan the full customer state, once, to find the affected customers.
    """
    customer_state = get_state_table(table, "customers", customers.schema, [RAW_KEY])
    address_state = get_state_table(
        table, "addresses", addresses.schema, [RAW_ADDRESS_KEY]
    )
    table.create_if_missing(
        join_addresses(
            customer_state.read(), address_state.read(), hot_addresses=[]
        ).schema
    )
    changes = customers.select(struct("*").alias("customer")).unionByName(
        addresses.select(struct("*").alias("address")), allowMissingColumns=True
    )

    @from_stored_batch
    def write_batch(batch: DataFrame, run_id: str, scratch: ScratchFolder) -> None:
        def upsert_state(state_table: Table, struct_col: str, key: str) -> DataFrame:
            incoming = batch.select(f"{struct_col}.*").dropna(subset=key)
            updates = newer_than_stored(
                incoming,
                state_table.read().filter(build_key_range_filter(incoming, key)(key)),
                key,
            )
            return state_table.merge(
                updates, [key], unique=True, run_id=run_id
            ).read_run(run_id)

        affected = upsert_state(customer_state, "customer", RAW_KEY)
        changed_address_keys = (
            upsert_state(address_state, "address", RAW_ADDRESS_KEY)
            .select(RAW_ADDRESS_KEY)
            .toDF(ADDRESS_FOREIGN_KEY)
        )
        if not changed_address_keys.isEmpty():
            matched_customers = broadcast_or_salted_join(
                customer_state.read(), changed_address_keys, ADDRESS_FOREIGN_KEY, "semi"
            )
            affected = scratch.store(
                affected.unionByName(matched_customers.join(affected, RAW_KEY, "anti"))
            )
        address_keys = affected.select(ADDRESS_FOREIGN_KEY).toDF(RAW_ADDRESS_KEY)
        addresses_in_range = address_state.read().filter(
            build_key_range_filter(address_keys, RAW_ADDRESS_KEY)(RAW_ADDRESS_KEY)
        )
        matched_addresses = filter_by_batch_keys(
            addresses_in_range, address_keys, RAW_ADDRESS_KEY
        )
        hot_addresses = hot_keys(affected, ADDRESS_FOREIGN_KEY)
        table.merge(
            join_addresses(affected, matched_addresses, hot_addresses),
            [KEY],
            unique=True,
            run_id=run_id,
        )

    return start_table_stream(
        table,
        changes,
        write_batch,
        memories=[customer_state, address_state],
        every=every,
    )


def keep_masked_changes(
    table: Table,
    customers: DataFrame,
    *,
    tags: Tags = PII_COLUMN_TAGS,
    every: str | None = None,
) -> StreamingQuery:
    """Append every customer change, tagging and masking columns before anything is written to disk."""
    masked = mask_tagged(with_tags(to_dimension_schema(customers), tags))
    table.create_if_missing(
        masked.schema, "Customer changes with personal columns masked"
    )
    return start_table_stream(
        table,
        masked,
        lambda batch, run_id: table.append(batch, run_id=run_id),
        every=every,
    )


def stream_customer_upsert(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Stream customer changes into the dimension, keeping the latest version of each customer."""
    table = open_target(spark, target).table("current_customers")
    return stream_or_replay(source, ["customer_data"], table, keep_customers, inbox)


def stream_customer_addresses(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Stream customer and address changes into the address-enriched customer dimension."""
    table = open_target(spark, target).table("current_customer_addresses")
    return stream_or_replay(
        source,
        ["customer_data", "customer_address_data"],
        table,
        keep_customers_with_addresses,
        inbox,
    )


def stream_masked_publish(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Stream customer changes into a shareable table with PII columns masked."""
    table = open_target(spark, target).table("masked_customer_changes")
    return stream_or_replay(
        source, ["customer_data"], table, keep_masked_changes, inbox
    )
