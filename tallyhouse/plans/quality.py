"""Data quality jobs for the raw sources: uniqueness, nulls, referential integrity, accepted values and freshness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.folders import ScratchFolder
from tallyhouse.models.ledger import TRANSACTION_TYPES
from tallyhouse.models.orders import STATUS_CODES
from tallyhouse.models.validation import validate_transactions
from tallyhouse.operators import checks
from tallyhouse.operators.changes import LOADED_AT
from tallyhouse.operators.checks import (
    accepted_values,
    check_column,
    not_null,
    relationship,
    unique,
)
from tallyhouse.operators.freshness import (
    FreshnessRule,
    get_change_range,
    check_daily_freshness,
    check_freshness,
)
from tallyhouse.operators.skew import rebalance
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.sinks.warehouse import Target, open_target
from tallyhouse.sources.tables import (
    Source,
    has_source,
    read_as_stored,
    read_source,
    read_sources,
)

# Accepted values for customer_region.
REGIONS = ("Central", "Coast", "Uplands", "Lakes", "Delta", "Islands", "Frontier")

UNIQUE_KEYS = {
    "transaction_data": "transaction_id",
    "raw_customer": "customerid",
    "customer_detail": "customerid",
}
REQUIRED_LEDGER_COLUMNS = (
    "customer_id",
    "transaction_date",
    "amount",
    "transaction_type",
)
# Each entry is (child table, foreign key, parent table, parent key).
RELATIONSHIPS = (
    ("transaction_data", "customer_id", "raw_customer", "customerid"),
    ("upstream_amounts", "customer_id", "raw_customer", "customerid"),
    ("customer_data", "c_current_addr_sk", "customer_address_data", "ca_address_sk"),
)
CATEGORICAL_COLUMNS = (
    ("transaction_data", "transaction_type", TRANSACTION_TYPES),
    ("raw_customer", "customer_region", REGIONS),
    ("orders", "o_orderstatus", STATUS_CODES),
)
TIMESTAMPED_SOURCES = (
    "dim_product",
    "customer_data",
    "customer_address_data",
    "stage_customer_feed",
)
FRESHNESS_RULE = FreshnessRule()


class Watched(NamedTuple):
    """A table monitored for freshness, with its timestamp column and thresholds."""

    name: str
    column: str = LOADED_AT
    rule: FreshnessRule = FRESHNESS_RULE

    @classmethod
    def parse(cls, spec: str) -> Watched:
        """Parse ``name``, ``name:column`` or ``name:column:warn_hours:error_hours``."""
        name, column, *hours = spec.split(":") if ":" in spec else (spec, LOADED_AT)
        return cls(
            name,
            column,
            FreshnessRule(*[timedelta(hours=float(threshold)) for threshold in hours]),
        )

    def __str__(self) -> str:
        return self.name


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the duplicate keys in each source. The check passes if the result is empty."""
    duplicates = {
        name: checks.find_duplicate_keys(read_source(spark, source, name), key)
        for name, key in UNIQUE_KEYS.items()
    }
    return union_with_label("table_name", duplicates)


def check_not_null_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return ledger rows with a null in a required column. The check passes if the result is empty."""
    return checks.find_null_rows(
        read_source(spark, source, "transaction_data"), REQUIRED_LEDGER_COLUMNS
    )


def check_relationships(spark: SparkSession, source: Source) -> DataFrame:
    """Return foreign keys with no matching parent row. The check passes if the result is empty."""
    orphans = {}
    for child_table, foreign_key, parent_table, parent_key in RELATIONSHIPS:
        child_df, parent_df = read_sources(spark, source, child_table, parent_table)
        orphans[child_table] = checks.find_orphan_keys(
            child_df, foreign_key, parent_df, parent_key
        )
    return union_with_label("child_table", orphans)


def check_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return values outside each categorical column's accepted set. The check passes if the result is empty."""
    invalid_values = {
        column: checks.find_unaccepted_values(
            read_source(spark, source, table), column, accepted
        )
        for table, column, accepted in CATEGORICAL_COLUMNS
    }
    return union_with_label("column_name", invalid_values)


def customer_source_disagreements(spark: SparkSession, source: Source) -> DataFrame:
    """Return value mismatches between the contact and detail sources, by customer and column."""
    contacts, details = read_sources(spark, source, "raw_customer", "customer_detail")
    details = details.withColumnRenamed("region", "customer_region").select(
        contacts.columns
    )
    mismatches = checks.find_value_mismatches(contacts, details, "customerid")
    return mismatches.withColumnsRenamed(
        {"only_first": "only_in_contacts", "only_second": "only_in_details"}
    )


def source_check_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return one result row per check on the raw ledger and customer tables."""
    ledger, customers = read_sources(spark, source, "transaction_data", "raw_customer")
    customer_exists_check = relationship(customers, "customerid", checks.WARN)
    return checks.report(
        [
            check_column(ledger, "transaction_id", ledger_id_unique=unique()),
            check_column(ledger, "transaction_date", ledger_date_not_null=not_null()),
            check_column(ledger, "amount", ledger_amount_not_null=not_null()),
            check_column(
                ledger,
                "transaction_type",
                ledger_type_accepted=accepted_values(TRANSACTION_TYPES),
            ),
            check_column(
                ledger, "customer_id", ledger_customer_exists=customer_exists_check
            ),
            check_column(
                customers,
                "customerid",
                customer_id_unique=unique(),
                customer_id_not_null=not_null(),
            ),
        ]
    )


def ledger_validated_publish(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish deduplicated valid transactions, and quarantine invalid ones with their first failed check.

    Both tables include each row's occurrence count (``copies``) and validation result (``outcome``).
    """
    warehouse = open_target(spark, target)
    ledger, customers = read_sources(spark, source, "transaction_data", "raw_customer")
    with ScratchFolder(spark) as scratch:
        results = validate_transactions(ledger, customers, scratch)
        is_accepted = col("outcome") == "accepted"
        quarantine = warehouse.table("ledger_quarantine").replace(
            rebalance(results.filter(~is_accepted))
        )
        published = warehouse.table("ledger_validated").replace(
            results.filter(is_accepted)
        )
    return published.read().unionByName(quarantine.read())


def source_freshness(
    spark: SparkSession,
    source: Source,
    *,
    tables: Sequence[Watched] = tuple(map(Watched, TIMESTAMPED_SOURCES)),
    as_of: datetime | None = None,
) -> DataFrame:
    """Check the age of each table's latest load at ``as_of`` (default: now). Absent tables get status 'missing'."""

    def check_table_freshness(table: Watched) -> DataFrame:
        if has_source(spark, source, table.name):
            return check_freshness(
                read_as_stored(spark, source, table.name),
                table.rule,
                as_of,
                table.column,
            )
        empty_df = spark.range(0).select(
            lit(None).cast("timestamp_ntz").alias(LOADED_AT)
        )
        return check_freshness(empty_df, table.rule, as_of).withColumn(
            "status", lit(checks.MISSING)
        )

    return union_with_label(
        "source_name", {table.name: check_table_freshness(table) for table in tables}
    )


def freshness_history(
    spark: SparkSession, source: Source, *, rule: FreshnessRule = FRESHNESS_RULE
) -> DataFrame:
    """Evaluate the freshness rule for every day of each source's history to show when it was stale."""
    load_times = union_with_label(
        "source_name",
        {
            name: df.select(LOADED_AT)
            for name, df in _read_timestamped_sources(spark, source).items()
        },
    )
    return check_daily_freshness(load_times, "source_name", rule)


def high_water_marks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each source's earliest and latest change timestamps, as starting points for incremental loads."""
    return union_with_label(
        "source_name",
        {
            name: get_change_range(df)
            for name, df in _read_timestamped_sources(spark, source).items()
        },
    )


def _read_timestamped_sources(
    spark: SparkSession, source: Source
) -> dict[str, DataFrame]:
    return {name: read_source(spark, source, name) for name in TIMESTAMPED_SOURCES}
