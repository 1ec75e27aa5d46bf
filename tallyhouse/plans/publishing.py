"""Jobs that publish the customer contact and detail tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.models.customer_profile import age_and_card_check
from tallyhouse.operators.contracts import enforce_schema
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.operators.tags import with_tags
from tallyhouse.plans.governance import CONTACT_TAGS
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.tagged import rebuild_tagged
from tallyhouse.sinks.warehouse import Target, open_target
from tallyhouse.sources.tables import Source, read_source

ID = "customerid"

# Schema contracts for the contact table, without and with row numbers.
CONTACT_TEXT_COLUMNS = (
    "customername",
    "contactnumber",
    "email",
    "address",
    "customer_region",
)
CONTACT_CONTRACT = StructType(
    [
        StructField(ID, LongType()),
        *(StructField(name, StringType()) for name in CONTACT_TEXT_COLUMNS),
    ]
)
NUMBERED_CONTRACT = StructType([*CONTACT_CONTRACT, StructField("rn", LongType())])

# IDs of the customers whose details are deleted before and after the numbered table is built.
DELETED_BEFORE, DELETED_AFTER = 1, 19
NUMBERED_DETAILS = "customers_numbered_details"


def delete_customer(table: Table, customer_id: int) -> Table:
    """Delete all rows for one customer. The cost is independent of table size."""
    return table.delete_keys(
        table.spark.range(0, 1, numPartitions=1).select(lit(customer_id).alias(ID))
    )


def build_run_log_rows(details: DataFrame, incremental: bool) -> DataFrame:
    """Return one log row per customer record, with the incremental flag as the string 'True' or 'False'."""
    return details.select(lit(str(incremental)).alias("is_incremental_check"))


def append_run_log(
    log_table: Table, details: DataFrame, run_id: str | None = None
) -> Table:
    """Append a run to the log, marking it as incremental if the log table already exists."""
    return log_table.append(
        build_run_log_rows(details, incremental=log_table.exists()), run_id=run_id
    )


def customer_details(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rebuild the table of sensitive customer details without masking."""
    table = open_target(spark, target).table("customer_details")
    return table.replace(
        read_source(spark, source, "customer_detail"),
        description="Sensitive customer details",
    ).read()


def customer_run_log(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Append one run to the run log, which has no unique key. Publish the details table first if it is missing."""
    warehouse = open_target(spark, target)
    details_table = warehouse.table("customer_details")
    details = (
        details_table.read()
        if details_table.exists()
        else customer_details(spark, source, warehouse)
    )
    return append_run_log(warehouse.table("customer_run_log"), details).read()


def customer_detail_delete(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    customer_ids: Sequence[int],
) -> DataFrame:
    """Delete each customer from the details table, then compact it once to rewrite its files without them."""
    table = _ensure_details_table(
        open_target(spark, target).table("customer_details"), source
    )
    for customer_id in customer_ids:
        delete_customer(table, customer_id)
    return table.compact().read()


def customers_clustered(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rebuild the contact table clustered by customer ID for fast lookups."""
    table = open_target(spark, target).table("customers_clustered")
    return table.replace(
        read_source(spark, source, "raw_customer"), cluster_by=[ID]
    ).read()


def customers_numbered(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    delete_before: int = DELETED_BEFORE,
    delete_after: int = DELETED_AFTER,
) -> DataFrame:
    """Rebuild the contacts as a clustered, tagged table with an enforced schema and row numbers in ID order.

    One customer is deleted from the job's own copy of the details before the build, and another after it.
    """
    warehouse = open_target(spark, target)
    table = warehouse.table("customers_numbered")
    contacts = read_source(spark, source, "raw_customer")
    details_table = _ensure_details_table(warehouse.table(NUMBERED_DETAILS), source)

    delete_customer(details_table, delete_before)
    numbered = enforce_schema(add_row_numbers(contacts, [ID], "rn"), NUMBERED_CONTRACT)
    rebuild_tagged(
        table, numbered, CONTACT_TAGS, cluster_by=[ID], already_clustered=True
    )
    delete_customer(details_table, delete_after)
    return table.read()


def python_model_table(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    model: Callable[[DataFrame, date], DataFrame] = age_and_card_check,
    as_of: date = date(2024, 4, 2),
    name: str = "customer_profile",
) -> DataFrame:
    """Overwrite a table with the result of applying ``model`` to the customer details and the run date.

    ``model`` receives a Spark DataFrame. Pandas logic belongs in ``mapInPandas``, which runs it in
    batches on the executors.
    """
    result = read_source(spark, source, "customer_detail").transform(model, as_of)
    return open_target(spark, target).table(name).replace(result).read()


def _ensure_details_table(table: Table, source: Source) -> Table:
    """Return the details table, creating it from the source with tagged contact columns if it is missing."""
    if not table.exists():
        table.replace(
            with_tags(read_source(table.spark, source, "customer_detail"), CONTACT_TAGS)
        )
    return table
