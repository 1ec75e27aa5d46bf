"""Declared schemas and readers for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyhouse.folders import Folder
from tallyhouse.functions.quoting import quoted
from tallyhouse.operators.contracts import ContractViolation, enforce_schema
from tallyhouse.sources.csv_files import read_seed

# Location of a job's raw tables: a folder of ``<name>.parquet`` datasets, a Spark catalog database
# given as ``catalog:<database>``, or a mapping of table names to DataFrames.
Source = str | Mapping[str, DataFrame]
CATALOG_PREFIX = "catalog:"

# Tables that fall back to ``<name>.csv`` when the folder has no Parquet version.
SEEDS = ("transaction_data", "interest_rates")

MAX_BATCH_BYTES = 64 * 2**30

SCHEMAS = {
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_shipdate timestamp_ntz""",
    "transaction_data": """
        transaction_id bigint, customer_id bigint, transaction_date date, amount decimal(18,2),
        transaction_type string""",
    "ledger_csv_lines": "file_name string, line_no bigint, line_text string",
    "interest_rates": "rate_id bigint, min_balance bigint, max_balance bigint, interest_rate decimal(6,4)",
    "upstream_amounts": "customer_id bigint, amount decimal(18,2)",
    "raw_customer": """
        customerid bigint, customername string, contactnumber string, email string, address string,
        customer_region string""",
    "customer_detail": """
        customerid bigint, customername string, contactnumber string, email string, address string,
        region string, creditcard string, cardprovider string, governmentid string, dateofbirth date""",
    "customer_data": """
        c_customer_sk bigint, c_customer_id string, c_current_cdemo_sk bigint, c_current_hdemo_sk bigint,
        c_current_addr_sk bigint, c_salutation string, c_first_name string, c_last_name string,
        c_birth_country string, c_email_address string, load_dt timestamp_ntz, update_dt timestamp_ntz""",
    "customer_address_data": """
        ca_address_sk bigint, ca_street_name string, ca_city string, ca_state string, ca_country string,
        load_dt timestamp_ntz, update_dt timestamp_ntz""",
    "stage_customer_feed": """
        customerid string, customername string, segment string, country string, state string,
        load_dt timestamp_ntz""",
    "tag_references": """
        object_database string, object_schema string, object_name string, column_name string,
        tag_name string""",
    "dim_product": "product_id bigint, product_name string, load_dt timestamp_ntz",
}


def get_declared_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_source(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a raw table with its declared schema. Raises ``ContractViolation`` if a column is missing."""
    if isinstance(source, Mapping):
        return _select_declared_columns(source[name], name)
    source = str(source)
    if source.startswith(CATALOG_PREFIX):
        return _select_declared_columns(
            spark.table(relation_name(spark, source, name)), name
        )
    if name in SEEDS and not Folder(spark, source).has(f"{name}.parquet"):
        return read_seed(spark, f"{source}/{name}.csv", SCHEMAS[name])
    _require_columns(spark, f"{source}/{name}.parquet", name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def read_sources(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read multiple raw tables and return them in the given order."""
    return [read_source(spark, source, name) for name in names]


def has_source(spark: SparkSession, source: Source, name: str) -> bool:
    """Return whether the source has a table of this name for ``read_as_stored`` to read."""
    if isinstance(source, Mapping):
        return name in source
    if str(source).startswith(CATALOG_PREFIX):
        return spark.catalog.tableExists(relation_name(spark, source, name))
    return Folder(spark, str(source)).has(f"{name}.parquet")


def read_as_stored(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read all columns of any Parquet or catalog table in the source, without applying a declared schema."""
    if isinstance(source, Mapping):
        return source[name]
    return spark.sql(f"SELECT * FROM {relation_name(spark, source, name)}")


def relation_name(spark: SparkSession, source: Source, name: str) -> str | None:
    """Return a session-independent SQL identifier for a raw Parquet or catalog table, or None for a DataFrame."""
    if isinstance(source, Mapping):
        return None
    source = str(source)
    if source.startswith(CATALOG_PREFIX):
        return f"{source.removeprefix(CATALOG_PREFIX)}.{name}"
    return "parquet." + quoted(Folder(spark, source).path(f"{name}.parquet"))


def stream_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in size-limited micro-batches."""
    return spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)


def stream_source(
    spark: SparkSession, folder: str, name: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders using the named table's schema."""
    return (
        stream_reader(spark, max_batch_bytes)
        .schema(SCHEMAS[name])
        .parquet(folder, recursiveFileLookup=True)
    )


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    schema = get_declared_schema(name)
    return enforce_schema(
        df.drop(
            *[column for column in df.columns if column.lower() not in schema.names]
        ),
        schema,
    )


@lru_cache
def _require_columns(spark: SparkSession, path: str, name: str) -> None:
    """Check once per session that all declared columns exist, since Spark reads missing columns as nulls."""
    actual_columns = {column.lower() for column in spark.read.parquet(path).columns}
    for column in get_declared_schema(name).names:
        if column not in actual_columns:
            raise ContractViolation(column, f"is missing from {path}")
