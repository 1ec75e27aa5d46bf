"""Test file clustering, global row numbering and lead values across quantile blocks."""

from collections import defaultdict
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.operators.ordering import cluster, with_next_value, with_quantile_block
from tallyhouse.plans import governance, ledger, orders, publishing
from tallyhouse.plans.orders_sql import ORDER_ITEMS_SQL
from tests.support import to_multiset, query, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def assert_ascending_nulls_last(keys):
    sort_keys = [[(value is None, value) for value in key] for key in keys]
    assert sort_keys == sorted(sort_keys)


def read_rows_in_file_order(df, columns):
    arrow_tables = [
        pq.read_table(unquote(urlparse(path).path), columns=columns)
        for path in sorted(df.inputFiles())
    ]
    return [
        tuple(row.values())
        for arrow_table in arrow_tables
        for row in arrow_table.to_pylist()
    ]


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (orders.order_facts, ["order_date"]),
        (ledger.ledger_clustered, ["customer_id", "transaction_date"]),
        (publishing.customers_clustered, ["customerid"]),
        (publishing.customers_numbered, ["customerid"]),
    ],
)
def test_clustered_files_are_globally_sorted(spark, odd_tables, warehouse, job, keys):
    result_df = job(spark, odd_tables, warehouse)
    assert len(result_df.inputFiles()) > 1
    assert_ascending_nulls_last(read_rows_in_file_order(result_df, keys))
    assert warehouse.table(job.__name__).definition().cluster_by == keys


def test_cluster_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 48_000, numPartitions=16).select(
        when(col("id") % 2 == 0, col("id")).alias("key")
    )
    partition_sizes_df = cluster(df, ["key"]).groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 48_000 / 4


def test_customer_row_numbers_are_consecutive_in_id_order(spark, any_tables):
    rows = sorted(
        publishing.customers_numbered(spark, any_tables).collect(),
        key=lambda row: row.rn,
    )
    assert [row.rn for row in rows] == list(range(1, len(rows) + 1))
    assert_ascending_nulls_last([row[:1] for row in rows])
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        query(any_tables, "FROM raw_customer")
    )


def test_export_positions_match_row_order_in_files(spark, any_tables, warehouse):
    columns = ["order_date", "order_key", "line_number", "extended_price"]
    result_df = orders.order_items_sorted_export(spark, any_tables, warehouse)
    stored_rows = read_rows_in_file_order(
        warehouse.table("order_items_export").read(), columns
    )
    assert to_multiset(result_df) == to_multiset(
        (position, *row) for position, row in enumerate(stored_rows, start=1)
    )
    assert to_multiset(stored_rows) == to_multiset(
        query(any_tables, f"SELECT {', '.join(columns)} FROM ({ORDER_ITEMS_SQL})")
    )
    assert_ascending_nulls_last([row[:1] for row in stored_rows])


def test_tagged_view_is_sorted_by_id(spark, odd_tables):
    assert_ascending_nulls_last(
        [
            row[:1]
            for row in governance.customer_tagged_view(spark, odd_tables).collect()
        ]
    )


def test_next_value_crosses_block_boundaries_and_splits_hot_key(spark):
    df = spark.range(3000).select(
        when(col("id") < 2000, 0).otherwise(col("id") % 300).alias("key"),
        when(col("id") < 2000, col("id"))
        .otherwise((col("id") - 2500) * 10**9 - 1)
        .alias("value"),
    )
    result_df = with_next_value(
        with_quantile_block(df, col("value"), "block"), "key", "block", "value", "next"
    )
    values_by_key = defaultdict(list)
    for key, value in sorted(df.collect()):
        values_by_key[key].append(value)
    expected = [
        (key, *pair)
        for key, values in values_by_key.items()
        for pair in zip(values, [*values[1:], None])
    ]
    assert to_multiset(result_df.select("key", "value", "next")) == to_multiset(
        expected
    )
    assert max(to_multiset(result_df.select("key", "block")).values()) < 3000 / 4
