"""Test that the same job runs on Parquet files, CSV seeds and catalog tables."""

import shutil

import pytest
from pyspark.sql.functions import lit

from tallyhouse.operators.contracts import ContractViolation
from tallyhouse.operators.tags import get_schema_tags, with_tags
from tallyhouse.plans import orders_sql
from tallyhouse.plans.interest import account_interest
from tallyhouse.plans.interest_sql import ACCOUNT_INTEREST_SQL
from tallyhouse.plans.order_views import publish_order_views
from tallyhouse.sources.tables import SEEDS, read_source
from tests.support import assert_matches_sql, connect


def test_interest_from_csv_seeds(spark, small_tables, tmp_path):
    for name in SEEDS:
        connect(small_tables).execute(
            f"COPY {name} TO '{tmp_path / name}.csv' (HEADER)"
        )
    shutil.copy(f"{small_tables}/upstream_amounts.parquet", tmp_path)
    assert_matches_sql(
        account_interest(spark, str(tmp_path)), small_tables, ACCOUNT_INTEREST_SQL
    )


def test_rejects_seed_with_swapped_columns(spark, tmp_path):
    (tmp_path / "interest_rates.csv").write_text(
        "rate_id,max_balance,min_balance,interest_rate\n1,9,0,0.1\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        read_source(spark, str(tmp_path), "interest_rates").collect()


def test_interest_from_catalog_tables_with_extra_columns(
    spark, small_tables, warehouse
):
    for name in (*SEEDS, "upstream_amounts"):
        warehouse.table(name).replace(
            read_source(spark, small_tables, name).select(lit(1).alias("other"), "*")
        )
    assert_matches_sql(
        account_interest(spark, f"catalog:{warehouse.database}"),
        small_tables,
        ACCOUNT_INTEREST_SQL,
    )


def test_rejects_source_with_wrong_column_type(spark):
    df = spark.range(1).selectExpr("id AS customer_id", "double(id) AS amount")
    with pytest.raises(ContractViolation, match="amount"):
        read_source(spark, {"upstream_amounts": df}, "upstream_amounts")


def test_rejects_file_with_missing_column(spark, tmp_path):
    spark.range(1).toDF("customer_id").write.parquet(
        str(tmp_path / "upstream_amounts.parquet")
    )
    with pytest.raises(ContractViolation, match="amount is missing"):
        read_source(spark, str(tmp_path), "upstream_amounts")


def test_read_source_preserves_column_tags(spark):
    df = with_tags(
        spark.range(1).selectExpr("1 AS CUSTOMER_ID", "2.5 AS amount"),
        {"customer_id": "secret"},
    )
    source_df = read_source(spark, {"upstream_amounts": df}, "upstream_amounts")
    assert get_schema_tags(source_df.schema) == {"customer_id": "secret"}


@pytest.mark.parametrize("from_catalog", [False, True])
def test_order_views_persist_across_sessions(
    spark, odd_tables, warehouse, from_catalog
):
    for name in ("orders", "lineitem"):
        warehouse.table(name).replace(read_source(spark, odd_tables, name))
    views = publish_order_views(
        warehouse, f"catalog:{warehouse.database}" if from_catalog else odd_tables
    )
    new_session = spark.newSession()
    for name in views:
        assert not new_session.catalog.tableExists(name)
        view_df = new_session.table(f"{warehouse.database}.{name}")
        assert_matches_sql(
            view_df, odd_tables, getattr(orders_sql, f"{name.upper()}_SQL")
        )
