"""Test the query plan properties required to scale to large and skewed tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    spark_partition_id,
    timestamp_micros,
    when,
)

from tallyhouse.folders import ScratchFolder
from tallyhouse.models import customers, orders
from tallyhouse.models.validation import validate_transactions
from tallyhouse.operators.bands import join_bands
from tallyhouse.operators.changes import (
    changed_on,
    build_key_range_filter,
    filter_by_batch_keys,
)
from tallyhouse.operators.checks import find_duplicate_keys
from tallyhouse.operators.skew import (
    hot_keys,
    lookup_join,
    salted_join,
    estimate_shuffle_partitions,
)
from tallyhouse.plans import interest, ledger
from tallyhouse.plans.order_views import publish_order_views
from tallyhouse.sources.tables import read_source, read_sources
from tests.support import (
    to_multiset,
    create_df,
    count_spark_jobs,
    get_physical_plan,
    settings,
)

ROWS = 60_000

# Simulate large tables: disable auto-broadcast and lower the thresholds for splitting skewed partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def final_plan(spark, capsys):
    def execute_and_explain(df):
        with settings(spark, LARGE_SCALE_CONF):
            df.toArrow()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


def generate_source_table(spark, source_dir, name, **columns):
    """Generate ``ROWS`` source table rows with the given columns derived from ``id`` and the rest null."""
    df = spark.range(0, ROWS, numPartitions=8).select(
        *[expr.alias(column) for column, expr in columns.items()]
    )
    return (
        read_source(spark, source_dir, name)
        .limit(0)
        .unionByName(df, allowMissingColumns=True)
    )


def skewed_key():
    return when(col("id") % 3 == 0, 1).otherwise(col("id"))


def largest_task_share(spark, df):
    """Return the fraction of rows in the largest partition, with adaptive query execution disabled."""
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == ROWS
    return max(partition_sizes) / ROWS


@pytest.mark.parametrize("shared", [1, None])
def test_address_batch_distributes_skewed_address_key(spark, empty_tables, shared):
    address_key = when(skewed_key() == 1, shared).otherwise(col("id"))
    customers_df = generate_source_table(
        spark,
        empty_tables,
        "customer_data",
        c_customer_sk=col("id"),
        c_current_addr_sk=address_key,
    )
    addresses_df = generate_source_table(
        spark, empty_tables, "customer_address_data", ca_address_sk=col("id") % 50_000
    )
    joined_df = customers.build_address_batch(customers_df, addresses_df).where(
        "customer_address_sk IS DISTINCT FROM -1"
    )
    assert largest_task_share(spark, joined_df) < 0.1


def test_order_items_join_distributes_skewed_order_key(spark, empty_tables):
    raw_orders_df = generate_source_table(
        spark, empty_tables, "orders", o_orderkey=col("id") + 1
    )
    raw_lines_df = generate_source_table(
        spark, empty_tables, "lineitem", l_orderkey=skewed_key()
    )
    assert (
        largest_task_share(
            spark,
            orders.items(
                orders.stage_orders(raw_orders_df), orders.stage_lines(raw_lines_df)
            ),
        )
        < 0.1
    )


def test_scd2_history_distributes_hot_key_with_versions_in_same_second(
    spark, empty_tables
):
    microseconds = when(skewed_key() == 1, col("id")).otherwise(col("id") * 10**8)
    loaded_at = timestamp_micros(microseconds).cast("timestamp_ntz")
    versions_df = generate_source_table(
        spark,
        empty_tables,
        "customer_data",
        c_customer_sk=skewed_key(),
        load_dt=loaded_at,
    )
    with settings(spark, LARGE_SCALE_CONF):
        history_df = customers.build_scd2_history(versions_df).where(
            "is_current OR valid_to > valid_from"
        )
    assert largest_task_share(spark, history_df) < 0.1


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot", [[1], [None], [1, 3, 9, None]])
@pytest.mark.parametrize("join", [lookup_join, salted_join])
def test_join_result_is_independent_of_hot_keys(spark, join, hot, how):
    df = create_df(
        spark,
        [(key, "row") for key in (1, 1, 2, 2, 3, None, None)],
        "key bigint, kind string",
    )
    lookup_df = create_df(
        spark,
        [(1, "one"), (2, "two"), (4, "four"), (None, "none")],
        "key bigint, name string",
    )
    assert to_multiset(join(df, lookup_df, "key", hot, how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_merged_table_read_uses_skew_join_for_null_keys(spark, warehouse, final_plan):
    df = spark.range(0, ROWS, numPartitions=8).select(
        nullif(skewed_key(), lit(1)).alias("key"), "id"
    )
    table = warehouse.table("merged").replace(df).merge(df.where("id % 7 = 0"), ["key"])
    assert "skew=true" in final_plan(table.read())


def test_small_batch_filter_uses_broadcast_semi_join(spark, sample_tables, warehouse):
    staged_orders_df = orders.stage_orders(read_source(spark, sample_tables, "orders"))
    batch_df = warehouse.table("batch").replace(staged_orders_df.limit(10)).read()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert re.search(
            "BroadcastHashJoin .* LeftSemi",
            get_physical_plan(
                filter_by_batch_keys(staged_orders_df, batch_df, "order_key")
            ),
        )


@pytest.mark.parametrize(
    "keys",
    [[], [None], [5], [3, *range(50_000, 50_100), None], [-(2**63), 0, 2**63 - 1]],
)
def test_key_range_filter_matches_batch_keys_and_excludes_gaps(spark, keys):
    batch_df = create_df(spark, [(key,) for key in keys], "id bigint")
    stored_df = spark.range(ROWS).union(
        create_df(spark, [(None,), (-(2**63),), (2**63 - 1,)], "id bigint")
    )
    assert to_multiset(
        stored_df.where(build_key_range_filter(batch_df, "id")("id"))
    ) == to_multiset(batch_df)


def test_hot_address_key_adds_no_file_scan(spark, small_tables):
    customers_df, addresses_df = read_sources(
        spark, small_tables, "customer_data", "customer_address_data"
    )
    assert [
        get_physical_plan(
            customers.join_addresses(customers_df, addresses_df, hot)
        ).count("FileScan")
        for hot in ([], [1])
    ] == [2, 2]


def test_band_join_with_many_bands_distributes_skewed_balance(spark):
    bands_df = spark.range(1_000).selectExpr("id * 60 AS low", "id * 60 + 59 AS high")
    balances_df = spark.range(0, ROWS, numPartitions=8).withColumn(
        "balance", skewed_key()
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join_bands(balances_df, bands_df, "balance", "low", "high")
    assert largest_task_share(spark, joined_df) < 0.1


def test_permanent_order_items_view_distributes_skewed_order_key(
    spark, empty_tables, warehouse
):
    warehouse.table("orders").replace(
        generate_source_table(spark, empty_tables, "orders", o_orderkey=col("id") + 1)
    )
    warehouse.table("lineitem").replace(
        generate_source_table(spark, empty_tables, "lineitem", l_orderkey=skewed_key())
    )
    publish_order_views(warehouse, f"catalog:{warehouse.database}")
    assert (
        largest_task_share(spark, spark.table(f"{warehouse.database}.order_items"))
        < 0.1
    )


def test_order_items_view_reuses_hot_key_sample_in_both_branches(
    spark, sample_tables, warehouse, final_plan, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.skew.MIN_PROBE_HITS", 1)
    plan = final_plan(publish_order_views(warehouse, sample_tables)["order_items"])
    assert plan.count("Sample") == 1 and re.search(
        "ReusedExchange .*BroadcastExchange", plan
    )


def test_order_views_are_lazy_and_summary_aggregates_before_shuffle(
    spark, small_tables, warehouse
):
    source = {
        name: read_source(spark, small_tables, name) for name in ("orders", "lineitem")
    }
    views = {}
    assert (
        count_spark_jobs(
            spark, lambda: views.update(publish_order_views(warehouse, source))
        )
        == 0
    )
    with settings(spark, LARGE_SCALE_CONF):
        plan_nodes = re.findall(
            "Exchange|partial_sum|FileScan",
            get_physical_plan(views["order_item_summary"]),
        )
    assert plan_nodes[0] == "Exchange" and set(
        plan_nodes[1 : plan_nodes.index("FileScan")]
    ) == {"partial_sum"}


def test_hot_key_sampling_uses_fixed_seed(spark, monkeypatch):
    plans, df_class = [], type(spark.range(0))
    monkeypatch.setattr(
        df_class, "collect", lambda df: plans.append(get_physical_plan(df)) or []
    )
    hot_keys(spark.range(10), "id")
    assert re.search(r"Sample 0.0, 0.001, false, 0\b", plans[0])


@pytest.mark.parametrize(("count", "width"), [(ROWS, 2_000), (ROWS // 10, 30_000)])
def test_duplicate_key_check_limits_bytes_per_partition(spark, count, width):
    df = spark.range(0, count, numPartitions=8).selectExpr(
        "id DIV 2 AS key", f"lpad(id, {width}, '0') AS text"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        partition_totals = (
            find_duplicate_keys(df, "key")
            .groupBy(spark_partition_id())
            .sum("distinct_rows")
            .collect()
        )
    partition_sizes = [size for _, size in partition_totals]
    assert sum(partition_sizes) == count
    assert max(partition_sizes) * width < 40 * 2**20


@pytest.mark.parametrize(
    ("count", "partitions"), [(0, 1), (25, 3), (5_000, 200), (39_999, 1_000)]
)
def test_shuffle_partition_count_is_capped_until_max_partition_size(
    spark, monkeypatch, count, partitions
):
    monkeypatch.setattr("tallyhouse.operators.skew.PARTITION_BYTES", 160)
    monkeypatch.setattr("tallyhouse.operators.skew.MAX_PARTITION_BYTES", 640)
    assert estimate_shuffle_partitions(spark.range(count)) == partitions


def test_unique_keys_are_checked_in_one_shuffle_without_pre_aggregation(
    spark, final_plan
):
    df = spark.range(0, ROWS, numPartitions=8).selectExpr(
        "id * 3 AS key", "id % 7 AS amount"
    )
    plan_nodes = re.findall(
        "Exchange|Aggregate", final_plan(find_duplicate_keys(df, "key"))
    )
    assert plan_nodes.count("Exchange") == 1 and plan_nodes[-1] == "Exchange"


@pytest.mark.parametrize("variants", [1, ROWS // 3])
def test_duplicate_key_check_distributes_skewed_key(spark, monkeypatch, variants):
    amount = F.expr(f"id DIV 3 % {variants}")
    df = spark.range(0, ROWS, numPartitions=32).select(
        skewed_key().alias("key"), amount.alias("amount")
    )
    shuffled_dfs = []
    original_repartition = type(df).repartition
    monkeypatch.setattr(
        type(df),
        "repartition",
        lambda *args: shuffled_dfs.append(original_repartition(*args))
        or shuffled_dfs[-1],
    )
    monkeypatch.setattr("tallyhouse.operators.skew.PARTITION_BYTES", 2**15)
    assert to_multiset(find_duplicate_keys(df, "key")) == to_multiset(
        [(1, ROWS // 3 + 1, variants)]
    )
    partition_sizes = [
        size
        for shuffled_df in shuffled_dfs
        for _, size in shuffled_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) / ROWS < 0.1


@pytest.mark.parametrize(("max_broadcast", "scans"), [(ROWS, 3), (1, 1)])
def test_validated_ledger_is_read_in_one_pass_without_shuffle(
    spark, monkeypatch, max_broadcast, scans
):
    monkeypatch.setattr("tallyhouse.operators.skew.MAX_BROADCAST_ROWS", max_broadcast)
    transactions_df = spark.range(0, ROWS, numPartitions=8).select(
        F.expr("id DIV 2 AS transaction_id"),
        skewed_key().alias("customer_id"),
        lit("debit").alias("transaction_type"),
    )
    with settings(spark, LARGE_SCALE_CONF), ScratchFolder(spark) as scratch:
        plan = get_physical_plan(
            validate_transactions(
                transactions_df, spark.range(10).toDF("customerid"), scratch
            )
        )
    assert plan.count("FileScan") == scans and "hashpartitioning" not in plan


def test_order_facts_prunes_lineitem_columns_and_joins_once(
    spark, small_tables, final_plan
):
    raw_orders_df, raw_lines_df = read_sources(
        spark, small_tables, "orders", "lineitem"
    )
    plan = final_plan(
        orders.build_order_facts(
            orders.stage_orders(raw_orders_df), orders.stage_lines(raw_lines_df)
        )
    )
    assert "ReadSchema: struct<l_orderkey:bigint,l_extendedprice:double>" in plan
    assert (plan.count("Join"), plan.count("Exchange")) == (1, 2)


def test_interest_aggregates_by_day_before_first_shuffle_and_broadcasts_bands(
    spark, small_tables, final_plan
):
    plan = final_plan(interest.monthly_statements(spark, small_tables))
    shuffle_keys = [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), 64\)", plan)
    ]
    assert shuffle_keys == ["customer_id", "customer_id, transaction_date"]
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "job",
    [
        ledger.customer_day_grid,
        ledger.daily_balances,
        interest.interest_daily_compounding,
    ],
)
def test_calendar_and_compounding_jobs_use_no_joins_or_python_udfs(
    spark, small_tables, final_plan, job
):
    assert not re.search(
        "Join|Cartesian|Python|Pandas", final_plan(job(spark, small_tables))
    )


def test_change_window_filter_is_pushed_down_to_parquet(
    spark, small_tables, final_plan
):
    plan = final_plan(
        changed_on(read_source(spark, small_tables, "customer_data"), date(2024, 3, 31))
    )
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(update_dt" in plan
