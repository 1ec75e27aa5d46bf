"""Test that streams produce the same final table regardless of crash timing or how rows arrive."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.tags import get_schema_tags
from tallyhouse.plans.ledger import ledger_schema
from tallyhouse.plans.ledger_sql import UPLOADED_RECORDS_SQL
from tallyhouse.plans.orders import order_facts
from tallyhouse.sinks.table import Table
from tallyhouse.sources.tables import read_source, stream_source
from tallyhouse.streaming import (
    customers,
    customers_sql,
    freshness,
    freshness_sql,
    interest,
    interest_sql,
    ledger,
    ledger_sql,
    orders,
    orders_sql,
)
from tallyhouse.streaming.feeding import replay, replay_uploads
from tests.support import (
    assert_matches_sql,
    to_multiset,
    inject_failure_once,
    create_df,
    query,
)

# Each case: (stream function, streaming source tables, static tables by parameter name, expected-result SQL).
STREAM_CASES = [
    (
        customers.keep_customers,
        ["customer_data"],
        {},
        customers_sql.STREAM_CUSTOMER_UPSERT_SQL,
    ),
    (
        customers.keep_masked_changes,
        ["customer_data"],
        {},
        customers_sql.STREAM_MASKED_PUBLISH_SQL,
    ),
    (
        customers.keep_customers_with_addresses,
        ["customer_data", "customer_address_data"],
        {},
        customers_sql.STREAM_CUSTOMER_ADDRESSES_SQL,
    ),
    (
        ledger.keep_distinct_ledger,
        ["transaction_data"],
        {},
        ledger_sql.STREAM_LEDGER_DEDUP_SQL,
    ),
    (
        ledger.keep_ledger_checks,
        ["transaction_data"],
        {"customers": "raw_customer"},
        ledger_sql.STREAM_LEDGER_CHECKS_SQL,
    ),
    (
        interest.keep_account_interest,
        ["transaction_data"],
        {"rates": "interest_rates"},
        interest_sql.STREAM_ACCOUNT_INTEREST_SQL,
    ),
    (
        orders.keep_order_facts,
        ["lineitem"],
        {"raw_orders": "orders"},
        orders_sql.STREAM_ORDER_FACTS_SQL,
    ),
    (
        freshness.keep_outages,
        ["dim_product"],
        {},
        freshness_sql.STREAM_FRESHNESS_OUTAGES_SQL,
    ),
]


@pytest.fixture
def table(warehouse):
    return warehouse.table("streamed")


@pytest.fixture
def with_crashes(monkeypatch, table):
    """Inject two failures into a stream's second input batch: one before the table write and one just after."""

    def inject_crashes(start_stream):
        calls = []

        def start_with_crashes(*args):
            calls.append(args)
            if len(calls) == 2:
                for method_name in ("_write", "publish"):
                    inject_failure_once(
                        monkeypatch,
                        Table,
                        method_name,
                        when=lambda target: target.name == table.name,
                    )
                    with pytest.raises(StreamingQueryException, match="made-up crash"):
                        start_stream(*args).awaitTermination()
            return start_stream(*args)

        return start_with_crashes

    return inject_crashes


@pytest.mark.parametrize(
    ("keep", "names", "static", "sql"),
    STREAM_CASES,
    ids=[stream[0].__name__ for stream in STREAM_CASES],
)
def test_rows_are_processed_exactly_once_despite_crashes(
    spark, odd_tables, table, with_crashes, keep, names, static, sql
):
    start_stream = partial(
        keep,
        **{
            param: read_source(spark, odd_tables, name)
            for param, name in static.items()
        },
    )
    assert_matches_sql(
        replay(odd_tables, names, table, with_crashes(start_stream), deliveries=4),
        odd_tables,
        sql,
    )


def test_files_are_processed_exactly_once_despite_crashes(
    spark, odd_tables, warehouse, table, with_crashes
):
    quarantine = warehouse.table("bad_lines")
    start_stream = with_crashes(
        partial(ledger.keep_uploaded_ledger, quarantine=quarantine)
    )
    loaded_df = replay_uploads(
        read_source(spark, odd_tables, "ledger_csv_lines"),
        ledger_schema(),
        table,
        start_stream,
        2,
    )
    assert_matches_sql(loaded_df, odd_tables, ledger_sql.STREAM_LEDGER_FILES_SQL)
    invalid_rows = query(
        odd_tables,
        f"SELECT file_name, line_text FROM ({UPLOADED_RECORDS_SQL}) WHERE NOT good",
    )
    assert to_multiset(
        quarantine.read().select("file_name", "line_text")
    ) == to_multiset(invalid_rows)


def test_late_loads_split_and_close_outage_in_running_stream(spark, table, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    stream_query = freshness.keep_outages(
        table, stream_source(spark, str(inbox), "dim_product"), every="100 milliseconds"
    )

    def ingest_and_get_gaps(*hours):
        loads = [
            (1, None, datetime(2024, 1, 1) + timedelta(hours=hour)) for hour in hours
        ]
        create_df(spark, loads, "dim_product").coalesce(1).write.mode("append").parquet(
            str(inbox)
        )
        stream_query.processAllAvailable()
        return to_multiset(table.read().selectExpr("gap_seconds / 3600", "status"))

    try:
        assert ingest_and_get_gaps(0, 36) == to_multiset([(36, "error")])
        assert ingest_and_get_gaps(12) == to_multiset([(24, "warn")])
        assert ingest_and_get_gaps(24) == to_multiset([])
    finally:
        stream_query.stop()


def test_live_stream_resumes_from_replay(spark, odd_tables, warehouse, tmp_path):
    before_df = customers.stream_customer_upsert(spark, odd_tables, warehouse)
    stale_row, fresh_row = [
        (key, *[None] * 9, datetime(year, 1, 1), None)
        for key, year in ((7, 2000), (1, 2030))
    ]
    create_df(spark, [stale_row, fresh_row], "customer_data").write.parquet(
        str(tmp_path / "inbox" / "customer_data")
    )
    after_df = customers.stream_customer_upsert(
        spark, odd_tables, warehouse, inbox=str(tmp_path / "inbox")
    )
    assert to_multiset(
        after_df.exceptAll(before_df).select("customer_sk", "customer_load_dt")
    ) == to_multiset([(1, fresh_row[-2])])
    with pytest.raises(ValueError, match="twice"):
        customers.stream_customer_upsert(spark, odd_tables, warehouse)


def test_each_inbox_file_is_loaded_once(spark, warehouse, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    for name in ("first.csv", "second.csv"):
        (inbox / name).write_text("header\n1,2,,3,credit\n")
        loaded_df = ledger.stream_ledger_files(spark, {}, warehouse, inbox=str(inbox))
    assert to_multiset(loaded_df.select("file_name")) == to_multiset(
        [("first.csv",), ("second.csv",)]
    )


@pytest.mark.parametrize(
    "stream",
    [STREAM_CASES[2], *STREAM_CASES[5:]],
    ids=lambda stream: stream[0].__name__,
)
def test_streams_never_read_superseded_folders(
    spark, odd_tables, table, monkeypatch, stream
):
    keep, names, static, sql = stream
    static_dfs = {
        param: read_source(spark, odd_tables, name) for param, name in static.items()
    }
    monkeypatch.setattr("tallyhouse.sinks.table.COMPACT_AFTER_LOADS", 1)
    table_dir = Path(table.loads.location.removeprefix("file:"))
    expired_paths = set()

    def expire_and_start(*args):
        paths_before = set(table_dir.glob("stream-*/*"))
        assert table.expire() == []
        expired_paths.update(path for path in paths_before if not path.exists())
        return keep(*args, **static_dfs)

    assert_matches_sql(
        replay(odd_tables, names, table, expire_and_start), odd_tables, sql
    )
    assert expired_paths


@pytest.mark.parametrize("deliveries", [2, 5])
def test_streamed_totals_exactly_match_batch_build(
    spark, small_tables, table, deliveries
):
    orders_df, lines_df = (
        read_source(spark, small_tables, name) for name in ("orders", "lineitem")
    )
    source = {
        "orders": orders_df,
        "lineitem": lines_df.withColumn(
            "l_extendedprice", lines_df.l_extendedprice / 7
        ),
    }
    streamed_df = replay(
        source,
        ["lineitem"],
        table,
        partial(orders.keep_order_facts, raw_orders=orders_df),
        deliveries,
    )
    assert to_multiset(streamed_df) == to_multiset(order_facts(spark, source))


def test_order_stream_resumes_from_batch_built_table(
    spark, small_tables, warehouse, tmp_path
):
    orders_df, lines_df = (
        read_source(spark, small_tables, name) for name in ("orders", "lineitem")
    )
    order_facts(
        spark,
        {"orders": orders_df, "lineitem": lines_df.filter("l_linenumber < 3")},
        warehouse,
    )
    table = warehouse.table("order_facts")
    inbox = str(tmp_path / "inbox")
    for condition in ("l_linenumber = 3", "l_linenumber > 3"):
        lines_df.filter(condition).write.mode("append").parquet(inbox)
        stream_df = stream_source(spark, inbox, "lineitem")
        orders.keep_order_facts(
            table, stream_df, raw_orders=orders_df
        ).awaitTermination()
    assert_matches_sql(table.read(), small_tables, orders_sql.STREAM_ORDER_FACTS_SQL)


def test_drops_late_duplicate_without_scanning_unrelated_files(spark, table, tmp_path):
    def ingest_transactions(*ids):
        batch_df = create_df(
            spark,
            [(txn_id, 1, None, None, "credit") for txn_id in ids],
            "transaction_data",
        )
        batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        stream_df = stream_source(spark, str(tmp_path / "inbox"), "transaction_data")
        files_before = set(table.read().inputFiles()) if table.exists() else set()
        ledger.keep_distinct_ledger(table, stream_df).awaitTermination()
        return set(table.read().inputFiles()) - files_before

    ingest_transactions(*range(1_000))
    # Corrupt the second batch's files but leave their Parquet footers intact, so scanning their rows would fail.
    for path in (
        Path(urlparse(uri).path) for uri in ingest_transactions(*range(1_000, 2_000))
    ):
        path.write_bytes(b"PAR1" + b"\xff" * 100 + path.read_bytes()[104:])
        path.with_name(f".{path.name}.crc").unlink()
    new_files = ingest_transactions(7, *range(2_000, 2_100))
    assert to_multiset(
        spark.read.parquet(*new_files).select("transaction_id")
    ) == to_multiset([txn_id] for txn_id in range(2_000, 2_100))


@pytest.mark.parametrize(
    ("keep", "names", "static", "sql"),
    STREAM_CASES,
    ids=[stream[0].__name__ for stream in STREAM_CASES],
)
def test_streams_read_each_micro_batch_once(
    spark, odd_tables, table, keep, names, static, sql
):
    static_dfs = {
        param: read_source(spark, odd_tables, name) for param, name in static.items()
    }
    queries = []

    def start_stream(*args):
        queries.append(keep(*args, **static_dfs))
        return queries[-1]

    replay(odd_tables, names, table, start_stream, deliveries=1)
    rows_read = sum(progress.numInputRows for progress in queries[0].recentProgress)
    assert (
        0
        < rows_read
        <= sum(read_source(spark, odd_tables, name).count() for name in names)
    )


def test_backlog_is_processed_in_small_batches_and_old_folders_expire(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.streaming.runner.EXPIRE_AFTER", 2)
    backlog_df = create_df(
        spark, [(key, None, datetime(2024, 1, 1)) for key in range(30)], "dim_product"
    )
    backlog_df.repartition(6).write.parquet(inbox := str(tmp_path / "inbox"))
    stream_query = freshness.keep_outages(
        table, stream_source(spark, inbox, "dim_product", max_batch_bytes=1)
    )
    stream_query.awaitTermination()
    assert len(stream_query.recentProgress) == len(table.run_ids()) == 6
    assert len(table.loads.begun()) == 3


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, odd_tables, table
):
    conf_before, queries = spark.conf.getAll, []

    def start_stream(*args):
        queries.append(customers.keep_customers(*args))
        return queries[-1]

    replay(odd_tables, ["customer_data"], table, start_stream, deliveries=1)
    assert "rocksdb" in str(
        queries[0].lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert spark.conf.getAll == conf_before


def test_every_masked_file_has_pii_tags(spark, odd_tables):
    for path in customers.stream_masked_publish(spark, odd_tables).inputFiles():
        assert (
            get_schema_tags(spark.read.parquet(path).schema)
            == customers.PII_COLUMN_TAGS
        )
