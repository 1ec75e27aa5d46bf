"""Test table replace, append, merge and delete operations, and durability across failures and sessions."""

import random

import pytest
from pyspark.sql.functions import col, raise_error

from tallyhouse import Warehouse
from tallyhouse.operators.contracts import ContractViolation
from tallyhouse.operators.tags import get_schema_tags, with_tags
from tallyhouse.sinks.loads import LoadFolders
from tallyhouse.sinks.table import COMPACT_AFTER_LOADS, DuplicateKeyError
from tests.support import to_multiset, create_df

TABLE_SCHEMA = "id bigint, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, TABLE_SCHEMA)


@pytest.fixture
def table(warehouse):
    return warehouse.table("things")


def assert_table_rows(table, expected):
    assert to_multiset(table.read()) == to_multiset(expected)
    assert to_multiset(table.spark.table(table.entry.name)) == to_multiset(expected)


def with_failing_column(df):
    return df.withColumn("value", raise_error("made-up failure").cast("string"))


def test_merge_replaces_whole_rows_and_inserts_new_and_null_keys(table, rows):
    table.merge(rows((1, "a"), (2, "b"), (None, "x")), ["id"])
    table.merge(rows((2, None), (3, "c"), (None, "x")), ["id"])
    assert_table_rows(table, [(1, "a"), (2, None), (3, "c"), (None, "x"), (None, "x")])


def test_merge_writes_only_incoming_batch(spark, table, rows):
    files_before = set(
        table.replace(rows(*[(key, "old") for key in range(100)])).read().inputFiles()
    )
    files_after = set(table.merge(rows((5, "new")), ["id"]).read().inputFiles())
    assert files_before < files_after
    assert to_multiset(
        spark.read.parquet(*(files_after - files_before))
    ) == to_multiset([(5, "new")])


@pytest.mark.parametrize(("seed", "fold_bits"), [(1, 4), (2, 4), (3, 1)])
def test_random_write_sequence_matches_in_memory_model(
    table, rows, monkeypatch, seed, fold_bits
):
    monkeypatch.setattr("tallyhouse.sinks.table.FOLD_BITS", fold_bits)
    rng, expected = random.Random(seed), []
    table.create_if_missing(rows().schema)
    for step in range(16):
        batch = [
            (key, f"v{step}")
            for key in rng.sample([None, 1, 2, 3, 4, 5], rng.randint(0, 4))
        ]
        nulls_match = step > 9
        keys = {key for key, _ in batch if nulls_match or key is not None}
        unmatched_rows = [row for row in expected if row[0] not in keys]
        match rng.choice(
            [
                "append",
                "append",
                "merge",
                "merge",
                "merge",
                "delete",
                "delete",
                "compact",
            ]
        ):
            case "append":
                table.append(rows(*batch))
                expected = expected + batch
            case "merge":
                table.merge(rows(*batch), ["id"], nulls_match=nulls_match)
                expected = unmatched_rows + batch
            case "delete":
                table.delete_keys(rows(*batch).select("id"), nulls_match=nulls_match)
                expected = unmatched_rows
            case "compact":
                table.compact()
        assert_table_rows(table, expected)


def test_tiered_compaction_preserves_latest_row_per_key_and_all_run_ids(
    table, rows, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sinks.table.FOLD_BITS", 1)
    table.replace(rows(*[(key, "old") for key in range(5)]))
    for step in range(4):
        table.merge(
            rows((step % 2, f"v{step}"), (None, "added")), ["id"], run_id=f"step-{step}"
        )
    for key in (1, 2):
        table.delete_keys(rows((key, None)).select("id"))
    assert table.expire() == []
    assert [load.kind for load in table.loads.begun()] == ["delete", "merge", "full"]
    assert table.run_ids() == {f"step-{step}" for step in range(4)}
    assert_table_rows(
        table, [(0, "v2"), (3, "old"), (4, "old"), *[(None, "added")] * 4]
    )


def test_runs_are_idempotent_after_compaction(table, rows):
    table.append(rows((1, "a")), run_id="first")
    table.append(rows((2, "b")), run_id="second")
    table.compact()
    for run_id in ("first", "second"):
        table.append(rows((9, "again")), run_id=run_id)
    assert_table_rows(table, [(1, "a"), (2, "b")])
    assert to_multiset(table.read_run("second")) == to_multiset([(2, "b")])


@pytest.mark.parametrize(
    "write",
    [
        lambda table, batch_df: table.replace(batch_df, run_id="next"),
        lambda table, batch_df: table.append(batch_df, run_id="next"),
        lambda table, batch_df: table.merge(batch_df, ["id"], run_id="next"),
    ],
)
def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, rows, write):
    table.replace(rows((1, "a")))
    with pytest.raises(Exception, match="made-up failure"):
        write(table, rows((2, "b")).union(with_failing_column(table.spark.range(1))))
    assert_table_rows(table, [(1, "a")])
    assert not table.has_run("next")
    assert (2, "b") in to_multiset(write(table, rows((2, "b"))).read())


def test_read_snapshot_is_isolated_from_later_writes(table, rows):
    snapshot_df = table.replace(rows((1, "a"))).read()
    table.replace(snapshot_df.withColumn("id", col("id") + 1))
    assert to_multiset(snapshot_df) == to_multiset([(1, "a")])
    assert_table_rows(table, [(2, "a")])


def test_restores_rows_run_ids_and_catalog_entry_from_storage(
    spark, warehouse, table, rows
):
    table.replace(rows((1, "a")), description="it's kept").merge(
        rows((1, "b")), ["id"], run_id="day-1"
    )
    (reopened,) = Warehouse(
        spark, warehouse.folder.location, f"{warehouse.database}_again"
    ).tables()
    reopened.publish()
    assert_table_rows(reopened, [(1, "b")])
    assert reopened.has_run("day-1")
    assert spark.catalog.getTable(reopened.entry.name).description == "it's kept"


def test_delete_where_keeps_rows_when_predicate_is_null_and_skips_noop_rewrite(
    table, rows
):
    table.replace(rows((1, "a"), (1, "a"), (2, "b"), (None, "c"))).delete_where(
        col("id") == 1
    )
    assert_table_rows(table, [(2, "b"), (None, "c")])
    files = table.read().inputFiles()
    assert table.delete_where(col("id") == 1).read().inputFiles() == files


def test_writes_preserve_tags_description_and_cluster_keys(spark, table, rows):
    table.replace(
        with_tags(rows((1, "a"), (2, "b")), {"value": "secret"}),
        description="kept",
        cluster_by=["id"],
    )
    operations = [
        lambda: table.append(rows((3, "c"))),
        lambda: table.merge(rows((1, "z")), ["id"]),
        lambda: table.delete_keys(rows((2, None)).select("id")),
        lambda: table.delete_where(col("id") == 3),
        table.truncate,
        lambda: table.append(rows((4, "d"))),
    ]
    for operation in operations:
        definition = operation().definition()
        assert (definition.description, definition.cluster_by) == ("kept", ["id"])
        assert (
            get_schema_tags(table.read().schema)
            == get_schema_tags(spark.table(table.entry.name).schema)
            == {"value": "secret"}
        )
    assert [
        column.name
        for column in spark.catalog.listColumns(table.entry.name)
        if column.isCluster
    ] == ["id"]


def test_compacts_automatically_at_load_threshold(table, rows):
    table.replace(rows((0, "first")))
    for key in range(COMPACT_AFTER_LOADS):
        table.merge(rows((key, "merged")), ["id"])
    assert_table_rows(table, [(key, "merged") for key in range(COMPACT_AFTER_LOADS)])
    assert table.entry.kind() == "EXTERNAL"
    assert len(table.loads.superseded()) == COMPACT_AFTER_LOADS + 1


def test_many_small_appends_do_not_rewrite_large_base_files(spark, tmp_path):
    def create_range_df(start, count):
        return spark.range(start, start + count, numPartitions=1).selectExpr(
            "id", "md5(string(id)) AS value"
        )

    table = (
        Warehouse(spark, str(tmp_path))
        .table("things")
        .replace(create_range_df(0, 50_000))
    )
    base_files = set(table.read().inputFiles())
    for key in range(50_000, 50_250):
        table.append(create_range_df(key, 1))
    assert (
        base_files < set(table.read().inputFiles()) and len(table.loads.current()) < 32
    )
    assert to_multiset(table.read()) == to_multiset(create_range_df(0, 50_250))


def test_write_lists_table_directory_once(table, rows, monkeypatch):
    table.replace(rows((1, "a")))
    list_calls, list_names = [], LoadFolders.names
    monkeypatch.setattr(
        LoadFolders,
        "names",
        lambda folders: list_calls.append(folders) or list_names(folders),
    )
    table.merge(rows((1, "b")), ["id"], run_id="next")
    assert len(list_calls) == 1


@pytest.mark.parametrize(("key", "nulls_match"), [(1, False), (None, True)])
def test_merge_rejects_batch_with_duplicate_keys(table, rows, key, nulls_match):
    table.merge(rows((1, "a"), (None, "x"), (None, "y")), ["id"])
    with pytest.raises(DuplicateKeyError, match="2 times"):
        table.merge(rows((key, "b"), (key, "c")), ["id"], nulls_match=nulls_match)
    assert_table_rows(table, [(1, "a"), (None, "x"), (None, "y")])


def test_drop_clears_rows_run_ids_and_stream_checkpoint(table, rows):
    checkpoint = table.append(rows((1, "a")), run_id="once").stream_checkpoint()
    table.drop()
    assert not table.exists() and table.entry.kind() is None
    assert table.stream_checkpoint() != checkpoint
    assert_table_rows(table.append(rows((2, "b")), run_id="once"), [(2, "b")])


def test_rejects_invalid_batches_keys_and_names(warehouse, table, rows):
    table.replace(rows((1, "a")))
    with pytest.raises(ContractViolation):
        table.append(rows((2, "b")).drop("value"))
    with pytest.raises(ValueError, match="not a key"):
        table.merge(rows((2, "b")), ["absent"])
    with pytest.raises(ValueError, match="Run id"):
        table.append(rows((2, "b")), run_id="../elsewhere")
    with pytest.raises(ValueError, match="not a name"):
        warehouse.table("../elsewhere")
    assert_table_rows(table, [(1, "a")])


def test_table_can_replace_view_but_view_cannot_replace_table(
    spark, warehouse, table, rows
):
    warehouse.publish_view("things", rows((1, "first view")))
    assert to_multiset(
        warehouse.publish_view("things", rows((2, "second view")))
    ) == to_multiset([(2, "second view")])
    assert to_multiset(
        warehouse.publish_view("things", "SELECT 3 AS id")
    ) == to_multiset([(3,)])
    table.replace(rows((4, "table")))
    assert not spark.catalog.tableExists("things")
    with pytest.raises(ValueError, match="is a table"):
        warehouse.publish_view("things", rows())
    assert_table_rows(table, [(4, "table")])


def test_does_not_overwrite_managed_table_with_same_name(spark, table, rows):
    rows((1, "theirs")).write.saveAsTable(table.entry.name)
    with pytest.raises(ValueError, match="managed"):
        table.replace(rows((2, "ours")))
    assert not table.exists()
    assert to_multiset(spark.table(table.entry.name)) == to_multiset([(1, "theirs")])
