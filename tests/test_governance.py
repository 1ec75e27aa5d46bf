"""Tests for column tags, masking and schema contracts. All personal data is synthetic."""

import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, reverse
from pyspark.sql.types import StructType

from tallyhouse.functions.masking import keep_last_digits, mask_characters
from tallyhouse.operators.contracts import ContractViolation, enforce_schema
from tallyhouse.operators.tags import mask_tagged, get_schema_tags, with_tags
from tallyhouse.plans import governance, publishing
from tallyhouse.plans.governance import CONTACT_TAGS, EMAIL_TAGS, PHONE_TAGS, SHARE_TAGS
from tallyhouse.plans.publishing_sql import CUSTOMER_DETAIL_DELETE_SQL
from tallyhouse.sinks.tagged import rebuild_tagged
from tallyhouse.sources.tables import read_source
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import assert_matches_sql, to_multiset, create_df, get_physical_plan


def with_catalog(spark, folder, relation, entries):
    tables = {
        name: read_source(spark, folder, name)
        for name in ("raw_customer", "customer_detail")
    }
    wrong_case_row = ("ANALYTICS", "PROD", relation.lower(), "ADDRESS", "DECOY")
    rows = [
        wrong_case_row,
        *(("ANALYTICS", "PROD", relation, *entry) for entry in entries),
    ]
    return tables | {"tag_references": create_df(spark, rows, "tag_references")}


def read_parquet_tags(df):
    return get_schema_tags(df.sparkSession.read.parquet(*df.inputFiles()).schema)


CATALOG_CASES = [
    ([("Address", "B"), ("ADDRESS", "A"), ("GONE", "C")], {"address": "A"}),
    ([("GONE", "C")], {}),
    ([(None, "WHOLE_TABLE")], None),
]


@pytest.mark.parametrize(("entries", "expected"), CATALOG_CASES)
def test_catalog_tags_override_configured_tags_on_table(
    spark, odd_tables, warehouse, entries, expected
):
    tagged_df = governance.customers_tagged(
        spark, with_catalog(spark, odd_tables, "CUSTOMER_CONTACTS", entries), warehouse
    )
    assert (
        get_schema_tags(tagged_df.schema)
        == read_parquet_tags(tagged_df)
        == (EMAIL_TAGS if expected is None else expected)
    )
    assert (
        "personal data"
        in spark.catalog.getTable(
            warehouse.table("customers_tagged").entry.name
        ).description
    )


@pytest.mark.parametrize(("entries", "expected"), CATALOG_CASES)
def test_catalog_tags_override_configured_tags_on_view(
    spark, odd_tables, warehouse, entries, expected
):
    governance.customer_tagged_view(
        spark, with_catalog(spark, odd_tables, "CUSTOMER_DETAILS", entries), warehouse
    )
    view_df = spark.sql("SELECT * FROM customer_tagged_view")
    assert get_schema_tags(view_df.schema) == (
        CONTACT_TAGS if expected is None else expected
    )
    assert warehouse.tables() == []


@pytest.mark.parametrize(("entries", "expected"), CATALOG_CASES)
def test_persistent_view_has_own_tags_and_reflects_base_table_changes(
    spark, odd_tables, warehouse, entries, expected
):
    details_df = read_source(spark, odd_tables, "customer_detail")
    table = rebuild_tagged(
        warehouse.table("customer_details"), details_df, {"region": "only_on_the_table"}
    )
    for _ in range(2):
        source = with_catalog(spark, odd_tables, "CUSTOMER_DETAILS", entries)
        governance.lasting_tagged_view(spark, source, warehouse, view="shared")
    table.append(details_df)
    view_df = spark.newSession().table(f"{warehouse.database}.shared")
    assert get_schema_tags(view_df.schema) == (
        CONTACT_TAGS if expected is None else expected
    )
    assert get_schema_tags(with_tags(view_df, {}).schema) == {}
    assert to_multiset(mask_tagged(view_df)) == to_multiset(
        mask_tagged(
            with_tags(details_df.union(details_df), get_schema_tags(view_df.schema))
        )
    )
    ids = [row.customerid for row in view_df.collect()]
    assert ids == sorted(
        ids, key=lambda customer_id: (customer_id is None, customer_id or 0)
    )
    with pytest.raises(ValueError, match="is a table"):
        governance.lasting_tagged_view(
            spark, source, warehouse, view="customer_details"
        )


def test_tagged_view_supports_predicate_pushdown_across_sessions(
    spark, small_tables, warehouse
):
    view_df = governance.customer_tagged_view(spark, small_tables, warehouse)
    persistent_view_df = spark.newSession().table(
        f"{warehouse.database}.customer_tagged_view"
    )
    assert (
        get_schema_tags(persistent_view_df.schema)
        == get_schema_tags(view_df.schema)
        != {}
    )
    assert all(
        "EqualTo(customerid,5)" in get_physical_plan(df.filter("customerid = 5"))
        for df in (view_df, persistent_view_df)
    )


def test_tag_coverage_detects_new_column_in_source_or_published_table(
    spark, small_tables, warehouse, tmp_path
):
    def get_untagged_columns():
        report_df = governance.tag_coverage(spark, str(tmp_path), warehouse).filter(
            "status = 'untagged'"
        )
        return {row.column_name for row in report_df.collect()}

    for name in ("raw_customer", "customer_detail", "tag_references"):
        new_cols = {"passport": lit("P1")} if name == "raw_customer" else {}
        read_source(spark, small_tables, name).withColumns(new_cols).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert "passport" in get_untagged_columns()
    warehouse.table("customers_tagged").replace(spark.range(1).toDF("tax.number"))
    assert get_untagged_columns() & {"passport", "tax.number"} == {"tax.number"}


def test_masking_without_any_tag_is_an_error(spark, odd_tables, warehouse, caplog):
    source = with_catalog(spark, odd_tables, "CUSTOMER_DETAILS", [])
    with pytest.raises(ValueError, match="hides nothing"):
        governance.customer_details_masked(spark, source, warehouse, strict=True)
    assert warehouse.tables() == []
    governance.customer_details_masked(spark, source, warehouse)
    assert [
        record.levelname
        for record in caplog.records
        if "hides nothing" in record.message
    ] == ["ERROR"]


def test_schema_change_requires_full_refresh_and_preserves_tags(
    spark, odd_tables, warehouse
):
    wide_df = read_source(spark, odd_tables, "raw_customer")
    table = warehouse.table("contacts")
    narrow_df = wide_df.drop("address")
    rebuild_tagged(table, narrow_df, {"EMAIL": governance.PII_TAG})
    with pytest.raises(ContractViolation, match="address"):
        rebuild_tagged(table, wide_df, PHONE_TAGS)
    assert (to_multiset(table.read()), read_parquet_tags(table.read())) == (
        to_multiset(narrow_df),
        EMAIL_TAGS,
    )
    rebuild_tagged(table, wide_df, PHONE_TAGS, full_refresh=True)
    assert (to_multiset(table.read()), read_parquet_tags(table.read())) == (
        to_multiset(wide_df),
        EMAIL_TAGS,
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (publishing.customers_numbered, CONTACT_TAGS),
        (publishing.customers_clustered, {}),
        (governance.masked_interest_share, CONTACT_TAGS),
        (governance.customer_details_policy_masked, SHARE_TAGS),
    ],
)
def test_tags_are_stored_in_parquet_metadata(spark, odd_tables, job, expected):
    assert read_parquet_tags(job(spark, odd_tables)) == expected


def test_customers_numbered_deletes_only_from_its_own_details_table(
    spark, odd_tables, warehouse
):
    original_rows = to_multiset(
        publishing.customer_details(spark, odd_tables, warehouse)
    )
    publishing.customers_numbered(spark, odd_tables, warehouse)
    assert to_multiset(warehouse.table("customer_details").read()) == original_rows
    assert_matches_sql(
        warehouse.table("customers_numbered_details").read(),
        odd_tables,
        CUSTOMER_DETAIL_DELETE_SQL,
    )


def test_delete_removes_customers_from_files_and_preserves_tags(
    spark, odd_tables, warehouse
):
    rebuild_tagged(
        warehouse.table("customer_details"),
        read_source(spark, odd_tables, "customer_detail"),
        EMAIL_TAGS,
    )
    for _ in range(2):
        remaining_df = publishing.customer_detail_delete(
            spark, odd_tables, warehouse, customer_ids=[1, 19]
        )
        assert_matches_sql(
            spark.read.parquet(*remaining_df.inputFiles()),
            odd_tables,
            CUSTOMER_DETAIL_DELETE_SQL,
        )
        assert read_parquet_tags(remaining_df) == EMAIL_TAGS


def test_masking_follows_unicode_categories(spark):
    def get_expected_mask(character):
        category = unicodedata.category(character)
        return {"Lu": "X", "Nd": "n"}.get(
            category, "x" if category[0] == "L" else character
        )

    texts = [
        "".join(map(chr, range(128))),
        "".join(map(chr, range(0x500))),
        *filter(None, EDGE_CASE_STRINGS),
        "",
    ]
    masked_df = create_df(
        spark, [(text,) for text in [*texts, None]], "text string"
    ).select(mask_characters(col("text")))
    assert to_multiset(masked_df) == to_multiset(
        [*(("".join(map(get_expected_mask, text)),) for text in texts), (None,)]
    )


def test_keep_last_digits_masks_leading_digits(spark):
    cases = {
        "0000-1111 2222x3-4-5": "****-**** ***2x3-4-5",
        "123": "123",
        "١٢٣٤٥ 12345\n": "١٢٣٤٥ *2345\n",
        "": "",
    }
    df = create_df(spark, [(text,) for text in cases], "text string")
    assert to_multiset(
        df.select("text", keep_last_digits(4)(col("text")))
    ) == to_multiset(cases.items())


def test_tag_without_policy_uses_default_mask(spark):
    df = create_df(
        spark,
        [("Ab1", "Cd2", "Ef3", date(2000, 1, 1))],
        "`a.b` string, c string, open string, born date",
    )
    masked_df = mask_tagged(
        with_tags(df, {"A.B": "known", "c": "new", "born": "new"}), {"known": reverse}
    )
    assert to_multiset(masked_df) == to_multiset([("1bA", "Xxn", "Ef3", None)])
    assert masked_df.dtypes == df.dtypes


CONTRACT_SCHEMA = "id bigint, name string, amount decimal(18,2)"


def test_enforce_schema_normalizes_column_order_and_case_and_widens_types(spark):
    input_df = create_df(
        spark, [(Decimal("1.5"), "a", 1)], "Amount decimal(5,1), NAME string, id int"
    )
    conformed_df = enforce_schema(input_df, StructType.fromDDL(CONTRACT_SCHEMA))
    assert conformed_df.schema == StructType.fromDDL(CONTRACT_SCHEMA)
    assert to_multiset(conformed_df) == to_multiset([(1, "a", Decimal("1.50"))])


@pytest.mark.parametrize(
    ("columns", "offender"),
    [
        (["id", "amount"], "name"),
        (["*", "'' AS note"], "note"),
        (["*", "name AS NAME"], "NAME"),
        (["string(id) AS id", "name", "amount"], "id"),
        (["double(id) AS id", "name", "amount"], "id"),
        (["id", "name", "amount / 3 AS amount"], "amount"),
    ],
)
def test_contract_violation_reports_offending_column(spark, columns, offender):
    with pytest.raises(ContractViolation) as exc_info:
        enforce_schema(
            create_df(spark, [], CONTRACT_SCHEMA).selectExpr(*columns),
            StructType.fromDDL(CONTRACT_SCHEMA),
        )
    assert exc_info.value.column == offender
