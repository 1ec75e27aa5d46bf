"""Jobs that tag PII columns, inspect the tag catalog and write masked copies."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from tallyhouse.functions.masking import (
    MaskingPolicy,
    keep_last_digits,
    salted_hash,
    withhold,
)
from tallyhouse.models.ledger import ACCOUNT, PERIOD_END
from tallyhouse.operators.skew import hot_keys, salted_join
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.operators.tags import (
    Tags,
    get_catalog_tags,
    lookup_column_tags,
    find_conflicting_tags,
    coverage,
    mask_tagged,
    with_tags,
)
from tallyhouse.plans.interest import build_interest_rows
from tallyhouse.sinks.tagged import publish_tagged_view, rebuild_tagged
from tallyhouse.sinks.warehouse import Target, open_target
from tallyhouse.sources.tables import (
    Source,
    read_as_stored,
    read_source,
    read_sources,
    relation_name,
)

log = logging.getLogger(__name__)

# Fully qualified names of the published contact and detail tables in the tag catalog.
CONTACTS_RELATION = "analytics.prod.customer_contacts"
DETAILS_RELATION = "analytics.prod.customer_details"
PUBLISHED_TABLES = {
    CONTACTS_RELATION: ("customers_tagged", "raw_customer"),
    DETAILS_RELATION: ("customer_details", "customer_detail"),
}

# The configured PII tag, and the columns it is applied to when no tags exist yet.
PII_TAG = "pii_policy_tag_prod"
EMAIL_TAGS = {"email": PII_TAG}
PHONE_TAGS = {"contactnumber": PII_TAG}
CONTACT_TAGS = EMAIL_TAGS | PHONE_TAGS

# Tags and masking policies for shared customer details. Pass policies with a secret salt when sharing real data.
SHARE_TAGS = {
    "email": "contact",
    "contactnumber": "contact",
    "creditcard": "payment",
    "customername": "identity",
    "address": "identity",
    "governmentid": "identity",
    "dateofbirth": "identity",
}
SHARE_POLICIES = {
    "contact": salted_hash("share-1:"),
    "payment": keep_last_digits(4),
    "identity": withhold,
}


def customers_tagged(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Rebuild the contact table so that its tags are in place as soon as its rows are visible."""
    contacts, catalog = read_sources(spark, source, "raw_customer", "tag_references")
    return rebuild_tagged(
        open_target(spark, target).table("customers_tagged"),
        contacts,
        EMAIL_TAGS,
        cataloged=get_catalog_tags(catalog, CONTACTS_RELATION, contacts.columns),
        full_refresh=full_refresh,
        description="Customer contacts; tagged columns hold personal data",
    ).read()


def customer_tagged_view(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the raw details as a view sorted by id, using catalog tags or falling back to the configured tags.

    If the warehouse has a database, a persistent view is also published. Ties are broken by a row
    hash, which spreads a hot key across tasks and still allows predicate pushdown.
    """
    warehouse = open_target(spark, target)
    view_name = "customer_tagged_view"
    details, catalog_tags = _read_details_and_tags(spark, source)
    tags = CONTACT_TAGS if catalog_tags is None else catalog_tags
    if warehouse.database and (
        relation := relation_name(spark, source, "customer_detail")
    ):
        publish_tagged_view(warehouse, view_name, relation, details.columns, tags)
    sorted_details = details.orderBy(
        asc_nulls_last("customerid"), xxhash64(*details.columns)
    )
    return warehouse.publish_view(view_name, with_tags(sorted_details, tags))


def lasting_tagged_view(
    spark: SparkSession,
    source: Source,
    target: Target,
    *,
    view: str,
    table: str = "customer_details",
) -> DataFrame:
    """Publish a persistent tagged view in the target database that reflects a stored detail table's current rows."""
    warehouse = open_target(spark, target)
    base_table = warehouse.table(table)
    if not base_table.entry:
        raise ValueError("A lasting view needs a warehouse with a database")
    columns = base_table.definition().schema.names
    tags = get_catalog_tags(
        read_source(spark, source, "tag_references"), DETAILS_RELATION, columns
    )
    base_table.publish()
    return publish_tagged_view(
        warehouse,
        view,
        base_table.entry.name,
        columns,
        CONTACT_TAGS if tags is None else tags,
    )


def tag_coverage(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Compare the tag catalog with the customer tables' actual columns, as a check before sharing data.

    Each table is read from the target if it exists there, and otherwise as stored in the source.
    """
    warehouse = open_target(spark, target)
    catalog = read_source(spark, source, "tag_references")
    reports = {}
    for relation, (target_name, source_name) in PUBLISHED_TABLES.items():
        table = warehouse.table(target_name)
        df = (
            table.read()
            if table.exists()
            else read_as_stored(spark, source, source_name)
        )
        reports[relation] = coverage(df, catalog, relation)
    return union_with_label("relation_name", reports)


def column_tags_lookup(
    spark: SparkSession, source: Source, *, relation: str = DETAILS_RELATION
) -> DataFrame:
    """Look up the tagged columns of one ``database.schema.table`` in the tag catalog."""
    return lookup_column_tags(read_source(spark, source, "tag_references"), relation)


def tag_catalog_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find columns with multiple tags, of which a rebuild would keep only one."""
    return find_conflicting_tags(read_source(spark, source, "tag_references"))


def customer_details_masked(
    spark: SparkSession, source: Source, target: Target = None, *, strict: bool = False
) -> DataFrame:
    """Write a copy of the customer details, masking every column tagged in the catalog.

    A stale catalog may have no tags for the table, which leaves the copy unmasked. This logs an
    error or, with ``strict``, raises ``ValueError``.
    """
    details, catalog_tags = _read_details_and_tags(spark, source)
    if not catalog_tags:
        message = f"The tag catalog marks no column of {DETAILS_RELATION}, so its masked copy hides nothing"
        if strict:
            raise ValueError(message)
        log.error("%s", message)
    table = open_target(spark, target).table("customer_details_masked")
    return table.replace(mask_tagged(with_tags(details, catalog_tags or {}))).read()


def customer_details_policy_masked(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    tags: Tags = SHARE_TAGS,
    policies: Mapping[str, MaskingPolicy] = SHARE_POLICIES,
) -> DataFrame:
    """Write a copy of the customer details, applying each tag's masking policy.

    By default, contact columns stay joinable and the last four card digits stay readable.
    """
    masked = mask_tagged(
        with_tags(read_source(spark, source, "customer_detail"), tags), policies
    )
    return (
        open_target(spark, target)
        .table("customer_details_policy_masked")
        .replace(masked)
        .read()
    )


def masked_interest_share(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    period_end: date = PERIOD_END,
) -> DataFrame:
    """Write each customer's region and total interest, with their contact details masked."""
    contacts = read_source(spark, source, "raw_customer").select(
        "customerid", "customer_region", *CONTACT_TAGS
    )
    by_customer = build_interest_rows(spark, source, period_end).groupBy(
        col(ACCOUNT).alias("customerid")
    )
    totals = by_customer.agg(F.sum("interest_earned").alias("total_interest"))
    customer_interest = salted_join(
        contacts, totals, "customerid", hot_keys(contacts, "customerid"), "left"
    )
    table = open_target(spark, target).table("masked_interest_share")
    return table.replace(mask_tagged(with_tags(customer_interest, CONTACT_TAGS))).read()


def _read_details_and_tags(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, Tags | None]:
    details, catalog = read_sources(spark, source, "customer_detail", "tag_references")
    return details, get_catalog_tags(catalog, DETAILS_RELATION, details.columns)
