"""DuckDB reference queries over the raw tables for the governance jobs."""

from tallyhouse.plans.interest_sql import ACCOUNT_INTEREST_SQL

_CONTACT_COLUMNS = (
    "customerid customername contactnumber email address customer_region".split()
)
_DETAIL_TEXT_COLUMNS = "customername contactnumber email address region creditcard cardprovider governmentid".split()
_DETAIL_TAGS = """
FROM tag_references
WHERE [object_database, object_schema, object_name] = ['ANALYTICS', 'PROD', 'CUSTOMER_DETAILS']
  AND column_name IS NOT NULL
"""


def mask_sql(column: str) -> str:
    """Build a SQL expression that masks a text column's letters and digits while preserving its format."""
    for pattern, replacement in (
        (r"\p{Ll}|\p{Lt}|\p{Lm}|\p{Lo}", "x"),
        (r"\p{Lu}", "X"),
        (r"\p{Nd}", "n"),
    ):
        column = f"regexp_replace({column}, '{pattern}', '{replacement}', 'g')"
    return column


def _mask_if_tagged_sql(column: str, masked_expr: str) -> str:
    return f"if('{column}' IN (SELECT lower(column_name) {_DETAIL_TAGS}), {masked_expr}, {column}) AS {column}"


CUSTOMERS_TAGGED_SQL = "SELECT * FROM raw_customer"

CUSTOMER_TAGGED_VIEW_SQL = "SELECT * FROM customer_detail"

LASTING_TAGGED_VIEW_SQL = f"""
WITH remaining AS (SELECT * FROM customer_detail WHERE customerid IS NULL OR customerid NOT IN (1, 19)),
tags AS (
    SELECT lower(column_name) AS column_name, min(tag_name) AS tag_name {_DETAIL_TAGS} GROUP BY 1
    UNION ALL
    SELECT unnest(['email', 'contactnumber']), 'pii_policy_tag_prod' WHERE NOT EXISTS (SELECT 1 {_DETAIL_TAGS})
)
SELECT column_name, tag_name, if(tag_name IS NULL, NULL, 'PII') AS tag_value,
       (SELECT count(*) FROM remaining) AS row_count, filled_rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM remaining) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
LEFT JOIN tags USING (column_name)
"""

TAGS_SURVIVE_REBUILD_SQL = " UNION ALL ".join(
    f"""
    SELECT {build_no} AS build_no, '{column}' AS column_name,
           if('{column}' = '{tagged_column}', 'pii_policy_tag_prod', NULL) AS tag_name,
           if('{column}' = '{tagged_column}', 'PII', NULL) AS tag_value, count({column}) AS filled_rows
    FROM raw_customer
    """
    for build_no, tagged_column in ((1, "email"), (2, "email"), (3, "contactnumber"))
    for column in _CONTACT_COLUMNS
)

TAG_COVERAGE_SQL = " UNION ALL ".join(
    f"""
    SELECT 'analytics.prod.{table_name}' AS relation_name, column_name,
           CASE WHEN filled_rows IS NULL THEN 'stale' WHEN is_tagged THEN 'tagged' ELSE 'untagged' END AS status,
           filled_rows
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {source_name}) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
    FULL JOIN (
        SELECT DISTINCT lower(column_name) AS column_name, true AS is_tagged FROM tag_references
        WHERE [object_database, object_schema, object_name] = ['ANALYTICS', 'PROD', upper('{table_name}')]
          AND column_name IS NOT NULL
    ) USING (column_name)
    """
    for table_name, source_name in (
        ("customer_contacts", "raw_customer"),
        ("customer_details", "customer_detail"),
    )
)

COLUMN_TAGS_LOOKUP_SQL = f"""
SELECT column_name, min(tag_name) AS tag_name, count(DISTINCT tag_name) AS tag_count {_DETAIL_TAGS} GROUP BY column_name
"""

TAG_CATALOG_CONFLICTS_SQL = """
SELECT object_database, object_schema, object_name, column_name, count(*) AS tag_count,
       string_agg(tag_name, ',' ORDER BY tag_name) AS tag_names
FROM (SELECT DISTINCT * FROM tag_references WHERE column_name IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 1
"""

CUSTOMER_DETAILS_MASKED_SQL = f"""
SELECT {_mask_if_tagged_sql("customerid", "NULL")},
       {", ".join(_mask_if_tagged_sql(column, mask_sql(column)) for column in _DETAIL_TEXT_COLUMNS)},
       {_mask_if_tagged_sql("dateofbirth", "NULL")}
FROM customer_detail
"""

CUSTOMER_DETAILS_POLICY_MASKED_SQL = """
SELECT customerid, NULL::VARCHAR AS customername, sha256('share-1:' || contactnumber) AS contactnumber,
       sha256('share-1:' || email) AS email, NULL::VARCHAR AS address, region,
       regexp_replace(left(creditcard, length(creditcard) - length(ending)), '[0-9]', '*', 'g') || ending AS creditcard,
       cardprovider, NULL::VARCHAR AS governmentid, NULL::DATE AS dateofbirth
FROM (SELECT *, regexp_extract(creditcard, '([0-9][^0-9]*){0,4}$') AS ending FROM customer_detail)
"""

MASKED_INTEREST_SHARE_SQL = f"""
SELECT customerid, customer_region, {mask_sql("email")} AS email, {mask_sql("contactnumber")} AS contactnumber,
       (SELECT sum(interest_earned) FROM ({ACCOUNT_INTEREST_SQL}) WHERE customer_id = customerid) AS total_interest
FROM raw_customer
"""
