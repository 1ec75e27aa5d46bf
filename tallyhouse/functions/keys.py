"""Expressions that build, compare and route keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tallyhouse.functions.quoting import quoted, sql_string_literal

# Null placeholder and field separator used in surrogate keys.
NULL_TOKEN = "_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(columns: Sequence[str], null_token: str = NULL_TOKEN) -> Column:
    """Return the hex MD5 of the columns as strings. Nulls become ``null_token``, so (1, null) differs from (null, 1)."""
    return expr(surrogate_key_sql(columns, null_token))


def surrogate_key_sql(columns: Sequence[str], null_token: str = NULL_TOKEN) -> str:
    """Return ``surrogate_key`` as a Spark SQL expression, for use in view definitions."""
    parts = [
        f"coalesce(CAST({quoted(name)} AS STRING), {sql_string_literal(null_token)})"
        for name in columns
    ]
    return f"md5(concat_ws({sql_string_literal(SEPARATOR)}, {', '.join(parts)}))"


def is_even(column: str) -> Column:
    """Return true for even numbers, including zero and negatives. Null input returns null."""
    return col(column) % 2 == 0


def is_odd(column: str) -> Column:
    """Return true for odd numbers, including negatives. Null input returns null."""
    return ~is_even(column)
