"""Quoting and escaping for Spark SQL identifiers and literals."""

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and reserved words are safe to use."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``, regardless of its case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
