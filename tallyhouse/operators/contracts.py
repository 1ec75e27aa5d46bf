"""Schema contracts: reject a DataFrame that does not match the expected schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.quoting import quoted

TYPE_FAMILIES = (IntegralType, (FloatType, DoubleType), StringType)


class ContractViolation(ValueError):
    """Raised when a column is missing, unexpected, duplicated or of the wrong type."""

    def __init__(self, column: str, problem: str):
        super().__init__(f"Column {column} {problem}")
        self.column = column


def enforce_schema(df: DataFrame, contract: StructType) -> DataFrame:
    """Conform ``df`` to the contract's column names, order and types, merging in the contract's metadata.

    Columns are matched case-insensitively in any order, and types need only be of the same family.
    Any other difference raises ``ContractViolation`` before any data is read.
    """
    actual_fields = {}
    expected_names = {name.lower() for name in contract.names}
    for field in df.schema:
        if field.name.lower() in actual_fields:
            raise ContractViolation(field.name, "occurs twice")
        if field.name.lower() not in expected_names:
            raise ContractViolation(field.name, "is not expected")
        actual_fields[field.name.lower()] = field

    field_pairs = []
    for expected in contract:
        field = actual_fields.get(expected.name.lower())
        if field is None:
            raise ContractViolation(expected.name, "is missing")
        if not _is_compatible_type(field.dataType, expected.dataType):
            raise ContractViolation(
                expected.name,
                f"is {field.dataType.simpleString()}, not {expected.dataType.simpleString()}",
            )
        field_pairs.append((field, expected))

    if _schema_signature(df.schema) == _schema_signature(contract):
        return df
    return df.select([_cast_field(field, expected) for field, expected in field_pairs])


def _cast_field(field: StructField, expected: StructField) -> Column:
    return (
        col(quoted(field.name))
        .cast(expected.dataType)
        .alias(expected.name, metadata=field.metadata | expected.metadata)
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return actual.scale <= expected.scale
    same_family = any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in TYPE_FAMILIES
    )
    return same_family or actual.simpleString() == expected.simpleString()


def _schema_signature(schema: StructType) -> list[tuple]:
    return [(field.name, field.dataType, field.metadata) for field in schema]
