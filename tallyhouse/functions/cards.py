"""Payment card number validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    reverse,
    split,
    transform,
    translate,
    when,
)


def passes_luhn(card_number: Column) -> Column:
    """Check for ASCII digits with a valid Luhn checksum, ignoring spaces and hyphens. Null input returns null."""
    digits = translate(card_number, " -", "")
    reversed_digits = split(reverse(digits), "")
    products = transform(
        reversed_digits, lambda digit, i: (F.ascii(digit) - ord("0")) * (1 + i % 2)
    )
    checksum = aggregate(
        products,
        lit(0),
        lambda acc, product: (acc + when(product > 9, product - 9).otherwise(product))
        % 10,
    )
    return digits.rlike(r"\A[0-9]+\z") & (checksum == 0)
