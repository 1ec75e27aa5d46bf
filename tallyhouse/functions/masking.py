"""Masking policies. Each maps a column to its masked value and preserves nulls."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    mask,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

MaskingPolicy = Callable[[Column], Column]


def mask_characters(text: Column) -> Column:
    """Mask text while preserving its format: uppercase letters become X, other letters x, and digits n.

    Spark's built-in ``mask`` is fast but leaves caseless scripts such as kana unmasked, so it is used
    only for ASCII text. Other text is masked using Unicode character classes.
    """
    masked = regexp_replace(text, r"[\p{L}&&\P{Lu}]", "x")
    masked = regexp_replace(masked, r"\p{Lu}", "X")
    masked = regexp_replace(masked, r"\p{Nd}", "n")
    return when(length(text) == octet_length(text), mask(text)).otherwise(masked)


def salted_hash(salt: str) -> MaskingPolicy:
    """Return a policy that replaces text with its salted SHA-256 hex digest, so it remains usable as a join key."""
    return lambda text: sha2(concat(lit(salt), text), 256)


def keep_last_digits(count: int = 4) -> MaskingPolicy:
    """Return a policy that replaces all but the last ``count`` ASCII digits with asterisks."""
    return lambda text: regexp_replace(
        text, f"[0-9](?=(?:[^0-9]*+[0-9]){{{count}}})", "*"
    )


def withhold(value: Column) -> Column:
    """Replace a value of any type with a null of the same type."""
    return when(lit(False), value)
