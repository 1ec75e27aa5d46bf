"""Range joins and lookups on numeric bands. Bands are inclusive at both ends and may overlap."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    explode,
    floor,
    lit,
    log1p,
    sequence,
    signum,
    split,
    try_element_at,
    when,
)

from tallyhouse.operators.skew import row_salt
from tallyhouse.session import shuffle_partitions

MAX_BROADCAST_BANDS = 500
MAX_BAND_COPIES = 10_000_000


def join_bands(
    df: DataFrame, bands: DataFrame, value: str, low: str, high: str, how: str = "inner"
) -> DataFrame:
    """Join each row to every band with ``low <= value <= high``.

    A plain range condition would compare every row with every band. Instead, values are binned
    on a logarithmic scale and each band is exploded into the bins it overlaps, which allows a
    hash join. The bands are counted eagerly: a small set is broadcast, while a larger one is
    salted and shuffled so that a skewed value does not send all its rows to one task.
    """
    band_count = bands.count()
    resolution = max(1, math.isqrt(band_count))

    def bin_index(column: str) -> Column:
        number = col(column).cast("double")
        return floor(signum(number) * log1p(F.abs(number)) * resolution)

    binned_bands = bands.withColumn(
        "_cell", explode(sequence(bin_index(low), bin_index(high)))
    )
    join_condition = (bin_index(value) == col("_cell")) & col(value).between(
        col(low), col(high)
    )
    if band_count <= MAX_BROADCAST_BANDS:
        return df.join(broadcast(binned_bands), join_condition, how).drop("_cell")
    num_salts = max(
        1, min(shuffle_partitions(df.sparkSession), MAX_BAND_COPIES // band_count)
    )
    salted = binned_bands.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return df.join(
        salted, join_condition & (row_salt(df, num_salts) == col("_salt")), how
    ).drop("_cell", "_salt")


def step_function(
    edges: Sequence, edge_type: str, levels: Sequence, level_type: str
) -> Callable[[Column], Column]:
    """Build a binary search mapping a value to ``levels[i]``, where ``i`` counts the ascending ``edges`` <= value."""
    edge_array = _array_literal(edges, edge_type)
    level_array = _array_literal(levels, level_type)
    strides = _array_literal(
        [2**bit for bit in reversed(range(len(edges).bit_length()))], "int"
    )

    def lookup_level(value: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                try_element_at(edge_array, index + stride) <= value, index + stride
            ).otherwise(index)

        return level_array[aggregate(strides, lit(0), advance)]

    return lookup_level


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array from a single literal, so that the query plan does not grow with the number of values."""
    return (split(lit(" ".join(map(str, values))), " ") if values else array()).cast(
        f"array<{element_type}>"
    )
