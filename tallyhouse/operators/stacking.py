"""Union same-schema results from several tables or columns into one report."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union the DataFrames by name, prepending a ``label_col`` column that holds each one's key in ``dfs``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()),
    )
