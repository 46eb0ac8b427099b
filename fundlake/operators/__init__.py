"""Domain-independent DataFrame operators that stay distributed under key skew."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by position, keeping duplicates. Column names come from the first one."""
    return reduce(DataFrame.union, dfs)
