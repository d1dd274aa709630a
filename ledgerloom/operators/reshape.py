"""Helpers for combining metrics from several tables or columns into a long-format report."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def prepend_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    """Prepend a literal column for each keyword argument."""
    return df.select(*(lit(value).alias(name) for name, value in literals.items()), "*")


def summarise_by_label(
    df: DataFrame, label_col: str, aggregates: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute one row per entry of `aggregates` in a single pass, even if the input is empty."""
    entries = (
        struct(lit(name).alias(label_col), *metrics)
        for name, metrics in aggregates.items()
    )
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))
