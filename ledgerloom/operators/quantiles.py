"""Exact weighted quantiles per group, using sorting for small groups or histograms for any size.

A quantile is the smallest value whose cumulative weight reaches a given percentage of the group's
total. Weights must be positive integers; keys and values must be non-null.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, signum, when

from ledgerloom.functions.amounts import to_exact_decimal
from ledgerloom.operators.joins import lookup

# Each band spans under 1% of its values' magnitude; about 11,000 bands cover all 64-bit integers.
_BANDS_PER_LOG_UNIT = 128


def quantiles_by_sorting(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percents: Mapping[str, int],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute the totals of `sums` and the percentiles in `percents` for each group, in one shuffle.

    Each group is sorted in a single task, so use this only for groups that are known to be small.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(value)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = F.sum(to_exact_decimal(weight))
    return (
        rows.withColumns(
            {
                "_reached": weight_sum.over(cumulative_window),
                "_total": weight_sum.over(group_window),
            }
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
            *_percentile_aggregates(value, percents)
        )
    )


def quantiles_by_histogram(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percents: Mapping[str, int],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute the same result as `quantiles_by_sorting` for groups of any size, in two passes.

    A log-scale histogram identifies the band that contains each quantile, and only the
    distinct values in those bands are sorted.
    """
    double_value = col(value).cast("double")
    band = (
        signum(double_value) * log1p(F.abs(double_value)) * _BANDS_PER_LOG_UNIT
    ).cast("int")
    banded_df = rows.withColumn("_band", band)
    weight_sum = F.sum(to_exact_decimal(weight)).alias("_weight")

    cumulative_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_below = col("_below")
    cumulative_weight = col("_below") + col("_weight")
    contains_quantile = (
        _reaches_percentile(cumulative_weight, p)
        & ~_reaches_percentile(weight_below, p)
        for p in percents.values()
    )
    quantile_bands_df = (
        banded_df.groupBy(*keys, "_band")
        .agg(weight_sum, *(F.sum(expr).alias(name) for name, expr in sums.items()))
        .withColumns(
            {
                "_below": F.sum("_weight").over(cumulative_window) - col("_weight"),
                "_total": F.sum("_weight").over(group_window),
                **{name: F.sum(name).over(group_window) for name in sums},
            }
        )
        .filter(reduce(operator.or_, contains_quantile))
        .drop("_weight")
    )

    band_window = Window.partitionBy(*keys, "_band").orderBy(value)
    return (
        lookup(
            banded_df.select(*keys, "_band", value, weight),
            quantile_bands_df,
            [*keys, "_band"],
        )
        .groupBy(*quantile_bands_df.columns, value)
        .agg(weight_sum)
        .withColumn("_reached", weight_below + F.sum("_weight").over(band_window))
        .groupBy(*keys, *sums)
        .agg(*_percentile_aggregates(value, percents))
    )


def _reaches_percentile(cumulative_weight: Column, percent: int) -> Column:
    return cumulative_weight * 100 >= col("_total") * percent


def _percentile_aggregates(value: str, percents: Mapping[str, int]) -> list[Column]:
    return [
        F.min(when(_reaches_percentile(col("_reached"), percent), col(value))).alias(
            name
        )
        for name, percent in percents.items()
    ]
