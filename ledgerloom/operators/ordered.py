"""Order-dependent operations on groups that may be too large for one task.

A standard window sends each group to one task, or all rows to one task if it is unpartitioned. These
operators split the ordering column into ranges (bands), process the bands in parallel, and exchange
only boundary values between neighbouring bands. Results are exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
)

from ledgerloom.operators.joins import lookup
from ledgerloom.operators.reshape import union_all
from ledgerloom.storage import ScratchDir

BAND = "band"
OFFSET = "band_offset"
AT_HOME = "at_home"

_SPAN_BITS = 16


def with_overlapping_bands(
    df: DataFrame,
    position_col: str,
    band_bits: int,
    look_back: int = 0,
    look_ahead: int = 0,
) -> DataFrame:
    """Assign rows to overlapping bands for a bounded window over the integer column `position_col`.

    Each row is assigned to its own band of 2**band_bits positions (`at_home` is true) and replicated
    to any adjacent band whose window frames can include it. Partition the window by `band`, order
    it by `band_offset`, and filter on `at_home` afterwards.
    """
    band_width = 1 << band_bits
    if max(look_back, look_ahead) > band_width:
        raise ValueError(
            f"a window can't reach further than one band of {band_width} positions"
        )
    offset = col(position_col).bitwiseAND(band_width - 1)
    band_shifts = sequence(
        when(offset < look_ahead, -1).otherwise(0),
        when(offset >= band_width - look_back, 1).otherwise(0),
    )
    band_shift = col("_step")
    band_cols = {
        BAND: shiftright(position_col, band_bits) + band_shift,
        OFFSET: offset - band_shift * band_width,
        AT_HOME: band_shift == 0,
    }
    return (
        df.withColumn("_step", explode(band_shifts))
        .withColumns(band_cols)
        .drop("_step")
    )


def with_balanced_bands(
    df: DataFrame, order_by: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Range-partition by `order_by` and add the partition ID as `band`, balancing bands despite skew.

    The result is materialised because range bounds are sampled and would change on recomputation.
    """
    return scratch.freeze(
        df.repartitionByRange(*order_by).withColumn(BAND, spark_partition_id())
    )


def with_neighbours(
    banded_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add each row's 1-based `position` in its group and its `previous` (lag) and `following` (lead) values.

    The `band` column must be non-decreasing in `order_by` and is dropped. `order_by` must be unique
    within a group, and the keys and value must be non-null. The input is read twice.
    """
    boundary = struct(*order_by, col(value_col).alias("_value"))
    cross_band_window = Window.partitionBy(*keys).orderBy(BAND)
    boundaries_df = (
        banded_df.groupBy(*keys, BAND)
        .agg(
            count("*").alias("size"),
            F.min(boundary).alias("head"),
            F.max(boundary).alias("tail"),
        )
        .select(
            *keys,
            BAND,
            (F.sum("size").over(cross_band_window) - col("size")).alias("_rows_before"),
            lag("tail._value").over(cross_band_window).alias("_before"),
            lead("head._value").over(cross_band_window).alias("_after"),
        )
        .filter("_before IS NOT NULL OR _after IS NOT NULL")
    )
    band_window = Window.partitionBy(*keys, BAND).orderBy(*order_by)
    return banded_df.join(boundaries_df, [*keys, BAND], "left").select(
        *banded_df.drop(BAND).columns,
        (row_number().over(band_window) + coalesce("_rows_before", lit(0))).alias(
            "position"
        ),
        coalesce(lag(value_col).over(band_window), "_before").alias("previous"),
        coalesce(lead(value_col).over(band_window), "_after").alias("following"),
    )


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, as_of: str, valid_from: str
) -> DataFrame:
    """Left-join each fact to the latest version of its key whose integer `valid_from` is at most `as_of`.

    `versions` must be unique on the key and `valid_from`. Only distinct positions are sorted, band by
    band, so neither a hot key in `facts` nor a key with many versions overloads a task. Both
    DataFrames are read more than once.
    """
    version_starts_df = versions.select(key, col(valid_from).alias(as_of), valid_from)
    positions_df = (
        version_starts_df.unionByName(
            facts.select(key, as_of).dropna(), allowMissingColumns=True
        )
        .groupBy(key, as_of)
        .agg(F.max(valid_from).alias(valid_from))
        .withColumn(BAND, shiftright(as_of, _SPAN_BITS))
    )
    prior_bands_window = (
        Window.partitionBy(key).orderBy(BAND).rowsBetween(Window.unboundedPreceding, -1)
    )
    band_max_df = positions_df.groupBy(key, BAND).agg(
        F.max(valid_from).alias(valid_from)
    )
    carry_forward_df = band_max_df.select(
        key, BAND, F.max(valid_from).over(prior_bands_window).alias("_carried")
    )
    latest_valid_from = coalesce(
        F.max(valid_from).over(Window.partitionBy(key, BAND).orderBy(as_of)), "_carried"
    )
    matches_df = positions_df.join(carry_forward_df, [key, BAND]).select(
        key, as_of, latest_valid_from.alias(valid_from)
    )
    return lookup(
        facts, lookup(matches_df, versions, [key, valid_from]), [key, as_of], "left"
    )


def find_missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return the inclusive ranges of integers missing between a column's minimum and maximum.

    Values are grouped by all but their lowest 16 bits and sorted within each group. Each group is
    then reduced to its min/max span, and the process repeats on the spans. Four levels cover 64
    bits, and no sort exceeds 65,536 rows regardless of the distribution.
    """
    value = col(column).cast("bigint")
    spans_df = (
        df.filter(value.isNotNull())
        .select(value.alias("prefix"))
        .distinct()
        .selectExpr("prefix", "prefix AS low", "prefix AS high")
    )
    level_dfs = []
    for _ in range(64 // _SPAN_BITS):
        spans_df = spans_df.withColumn(
            "prefix", shiftrightunsigned("prefix", _SPAN_BITS)
        )
        next_low = lead("low").over(Window.partitionBy("prefix").orderBy("low"))
        level_dfs.append(spans_df.select("high", next_low.alias("next_low")))
        spans_df = spans_df.groupBy("prefix").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        union_all(level_dfs)
        .filter("next_low - 1 > high")
        .selectExpr("high + 1 AS first_missing", "next_low - 1 AS last_missing")
    )
