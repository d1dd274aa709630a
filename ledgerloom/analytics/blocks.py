"""Block time series: base fee, fee percentage and block intervals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    max_by,
    min_by,
    pmod,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from ledgerloom.functions.amounts import to_exact_decimal, min_transaction_fee_percent
from ledgerloom.functions.cells import FIRST_SECOND, LAST_SECOND
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordered import AT_HOME, BAND, OFFSET, with_overlapping_bands
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import freeze


def hourly_base_fee_candles(spark: SparkSession, root: str) -> DataFrame:
    """Return the open, high, low and close (OHLC) base fee and the gas utilisation per UTC hour."""
    columns = ("timestamp", "number", "base_fee_per_gas", "gas_used", "gas_limit")
    timestamp = col("timestamp")
    base_fee = col("base_fee_per_gas")
    sort_key = struct(timestamp, "number", "hash")
    has_gas_data = col("gas_used").isNotNull() & (col("gas_limit") > 0)
    gas_used, gas_limit = (
        F.sum(when(has_gas_data, to_exact_decimal(name)))
        for name in ("gas_used", "gas_limit")
    )
    return (
        Ledger(spark, root)
        .blocks(*columns)
        .filter((base_fee > 0) & timestamp.between(FIRST_SECOND, LAST_SECOND))
        .groupBy(
            timestamp_seconds(timestamp - pmod(timestamp, 3600)).alias("hour_start")
        )
        .agg(
            count("*").alias("blocks"),
            min_by(base_fee, sort_key).alias("open_fee"),
            F.max(base_fee).alias("high_fee"),
            F.min(base_fee).alias("low_fee"),
            max_by(base_fee, sort_key).alias("close_fee"),
            (gas_used.cast("double") / gas_limit.cast("double")).alias("utilisation"),
        )
    )


def fee_percent_moving_average(
    spark: SparkSession, root: str, window_size: int = 100
) -> DataFrame:
    """Return each block's minimum fee percentage and its moving average over the last `window_size` heights.

    Blocks are pre-aggregated to one row per height. The window is partitioned into height ranges (bands)
    that overlap by the window length.
    """
    percent_col = "min_transaction_fee_percent"
    blocks_df = (
        Ledger(spark, root)
        .blocks("number", "base_fee_per_gas", "transaction_count", "gas_used")
        .filter("number IS NOT NULL")
        .select("hash", "number", min_transaction_fee_percent().alias(percent_col))
    )
    per_height_df = blocks_df.groupBy("number").agg(
        count(percent_col).alias("n"), F.sum(percent_col).alias("sum")
    )
    trailing_window = (
        Window.partitionBy(BAND)
        .orderBy(OFFSET)
        .rangeBetween(1 - window_size, Window.currentRow)
    )
    averages_df = (
        with_overlapping_bands(
            per_height_df,
            "number",
            window_size.bit_length() + 5,
            look_back=window_size - 1,
        )
        .withColumn("window_blocks", F.sum("n").over(trailing_window))
        .withColumn(
            "moving_average",
            try_divide(F.sum("sum").over(trailing_window), "window_blocks"),
        )
        .filter(AT_HOME)
        .select("number", "window_blocks", "moving_average")
    )
    joined_df = lookup(blocks_df, averages_df, "number")
    return joined_df.select(*blocks_df.columns, "window_blocks", "moving_average")


def block_interval_daily(spark: SparkSession, root: str) -> DataFrame:
    """Return daily mean and maximum seconds between a block and its parent, with counts of missing
    parents, height mismatches and non-increasing timestamps."""
    blocks_df = freeze(
        Ledger(spark, root).blocks("parent_hash", "number", "timestamp", "date")
    )
    parents_df = blocks_df.selectExpr(
        "hash AS parent_hash",
        "number AS parent_number",
        "timestamp AS parent_time",
        "true AS found",
    )
    interval = to_exact_decimal("timestamp") - to_exact_decimal("parent_time")
    positive_interval = when(interval > 0, interval)
    return (
        lookup(blocks_df, parents_df, "parent_hash", "left")
        .groupBy("date")
        .agg(
            count("*").alias("blocks"),
            count_if(isnull("found")).alias("missing_parent"),
            count_if(
                to_exact_decimal("number") != to_exact_decimal("parent_number") + 1
            ).alias("wrong_height"),
            count_if(interval <= 0).alias("clock_faults"),
            avg(positive_interval.cast("double")).alias("mean_interval"),
            F.max(positive_interval).try_cast("bigint").alias("max_interval"),
        )
    )
