"""Completeness and timeliness checks: missing days, block number gaps, nonce gaps and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    size,
    sort_array,
    try_add,
    try_subtract,
    unix_date,
    unix_seconds,
    when,
)

from ledgerloom.functions.cells import parse_day
from ledgerloom.operators.ordered import find_missing_ranges
from ledgerloom.operators.quantiles import quantiles_by_histogram
from ledgerloom.operators.reshape import prepend_literal_columns, union_all
from ledgerloom.sources.deliveries import RAW_BLOCKS, RAW_TABLES, RAW_TRANSACTIONS
from ledgerloom.sources.ledger import Ledger

_SECONDS_PER_DAY = 86_400
_BASELINE_DAYS = 7
_MAX_BIGINT = 2**63 - 1


def day_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Compare each table's daily row count with the median of the previous seven days.

    A day is 'missing' if it has no rows, 'low' if under half the baseline and 'high' if over twice the
    baseline. After the first aggregation, cost scales with the number of days rather than rows.
    """
    dates_df = union_all(
        prepend_literal_columns(
            table.read(spark, root).select("date"), table_name=table.name
        )
        for table in RAW_TABLES
    )
    daily_counts_df = (
        dates_df.groupBy("table_name", "date")
        .agg(F.count("*").alias("row_count"))
        .select(
            "table_name", parse_day(col("date")).alias("partition_date"), "row_count"
        )
    )
    calendar_df = (
        daily_counts_df.agg(
            sequence(F.min("partition_date"), F.max("partition_date")).alias("days")
        )
        .select(
            explode(lit([table.name for table in RAW_TABLES])).alias("table_name"),
            "days",
        )
        .select("table_name", explode("days").alias("partition_date"))
    )
    date_window = Window.partitionBy("table_name").orderBy("partition_date")
    prior_counts = sort_array(
        collect_list("row_count").over(date_window.rowsBetween(-_BASELINE_DAYS, -1))
    )
    row_count = col("row_count")
    baseline = col("baseline")
    status = (
        when(row_count == 0, "missing")
        .when(row_count * 2 < baseline, "low")
        .when(row_count > baseline * 2, "high")
        .otherwise("ok")
    )
    return (
        calendar_df.join(daily_counts_df, ["table_name", "partition_date"], "left")
        .fillna(0, "row_count")
        .withColumn(
            "baseline",
            when(
                size(prior_counts) == _BASELINE_DAYS, prior_counts[_BASELINE_DAYS // 2]
            ),
        )
        .withColumn("status", status)
    )


def block_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Return the ranges of missing block numbers between the lowest and highest in the source."""
    gaps_df = find_missing_ranges(RAW_BLOCKS.read(spark, root), "number")
    gap_length = try_add(try_subtract("last_missing", "first_missing"), lit(1))
    return gaps_df.withColumn("missing_blocks", gap_length)


def sender_nonce_audit(spark: SparkSession, root: str) -> DataFrame:
    """Return senders with nonce gaps or reused nonces, which indicate lost or replaced transactions.

    Gaps are found without sorting. Each nonce marks its predecessor as `followed`; a used nonce
    without that mark ends a consecutive run, and every run but the last is followed by a gap.
    """
    nonces_df = (
        Ledger(spark, root)
        .transaction_deliveries()
        .dropna(subset=["from_address", "hash"])
        .filter("nonce >= 0")
        .groupBy("from_address", "nonce")
        .agg((F.min("hash") != F.max("hash")).alias("reused"))
        .selectExpr(
            "from_address",
            "stack(2, nonce, reused, false, nonce - 1, NULL, true) AS (nonce, reused, followed)",
        )
        .groupBy("from_address", "nonce")
        .agg(F.max("reused").alias("reused"), F.max("followed").alias("followed"))
        .filter("reused IS NOT NULL")
    )
    return (
        nonces_df.groupBy("from_address")
        .agg(
            F.min("nonce").alias("first_nonce"),
            F.max("nonce").alias("last_nonce"),
            F.count("*").alias("used"),
            (count_if(~col("followed")) - 1).alias("gaps"),
            F.min(when(~col("followed"), col("nonce"))).alias("first_run_end"),
            count_if("reused").alias("reused_nonces"),
        )
        .filter("gaps > 0 OR reused_nonces > 0")
        .selectExpr(
            "from_address",
            "first_nonce",
            "last_nonce",
            "(last_nonce - first_nonce) - (used - 1) AS missing_nonces",
            "gaps",
            "IF(gaps > 0, first_run_end + 1, NULL) AS first_missing",
            "reused_nonces",
        )
    )


def arrival_lag_daily(
    spark: SparkSession, root: str, late_after_seconds: int = 3600
) -> DataFrame:
    """Report, per date partition, the lag in seconds from block time to transaction arrival and the
    number of rows stored under the wrong UTC date. Use this to size the lookback window for reloads.
    """
    block_time = col("block_timestamp")
    lag = coalesce(
        try_subtract(unix_seconds("last_modified"), block_time), lit(_MAX_BIGINT)
    )
    histogram_df = (
        RAW_TRANSACTIONS.read(spark, root)
        .filter(block_time.isNotNull())
        .groupBy(
            "date",
            floor(block_time / _SECONDS_PER_DAY).alias("block_day"),
            lag.alias("lag"),
        )
        .count()
    )
    count = col("count")
    in_correct_partition = unix_date(parse_day(col("date"))) == col("block_day")
    return quantiles_by_histogram(
        histogram_df,
        keys=["date"],
        value="lag",
        weight="count",
        percents={"median_lag": 50, "p99_lag": 99, "max_lag": 100},
        sums={
            "deliveries": count,
            "late_deliveries": when(col("lag") > late_after_seconds, count).otherwise(
                0
            ),
            "misfiled": when(in_correct_partition, 0).otherwise(count),
        },
    )
