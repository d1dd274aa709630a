"""Approximate active senders, gas price quantiles and heavy-hitter recipients without shuffling raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DateType, StructField, StructType

from ledgerloom.functions.cells import parse_day
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.day_folders import DayRange
from ledgerloom.sources.deliveries import RAW_TRANSACTIONS
from ledgerloom.sources.ledger import Ledger

# 2**15 HyperLogLog registers: 32 KiB per day, for a standard error of about 0.6%.
_HLL_BITS = 15
# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
_KLL_SIZE = 4096


class SenderSketches:
    """Persisted daily HyperLogLog sketches for estimating distinct senders over any date range."""

    TABLE = "SENDER_SKETCHES"
    _SCHEMA = StructType(
        [StructField("day", DateType()), StructField("senders", BinaryType())]
    )

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def update(self, transactions_df: DataFrame) -> None:
        """Overwrite the sketch for each valid date in `transactions_df`."""
        # Hash addresses first because the sketch ignores empty strings.
        sketches_df = (
            transactions_df.filter("from_address IS NOT NULL")
            .groupBy("date")
            .agg(hll_sketch_agg(xxhash64("from_address"), _HLL_BITS).alias("senders"))
            .select(parse_day(col("date")).alias("day"), "senders")
            .filter("day IS NOT NULL")
        )
        self._warehouse.replace_days(sketches_df, self.TABLE, "day")

    def estimate(self, days: DayRange) -> DataFrame:
        """Return a single row with the estimated number of distinct `senders` in a date range."""
        sketches_df = self._read().filter(days.covers("day"))
        return sketches_df.agg(
            hll_sketch_estimate(hll_union_agg("senders")).alias("senders")
        )

    def trailing(self, days: int) -> DataFrame:
        """Estimate distinct senders for each stored day and for the `days`-day window ending on it."""
        daily_senders = F.max(when(col("age") == 0, hll_sketch_estimate("senders")))
        trailing_senders = hll_sketch_estimate(hll_union_agg("senders"))
        return (
            self._read()
            .withColumn("age", explode(sequence(lit(0), lit(days - 1))))
            .groupBy(date_add("day", "age").alias("partition_date"))
            .agg(
                daily_senders.alias("senders_1d"),
                trailing_senders.alias(f"senders_{days}d"),
            )
            .filter("senders_1d IS NOT NULL")
        )

    def _read(self) -> DataFrame:
        return self._warehouse.read(self.TABLE, self._SCHEMA)


def approx_active_senders(
    spark: SparkSession,
    root: str,
    warehouse: Warehouse | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Estimate distinct senders per day and over the trailing week.

    Daily sketches are persisted in `warehouse` (a new one by default). If `days` is given, only the
    sketches in that range are recomputed.
    """
    sketches = SenderSketches(warehouse or Warehouse.parquet(spark))
    sketches.update(Ledger(spark, root, days).transaction_deliveries())
    return sketches.trailing(7)


def approx_gas_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile gas price per day and transaction type.

    Each estimate is a price that occurs in the data: unlike `percentile_approx`, which uses doubles,
    the KLL sketch preserves all 64 bits.
    """
    quantiles = (
        kll_sketch_get_quantile_bigint("prices", lit(percentile / 100)).alias(
            f"price_p{percentile}"
        )
        for percentile in (50, 90, 99)
    )
    return (
        RAW_TRANSACTIONS.read(spark, root)
        .filter("gas_price IS NOT NULL")
        .groupBy("date", "transaction_type")
        .agg(
            count("*").alias("deliveries"),
            kll_sketch_agg_bigint("gas_price", _KLL_SIZE).alias("prices"),
        )
        .select("date", "transaction_type", "deliveries", *quantiles)
    )


def approx_heavy_recipients(
    spark: SparkSession, root: str, min_share: float = 0.005
) -> DataFrame:
    """Find the recipients of at least `min_share` of all raw transaction records that have a recipient.

    A Misra-Gries pass with 2 / `min_share` counters yields candidates that include every such address.
    A second pass counts the candidates exactly and puts all other addresses in a single group.
    """
    recipient = col("to_address")
    recipients_df = (
        Ledger(spark, root).transaction_deliveries().select(recipient).dropna()
    )
    (candidates,) = recipients_df.stat.freqItems(["to_address"], min_share / 2).first()
    counts_df = recipients_df.groupBy(
        when(recipient.isin(candidates), recipient).alias("to_address")
    ).count()
    recipient_counts = collect_list(
        struct(recipient, col("count").alias("estimated_rows"))
    )
    return (
        counts_df.agg(
            recipient_counts.alias("counted"), F.sum("count").alias("total_rows")
        )
        .select(inline("counted"), "total_rows")
        .filter(
            recipient.isNotNull()
            & (col("estimated_rows") / col("total_rows") >= min_share)
        )
    )
