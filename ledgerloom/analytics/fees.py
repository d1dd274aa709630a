"""Transaction fee analytics: fees paid, fees burned and tips earned by miners."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_subtract

from ledgerloom.functions.amounts import WEI, cost_wei, to_exact_decimal, total
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.quantiles import quantiles_by_histogram, quantiles_by_sorting
from ledgerloom.plans.daily_tables import DailyTable
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.day_folders import DayRange
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import freeze

FEE_TABLE = "TRANSACTION_FEES"

# Maximum number of raw transaction rows per block to sort in a single task.
_MAX_SORTED_ROWS = 1_000_000


def transaction_fee_facts(
    spark: SparkSession,
    root: str,
    warehouse: Warehouse | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Build the date-partitioned fee fact table: each transaction with its miner and its fee split into
    burned amount and tip. Columns derived from the block are null if the block is missing.

    A rerun overwrites the whole table or, given `days`, only those partitions and any that their
    transactions moved out of. If `warehouse` is omitted, a new one is created.
    """
    return DailyTable(FEE_TABLE, _build_fee_facts, ["hash", "block_hash"]).build(
        Ledger(spark, root), warehouse, days
    )


def _build_fee_facts(ledger: Ledger, dated: Column | None) -> DataFrame:
    dimension_cols = ("date", "from_address", "to_address")
    transactions_df = ledger.inclusions(
        *dimension_cols, "gas_price", "receipt_gas_used", dated=dated
    )
    blocks_df = ledger.blocks("miner", "base_fee_per_gas").withColumnRenamed(
        "hash", "block_hash"
    )
    fee = cost_wei("gas_price")
    burned_fee = cost_wei("base_fee_per_gas")
    return lookup(transactions_df, blocks_df, "block_hash", "left").select(
        "hash",
        "block_hash",
        *dimension_cols,
        "miner",
        fee.alias("fee_wei"),
        burned_fee.alias("burned_wei"),
        try_subtract(fee, burned_fee).alias("tip_wei"),
    )


def miner_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rank each day's miners by their share of blocks, and sum the tips they earned.

    Transactions are aggregated per block before the join with blocks. Ranks are computed from a histogram
    of miners by block count, which stays small even on days with many miners.
    """
    ledger = Ledger(spark, root)
    block_fees_df = (
        ledger.inclusions("gas_price", "receipt_gas_used")
        .dropna()
        .groupBy(col("block_hash").alias("hash"))
        .agg(
            F.sum(cost_wei("gas_price")).alias("paid"),
            F.sum(to_exact_decimal("receipt_gas_used")).alias("gas"),
        )
    )
    blocks_df = ledger.blocks("date", "miner", "base_fee_per_gas").filter(
        "miner IS NOT NULL"
    )
    tips = col("paid") - to_exact_decimal("base_fee_per_gas") * col("gas")
    miners_df = freeze(
        blocks_df.join(block_fees_df, "hash", "left")
        .groupBy("date", "miner")
        .agg(count("*").alias("blocks"), total(tips).cast(WEI).alias("tips_wei"))
    )

    day_window = Window.partitionBy("date")
    miner_count = col("count")
    block_count = col("blocks")
    higher_ranked_count = (
        F.sum(miner_count).over(day_window.orderBy(block_count.desc())) - miner_count
    )
    ranks_df = (
        miners_df.groupBy("date", "blocks")
        .count()
        .select(
            "date",
            "blocks",
            (block_count / F.sum(block_count * miner_count).over(day_window)).alias(
                "block_share"
            ),
            (higher_ranked_count + 1).cast("int").alias("miner_rank"),
        )
    )
    ranked_df = lookup(miners_df, ranks_df, ["date", "blocks"])
    return ranked_df.select(
        "date", "miner", "blocks", "block_share", "tips_wei", "miner_rank"
    )


def block_tip_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Return each block's gas-weighted p10, p50 and p90 tip per gas, as used by wallets to estimate fees.

    Within a block the tip is monotonic in the gas price, so percentiles are computed on the price and the
    base fee is joined afterwards, once per block. Blocks with too many rows to sort use a histogram instead.
    """
    ledger = Ledger(spark, root)
    percentiles = {"tip_p10": 10, "tip_p50": 50, "tip_p90": 90}
    transactions_df = ledger.inclusions("gas_price", "receipt_gas_used")
    transactions_df = transactions_df.filter("gas_price >= 0 AND receipt_gas_used > 0")
    quantile_kwargs = {
        "keys": ["block_hash"],
        "value": "gas_price",
        "weight": "receipt_gas_used",
        "percents": percentiles,
        "sums": {"transactions": lit(1)},
    }
    block_sizes_df = ledger.transaction_deliveries().groupBy("block_hash").count()
    oversized_df = freeze(block_sizes_df.filter(col("count") > _MAX_SORTED_ROWS))
    quantiles_df = quantiles_by_sorting(
        lookup(transactions_df, oversized_df, "block_hash", "anti"), **quantile_kwargs
    )
    if not oversized_df.isEmpty():
        quantiles_df = quantiles_df.union(
            quantiles_by_histogram(
                lookup(transactions_df, oversized_df, "block_hash", "semi"),
                **quantile_kwargs,
            )
        )

    blocks_df = ledger.blocks("base_fee_per_gas").withColumnRenamed(
        "hash", "block_hash"
    )
    tip_exprs = (
        f"greatest({name} - base_fee_per_gas, 0) AS {name}" for name in percentiles
    )
    joined_df = quantiles_df.join(
        blocks_df.filter("base_fee_per_gas >= 0"), "block_hash"
    )
    return joined_df.selectExpr("block_hash", "transactions", *tip_exprs)
