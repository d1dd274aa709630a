"""Traffic aggregates for dashboards, by day, transaction type and recipient."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    row_number,
    substring,
    try_divide,
)

from ledgerloom.functions.amounts import (
    WEI,
    cost_wei,
    to_exact_decimal,
    total,
    transferred_value,
)
from ledgerloom.plans.daily_tables import DailyTable
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.day_folders import DayRange
from ledgerloom.sources.ledger import Ledger

SUMMARY_TABLE = "DAILY_CHAIN_SUMMARY"


def daily_chain_summary(
    spark: SparkSession,
    root: str,
    warehouse: Warehouse | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Build the daily summary table of blocks, transactions, senders, value, fees and new contracts.

    A rerun overwrites the whole table or, given `days`, only those partitions and any that their blocks
    or transactions moved out of. If `warehouse` is omitted, a new one is created.
    """
    table = DailyTable(
        SUMMARY_TABLE,
        _build_daily_summary,
        ["blocks", "transactions", "senders", "fees_wei"],
    )
    return table.build(Ledger(spark, root), warehouse, days)


def _build_daily_summary(ledger: Ledger, dated: Column | None) -> DataFrame:
    daily_blocks_df = (
        ledger.blocks("date", dated=dated)
        .groupBy("date")
        .agg(count("*").alias("blocks"))
    )
    daily_transactions_df = (
        ledger.transactions(
            "date",
            "from_address",
            "value",
            "gas_price",
            "receipt_gas_used",
            "receipt_status",
            dated=dated,
        )
        .groupBy("date")
        .agg(
            count("*").alias("transactions"),
            count_if(col("receipt_status") == 0).alias("failed"),
            count_distinct("from_address").alias("senders"),
            F.sum(transferred_value()).alias("value_moved"),
            F.sum(cost_wei("gas_price")).cast(WEI).alias("fees_wei"),
        )
    )
    # No date filter here: finding a contract's first-seen date requires the full history.
    new_contracts_df = (
        ledger.contract_deliveries()
        .filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.min("date").alias("date"))
        .groupBy("date")
        .agg(count("*").alias("new_contracts"))
    )
    summary_df = (
        daily_blocks_df.join(daily_transactions_df, "date", "full")
        .join(new_contracts_df, "date", "full")
        .fillna(0)
    )
    return summary_df if dated is None else summary_df.filter(dated)


def transaction_type_cube(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate transactions, senders, gas and mean gas price by month, type and status, with all subtotals.

    `level` is the grouping ID (month = 4, type = 2, status = 1 when rolled up), which distinguishes
    subtotals from nulls in the data. Rows are pre-aggregated by sender and all dimensions before the
    cube expands them.
    """
    dimensions = ("month", "transaction_type", "receipt_status")
    return (
        Ledger(spark, root)
        .transactions(
            "date", *dimensions[1:], "from_address", "receipt_gas_used", "gas_price"
        )
        .withColumn("month", substring("date", 1, 7))
        .groupBy(*dimensions, "from_address")
        .agg(
            count("*").alias("sent"),
            F.sum(to_exact_decimal("receipt_gas_used")).alias("gas"),
            F.sum(col("gas_price").cast("double")).alias("price_sum"),
            count("gas_price").alias("priced"),
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("sent").alias("transactions"),
            count_distinct("from_address").alias("senders"),
            total("gas").try_cast("bigint").alias("gas_used"),
            try_divide(F.sum("price_sum"), F.sum("priced")).alias("mean_gas_price"),
        )
        .select(
            "level",
            *dimensions,
            "transactions",
            "senders",
            "gas_used",
            "mean_gas_price"
        )
    )


def top_gas_recipients_daily(
    spark: SparkSession, root: str, top_n: int = 10
) -> DataFrame:
    """Return each day's `top_n` recipients by gas used, with their share of the daily total.

    Spark applies the rank limit within each task before shuffling by date, so busy days do not cause skew.
    """
    recipients_df = (
        Ledger(spark, root)
        .transactions("date", "to_address", "receipt_gas_used")
        .filter("to_address IS NOT NULL AND receipt_gas_used > 0")
        .groupBy("date", "to_address")
        .agg(
            F.sum(to_exact_decimal("receipt_gas_used")).alias("gas"),
            count("*").alias("transactions"),
        )
    )
    daily_totals_df = recipients_df.groupBy("date").agg(F.sum("gas").alias("day_gas"))
    rank_window = Window.partitionBy("date").orderBy(desc("gas"), "to_address")
    return (
        recipients_df.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .join(daily_totals_df, "date")
        .selectExpr(
            "date",
            "position",
            "to_address",
            "try_cast(gas AS bigint) AS gas_used",
            "transactions",
            "double(gas) / double(day_gas) AS gas_share",
        )
    )
