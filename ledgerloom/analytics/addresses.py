"""Address analytics: activity totals, cumulative flows, retention cohorts and sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    pmod,
    trunc,
    when,
)

from ledgerloom.functions.amounts import (
    WEI,
    cost_wei,
    to_exact_decimal,
    total,
    transferred_value,
)
from ledgerloom.functions.cells import parse_day
from ledgerloom.operators.joins import lookup
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import freeze

# Unpivot each transaction into a sender row and a recipient row, avoiding a second scan.
_STACK_BOTH_DIRECTIONS_SQL = (
    "stack(2, from_address, to_address, true, to_address, from_address, false) "
    "AS (address, other, outgoing)"
)

ADDRESS_TABLE = "ADDRESSES"


def address_activity_summary(
    spark: SparkSession, root: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the address table: sent and received totals, fees, counterparties and first and last active dates.

    The previous table is replaced only once the build completes. If `warehouse` is omitted, a new one is created.
    """
    ledger = Ledger(spark, root)
    is_outgoing = col("outgoing")
    metrics = {
        "sent": is_outgoing.cast("bigint"),
        "received": (~is_outgoing).cast("bigint"),
        "value_sent": when(is_outgoing, transferred_value()),
        "value_received": when(~is_outgoing, transferred_value()),
        "fees_wei": when(is_outgoing, cost_wei("gas_price")).cast(WEI),
    }
    receipt_cols = ("gas_price", "receipt_gas_used", "receipt_status")
    activity_df = (
        ledger.transactions(
            "from_address", "to_address", "date", "value", *receipt_cols
        )
        .selectExpr("*", _STACK_BOTH_DIRECTIONS_SQL)
        .filter("address IS NOT NULL")
        .groupBy("address", "other")
        .agg(
            *(F.sum(metric).alias(name) for name, metric in metrics.items()),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .groupBy("address")
        .agg(
            *(total(name).alias(name) for name in metrics),
            count_if(col("other") != col("address")).alias("counterparties"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .join(
            ledger.contract_addresses().withColumn("is_contract", lit(True)),
            "address",
            "left",
        )
        .fillna(False, "is_contract")
    )
    warehouse = warehouse or Warehouse.parquet(spark)
    warehouse.replace(activity_df, ADDRESS_TABLE)
    return warehouse.read(ADDRESS_TABLE, activity_df.schema)


def address_cumulative_flows(spark: SparkSession, root: str) -> DataFrame:
    """Return daily and cumulative inflow and outflow per address: its balance history, excluding fees.

    Transfers are pre-aggregated, so the window sees one row per active day even for high-volume addresses.
    """
    is_outgoing = col("outgoing")
    value = col("value")
    running_window = (
        Window.partitionBy("address")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        Ledger(spark, root)
        .transfers("date")
        .selectExpr("date", "value", _STACK_BOTH_DIRECTIONS_SQL)
        .groupBy("address", "date")
        .agg(
            total(when(~is_outgoing, value)).alias("value_in"),
            total(when(is_outgoing, value)).alias("value_out"),
        )
        .withColumn("total_in", F.sum("value_in").over(running_window))
        .withColumn("total_out", F.sum("value_out").over(running_window))
    )


def sender_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Compute weekly sender retention, with cohorts defined by first active week. Weeks start on Monday."""
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        Ledger(spark, root)
        .transaction_deliveries()
        .filter("from_address IS NOT NULL")
        .groupBy("from_address")
        # collect_set is bounded: each sender has at most one entry per calendar week.
        .agg(collect_set(trunc(parse_day(col("date")), "week")).alias("weeks"))
        .select(array_min("weeks").alias("cohort_week"), explode("weeks").alias("week"))
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_senders"))
        .withColumn(
            "cohort_size",
            F.max("active_senders").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_senders") / col("cohort_size"))
    )


def sender_sessions(
    spark: SparkSession, root: str, max_gap_seconds: int = 21_600
) -> DataFrame:
    """Sessionize each sender's transactions, splitting on gaps longer than `max_gap_seconds`.

    Timestamps are bucketed into slots of `max_gap_seconds`, so a slot never spans two sessions. The window
    then runs over a few slots per sender per day instead of every transaction, which limits skew from bots.
    """
    timestamp = col("block_timestamp")
    slot_start = to_exact_decimal("block_timestamp") - pmod(timestamp, max_gap_seconds)
    activity_df = freeze(
        Ledger(spark, root)
        .transactions("from_address", "to_address", "block_timestamp", "receipt_status")
        .dropna(subset=["from_address", "block_timestamp"])
        .withColumn("slot", slot_start)
    )
    sender_window = Window.partitionBy("from_address").orderBy("slot")
    gap_seconds = to_exact_decimal("first") - lag(to_exact_decimal("last")).over(
        sender_window
    )
    session_start = when(gap_seconds <= max_gap_seconds, None).otherwise(col("first"))
    slots_df = (
        activity_df.groupBy("from_address", "slot")
        .agg(F.min(timestamp).alias("first"), F.max(timestamp).alias("last"))
        .withColumn("opening", session_start)
        .select(
            "from_address",
            "slot",
            F.max("opening").over(sender_window).alias("start_time"),
        )
    )
    return (
        lookup(activity_df, slots_df, ["from_address", "slot"])
        .groupBy("from_address", "start_time")
        .agg(
            F.max(timestamp).alias("end_time"),
            count("*").alias("transactions"),
            count_if(col("receipt_status") == 0).alias("failed"),
            count_distinct("to_address").alias("recipients"),
        )
    )
