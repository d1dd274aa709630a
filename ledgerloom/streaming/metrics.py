"""Streaming transaction metrics: rule violations, gas prices and contract calls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    when,
    window,
)

from ledgerloom.functions.amounts import to_exact_decimal
from ledgerloom.functions.cells import FIRST_SECOND, LAST_SECOND
from ledgerloom.operators.cleaning import cast_to_spec
from ledgerloom.operators.rules import violation_counters
from ledgerloom.sinks.batch_table import BatchTable
from ledgerloom.sinks.merge_table import MergeTable, upsert_by_key
from ledgerloom.sources.deliveries import RAW_TRANSACTIONS
from ledgerloom.sources.ledger import Ledger, trim_string_columns
from ledgerloom.sources.replay import DELIVERED_AT_COLUMN
from ledgerloom.storage import Folder, ScratchDir, resolve_folder
from ledgerloom.streaming.job import StreamJob, deduplicate_stream
from ledgerloom.tables import TRANSACTIONS

_PRICE_WINDOW = "1 hour"
_PRICE_STEP = "15 minutes"
_CONTRACT_SALT_BUCKETS = 16


class RuleMonitor(StreamJob):
    """Counts rule violations per UTC hour of delivery, to detect a bad export before its load fails.

    Every raw row is counted, including duplicates. The state is one small row per hour.
    """

    def __init__(self, home: Folder):
        super().__init__(home, RAW_TRANSACTIONS)
        self._counters = [rule.counter for rule in TRANSACTIONS.rules]
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ["deliveries", *self._counters]
        )
        schema = f"hour_start timestamp, {counts_ddl}, alert boolean"
        self._table = MergeTable(
            home / "RULE_BREAKS", schema, upsert_by_key("hour_start")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            cast_to_spec(stream_df, TRANSACTIONS, keep=[DELIVERED_AT_COLUMN])
            .groupBy(window(DELIVERED_AT_COLUMN, "1 hour"))
            .agg(
                count("*").alias("deliveries"), *violation_counters(TRANSACTIONS.rules)
            )
            .withColumn("hour_start", col("window.start"))
            .withColumn("alert", greatest(*self._counters) > 0)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(self.spark) as scratch:
            self._table.merge(scratch.freeze(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class GasPriceWindows(StreamJob):
    """Aggregates gas prices over one-hour windows of block time, sliding every 15 minutes.

    A row is late if it was delivered more than `grace_seconds` after its block timestamp. Unlike a
    watermark, this depends only on the row and not on what else has arrived. Late rows are written
    to `late_rows`.
    """

    has_large_state = True

    def __init__(self, home: Folder, grace_seconds: int = 3600):
        super().__init__(home, RAW_TRANSACTIONS)
        self._grace_seconds = grace_seconds
        self.late_rows = BatchTable(
            home / "LATE_PRICES",
            "hash string, block_timestamp bigint, gas_price bigint, delivered_late_at timestamp",
        )
        self._windows = MergeTable(
            home / "PRICE_WINDOWS",
            "window_start timestamp, transactions bigint, min_price bigint, max_price bigint, "
            "price_sum decimal(38,0)",
            self._add_up,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        block_time = col("block_timestamp")
        delivered_at = col(DELIVERED_AT_COLUMN)
        is_late = delivered_at > timestamp_seconds(block_time + self._grace_seconds)
        prices_df = (
            trim_string_columns(stream_df)
            .dropna(subset=["hash", "gas_price"])
            .filter(block_time.between(FIRST_SECOND, LAST_SECOND))
            .withColumn("delivered_late_at", when(is_late, delivered_at))
        )
        return deduplicate_stream(prices_df.select(*self.late_rows.schema.names))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate on-time rows per slide interval before the window fan-out. Late rows stay separate.
        late_row = when(
            col("delivered_late_at").isNotNull(), struct(*batch_df.columns)
        ).alias("late_row")
        partials_df = batch_df.groupBy(
            window(timestamp_seconds("block_timestamp"), _PRICE_STEP), late_row
        ).agg(
            F.min("block_timestamp").alias("first_time"),
            count("*").alias("transactions"),
            F.min("gas_price").alias("min_price"),
            F.max("gas_price").alias("max_price"),
            F.sum(to_exact_decimal("gas_price")).alias("price_sum"),
        )
        with ScratchDir(self.spark) as scratch:
            partials_df = scratch.freeze(partials_df.drop("window"))
            self.late_rows.append(
                partials_df.filter("late_row IS NOT NULL").select("late_row.*"),
                batch_id,
            )
            sliding_window = window(
                timestamp_seconds("first_time"), _PRICE_WINDOW, _PRICE_STEP
            )
            windows_df = self._add_up(
                partials_df.filter("late_row IS NULL"), by=sliding_window
            )
            self._windows.merge(
                windows_df.withColumn("window_start", col("window.start")), batch_id
            )

    def result(self) -> DataFrame:
        mean_price = col("price_sum").cast("double") / col("transactions")
        return (
            self._windows.read().withColumn("mean_price", mean_price).drop("price_sum")
        )

    @staticmethod
    def _add_up(partials_df: DataFrame, by: Column | str = "window_start") -> DataFrame:
        return partials_df.groupBy(by).agg(
            F.sum("transactions").alias("transactions"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.sum("price_sum").alias("price_sum"),
        )


class ContractCalls(StreamJob):
    """Counts calls and failed calls per day and known contract.

    A call and its failure are deduplicated as two separate events, so a late receipt marks the call
    as failed without counting it twice. Other recipients are filtered out before the stateful
    deduplication by a salted semi join, which spreads each contract over several tasks.
    """

    has_large_state = True

    def __init__(self, home: Folder, contract_addresses_df: DataFrame):
        super().__init__(home, RAW_TRANSACTIONS)
        self._contracts = contract_addresses_df
        schema = "date string, address string, calls bigint, failed_calls bigint"
        self._table = MergeTable(home / "CONTRACT_CALLS", schema, self._add_up)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        tx_df = (
            trim_string_columns(stream_df)
            .withColumnRenamed("to_address", "address")
            .dropna(subset=["address", "hash"])
        )
        salted_df = tx_df.withColumn(
            "salt", pmod(F.hash("hash"), _CONTRACT_SALT_BUCKETS)
        )
        contracts_df = self._contracts.withColumn(
            "salt", explode(lit(list(range(_CONTRACT_SALT_BUCKETS))))
        )
        events_df = salted_df.join(
            contracts_df, ["address", "salt"], "semi"
        ).selectExpr(
            "date",
            "address",
            "hash",
            "explode(IF(receipt_status = 0, array(false, true), array(false))) AS is_failure",
        )
        return deduplicate_stream(events_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("date", "address").agg(
            count_if(~col("is_failure")).alias("calls"),
            count_if("is_failure").alias("failed_calls"),
        )
        with ScratchDir(self.spark) as scratch:
            self._table.merge(scratch.freeze(counts_df), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _add_up(partials_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("calls", "failed_calls"))
        return partials_df.groupBy("date", "address").agg(*sums)


def stream_rule_monitor(
    spark: SparkSession, root: str, home: str | None = None
) -> DataFrame:
    """Count transaction rule violations per hour of delivery, and flag the hours that have any."""
    return RuleMonitor(resolve_folder(spark, home, "rule-monitor")).catch_up(root)


def stream_gas_price_windows(
    spark: SparkSession, root: str, home: str | None = None
) -> DataFrame:
    """Aggregate gas prices over sliding one-hour windows of block time, storing late rows separately."""
    return GasPriceWindows(resolve_folder(spark, home, "price-windows")).catch_up(root)


def stream_contract_calls(
    spark: SparkSession, root: str, home: str | None = None
) -> DataFrame:
    """Count calls and failures per known contract and day as transactions arrive."""
    contracts_df = Ledger(spark, root).contract_addresses()
    return ContractCalls(
        resolve_folder(spark, home, "contract-calls"), contracts_df
    ).catch_up(root)
