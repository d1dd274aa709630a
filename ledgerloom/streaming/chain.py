"""Streaming chain monitoring: reorg alerts and block completeness.

State per height or block is unbounded, and a late row can change an earlier result. These jobs
therefore store their state as table rows rather than as one state value per key, and each
micro-batch recomputes only the affected keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, greatest, when

from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordered import with_balanced_bands, with_neighbours
from ledgerloom.plans.reorg import BlockFirstSeenTable
from ledgerloom.sinks.batch_table import BATCH_COLUMN, BatchTable
from ledgerloom.sinks.merge_table import (
    MergeTable,
    replace_groups_by_key,
    upsert_by_key,
)
from ledgerloom.sources.deliveries import RAW_BLOCKS, RAW_TRANSACTIONS
from ledgerloom.sources.ledger import trim_string_columns
from ledgerloom.storage import Folder, ScratchDir, resolve_folder
from ledgerloom.streaming.job import StreamJob


class ReorgAlerts(StreamJob):
    """Emits an alert for each block that arrives at a height that already has a different block."""

    def __init__(self, home: Folder):
        super().__init__(home, RAW_BLOCKS)
        self._sightings = BlockFirstSeenTable(home / "BLOCK_SIGHTINGS")
        self._alerts = MergeTable(
            home / "REORG_ALERTS",
            "number bigint, hash string, replaced_hash string, detected_at timestamp, "
            "rival_number int",
            replace_groups_by_key("number"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("number", "hash", "last_modified")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        blocks_df = self._sightings.record(batch_df, batch_id)
        order_by = ["first_seen", "hash"]
        with ScratchDir(self.spark) as scratch:
            bucketed_df = with_balanced_bands(blocks_df, ["number", *order_by], scratch)
            competing_df = with_neighbours(
                bucketed_df, ["number"], order_by, "hash"
            ).filter("position > 1")
            alerts_df = competing_df.selectExpr(
                "number",
                "hash",
                "previous AS replaced_hash",
                "first_seen AS detected_at",
                "CAST(position AS int) AS rival_number",
            )
            self._alerts.merge(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()


class BlockCompleteness(StreamJob):
    """Joins both streams to track whether and when each block received all its declared transactions.

    Either side may arrive first. Each micro-batch stores all known arrivals for the blocks it affects
    and records its batch ID in their state. Later micro-batches then read only the batches in which
    their blocks were last seen, regardless of a block's age or how often a malformed hash recurs.
    """

    def __init__(self, home: Folder):
        super().__init__(home, RAW_BLOCKS, RAW_TRANSACTIONS)
        # A null transaction_hash marks the arrival of the block itself.
        self._arrivals = BatchTable(
            home / "ARRIVALS",
            "hash string, transaction_hash string, expected bigint, arrived_at timestamp",
        )
        self._states = MergeTable(
            home / "BLOCK_STATES",
            "hash string, expected bigint, received bigint, complete_at timestamp, "
            "block_arrived_at timestamp, last_batch bigint",
            upsert_by_key("hash"),
            located_by="hash",
        )

    def transform(self, blocks_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
        arrived_at_expr = "last_modified AS arrived_at"
        headers_df = trim_string_columns(blocks_df).selectExpr(
            "hash", "transaction_count AS expected", arrived_at_expr
        )
        tx_arrivals_df = (
            trim_string_columns(transactions_df)
            .filter("hash IS NOT NULL")
            .selectExpr(
                "hash AS transaction_hash", "block_hash AS hash", arrived_at_expr
            )
        )
        return headers_df.unionByName(tx_arrivals_df, allowMissingColumns=True).filter(
            "hash IS NOT NULL"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(self.spark) as scratch:
            affected_keys_df = scratch.freeze(batch_df.select("hash").distinct())
            last_batch_ids = (
                self._states.read(keys=affected_keys_df)
                .agg(collect_set("last_batch"))
                .first()[0]
            )
            previous_df = lookup(
                self._arrivals.read(last_batch_ids).drop(BATCH_COLUMN),
                affected_keys_df,
                "hash",
                "semi",
            )
            first_arrivals_df = (
                previous_df.unionByName(batch_df)
                .groupBy("hash", "transaction_hash")
                .agg(
                    F.max("expected").alias("expected"),
                    F.min("arrived_at").alias("arrived_at"),
                )
            )
            self._arrivals.append(first_arrivals_df, batch_id)
            self._states.merge(
                _compute_block_states(self._arrivals.read([batch_id]), scratch),
                batch_id,
            )

    def result(self) -> DataFrame:
        arrived_blocks_df = self._states.read().filter("block_arrived_at IS NOT NULL")
        return arrived_blocks_df.selectExpr(
            "hash",
            "expected",
            "received",
            "complete_at IS NOT NULL AS complete",
            "complete_at",
        )


def _compute_block_states(arrivals_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Compute each block's state from the first arrival of the block and of each of its transactions.

    A block is usually completed by its last transaction. Arrivals are sorted only for the few
    blocks that received more transactions than they declared.
    """
    is_block = col("transaction_hash").isNull()
    arrived_at = col("arrived_at")
    totals_df = scratch.freeze(
        arrivals_df.groupBy("hash").agg(
            F.max("expected").alias("expected"),
            count("transaction_hash").alias("received"),
            F.min(when(is_block, arrived_at)).alias("block_arrived_at"),
            F.max(arrived_at).alias("all_arrived_at"),
            F.max(BATCH_COLUMN).alias("last_batch"),
        )
    )
    over_count_df = totals_df.filter("expected > 0 AND received > expected").select(
        "hash", "expected"
    )
    tx_arrivals_df = lookup(
        arrivals_df.filter(~is_block).drop("expected"), over_count_df, "hash"
    )
    order_by = ["arrived_at", "transaction_hash"]
    bucketed_df = with_balanced_bands(tx_arrivals_df, ["hash", *order_by], scratch)
    count_reached_df = (
        with_neighbours(bucketed_df, ["hash"], order_by, "arrived_at")
        .filter("position = expected")
        .select("hash", arrived_at.alias("enough_at"))
    )
    expected = col("expected")
    received = col("received")
    complete_at = when(received == expected, col("all_arrived_at")).when(
        expected.between(0, received), greatest("block_arrived_at", "enough_at")
    )
    return totals_df.join(count_reached_df, "hash", "left").withColumn(
        "complete_at", complete_at
    )


def stream_reorg_alerts(
    spark: SparkSession, root: str, home: str | None = None
) -> DataFrame:
    """Emit an alert whenever a block arrives at a height that already has a different block."""
    return ReorgAlerts(resolve_folder(spark, home, "reorg-alerts")).catch_up(root)


def stream_block_completeness(
    spark: SparkSession, root: str, home: str | None = None
) -> DataFrame:
    """Track when each block has received all its transactions and is ready to publish."""
    return BlockCompleteness(resolve_folder(spark, home, "completeness")).catch_up(root)
