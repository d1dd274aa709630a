"""Apply chain reorganisations: replace the block at a height and soft-delete the old block's transactions."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from ledgerloom.functions.amounts import total
from ledgerloom.operators.cleaning import cast_to_spec
from ledgerloom.operators.joins import lookup
from ledgerloom.sinks.batch_table import BATCH_COLUMN
from ledgerloom.sinks.merge_table import MergeTable, upsert_by_key
from ledgerloom.sources.deliveries import RAW_BLOCKS, RAW_TRANSACTIONS
from ledgerloom.sources.ledger import merge_by_key, trim_string_columns
from ledgerloom.sources.replay import DEFAULT_CUTOFF, split_at_cutoff
from ledgerloom.storage import Folder, ScratchDir, new_temp_folder
from ledgerloom.tables import TRANSACTIONS

_KEY_COLUMNS = ("hash", "block_hash")
_NON_KEY_COLUMNS = tuple(
    name for name in TRANSACTIONS.columns if name not in _KEY_COLUMNS
)


class BlockFirstSeenTable:
    """Stores the `first_seen` timestamp of each block, keyed by `number` and `hash`."""

    def __init__(self, folder: Folder):
        schema = "number bigint, hash string, first_seen timestamp"
        self._table = MergeTable(folder, schema, self._earliest, located_by="number")

    def record(self, blocks_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert the incoming blocks, and return all known blocks at the affected heights."""
        first_seen_df = trim_string_columns(blocks_df).selectExpr(
            "number", "hash", "last_modified AS first_seen"
        )
        merged_df = self._table.merge(
            self._earliest(first_seen_df.dropna(subset=["number", "hash"])), batch_id
        )
        return self._table.read(keys=merged_df.select("number").distinct())

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("number", "hash").agg(
            F.min("first_seen").alias("first_seen")
        )


class ChainTables:
    """The canonical block at each height, and the transactions not reverted by a reorganisation.

    At each height, the block with the latest `first_seen` is canonical, so redelivering an old block
    has no effect. Transactions are soft-deleted, so they can still be counted and can be restored if
    out-of-order deliveries make their block canonical again. All tables are derived from the
    first-seen records, so an interrupted merge can safely be retried.
    """

    def __init__(self, root: Folder):
        self._sightings = BlockFirstSeenTable(root / "BLOCK_SIGHTINGS")
        self._blocks = MergeTable(
            root / "BLOCKS",
            "number bigint, hash string, first_seen timestamp, replaced_blocks bigint",
            upsert_by_key("number"),
        )
        # A malformed hash can appear at several heights, so blocks are also indexed by hash.
        self._standings = MergeTable(
            root / "BLOCK_STANDINGS",
            "block_hash string, number bigint, is_current boolean",
            upsert_by_key("block_hash", "number"),
            located_by="block_hash",
        )
        # Holds only the few hashes ever replaced. A hash is `deleted` while it isn't canonical at any height.
        self._verdicts = MergeTable(
            root / "REPLACED_BLOCKS",
            "block_hash string, deleted boolean",
            upsert_by_key("block_hash"),
        )
        self._transactions = MergeTable(
            root / TRANSACTIONS.target,
            TRANSACTIONS.schema.add("deleted", "boolean"),
            _merge_transactions,
            located_by="block_hash",
        )

    def merge(self, blocks_df: DataFrame, transactions_df: DataFrame) -> None:
        """Merge a batch of blocks and transactions. Only affected heights and transactions are read and written."""
        with ScratchDir(blocks_df.sparkSession) as scratch:
            statuses_df = self._settle_heights(
                scratch.freeze(self._sightings.record(blocks_df))
            )
            previously_replaced_df = lookup(
                statuses_df, self._verdicts.read(), "block_hash", "semi"
            )
            hashes_to_check_df = (
                statuses_df.filter("NOT is_current")
                .unionByName(previously_replaced_df)
                .select("block_hash")
            )
            all_height_statuses_df = self._standings.read(
                keys=scratch.freeze(hashes_to_check_df.distinct())
            )
            delete_flags_df = self._verdicts.merge(
                all_height_statuses_df.groupBy("block_hash").agg(
                    (~F.max("is_current")).alias("deleted")
                )
            )
        affected_df = self._transactions.read(
            keys=delete_flags_df.select("block_hash")
        ).drop("deleted")
        updates_df = merge_by_key(
            cast_to_spec(transactions_df, TRANSACTIONS).unionByName(affected_df),
            _KEY_COLUMNS,
            _NON_KEY_COLUMNS,
        )
        self._transactions.merge(
            lookup(updates_df, self._verdicts.read(), "block_hash", "left").fillna(
                False, "deleted"
            )
        )

    def blocks(self) -> DataFrame:
        """Return the canonical block at each height, with the number of blocks it replaced."""
        return self._blocks.read()

    def transactions(self) -> DataFrame:
        """Return all loaded columns of the transactions whose block is canonical or hasn't arrived yet."""
        return self._transactions.read().filter("NOT deleted").drop("deleted")

    def read(self) -> DataFrame:
        """Return `blocks` with the number of kept and removed transactions at each height."""
        transaction_counts_df = (
            self._transactions.read().groupBy(col("block_hash").alias("hash")).count()
        )
        join_transaction_counts = partial(
            lookup, dimension=transaction_counts_df, on="hash", how="left"
        )
        height_totals_df = (
            join_transaction_counts(self._sightings.read())
            .groupBy("number")
            .agg(total("count").alias("ever"))
        )
        kept_count = coalesce("count", lit(0))
        canonical_df = self.blocks()
        return (
            join_transaction_counts(canonical_df)
            .join(height_totals_df, "number")
            .select(
                *canonical_df.columns,
                kept_count.alias("kept_transactions"),
                (col("ever") - kept_count).alias("removed_transactions"),
            )
        )

    def _settle_heights(self, candidates_df: DataFrame) -> DataFrame:
        """Upsert the canonical block at each height, and return every candidate with its `is_current` flag."""
        latest_block = F.max(struct("first_seen", "hash")).alias("newest")
        heights_df = candidates_df.groupBy("number").agg(
            latest_block, (count("*") - 1).alias("replaced_blocks")
        )
        canonical_df = self._blocks.merge(
            heights_df.select("number", "newest.*", "replaced_blocks")
        )
        joined_df = lookup(
            candidates_df, canonical_df.selectExpr("number", "hash AS winner"), "number"
        )
        return self._standings.merge(
            joined_df.selectExpr(
                "hash AS block_hash", "number", "hash = winner AS is_current"
            )
        )


def _merge_transactions(rows: DataFrame) -> DataFrame:
    aggregations = (F.max(name).alias(name) for name in _NON_KEY_COLUMNS)
    return rows.groupBy(*_KEY_COLUMNS).agg(
        *aggregations, max_by("deleted", BATCH_COLUMN).alias("deleted")
    )


def blocks_reorg_merge(
    spark: SparkSession, export: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load the chain as of `cutoff`, merge the remainder, and return kept and removed transaction counts per height."""
    chain = ChainTables(new_temp_folder(spark, "chain"))
    block_batches = split_at_cutoff(RAW_BLOCKS.read(spark, export), cutoff)
    transaction_batches = split_at_cutoff(RAW_TRANSACTIONS.read(spark, export), cutoff)
    for batch in zip(block_batches, transaction_batches, strict=True):
        chain.merge(*batch)
    return chain.read()
