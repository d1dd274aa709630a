"""Deduplicated blocks, transactions and transfers for reports, built from the raw source tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from ledgerloom.functions.amounts import transferred_value
from ledgerloom.functions.bytecode import bytecode_hash, is_valid_bytecode
from ledgerloom.operators.joins import lookup
from ledgerloom.sources.day_folders import DayRange
from ledgerloom.sources.deliveries import (
    RAW_BLOCKS,
    RAW_CONTRACTS,
    RAW_TRANSACTIONS,
    SourceTable,
)
from ledgerloom.tables import TEXT


def merge_by_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    dated: Column | None = None,
) -> DataFrame:
    """Deduplicate to one row per non-null key, taking the maximum of each column.

    This fills in late-arriving receipts and does not depend on arrival order. `dated` is a
    predicate on `date` that filters the result. Only keys with a matching raw record are then
    merged, but using all of their records, across all date partitions.
    """
    keyed_df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    if dated is not None:
        candidate_keys_df = keyed_df.filter(dated).select(*keys).distinct()
        return merge_by_key(
            lookup(keyed_df, candidate_keys_df, keys, "semi"), keys, columns
        ).filter(dated)
    return keyed_df.groupBy(*keys).agg(*(F.max(name).alias(name) for name in columns))


@dataclass(frozen=True)
class Ledger:
    """Reader for the ledger tables under a source root. Strings are trimmed and keep their case.

    Methods that merge raw records take the columns to include, since those are what gets shuffled.
    If `days` is set, only the date partitions in that range are read.
    """

    spark: SparkSession
    root: str
    days: DayRange | None = None

    def block_deliveries(self) -> DataFrame:
        return self._trimmed(RAW_BLOCKS)

    def transaction_deliveries(self) -> DataFrame:
        return self._trimmed(RAW_TRANSACTIONS)

    def contract_deliveries(self) -> DataFrame:
        return self._trimmed(RAW_CONTRACTS)

    def blocks(self, *columns: str, dated: Column | None = None) -> DataFrame:
        """Return one row per block `hash`, including blocks on forks."""
        return merge_by_key(self.block_deliveries(), ["hash"], columns, dated)

    def transactions(self, *columns: str, dated: Column | None = None) -> DataFrame:
        """Return one row per transaction `hash`, even if several blocks included it."""
        return merge_by_key(self.transaction_deliveries(), ["hash"], columns, dated)

    def inclusions(self, *columns: str, dated: Column | None = None) -> DataFrame:
        """Return one row per transaction and including block, keyed by `hash` and `block_hash`."""
        return merge_by_key(
            self.transaction_deliveries(), ["hash", "block_hash"], columns, dated
        )

    def transfers(self, *columns: str) -> DataFrame:
        """Return the transactions that transferred a valid amount between two different addresses."""
        df = self.transactions(
            "from_address", "to_address", "value", "receipt_status", *columns
        )
        is_transfer = transferred_value().isNotNull() & (
            col("from_address") != col("to_address")
        )
        return df.filter(is_transfer).drop("receipt_status")

    def timed_transfers(self) -> DataFrame:
        """Return the transfers with a non-null `block_timestamp`."""
        return self.transfers("block_timestamp").filter("block_timestamp IS NOT NULL")

    def contract_addresses(self) -> DataFrame:
        """Return the distinct non-null contract `address` values."""
        return (
            self.contract_deliveries()
            .select("address")
            .filter("address IS NOT NULL")
            .distinct()
        )

    def distinct_codes(self, min_bytes: int = 1) -> DataFrame:
        """Return each distinct valid `bytecode`, lowercased, with its `code_sha256`."""
        bytecode = col("bytecode")
        valid_df = self.contract_deliveries().filter(
            is_valid_bytecode(bytecode, min_bytes)
        )
        distinct_df = valid_df.select(lower(bytecode).alias("bytecode")).distinct()
        return distinct_df.select(
            bytecode_hash(bytecode).alias("code_sha256"), bytecode
        )

    def contacts(self) -> DataFrame:
        """Return the distinct directed edges from sender `src` to recipient `dst`, without self-loops."""
        edges_df = self.transaction_deliveries().selectExpr(
            "from_address AS src", "to_address AS dst"
        )
        return edges_df.filter("src != dst").distinct()

    def miners(self) -> DataFrame:
        """Return each distinct `address` that appears as the miner in any raw block record."""
        blocks_df = self.block_deliveries().filter("miner IS NOT NULL")
        return blocks_df.selectExpr("miner AS address").distinct()

    def _trimmed(self, table: SourceTable) -> DataFrame:
        df = table.read(self.spark, self.root)
        return trim_string_columns(
            df.filter(self.days.covers("date")) if self.days else df
        )


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column."""
    return df.selectExpr(
        *(
            f"trim({c.name}) AS {c.name}" if c.dataType == TEXT else c.name
            for c in df.schema
        )
    )
