"""Streaming jobs that maintain the latest record per address.

Each value is a per-key maximum or minimum, so duplicates and arrival order don't affect it. These jobs
need no streaming state: the same function aggregates a micro-batch and merges it into the stored table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from ledgerloom.sinks.merge_table import MergeTable
from ledgerloom.sources.deliveries import RAW_CONTRACTS, RAW_TRANSACTIONS
from ledgerloom.sources.ledger import trim_string_columns
from ledgerloom.storage import Folder, resolve_folder
from ledgerloom.streaming.job import StreamJob


class LatestContractCode(StreamJob):
    """Tracks each contract's bytecode at the highest block seen, and the contract's first delivery time."""

    def __init__(self, home: Folder):
        super().__init__(home, RAW_CONTRACTS)
        schema = "address string, bytecode string, block_number bigint, first_delivered timestamp"
        self._table = MergeTable(home / "CONTRACTS", schema, self._reduce)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = trim_string_columns(stream_df).dropna(subset=["address", "bytecode"])
        return valid_df.withColumnRenamed("last_modified", "first_delivered").drop(
            "date"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(self._reduce(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _reduce(df: DataFrame) -> DataFrame:
        per_address_df = df.groupBy("address").agg(
            F.max(struct("block_number", "bytecode")).alias("newest"),
            F.min("first_delivered").alias("first_delivered"),
        )
        return per_address_df.select("address", "newest.*", "first_delivered")


class SenderState(StreamJob):
    """Tracks each sender's highest nonce, the latest transaction using it, and first and last activity."""

    def __init__(self, home: Folder):
        super().__init__(home, RAW_TRANSACTIONS)
        schema = (
            "from_address string, last_nonce bigint, last_hash string, first_time bigint, "
            "last_time bigint, last_modified timestamp"
        )
        self._table = MergeTable(home / "SENDERS", schema, self._reduce)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = (
            trim_string_columns(stream_df)
            .dropna(subset=["from_address", "hash"])
            .filter("nonce >= 0")
        )
        return valid_df.selectExpr(
            "from_address",
            "nonce AS last_nonce",
            "hash AS last_hash",
            "block_timestamp AS first_time",
            "block_timestamp AS last_time",
            "last_modified",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(self._reduce(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._table.read().drop("last_modified")

    @staticmethod
    def _reduce(df: DataFrame) -> DataFrame:
        per_sender_df = df.groupBy("from_address").agg(
            F.max(struct("last_nonce", "last_modified", "last_hash")).alias("latest"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        return per_sender_df.select(
            "from_address", "latest.*", "first_time", "last_time"
        )


def stream_contracts_upsert(
    spark: SparkSession, root: str, home: str | None = None
) -> DataFrame:
    """Upsert each contract's latest bytecode as contract files arrive."""
    return LatestContractCode(resolve_folder(spark, home, "newest-code")).catch_up(root)


def stream_sender_state(
    spark: SparkSession, root: str, home: str | None = None
) -> DataFrame:
    """Upsert each sender's latest transaction, for wallets that need the next nonce."""
    return SenderState(resolve_folder(spark, home, "sender-state")).catch_up(root)
