"""Publish a consistent snapshot of the three ledger tables, limited to confirmed and complete blocks."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from ledgerloom.operators.cleaning import Unreadable, cast_to_spec, to_warehouse_rows
from ledgerloom.operators.joins import lookup
from ledgerloom.session import run_concurrently
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import Folder, ScratchDir, resolve_folder
from ledgerloom.tables import BLOCKS, CONTRACTS, TRANSACTIONS

_STATUS_COLUMNS = ("hash", "number", "status", "transactions", "contracts")


def publish_snapshot(ledger: Ledger, home: Folder, confirmations: int = 6) -> Folder:
    """Write BLOCKS, TRANSACTIONS, CONTRACTS and BLOCK_STATUS under `home/current`, and return that folder.

    A block is published if it has a chain of `confirmations` descendants and all its transactions are
    present; BLOCK_STATUS records why any other block was excluded. The previous snapshot is replaced
    only after all four tables are written, so the folder never mixes tables from two snapshots.
    """
    staging_dir = home / f"_attempt-{uuid.uuid4().hex}"
    current_dir = home / "current"
    with ScratchDir(ledger.spark) as scratch:
        blocks_df = scratch.freeze(
            ledger.blocks(
                *_non_key_columns(BLOCKS.source_columns, "hash"), "parent_hash"
            )
        )
        transactions_df = scratch.freeze(
            ledger.inclusions(
                *_non_key_columns(TRANSACTIONS.source_columns, "hash", "block_hash")
            )
        )
        bytecode_df = ledger.contract_deliveries().selectExpr(
            "address", "bytecode", "block_number AS number"
        )
        contracts_df = scratch.freeze(bytecode_df.dropna().distinct())
        statuses_df = scratch.freeze(
            _compute_block_statuses(
                blocks_df, transactions_df, contracts_df, confirmations
            )
        )

        published_df = statuses_df.filter("status = 'published'")
        outputs = [
            (BLOCKS, blocks_df.join(published_df, "hash", "semi")),
            (
                TRANSACTIONS,
                lookup(
                    transactions_df,
                    published_df.selectExpr("hash AS block_hash"),
                    "block_hash",
                    "semi",
                ),
            ),
            (
                CONTRACTS,
                lookup(contracts_df, published_df.select("number").distinct(), "number")
                .drop("number")
                .distinct(),
            ),
        ]
        tables = {
            spec.target: to_warehouse_rows(
                cast_to_spec(df, spec, Unreadable.NULL), spec
            )
            for spec, df in outputs
        }
        tables["BLOCK_STATUS"] = statuses_df
        run_concurrently(
            ledger.spark,
            (partial((staging_dir / name).write, df) for name, df in tables.items()),
        )
    current_dir.retire(home / "_replaced")
    staging_dir.publish_as(current_dir)
    return current_dir


def _compute_block_statuses(
    blocks_df: DataFrame,
    transactions_df: DataFrame,
    contracts_df: DataFrame,
    confirmations: int,
) -> DataFrame:
    parent_links_df = confirmed_df = blocks_df.select("hash", "number", "parent_hash")
    for _ in range(confirmations):
        parents_df = confirmed_df.selectExpr(
            "parent_hash AS hash", "try_subtract(number, 1) AS number"
        ).distinct()
        confirmed_df = parent_links_df.join(parents_df, ["hash", "number"], "semi")
    transaction_counts_df = transactions_df.groupBy(
        col("block_hash").alias("hash")
    ).agg(count("*").alias("transactions"))
    block_stats_df = (
        lookup(
            blocks_df,
            contracts_df.groupBy("number").agg(count("*").alias("contracts")),
            "number",
            "left",
        )
        .join(transaction_counts_df, "hash", "left")
        .join(confirmed_df.selectExpr("hash", "true AS is_confirmed"), "hash", "left")
        .fillna(0, ["transactions", "contracts"])
    )
    status = (
        when(isnull("is_confirmed"), "unconfirmed")
        .when(col("transaction_count") == col("transactions"), "published")
        .otherwise("incomplete")
    )
    derived_columns = {
        "status": status,
        "contracts": when(status == "published", col("contracts")).otherwise(0),
    }
    return block_stats_df.withColumns(derived_columns).select(*_STATUS_COLUMNS)


def _non_key_columns(columns: list[str], *keys: str) -> list[str]:
    return [name for name in columns if name not in keys]


def ledger_confirmed_publish(
    spark: SparkSession, root: str, home: str | None = None
) -> DataFrame:
    """Publish a snapshot of the confirmed, complete blocks and their contents, and return each block's status."""
    snapshot_dir = publish_snapshot(
        Ledger(spark, root), resolve_folder(spark, home, "editions")
    )
    return spark.read.parquet((snapshot_dir / "BLOCK_STATUS").path)
