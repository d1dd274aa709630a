"""Backfill missing block heights from a secondary export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from ledgerloom.operators.cleaning import (
    Unreadable,
    clean,
    cast_to_spec,
    to_warehouse_rows,
)
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.deliveries import RAW_BLOCKS, TEXT_BLOCKS
from ledgerloom.storage import freeze
from ledgerloom.tables import BLOCKS

# When a height has several candidate rows, the maximum is kept, comparing these columns first.
_TIEBREAK_COLUMNS = ("hash", "miner", "gas_used", "transaction_count", "timestamp")


def repair_gaps(secondary_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append one block for each height missing from BLOCKS, and return the appended rows.

    Existing blocks are never updated, even where the exports disagree, so the repair is idempotent.
    """
    candidates_df = cast_to_spec(secondary_df, BLOCKS, Unreadable.NULL).dropna(
        subset=["number", "hash"]
    )
    other_columns = [
        name for name in BLOCKS.columns if name not in ("number", *_TIEBREAK_COLUMNS)
    ]
    deduplicated_df = candidates_df.groupBy("number").agg(
        F.max(struct(*_TIEBREAK_COLUMNS, *other_columns)).alias("best")
    )
    stored_heights_df = (
        warehouse.read(BLOCKS.target, BLOCKS.schema).select("number").distinct()
    )
    missing_df = freeze(
        to_warehouse_rows(
            deduplicated_df.join(stored_heights_df, "number", "anti").select(
                "number", "best.*"
            ),
            BLOCKS,
        )
    )
    warehouse.append(missing_df, BLOCKS.target)
    return missing_df


def blocks_gap_repair(spark: SparkSession, export: str) -> DataFrame:
    """Load the primary block export, fill its gaps from the text export, and return the added blocks."""
    warehouse = Warehouse.parquet(spark)
    primary_df = clean(
        RAW_BLOCKS.read(spark, export), BLOCKS, unreadable=Unreadable.NULL
    )
    warehouse.append(to_warehouse_rows(primary_df, BLOCKS), BLOCKS.target)
    return repair_gaps(TEXT_BLOCKS.read(spark, export), warehouse).select(
        "number", *_TIEBREAK_COLUMNS
    )
