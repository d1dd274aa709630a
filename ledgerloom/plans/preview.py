"""Dry runs that return the rows a full load would validate and write.

No rows are rejected or written, and values that can't be parsed become null.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.cleaning import Dedup, Unreadable, clean, enrich
from ledgerloom.operators.schema_gate import check_schema
from ledgerloom.sources.deliveries import (
    RAW_BLOCKS,
    RAW_CONTRACTS,
    RAW_TRANSACTIONS,
    SourceTable,
)


def blocks_enriched(
    spark: SparkSession, export: str, dedup: Dedup = Dedup.RAW
) -> DataFrame:
    """Return deduplicated blocks, cast and trimmed, with their date, time and fee percentage."""
    return _preview_table(spark, export, RAW_BLOCKS, dedup)


def transactions_clean(
    spark: SparkSession, export: str, dedup: Dedup = Dedup.RAW
) -> DataFrame:
    """Return deduplicated transactions, cast and trimmed, with the warehouse column names."""
    return _preview_table(spark, export, RAW_TRANSACTIONS, dedup)


def contracts_clean(
    spark: SparkSession, export: str, dedup: Dedup = Dedup.RAW
) -> DataFrame:
    """Return deduplicated contract addresses with their full bytecode, trimmed."""
    return _preview_table(spark, export, RAW_CONTRACTS, dedup)


def _preview_table(
    spark: SparkSession, export: str, source_table: SourceTable, dedup: Dedup
) -> DataFrame:
    cleaned_df = clean(
        source_table.read_as_stored(spark, export),
        source_table.spec,
        dedup,
        Unreadable.NULL,
    )
    check_schema(cleaned_df, source_table.spec)
    return enrich(cleaned_df, source_table.spec)
