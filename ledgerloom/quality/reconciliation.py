"""Reconciliation checks across blocks, transactions, contracts and a second export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    least,
    sha2,
    struct,
    trim,
    when,
)

from ledgerloom.functions.amounts import WEI, to_exact_decimal
from ledgerloom.functions.cells import ascii_lower, cast_cell
from ledgerloom.functions.rows import join_matching_names
from ledgerloom.operators.joins import lookup
from ledgerloom.sources.day_folders import DayRange
from ledgerloom.sources.deliveries import (
    RAW_TRANSACTIONS,
    TEXT_TRANSACTIONS,
    SourceTable,
)
from ledgerloom.sources.ledger import Ledger, merge_by_key
from ledgerloom.tables import BIGINT

_COMPARED_ADDRESS_COLUMNS = ("from_address", "to_address")
_COMPARED_NUMERIC_COLUMNS = ("gas_price", "nonce", "receipt_gas_used", "receipt_status")


def block_totals_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Return blocks whose declared transaction count or gas used differs from the totals of their transactions."""
    ledger = Ledger(spark, root)
    actual_totals_df = (
        ledger.inclusions("receipt_gas_used")
        .groupBy(col("block_hash").alias("hash"))
        .agg(
            count("*").alias("transactions"),
            F.sum(to_exact_decimal("receipt_gas_used")).alias("gas"),
        )
    )
    return (
        ledger.blocks("number", "transaction_count", "gas_used")
        .join(actual_totals_df, "hash", "left")
        .fillna(0, ["transactions", "gas"])
        .selectExpr(
            "hash",
            "number",
            "transaction_count",
            "transactions AS found_transactions",
            "gas_used",
            "try_cast(gas AS bigint) AS found_gas",
            "(transaction_count != transactions) IS TRUE AS count_differs",
            "(gas_used != gas) IS TRUE AS gas_differs",
        )
        .filter("count_differs OR gas_differs")
    )


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Return transactions whose block is missing, and whether another block exists at that height.

    Rows are deduplicated before the join. To avoid skew, transactions with a null block hash use their
    own hash as the join key, along with a flag that prevents them from matching any block.
    """
    ledger = Ledger(spark, root)
    blocks_df = ledger.block_deliveries()
    block_hashes_df = blocks_df.selectExpr(
        "hash AS sought", "true AS names_block"
    ).distinct()
    block_numbers_df = blocks_df.selectExpr(
        "number AS block_number", "true AS height_taken"
    ).distinct()
    transactions_df = (
        ledger.transaction_deliveries()
        .filter("hash IS NOT NULL")
        .groupBy("hash", "block_hash")
        .agg(
            F.max("block_number").alias("block_number"),
            F.min("last_modified").alias("first"),
        )
        .selectExpr(
            "*",
            "coalesce(block_hash, hash) AS sought",
            "block_hash IS NOT NULL AS names_block",
        )
    )
    orphans_df = lookup(
        transactions_df, block_hashes_df, ["sought", "names_block"], "anti"
    )
    reason = (
        when(col("block_hash").isNull(), "no_block_hash")
        .when(col("height_taken"), "other_block_at_height")
        .otherwise("block_missing")
    )
    return lookup(orphans_df, block_numbers_df, "block_number", "left").select(
        "hash",
        "block_hash",
        "block_number",
        col("first").alias("first_delivered"),
        reason.alias("reason"),
    )


def contract_creation_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile creation receipts with the contracts table, returning each contract's first deployer
    and which side, if either, is missing."""
    ledger = Ledger(spark, root)
    first_creation = F.min(
        struct(isnull("block_number"), "block_number", "hash", "from_address")
    )
    creations_df = (
        ledger.transactions(
            "receipt_contract_address", "receipt_status", "block_number", "from_address"
        )
        .filter("receipt_status = 1 AND receipt_contract_address IS NOT NULL")
        .groupBy(col("receipt_contract_address").alias("address"))
        .agg(count("*").alias("creations"), first_creation.alias("earliest"))
    )
    # Count distinct digests to avoid shuffling the bytecode itself.
    contracts_df = (
        ledger.contract_deliveries()
        .filter("address IS NOT NULL")
        .groupBy("address")
        .agg(count_distinct(sha2("bytecode", 256)).alias("code_versions"))
    )
    status = (
        when(isnull("creations"), "no_creation")
        .when(isnull("code_versions"), "not_delivered")
        .otherwise("matched")
    )
    return (
        creations_df.join(contracts_df, "address", "full")
        .select(
            "address",
            status.alias("status"),
            "creations",
            "code_versions",
            col("earliest.hash").alias("creation_hash"),
            col("earliest.from_address").alias("deployer"),
        )
        .fillna(0, ["creations", "code_versions"])
    )


def gas_price_audit(spark: SparkSession, root: str) -> DataFrame:
    """Return transactions whose gas price is below the base fee or differs from the price their fee caps imply."""
    ledger = Ledger(spark, root)
    transactions_df = ledger.inclusions(
        "gas_price", "max_fee_per_gas", "max_priority_fee_per_gas"
    )
    base_fees_df = (
        ledger.blocks("base_fee_per_gas")
        .withColumnRenamed("hash", "block_hash")
        .dropna()
    )
    max_fee = to_exact_decimal("max_fee_per_gas")
    uncapped_price = to_exact_decimal("base_fee_per_gas") + to_exact_decimal(
        "max_priority_fee_per_gas"
    )
    price = col("gas_price")
    problem = when(price < col("base_fee_per_gas"), "below_base_fee").when(
        price != col("expected_price"), "price_mismatch"
    )
    has_fee_caps = max_fee.isNotNull() & uncapped_price.isNotNull()
    return (
        lookup(transactions_df, base_fees_df, "block_hash")
        .withColumn(
            "expected_price",
            when(has_fee_caps, least(max_fee, uncapped_price)).cast(WEI),
        )
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .select(
            "hash",
            "block_hash",
            "gas_price",
            "base_fee_per_gas",
            "expected_price",
            "problem",
        )
    )


def export_reconciliation(
    spark: SparkSession,
    root: str,
    days: DayRange = DayRange(date(2025, 12, 28), date(2026, 1, 4)),
) -> DataFrame:
    """Return transactions in a date range that appear in only one of the typed and text exports, or
    differ between them. Whitespace padding and the case of hex digits are ignored."""
    compared_columns = sorted([*_COMPARED_ADDRESS_COLUMNS, *_COMPARED_NUMERIC_COLUMNS])

    def read_normalised(table: SourceTable, side: str) -> DataFrame:
        identifier_exprs = (
            ascii_lower(trim(c)).alias(c) for c in ("hash", *_COMPARED_ADDRESS_COLUMNS)
        )
        numeric_exprs = (
            cast_cell(col(c), table.schema[c].dataType, BIGINT).alias(c)
            for c in _COMPARED_NUMERIC_COLUMNS
        )
        df = (
            table.read(spark, root)
            .filter(days.covers("date"))
            .select(*identifier_exprs, *numeric_exprs)
        )
        return merge_by_key(df, ["hash"], compared_columns).select(
            "hash", struct(*compared_columns).alias(side)
        )

    joined_df = read_normalised(RAW_TRANSACTIONS, "raw").join(
        read_normalised(TEXT_TRANSACTIONS, "text"), "hash", "full"
    )
    status = (
        when(isnull("text"), "only_raw")
        .when(isnull("raw"), "only_text")
        .otherwise("different")
    )
    differing_columns = join_matching_names(
        {c: expr(f"NOT raw.{c} <=> text.{c}") for c in compared_columns}
    )
    return joined_df.filter("NOT raw <=> text").select(
        "hash",
        status.alias("status"),
        when(status == "different", differing_columns)
        .otherwise("")
        .alias("differing_columns"),
    )
