"""Point-in-time lookup of the bytecode version for each contract call."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordered import as_of_join
from ledgerloom.sources.ledger import Ledger, merge_by_key
from ledgerloom.storage import freeze


def contract_call_code_versions(spark: SparkSession, root: str) -> DataFrame:
    """As-of join each call to a known contract with the latest bytecode observed at or before its block.

    `is_latest_code` flags whether that version is still current, so calls before and after a change can be
    compared. The code columns are null if the call has no block number or precedes all observations.
    """
    ledger = Ledger(spark, root)
    codes_df = (
        ledger.contract_deliveries()
        .filter("bytecode IS NOT NULL")
        .withColumnRenamed("address", "to_address")
    )
    versions_df = freeze(
        merge_by_key(codes_df, ["to_address", "block_number"], ["bytecode"]).selectExpr(
            "to_address",
            "block_number AS observed_block",
            "sha2(bytecode, 256) AS code_sha256",
        )
    )
    latest_df = versions_df.groupBy("to_address").agg(
        max_by("code_sha256", "observed_block").alias("latest_code")
    )
    calls_df = freeze(
        lookup(
            ledger.transactions("to_address", "block_number", "receipt_status"),
            latest_df,
            "to_address",
        )
    )
    return as_of_join(
        calls_df, versions_df, "to_address", "block_number", "observed_block"
    ).selectExpr(
        "hash",
        "to_address",
        "block_number",
        "receipt_status",
        "observed_block",
        "code_sha256",
        "code_sha256 = latest_code AS is_latest_code",
    )
