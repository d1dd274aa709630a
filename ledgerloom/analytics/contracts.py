"""Usage statistics and bytecode analysis for deployed contracts.

Most contracts are clones, so each distinct bytecode is decoded once and joined back to its addresses by hash.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    octet_length,
    struct,
    substring,
    try_divide,
    when,
)

from ledgerloom.functions.amounts import to_exact_decimal
from ledgerloom.functions.bytecode import (
    bytecode_hash,
    parse_instructions,
    is_valid_bytecode,
    extract_pushed_addresses,
)
from ledgerloom.functions.cells import ascii_lower
from ledgerloom.operators.joins import lookup
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import freeze


def contract_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Return call and caller counts, gas used, failure rate and top caller for every known contract.

    Calls are pre-aggregated by contract and caller, which spreads hot contracts across tasks to avoid skew.
    """
    ledger = Ledger(spark, root)
    status = col("receipt_status")
    caller_sort_key = struct((-col("calls")).alias("fewer_calls"), "from_address")
    top_caller = F.min(when(col("from_address").isNotNull(), caller_sort_key))[
        "from_address"
    ]
    usage_df = (
        ledger.transactions(
            "to_address", "from_address", "receipt_gas_used", "receipt_status", "date"
        )
        .groupBy(col("to_address").alias("address"), "from_address")
        .agg(
            count("*").alias("calls"),
            F.sum(to_exact_decimal("receipt_gas_used")).alias("gas"),
            count_if(status == 0).alias("failed"),
            count_if(status.isin(0, 1)).alias("settled"),
            F.max("date").alias("date"),
        )
        .groupBy("address")
        .agg(
            F.sum("calls").alias("calls"),
            count("from_address").alias("callers"),
            F.sum("gas").alias("gas_used"),
            try_divide(F.sum("failed"), F.sum("settled")).alias("failure_rate"),
            top_caller.alias("top_caller"),
            F.max("date").alias("last_call_date"),
        )
    )
    return (
        ledger.contract_addresses()
        .join(usage_df, "address", "left")
        .fillna(0, ["calls", "callers", "gas_used"])
        .withColumn("gas_used", col("gas_used").try_cast("bigint"))
    )


def bytecode_clone_families(spark: SparkSession, root: str) -> DataFrame:
    """Find bytecodes shared by multiple addresses (common templates), with the first deployment of each."""
    deployment_sort_key = struct(isnull("block_number"), "block_number", "address")
    return (
        _valid_deployments(Ledger(spark, root))
        .groupBy(
            "code_sha256",
            (octet_length("bytecode") / 2 - 1).cast("int").alias("code_bytes"),
        )
        .agg(
            count_distinct("address").alias("contracts"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min(deployment_sort_key)["address"].alias("first_address"),
        )
        .filter("contracts > 1")
    )


def bytecode_opcode_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count each opcode's occurrences in all deployed code, and the contracts and distinct bytecodes
    that use it and would be affected by a change to it.

    Each bytecode's opcodes are joined to its addresses as four 64-bit bitmasks instead of one row per opcode.
    """
    ledger = Ledger(spark, root)
    opcode_counts_df = freeze(
        ledger.distinct_codes()
        .select(
            "code_sha256",
            explode(parse_instructions(col("bytecode"))).alias("instruction"),
        )
        .groupBy("code_sha256", substring("instruction", 1, 2).alias("digits"))
        .count()
        .selectExpr(
            "code_sha256", "int(conv(digits, 16, 10)) AS opcode", "count AS uses"
        )
    )
    deployments_df = (
        _valid_deployments(ledger).select("address", "code_sha256").distinct()
    )
    clone_counts_df = deployments_df.groupBy("code_sha256").agg(
        count("*").alias("clones")
    )
    opcode_totals_df = (
        opcode_counts_df.join(clone_counts_df, "code_sha256")
        .groupBy("opcode")
        .agg(expr("sum(uses * clones) AS occurrences"), count("*").alias("codes"))
    )

    bitmasks_df = opcode_counts_df.groupBy(
        "code_sha256", expr("opcode & 192 AS base")
    ).agg(expr("bit_or(shiftleft(1L, opcode & 63)) AS mask"))
    contract_counts_df = (
        lookup(deployments_df, bitmasks_df, "code_sha256")
        .groupBy("address", "base")
        .agg(bit_or("mask").alias("mask"))
        .selectExpr("base", "mask", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(mask, bit) = 1")
        .groupBy(expr("base + bit AS opcode"))
        .agg(count("*").alias("contracts"))
    )
    return opcode_totals_df.join(contract_counts_df, "opcode").select(
        "opcode", "occurrences", "contracts", "codes"
    )


def contract_code_references(spark: SparkSession, root: str) -> DataFrame:
    """Find known contract addresses hard-coded in each contract's bytecode, such as a proxy's target.

    Addresses are compared and returned in lower case.
    """
    ledger = Ledger(spark, root)
    lowercase_address = ascii_lower(col("address"))
    known_contracts_df = (
        ledger.contract_deliveries()
        .select(lowercase_address.alias("target"))
        .distinct()
    )
    targets_df = (
        ledger.distinct_codes()
        .select(
            "code_sha256",
            explode(extract_pushed_addresses(col("bytecode"))).alias("digits"),
        )
        .selectExpr("code_sha256", "concat('0x', digits) AS target")
    )
    deployments_df = _valid_deployments(ledger).select(
        lowercase_address.alias("address"), "code_sha256"
    )
    references_df = freeze(
        lookup(
            deployments_df,
            lookup(targets_df, known_contracts_df, "target", "semi"),
            "code_sha256",
        )
        .select("address", "target")
        .distinct()
    )
    referrer_counts_df = references_df.groupBy("target").agg(
        count("*").alias("target_referrers")
    )
    return lookup(references_df, referrer_counts_df, "target").select(
        "address", "target", "target_referrers"
    )


def _valid_deployments(ledger: Ledger) -> DataFrame:
    """Return raw contract rows with a non-null address and valid bytecode, adding `code_sha256`."""
    bytecode = col("bytecode")
    valid_df = ledger.contract_deliveries().filter(
        col("address").isNotNull() & is_valid_bytecode(bytecode)
    )
    return valid_df.withColumn("code_sha256", bytecode_hash(bytecode))
