"""Warehouse table specs for blocks, transactions and contracts."""

from dataclasses import replace

from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from ledgerloom.functions.amounts import WEI, min_transaction_fee_percent
from ledgerloom.spec import PARTITION_DATE_FIELD, Field, Rule, TableSpec

TEXT = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()

BLOCKS = TableSpec(
    name="blocks",
    target="BLOCKS",
    fields=(
        PARTITION_DATE_FIELD,
        Field("number", BIGINT),
        Field("hash", TEXT),
        Field("miner", TEXT),
        Field("difficulty", DOUBLE),
        Field("total_difficulty", DOUBLE),
        Field("size", BIGINT),
        Field("gas_limit", BIGINT),
        Field("gas_used", BIGINT),
        Field("base_fee_per_gas", BIGINT),
        Field("transaction_count", BIGINT),
        Field("timestamp", TimestampType()),
    ),
    rules=(
        Rule(
            name="transaction_count",
            counter="transaction_count_violations",
            broken_when="transaction_count < 0",
            columns=("transaction_count",),
            message="transaction_count is negative",
        ),
        Rule(
            name="gas_used",
            counter="gas_used_exceeds_limit_violations",
            broken_when="gas_used > gas_limit",
            columns=("gas_used", "gas_limit"),
            message="gas_used is above gas_limit",
        ),
        Rule(
            name="base_fee_per_gas",
            counter="base_fee_exceeds_gas_used_violations",
            broken_when="base_fee_per_gas > gas_used",
            columns=("base_fee_per_gas", "gas_used"),
            message="base_fee_per_gas is above gas_used",
        ),
    ),
    derived={"min_transaction_fee_percent": min_transaction_fee_percent},
)

TRANSACTIONS = TableSpec(
    name="transactions",
    target="TRANSACTIONS",
    fields=(
        Field("hash", TEXT),
        Field("num_sender_prior_transactions", BIGINT, delivered_as="nonce"),
        Field("from_address", TEXT),
        Field("to_address", TEXT),
        Field("value", DOUBLE),
        Field("gas", BIGINT),
        Field("gas_price", BIGINT),
        Field("receipt_gas_used", BIGINT),
        Field("max_priority_fee_per_gas", BIGINT),
        Field("max_fee_per_gas", BIGINT),
        Field("transaction_type", BIGINT),
        Field("receipt_status", BIGINT),
        Field("receipt_contract_address", TEXT),
        Field("block_hash", TEXT),
    ),
    rules=(
        Rule(
            name="nonce",
            counter="negative_num_sender_prior_transactions",
            broken_when="num_sender_prior_transactions < 0",
            columns=("num_sender_prior_transactions",),
            message="the sender's count of prior transactions is negative",
        ),
        Rule(
            name="value",
            counter="non_positive_value_violations",
            broken_when="value <= 0",
            columns=("value",),
            message="value is zero or negative",
        ),
        Rule(
            name="max_fee_per_gas",
            counter="priority_fee_exceeds_total_fee_violations",
            broken_when="max_fee_per_gas < max_priority_fee_per_gas",
            columns=("max_fee_per_gas", "max_priority_fee_per_gas"),
            message="priority fee exceeds total fee",
        ),
    ),
)

CONTRACTS = TableSpec(
    name="contracts",
    target="CONTRACTS",
    fields=(Field("address", TEXT), Field("bytecode", TEXT)),
)

LEDGER_SPECS = (BLOCKS, TRANSACTIONS, CONTRACTS)

# Doubles lose precision above 2^53 wei, so full-precision exports are loaded into a separate table.
EXACT_TRANSACTIONS = replace(
    TRANSACTIONS.by_day().with_type("value", WEI), target="TRANSACTIONS_EXACT"
)

# Many calls transfer no value. Use this instead of the default value rule if the exporter writes 0 for them.
NO_NEGATIVE_VALUE = Rule(
    name="value",
    counter="negative_value_violations",
    broken_when="value < 0",
    columns=("value",),
    message="value is negative",
)
