"""Tests for schema validation and row-level data quality rules."""

import math

import pytest
from pyspark.sql.functions import lit, raise_error

from ledgerloom import (
    BLOCKS,
    TRANSACTIONS,
    RejectedRowsError,
    SchemaError,
    check_schema,
    clean,
    validate,
)
from ledgerloom.quality.gates import schema_gate_report
from ledgerloom.sources.deliveries import RAW_BLOCKS, RAW_CONTRACTS, RAW_TRANSACTIONS
from ledgerloom.sources.literals import create_empty_dataframe
from ledgerloom.tables import LEDGER_SPECS, NO_NEGATIVE_VALUE
from tests.comparing import rows
from tests.exports import block, contract, make_source_df, transaction

parametrize_specs = pytest.mark.parametrize(
    "spec", LEDGER_SPECS, ids=lambda spec: spec.name
)


@parametrize_specs
def test_declared_columns_are_required_and_case_sensitive(spark, spec):
    for name in spec.columns:
        with pytest.raises(SchemaError, match=f"{spec.name}: missing columns: {name}$"):
            validate(
                create_empty_dataframe(spark, spec.schema).withColumnRenamed(
                    name, name.upper()
                ),
                spec,
            )


@parametrize_specs
def test_declared_types_are_enforced(spark, spec):
    for name in spec.columns:
        with pytest.raises(
            SchemaError, match=f"{spec.name}: wrong column types: {name} is int"
        ):
            validate(
                create_empty_dataframe(spark, spec.schema).withColumn(name, lit(1)),
                spec,
            )


@parametrize_specs
def test_empty_dataframe_passes_validation(spark, spec):
    validate(create_empty_dataframe(spark, spec.schema), spec)


def test_missing_columns_are_reported_before_wrong_types(spark):
    df = (
        create_empty_dataframe(spark, BLOCKS.schema)
        .withColumn("number", lit("1"))
        .drop("size", "miner")
    )
    with pytest.raises(ValueError, match="missing columns: miner, size"):
        check_schema(df, BLOCKS)


def test_check_schema_ignores_order_and_extra_columns_without_reading_rows(spark):
    cleaned_df = clean(make_source_df(spark, RAW_BLOCKS, block()), BLOCKS)
    unreadable_df = cleaned_df.filter(raise_error("a row was read").isNull())
    check_schema(
        unreadable_df.select(lit(1).alias("extra"), *reversed(BLOCKS.columns)), BLOCKS
    )


@pytest.mark.parametrize(
    ("delivery", "make", "fault", "complaint"),
    [
        (RAW_BLOCKS, block, {"transaction_count": -1}, "transaction_count is negative"),
        (RAW_BLOCKS, block, {"gas_used": 90_001}, "gas_used is above gas_limit"),
        (
            RAW_BLOCKS,
            block,
            {"base_fee_per_gas": 42_001},
            "base_fee_per_gas is above gas_used",
        ),
        (
            RAW_TRANSACTIONS,
            transaction,
            {"nonce": -1},
            "prior transactions is negative",
        ),
        (RAW_TRANSACTIONS, transaction, {"value": 0.0}, "value is zero or negative"),
        (
            RAW_TRANSACTIONS,
            transaction,
            {"max_fee_per_gas": 3},
            "priority fee exceeds total fee",
        ),
    ],
)
def test_rule_violation_is_reported_with_row_count(
    spark, delivery, make, fault, complaint
):
    raw_df = make_source_df(
        spark, delivery, make(1), make(2, **fault), make(3, **fault), make(3, **fault)
    )
    with pytest.raises(RejectedRowsError, match=f"{complaint} in 2 of 3 rows$"):
        validate(clean(raw_df, delivery.spec), delivery.spec)


def test_all_rule_violations_are_reported_in_order(spark):
    invalid_rows = [
        block(1, base_fee_per_gas=10**6),
        block(2, transaction_count=-1, gas_used=1),
    ]
    with pytest.raises(RejectedRowsError) as exc_info:
        validate(
            clean(make_source_df(spark, RAW_BLOCKS, *invalid_rows), BLOCKS), BLOCKS
        )
    assert list(exc_info.value.violations.items()) == [
        ("transaction_count", 1),
        ("base_fee_per_gas", 2),
    ]


def test_boundary_values_nulls_and_nan_pass_validation(spark):
    valid_rows = {
        RAW_BLOCKS.name: [
            block(transaction_count=0, gas_used=90_000, base_fee_per_gas=90_000),
            block(transaction_count=None, gas_used=None),
        ],
        RAW_TRANSACTIONS.name: [
            transaction(nonce=0, value=math.nan, max_fee_per_gas=4),
            transaction(nonce=None, value=None, max_fee_per_gas=None),
        ],
        RAW_CONTRACTS.name: [contract(), contract(None, bytecode=None)],
    }
    for table in (RAW_BLOCKS, RAW_TRANSACTIONS, RAW_CONTRACTS):
        validate(
            clean(make_source_df(spark, table, *valid_rows[table.name]), table.spec),
            table.spec,
        )


def test_rules_can_be_disabled_per_run(spark):
    lenient_spec = TRANSACTIONS.without_rules("value")
    validate(
        clean(
            make_source_df(spark, RAW_TRANSACTIONS, transaction(value=0.0)),
            lenient_spec,
        ),
        lenient_spec,
    )


def test_overriding_a_rule_preserves_rule_order(spark):
    custom_spec = TRANSACTIONS.with_rule(NO_NEGATIVE_VALUE)
    txs = [transaction(1, value=0.0), transaction(2, value=-1.0, max_fee_per_gas=1)]
    with pytest.raises(RejectedRowsError) as exc_info:
        validate(
            clean(make_source_df(spark, RAW_TRANSACTIONS, *txs), custom_spec),
            custom_spec,
        )
    assert list(exc_info.value.violations.items()) == [
        ("value", 1),
        ("max_fee_per_gas", 1),
    ]


def test_schema_report_lists_each_mismatch(spark, any_export):
    report_df = schema_gate_report(spark, any_export)
    assert rows(report_df.groupBy("table_name", "verdict").count()) == [
        ("raw_blocks", "missing", 12),
        ("raw_contracts", "valid", 2),
        ("raw_transactions", "missing", 14),
        ("text_blocks", "types", 12),
        ("text_transactions", "types", 14),
    ]
    assert rows(
        report_df.filter("table_name LIKE 'raw%' AND status != 'ok'").drop("verdict")
    ) == [
        ("raw_blocks", "partition_date", "date", None, "missing"),
        ("raw_blocks", "timestamp", "timestamp", "bigint", "wrong_type"),
        (
            "raw_transactions",
            "num_sender_prior_transactions",
            "bigint",
            None,
            "missing",
        ),
    ]
    text_report_df = report_df.filter("table_name LIKE 'text%'")
    assert text_report_df.filter(
        "(status = 'ok') != (expected_type = 'string')"
    ).isEmpty()
