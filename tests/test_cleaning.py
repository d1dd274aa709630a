"""Tests for cleaning and enriching the blocks, transactions and contracts tables."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from ledgerloom import (
    BLOCKS,
    CONTRACTS,
    TRANSACTIONS,
    Dedup,
    SchemaError,
    Unreadable,
    clean,
    enrich,
)
from ledgerloom.functions.amounts import WEI
from ledgerloom.sources.deliveries import (
    RAW_BLOCKS,
    RAW_CONTRACTS,
    RAW_TRANSACTIONS,
    TEXT_BLOCKS,
    TEXT_TRANSACTIONS,
)
from ledgerloom.sources.literals import create_dataframe
from tests.comparing import assert_same_table, rows
from tests.exports import (
    BASE_TIME,
    as_text,
    block,
    contract,
    make_source_df,
    at_minute,
    transaction,
)

parametrize_tables = pytest.mark.parametrize(
    ("delivery", "row", "key"),
    [
        (RAW_BLOCKS, block(), "hash"),
        (RAW_TRANSACTIONS, transaction(receipt_contract_address="0xc"), "hash"),
        (RAW_CONTRACTS, contract(), "address"),
    ],
    ids=["blocks", "transactions", "contracts"],
)


@parametrize_tables
def test_deduplicates_redelivered_rows_including_null_keys(spark, delivery, row, key):
    input_rows = [
        row,
        row | {"last_modified": at_minute(9)},
        row | {key: None},
        row | {key: None},
    ]
    cleaned_df = clean(make_source_df(spark, delivery, *input_rows), delivery.spec)
    assert rows(cleaned_df, key) == [(None,), (row[key],)]


@parametrize_tables
def test_padded_duplicates_are_removed_only_in_normalised_mode(
    spark, delivery, row, key
):
    padded_row = {
        name: f"  {value} " if isinstance(value, str) and name != "date" else value
        for name, value in row.items()
    }
    raw_df = make_source_df(spark, delivery, row, padded_row)
    deduplicated = rows(clean(raw_df, delivery.spec, Dedup.NORMALISED))
    assert deduplicated == rows(
        clean(make_source_df(spark, delivery, row), delivery.spec)
    )
    assert rows(clean(raw_df, delivery.spec)) == deduplicated * 2


@parametrize_tables
def test_string_and_typed_inputs_produce_same_output(spark, delivery, row, key):
    typed_df = make_source_df(spark, delivery, row)
    string_df = typed_df.select(
        *(col(name).cast("string") for name in typed_df.columns)
    )
    assert_same_table(clean(string_df, delivery.spec), clean(typed_df, delivery.spec))


@parametrize_tables
def test_empty_input_returns_declared_schema(spark, delivery, row, key):
    cleaned_df = clean(make_source_df(spark, delivery), delivery.spec)
    assert cleaned_df.schema.simpleString() == delivery.spec.schema.simpleString()
    assert cleaned_df.isEmpty()


def test_trims_only_leading_and_trailing_spaces(spark):
    raw_df = make_source_df(
        spark, RAW_CONTRACTS, *map(contract, [" 0xA b ", "\t0x1\n", "\xa00x2", "   "])
    )
    assert rows(clean(raw_df, CONTRACTS), "address") == [
        ("",),
        ("\t0x1\n",),
        ("0xA b",),
        ("\xa00x2",),
    ]


def test_casts_numbers_to_declared_string_type(spark):
    raw_df = create_dataframe(spark, [(12, 3400)], "address bigint, bytecode int")
    assert rows(clean(raw_df, CONTRACTS)) == [("12", "3400")]


def test_parses_partition_date_and_epoch_timestamp(spark):
    cleaned_df = clean(
        make_source_df(spark, RAW_BLOCKS, block(date="2026-03-09")), BLOCKS
    )
    micros = int(BASE_TIME.timestamp()) * 10**6
    assert rows(cleaned_df, "partition_date", "timestamp") == [
        (date(2026, 3, 9), micros)
    ]


def test_nonce_is_renamed(spark):
    cleaned_df = clean(
        make_source_df(spark, RAW_TRANSACTIONS, transaction(nonce=8)), TRANSACTIONS
    )
    assert "nonce" not in cleaned_df.columns
    assert rows(cleaned_df, "num_sender_prior_transactions") == [(8,)]


def test_numeric_cast_truncates_fractions_and_flags_overflow(spark):
    raw_df = make_source_df(spark, RAW_BLOCKS, block()).withColumns(
        {"size": lit(12.7), "number": lit(1e30)}
    )
    cleaned_df = clean(raw_df, BLOCKS, unreadable=Unreadable.FLAG)
    assert rows(cleaned_df, "size", "number", "bad_columns") == [(12, None, "number")]


def test_malformed_value_raises_or_is_nulled_or_flagged_by_mode(spark):
    raw_df = make_source_df(
        spark,
        TEXT_BLOCKS,
        as_text(block(), size="12 kB", date="2026-1-5", gas_used=None),
    )
    with pytest.raises(PySparkException, match="blocks: unreadable date '2026-1-5'"):
        clean(raw_df, BLOCKS).collect()
    assert rows(
        clean(raw_df, BLOCKS, unreadable=Unreadable.NULL), "number", "size"
    ) == [(1, None)]
    assert rows(clean(raw_df, BLOCKS, unreadable=Unreadable.FLAG), "bad_columns") == [
        ("date,size",)
    ]


def test_wei_type_preserves_amount_precision(spark):
    raw_df = make_source_df(
        spark, TEXT_TRANSACTIONS, as_text(transaction(value=10**18 + 1))
    )
    assert rows(clean(raw_df, TRANSACTIONS), "value") == [(1e18,)]
    assert rows(clean(raw_df, TRANSACTIONS.with_type("value", WEI)), "value") == [
        (10**18 + 1,)
    ]


def test_schema_error_names_missing_source_column(spark):
    with pytest.raises(SchemaError, match="transactions: missing columns: nonce"):
        clean(make_source_df(spark, RAW_TRANSACTIONS).drop("nonce"), TRANSACTIONS)


def test_source_column_names_are_case_insensitive(spark):
    raw_df = create_dataframe(
        spark, [("0xc", "0x00")], "ADDRESS string, ByteCode string"
    )
    assert clean(raw_df, CONTRACTS).columns == ["address", "bytecode"]


def test_fee_percentage_is_rounded_half_up_and_null_without_gas(spark):
    cases = {(10, 5, 25_000): 0.2, (201, 1, 20_000): 1.01, (2**62, 4, 2**62): 400.0}
    cases |= dict.fromkeys([(0, 0, 0), (None, 5, 9), (5, None, 9), (5, 9, None)])
    input_columns = ("base_fee_per_gas", "transaction_count", "gas_used")
    raw_df = make_source_df(
        spark,
        RAW_BLOCKS,
        *(block(**dict(zip(input_columns, c, strict=True))) for c in cases),
    )
    enriched_df = enrich(clean(raw_df, BLOCKS), BLOCKS)
    assert enriched_df.columns == [*BLOCKS.columns, "min_transaction_fee_percent"]
    actual = rows(enriched_df, *input_columns, "min_transaction_fee_percent")
    assert {row[:3]: row[3] for row in actual} == cases


def test_spec_rejects_duplicate_columns_and_rules_on_unknown_columns():
    with pytest.raises(ValueError, match="more than once.*address"):
        replace(CONTRACTS, fields=CONTRACTS.fields * 2)
    with pytest.raises(ValueError, match="unknown columns"):
        replace(CONTRACTS, rules=BLOCKS.rules)
