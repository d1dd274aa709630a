"""Tests for validated batch loads, daily backfills and quarantine loads, from source to warehouse."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from ledgerloom import (
    BLOCKS,
    CONTRACTS,
    TRANSACTIONS,
    DayRange,
    RejectedRowsError,
    SchemaError,
    SourceMissingError,
    Warehouse,
    backfill,
    load_batch,
)
from ledgerloom.operators import clustering
from ledgerloom.plans.catchup import DailyBackfill
from ledgerloom.plans.quarantine import (
    load_text_export,
    load_with_quarantine,
    reprocess_quarantine,
)
from ledgerloom.plans.reload import audit_partitions, reload_partitions
from ledgerloom.sources.deliveries import (
    RAW_BLOCKS,
    RAW_CONTRACTS,
    RAW_TRANSACTIONS,
    TEXT_BLOCKS,
)
from tests.comparing import rows
from tests.connector import make_connector_warehouse
from tests.crashing import dying_at
from tests.exports import (
    make_arrow_table,
    as_text,
    block,
    contract,
    make_source_df,
    generate_transactions,
    transaction,
)
from tests.measuring import measure_shuffled_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 1, day) for day in (5, 6, 7))


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that reads a warehouse table's columns as plain Parquet, like an external consumer."""
    return lambda table, *columns: rows(
        spark.read.parquet(f"{tmp_path}/warehouse/{table}"), *columns
    )


@pytest.fixture
def deliver(spark, source):
    return lambda raw_table, *records: source.land(
        raw_table.spec, make_source_df(spark, raw_table, *records)
    )


def test_load_appends_enriched_rows_to_existing_table(spark, warehouse, stored):
    load_batch(make_source_df(spark, RAW_BLOCKS, block(1), block(1)), BLOCKS, warehouse)
    load_batch(make_source_df(spark, RAW_BLOCKS), BLOCKS, warehouse)
    load_batch(
        make_source_df(spark, RAW_BLOCKS, block(2, gas_used=0, base_fee_per_gas=0)),
        BLOCKS,
        warehouse,
    )
    assert stored("BLOCKS", "number", "min_transaction_fee_percent") == [
        (1, 0.1),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("fault", "check"),
    [({"gas_used": "99999"}, "gas_used"), ({"size": "N/A"}, "unreadable")],
)
def test_single_invalid_row_fails_load_before_any_write(
    spark, warehouse, tmp_path, fault, check
):
    raw_df = make_source_df(
        spark, TEXT_BLOCKS, as_text(block(1)), as_text(block(2), **fault)
    )
    with pytest.raises(RejectedRowsError) as exc_info:
        load_batch(raw_df, BLOCKS, warehouse)
    assert exc_info.value.violations == {check: 1}
    assert not (tmp_path / "warehouse").exists()


def test_load_writes_validated_rows_even_if_source_changes(spark, tmp_path, stored):
    export = tmp_path / "blocks.parquet"
    pq.write_table(make_arrow_table(RAW_BLOCKS, [block(transaction_count=2)]), export)

    class SourceOverwritingWarehouse(Warehouse):
        def publish(self, validated, table, batch):
            pq.write_table(
                make_arrow_table(RAW_BLOCKS, [block(transaction_count=-1)]), export
            )
            super().publish(validated, table, batch)

    warehouse = SourceOverwritingWarehouse.parquet(spark, str(tmp_path / "warehouse"))
    load_batch(spark.read.parquet(str(export)), BLOCKS, warehouse)
    assert stored("BLOCKS", "transaction_count") == [(2,)]


@pytest.mark.parametrize("load", [load_batch, load_with_quarantine])
@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_load_is_atomic_and_retry_is_idempotent(
    spark, warehouse, stored, load, after_commit
):
    raw_df = make_source_df(spark, RAW_TRANSACTIONS, *map(transaction, range(40)))
    with dying_at("TRANSACTIONS", after_commit):
        load(raw_df, TRANSACTIONS, warehouse)
    assert (
        warehouse.read("TRANSACTIONS", TRANSACTIONS.schema).count() == 40 * after_commit
    )
    load(raw_df.repartition(3), TRANSACTIONS, warehouse)
    assert stored("TRANSACTIONS", "hash") == rows(raw_df, "hash")


def test_validated_load_and_interrupted_backfill_write_through_connector(
    spark, source, folder, deliver, tmp_path
):
    warehouse = make_connector_warehouse(spark, tmp_path / "remote", [BLOCKS])
    with pytest.raises(RejectedRowsError):
        load_batch(
            make_source_df(spark, RAW_BLOCKS, block(8), block(9, gas_limit=1)),
            BLOCKS,
            warehouse,
        )
    load_batch(make_source_df(spark, RAW_BLOCKS, block(1)), BLOCKS, warehouse)

    deliver(
        RAW_BLOCKS, block(2, date=str(MONDAY)), block(3, date=str(TUESDAY), gas_limit=1)
    )
    with dying_at("BLOCKS"):
        DailyBackfill(source, warehouse, folder, [BLOCKS]).run()
    assert len(DailyBackfill(source, warehouse, folder, [BLOCKS]).run()) == 2
    assert rows(pq.read_table(tmp_path / "remote/BLOCKS"), "number") == [(1,), (2,)]


@pytest.mark.parametrize("days_per_pass", [1, 92])
def test_day_with_missing_column_is_never_loaded(
    spark, source, warehouse, folder, deliver, stored, days_per_pass
):
    deliver(RAW_BLOCKS, block(1, date=str(MONDAY)), block(3, date=str(WEDNESDAY)))
    source.land(
        BLOCKS,
        make_source_df(spark, RAW_BLOCKS, block(2, date=str(TUESDAY))).drop(
            "gas_limit"
        ),
    )
    with pytest.raises(SchemaError, match="2026-01-06: missing columns: gas_limit"):
        backfill(source, DayRange.year(2026), warehouse, [BLOCKS])
    outcomes = DailyBackfill(source, warehouse, folder, [BLOCKS], days_per_pass).run()
    assert [outcome.failed_rule for _, outcome in outcomes] == [
        None,
        "missing:gas_limit",
        None,
    ]
    assert stored("BLOCKS", "number") == [(1,), (3,)]


def test_typed_and_text_loads_share_one_quarantine_schema(spark, warehouse, tmp_path):
    load_with_quarantine(
        make_source_df(spark, RAW_BLOCKS, block(1, gas_limit=1)), BLOCKS, warehouse
    )
    load_text_export(
        make_source_df(spark, TEXT_BLOCKS, as_text(block(2), size="?")),
        BLOCKS,
        warehouse,
    )
    files = (tmp_path / "warehouse/BLOCKS_QUARANTINE").rglob("*.parquet")
    assert len({tuple(pq.read_schema(file).names) for file in files}) == 1


def test_rejected_table_does_not_block_other_tables(
    source, warehouse, deliver, tmp_path
):
    deliver(
        RAW_BLOCKS,
        block(1),
        block(1),
        block(2, date="2025-12-31", transaction_count=-1),
    )
    deliver(
        RAW_TRANSACTIONS, transaction(1), transaction(2, value=0.0, max_fee_per_gas=1)
    )
    deliver(RAW_CONTRACTS, contract(date="2025-12-31"))
    assert backfill(source, DayRange.year(2026), warehouse) == [
        ("BLOCKS", 2, 1, "loaded", None, 0, 1),
        ("TRANSACTIONS", 2, 2, "rejected", "value", 1, 0),
        ("CONTRACTS", 0, 0, "loaded", None, 0, 0),
    ]
    assert not (tmp_path / "warehouse/TRANSACTIONS").exists()


def test_missing_source_fails_backfill_before_any_write(
    source, warehouse, deliver, tmp_path
):
    deliver(RAW_BLOCKS, block())
    with pytest.raises(SourceMissingError, match="contracts"):
        backfill(source, DayRange(), warehouse, [BLOCKS, CONTRACTS])
    assert not (tmp_path / "warehouse").exists()


def test_daily_backfill_loads_each_valid_day_once(
    source, warehouse, folder, deliver, stored
):
    deliver(
        RAW_BLOCKS, block(1, date=str(MONDAY)), block(2, date=str(TUESDAY), gas_limit=1)
    )
    job = DailyBackfill(source, warehouse, folder, [BLOCKS], days_per_pass=1)
    assert [(day, outcome.status) for day, outcome in job.run()] == [
        (MONDAY, "loaded"),
        (TUESDAY, "rejected"),
    ]

    deliver(RAW_BLOCKS, block(3, date=str(WEDNESDAY)), block(4, date=str(MONDAY)))
    assert [day for day, _ in job.run()] == [WEDNESDAY]
    assert job.run() == []
    assert [day for day, _ in job.run(retry_rejected=True)] == [TUESDAY]
    assert stored("BLOCKS", "partition_date", "number") == [(MONDAY, 1), (WEDNESDAY, 3)]
    assert job.outcomes().count() == 3


@pytest.mark.parametrize("copies", [0, 5000])
def test_daily_backfill_shuffles_rows_once_without_bulk_duplicates(
    spark, source, warehouse, folder, deliver, stored, monkeypatch, copies
):
    monkeypatch.setattr(clustering, "_ROWS_PER_TASK", 2000)
    deliver(
        RAW_TRANSACTIONS,
        *generate_transactions(10_000, addresses=200),
        *[transaction(date=str(TUESDAY))] * (1 + copies),
    )
    job = DailyBackfill(source, warehouse, folder, [TRANSACTIONS])
    assert measure_shuffled_rows(spark, job.run) / 10_000 < 1.2
    assert rows(job.outcomes(), "rows_loaded", "rows_read") == [
        (1, 1 + copies),
        *[(2000, 2000)] * 5,
    ]
    assert len(stored("TRANSACTIONS", "hash")) == 10_001


def test_daily_backfill_deduplicates_on_raw_values_including_edge_cases(
    source, warehouse, folder, deliver, stored
):
    null_key_block = block(None, hash=None, difficulty=-0.0)
    nan_block = block(1, difficulty=float("nan"))
    deliver(
        RAW_BLOCKS,
        null_key_block,
        null_key_block,
        null_key_block | {"difficulty": 0.0},
        nan_block,
        nan_block,
        nan_block | {"hash": " 0xb1"},
    )
    ((_, outcome),) = DailyBackfill(source, warehouse, folder, [BLOCKS]).run()
    assert outcome == ("BLOCKS", 6, 3, "loaded", None, 0, 3)
    assert (
        repr(stored("BLOCKS", "hash", "difficulty"))
        == "[(None, 0.0), ('0xb1', nan), ('0xb1', nan)]"
    )


def test_unparseable_value_rejects_only_its_day(
    spark, source, warehouse, folder, stored
):
    records = [
        as_text(block(1, date=MONDAY)),
        as_text(block(2, date=TUESDAY), size="N/A"),
    ]
    source.land(BLOCKS, make_source_df(spark, TEXT_BLOCKS, *records, *records))
    assert DailyBackfill(source, warehouse, folder, [BLOCKS]).run() == [
        (MONDAY, ("BLOCKS", 2, 1, "loaded", None, 0, 1)),
        (TUESDAY, ("BLOCKS", 2, 1, "rejected", "unreadable", 1, 0)),
    ]
    assert [len(row) for row in stored("BLOCKS")] == [len(BLOCKS.loaded_columns)]


def test_interrupted_backfill_resumes_without_duplicates(
    source, warehouse, folder, deliver, stored
):
    deliver(RAW_CONTRACTS, contract(date=str(MONDAY)), contract(date=str(TUESDAY)))
    with dying_at("CONTRACTS"):
        DailyBackfill(source, warehouse, folder, [CONTRACTS]).run()
    assert len(DailyBackfill(source, warehouse, folder, [CONTRACTS]).run()) == 2
    assert stored("CONTRACTS", "partition_date") == [(MONDAY,), (TUESDAY,)]


def test_each_cleaned_row_goes_to_either_target_or_quarantine(spark, warehouse, stored):
    raw_df = make_source_df(
        spark, RAW_TRANSACTIONS, transaction(1), transaction(2, nonce=-1, value=-1.0)
    )
    load_with_quarantine(raw_df, TRANSACTIONS, warehouse)
    assert stored("TRANSACTIONS", "hash") == [("0xt1",)]
    assert stored("TRANSACTIONS_QUARANTINE", "hash", "broken_rules") == [
        ("0xt2", "nonce,value")
    ]


def test_quarantined_text_rows_preserve_original_values(spark, warehouse, stored):
    text_df = make_source_df(
        spark,
        TEXT_BLOCKS,
        as_text(block(1)),
        as_text(block(2), size="1,200", hash=" 0xh"),
    )
    load_text_export(text_df, BLOCKS, warehouse)
    assert stored("BLOCKS", "number", "min_transaction_fee_percent") == [(1, 0.1)]
    quarantined = stored(
        "BLOCKS_QUARANTINE", "bad_columns", "size", "original_size", "original_hash"
    )
    assert quarantined == [("size", None, "1,200", " 0xh")]


def test_strict_mode_fails_on_unparseable_values_but_not_rule_violations(
    spark, warehouse, tmp_path, stored
):
    with pytest.raises(RejectedRowsError, match="unreadable in 1 of 2 rows"):
        text_df = make_source_df(
            spark, TEXT_BLOCKS, as_text(block(1)), as_text(block(2), size="")
        )
        load_text_export(text_df, BLOCKS, warehouse, strict=True)
    assert not (tmp_path / "warehouse").exists()

    text_df = make_source_df(spark, TEXT_BLOCKS, as_text(block(3, gas_limit=1)))
    load_text_export(text_df, BLOCKS, warehouse, strict=True)
    assert stored("BLOCKS_QUARANTINE", "broken_rules") == [("gas_used",)]


def test_reprocessing_loads_rows_violating_only_waived_rules_exactly_once(
    spark, warehouse, stored
):
    high_fee_fields = {"base_fee_per_gas": 84_000, "miner": None}
    records = [
        as_text(block(1)),
        as_text(block(2, **high_fee_fields)),
        as_text(block(2, **high_fee_fields), hash=" 0xb2"),
        as_text(block(3, **high_fee_fields, transaction_count=-1)),
        as_text(block(4, **high_fee_fields), size="N/A"),
    ]
    load_text_export(make_source_df(spark, TEXT_BLOCKS, *records), BLOCKS, warehouse)
    assert reprocess_quarantine(BLOCKS, warehouse).isEmpty()
    relaxed_spec = BLOCKS.without_rules("base_fee_per_gas")
    assert rows(reprocess_quarantine(relaxed_spec, warehouse), "number") == [(2,), (2,)]
    assert reprocess_quarantine(relaxed_spec, warehouse).isEmpty()
    assert stored("BLOCKS", "number", "min_transaction_fee_percent") == [
        (1, 0.1),
        (2, 400.0),
        (2, 400.0),
    ]


def test_audit_detects_changed_rows_even_when_row_counts_match(spark, warehouse):
    unchanged = [
        transaction(1, date=str(MONDAY), value=0.0),
        transaction(1, date=str(MONDAY), hash=" 0xt1"),
    ]
    loaded_records = [
        *unchanged,
        transaction(2, date=str(TUESDAY), gas=None, gas_price=9),
        transaction(3),
    ]
    reload_partitions(
        make_source_df(spark, RAW_TRANSACTIONS, *loaded_records),
        TRANSACTIONS,
        DayRange(),
        warehouse,
    )
    source_records = [
        *unchanged,
        unchanged[0] | {"value": -0.0},
        transaction(2, date=str(TUESDAY), gas=9, gas_price=None),
        transaction(4, date=str(WEDNESDAY)),
    ]
    audit_df = audit_partitions(
        make_source_df(spark, RAW_TRANSACTIONS, *source_records),
        TRANSACTIONS,
        DayRange(),
        warehouse,
    )
    assert rows(audit_df) == [
        (date(2026, 1, 1), 0, 1, "not_delivered"),
        (MONDAY, 2, 2, "current"),
        (TUESDAY, 1, 1, "stale"),
        (WEDNESDAY, 1, 0, "not_loaded"),
    ]


def test_reload_is_idempotent_and_overwrites_only_partitions_in_range(
    spark, warehouse, stored
):
    early = [transaction(1, date=str(MONDAY)), transaction(2, date=str(TUESDAY))]
    late = [transaction(3, date=str(MONDAY)), transaction(4, date=str(TUESDAY))]
    reload_partitions(
        make_source_df(spark, RAW_TRANSACTIONS, *early),
        TRANSACTIONS,
        DayRange(),
        warehouse,
    )
    for _ in range(2):
        combined_df = make_source_df(spark, RAW_TRANSACTIONS, *early, *late)
        reload_partitions(
            combined_df, TRANSACTIONS, DayRange(TUESDAY, WEDNESDAY), warehouse
        )
    assert stored("TRANSACTIONS", "hash") == [("0xt1",), ("0xt2",), ("0xt4",)]
