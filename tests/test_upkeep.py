"""Tests for crash recovery and idempotency of incremental loads and table maintenance jobs."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, when

from ledgerloom import BLOCKS, TRANSACTIONS, DayRange
from ledgerloom.plans.editions import ledger_confirmed_publish
from ledgerloom.plans.maintenance import blocks_maintenance_run
from ledgerloom.plans.reload import reload_partitions
from ledgerloom.plans.star_schema import StarSchema, ledger_star_schema_load
from ledgerloom.plans.top_up import IncrementalDailyLoad
from ledgerloom.plans.upkeep import (
    compact_partitions,
    count_rows_per_file,
    repair_partitions,
)
from ledgerloom.sources.deliveries import RAW_BLOCKS, RAW_TRANSACTIONS
from ledgerloom.sql_definitions import prepend_shared_ctes
from tests.comparing import assert_same_table, query_export, rows
from tests.connector import make_connector_warehouse
from tests.crashing import dying_at
from tests.exports import (
    as_text,
    block,
    contract,
    make_source_df,
    generate_transactions,
    transaction,
    write_export,
)
from tests.measuring import measure_disk_bytes, rows_read

DISTINCT_FACTS_SQL = """
SELECT hash, block_hash, from_address, to_address, value,
       min(if(epoch_us(last_modified) < epoch_us(DATE '2026-01-15'), 1, 2)) AS load_run
FROM transaction_rows WHERE hash IS NOT NULL GROUP BY ALL
"""


def test_incremental_load_appends_only_late_rows_after_journal_crash(
    spark, source, folder, tmp_path
):
    job = IncrementalDailyLoad(
        source,
        make_connector_warehouse(spark, tmp_path / "remote", [BLOCKS]),
        folder / "JOURNAL",
        [BLOCKS],
    )
    source.land(BLOCKS, make_source_df(spark, RAW_BLOCKS, block(1)))
    with dying_at("JOURNAL"):
        job.run()
    source.land(
        BLOCKS,
        make_source_df(spark, RAW_BLOCKS, block(1), block(1, hash="0xb1 "), block(2)),
    )
    source.land(
        BLOCKS,
        make_source_df(spark, RAW_BLOCKS, block(3, date="2026-01-02")).drop("size"),
    )
    assert [(b.batch_rows, b.status, b.rows_held) for b in job.run()] == [
        (None, "rejected", 0),
        (3, "loaded", 3),
    ]
    assert rows(pq.read_table(tmp_path / "remote/BLOCKS"), "number") == [
        (1,),
        (1,),
        (2,),
    ]


def test_incremental_load_shuffles_new_partitions_once(
    spark, source, folder, warehouse
):
    source.land(
        TRANSACTIONS,
        make_source_df(
            spark, RAW_TRANSACTIONS, *generate_transactions(20_000, addresses=2000)
        ),
    )
    job = IncrementalDailyLoad(source, warehouse, folder, [TRANSACTIONS])
    assert measure_disk_bytes(spark, job.run) / 20_000 < 350
    assert rows(job.outcomes(), "status", "rows_held") == [("loaded", 4000)] * 5


def test_incremental_load_profiles_new_partitions_once_and_only_counts_loaded_ones(
    spark, source, folder, warehouse
):
    source.land(
        TRANSACTIONS,
        make_source_df(
            spark, RAW_TRANSACTIONS, *generate_transactions(2000, addresses=200)
        ),
    )
    job = IncrementalDailyLoad(source, warehouse, folder, [TRANSACTIONS])
    assert rows_read(spark, job.run) / 2000 < 4.1
    assert rows_read(spark, job.run) / 2000 < 1.1


def test_incremental_load_distinguishes_late_rows_from_duplicates_with_nulls(
    spark, source, folder, warehouse
):
    null_row = block(None, hash=None, difficulty=float("nan"))
    invalid_row = block(2, date="2026-01-02", gas_limit=1)
    job = IncrementalDailyLoad(source, warehouse, folder, [BLOCKS])

    def land_and_run(*records: dict) -> list[tuple]:
        source.land(BLOCKS, make_source_df(spark, RAW_BLOCKS, *records))
        return [batch[2:] for batch in job.run()]

    assert land_and_run(null_row, null_row, invalid_row) == [
        (2, 1, 0, "loaded", 1),
        (1, 1, 1, "rejected", 0),
    ]
    assert land_and_run(null_row, invalid_row) == [(2, 1, 1, "rejected", 0)]
    assert land_and_run(null_row | {"hash": ""}) == [
        (4, 1, 0, "loaded", 2),
        (2, 1, 1, "rejected", 0),
    ]


def test_maintenance_recovers_from_crash_during_quarantine_release(
    spark, warehouse, tmp_path
):
    raw_blocks = [block(1), block(2, base_fee_per_gas=84_000), block(3, gas_limit=1)]
    export = write_export(
        tmp_path,
        raw_blocks=raw_blocks,
        text_blocks=[as_text(block(3)), as_text(block(4))],
    )
    with dying_at("_replaced"):
        blocks_maintenance_run(spark, export, warehouse)
    outcomes = rows(
        blocks_maintenance_run(spark, export, warehouse), "number", "source", "outcome"
    )
    assert outcomes == [
        (1, "raw", "loaded"),
        (2, "raw", "released"),
        (3, "raw", "quarantine"),
        (4, "text", "loaded"),
    ]
    stored_df = spark.read.parquet(f"{tmp_path}/warehouse/BLOCKS")
    assert rows(stored_df, "number", "min_transaction_fee_percent") == [
        (1, 0.1),
        (2, 400.0),
        (4, 0.1),
    ]


def test_published_snapshot_is_replaced_atomically(spark, folder, tmp_path):
    def publish(block_count: int):
        blocks = [block(n, transaction_count=1) for n in range(block_count)]
        txs = [
            transaction(n, block_hash=f"0xb{n}") for n in range(block_count) if n != 1
        ]
        contracts = [contract(f"0xc{n}", block_number=n) for n in range(block_count)]
        export = write_export(
            tmp_path, raw_blocks=blocks, raw_transactions=txs, raw_contracts=contracts
        )
        ledger_confirmed_publish(spark, export, folder.path)

    def get_row_counts():
        return {
            len(pq.read_table(f"{folder.path}/current/{name}"))
            for name in ("BLOCKS", "TRANSACTIONS", "CONTRACTS")
        }

    publish(9)
    with dying_at("_replaced"):
        publish(12)
    assert get_row_counts() == {2}
    publish(12)
    assert get_row_counts() == {5}


def test_surrogate_keys_are_contiguous_and_increase_with_load_run(
    spark, hostile_export
):
    facts = ledger_star_schema_load(spark, hostile_export).toArrow()
    expected = query_export(hostile_export, prepend_shared_ctes(DISTINCT_FACTS_SQL))
    assert_same_table(facts.drop_columns(["from_key", "to_key"]), expected)
    key_refs = rows(facts, "load_run", "from_key", "from_address") + rows(
        facts, "load_run", "to_key", "to_address"
    )
    first_run = {
        (key, address): run
        for run, key, address in sorted(key_refs, key=lambda ref: -ref[0])
        if key
    }
    assert [key for key, _ in sorted(first_run)] == list(
        range(1, len({address for _, address in first_run}) + 1)
    )
    assert [run for _, run in sorted(first_run.items())] == sorted(first_run.values())


def test_star_schema_preserves_surrogate_keys_after_crash_before_fact_commit(
    spark, folder
):
    star_schema = StarSchema(folder)
    raw_df = make_source_df(
        spark, RAW_TRANSACTIONS, transaction(1), transaction(2, to_address=None)
    )
    with dying_at("TRANSACTION_FACTS"):
        star_schema.merge(raw_df)
    star_schema.merge(raw_df)
    assert rows(star_schema.read(), "hash", "from_key", "to_key", "load_run") == [
        ("0xt1", 1, 2, 1),
        ("0xt2", 1, None, 1),
    ]


def test_repair_replaces_changed_and_deleted_partitions_once(spark, warehouse):
    unchanged, changed, deleted = (
        transaction(day, date=f"2026-01-0{day}") for day in (1, 2, 3)
    )
    reload_partitions(
        make_source_df(spark, RAW_TRANSACTIONS, unchanged, changed, deleted),
        TRANSACTIONS,
        DayRange(),
        warehouse,
    )
    source_df = make_source_df(spark, RAW_TRANSACTIONS, unchanged, changed | {"gas": 1})
    assert [
        row[1:]
        for row in rows(
            repair_partitions(source_df, TRANSACTIONS, DayRange(), warehouse)
        )
    ] == [
        (1, 1, 0, 0, "kept", 1),
        (1, 1, 1, 1, "replaced", 1),
        (1, 0, 0, 1, "replaced", 0),
    ]
    assert (
        rows(
            repair_partitions(source_df, TRANSACTIONS, DayRange(), warehouse), "action"
        )
        == [("kept",)] * 2
    )


def test_repair_scans_unchanged_partitions_once_in_source_and_target(
    spark, source, warehouse
):
    source.land(
        TRANSACTIONS,
        make_source_df(
            spark, RAW_TRANSACTIONS, *generate_transactions(5000, addresses=200)
        ),
    )
    reload_partitions(
        source.extract(TRANSACTIONS.by_day()), TRANSACTIONS, DayRange(), warehouse
    )
    source.land(
        TRANSACTIONS,
        make_source_df(spark, RAW_TRANSACTIONS, transaction(date="2026-01-06")),
    )
    raw_df = source.extract(TRANSACTIONS.by_day())
    assert (
        rows_read(
            spark,
            lambda: repair_partitions(raw_df, TRANSACTIONS, DayRange(), warehouse),
        )
        / 5000
        < 2.1
    )


@pytest.mark.parametrize(
    ("column", "cells", "distinct"),
    [
        ("hash", "'a', ' a', 'a ', '', ' ', NULL", 6),
        # Synthetic test data: strings that are not valid UTF-8.
        ("hash", "string(X'FE'), string(X'FF')", 2),
        ("value", "double('0'), double('-0'), double('NaN'), NULL", 3),
        ("value", "float('0'), float('-0'), float('NaN'), NULL", 3),
        ("gas", "'7', '07', 'N/A', '?', NULL", 5),
    ],
    ids=["padded", "invalid", "doubles", "floats", "numbers as text"],
)
def test_repair_deduplicates_on_raw_values(spark, warehouse, column, cells, distinct):
    base_df = make_source_df(
        spark,
        RAW_TRANSACTIONS,
        transaction(),
        transaction(),
        transaction(date="2026-02-30"),
    )
    raw_df = base_df.withColumn(column, expr(f"explode(array({cells}))"))
    first_run, second_run = (
        rows(repair_partitions(raw_df, TRANSACTIONS, DayRange(), warehouse))
        for _ in range(2)
    )
    assert first_run == [
        (date(2026, 1, 1), 0, distinct, distinct, 0, "replaced", distinct)
    ]
    assert second_run == [
        (date(2026, 1, 1), distinct, distinct, 0, 0, "kept", distinct)
    ]


def test_compaction_recovers_from_crash_between_renames_without_data_loss(
    spark, folder
):
    partition_date = when(col("id") < 25, date(2026, 1, 1)).otherwise(date(2026, 1, 2))
    df = spark.range(30).select(
        (col("id") % 7).alias("amount"), partition_date.alias("partition_date")
    )
    folder.write(df.repartition(6), "partition_date")
    with dying_at("_replaced", after_commit=True):
        compact_partitions(folder, max_rows=10)
    compact_partitions(folder, max_rows=10)
    file_stats = rows(count_rows_per_file(folder))
    assert sorted(row_count for _, _, row_count in file_stats) == [5, 5, 10, 10]
    assert rows(spark.read.parquet(folder.path)) == rows(df)
    compact_partitions(folder, max_rows=10)
    assert rows(count_rows_per_file(folder)) == file_stats
