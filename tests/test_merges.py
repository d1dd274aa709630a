"""Tests for incrementally maintained tables, where batches may be replayed, arrive out of order or fail partway."""

from datetime import date
from itertools import count

import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence

from ledgerloom import BLOCKS, TRANSACTIONS, DayRange, load_batch
from ledgerloom.analytics.addresses import address_activity_summary
from ledgerloom.analytics.fees import FEE_TABLE, transaction_fee_facts
from ledgerloom.analytics.traffic import SUMMARY_TABLE, daily_chain_summary
from ledgerloom.plans.code_history import CodeHistory
from ledgerloom.plans.gap_repair import repair_gaps
from ledgerloom.plans.incremental import IncrementalTable
from ledgerloom.plans.reorg import ChainTables
from ledgerloom.plans.upsert import UpsertTable
from ledgerloom.sources.deliveries import (
    RAW_BLOCKS,
    RAW_CONTRACTS,
    RAW_TRANSACTIONS,
    TEXT_BLOCKS,
)
from ledgerloom.sources.replay import split_at_cutoff
from ledgerloom.sql_definitions import load_sql_definitions
from ledgerloom.streaming.chain import BlockCompleteness, ReorgAlerts
from tests.comparing import assert_same_table, query_export, rows
from tests.crashing import dying_at
from tests.exports import (
    as_text,
    block,
    contract,
    make_source_df,
    at_minute,
    transaction,
    write_export,
)
from tests.measuring import rows_read


@pytest.fixture
def disorderly(spark, hostile_export):
    """Return a function that splits a raw table into out-of-order batches: late, early, then late again."""

    def make_batches(raw_table):
        early_df, late_df = split_at_cutoff(
            raw_table.read(spark, hostile_export), at_minute(12_000)
        )
        return late_df, early_df, late_df

    return make_batches


@pytest.fixture
def stated(hostile_export):
    return lambda job: query_export(hostile_export, load_sql_definitions()[job])


def test_upsert_handles_out_of_order_and_replayed_batches(folder, disorderly, stated):
    table = UpsertTable(folder, TRANSACTIONS, "hash")
    for batch in disorderly(RAW_TRANSACTIONS):
        table.merge(batch)
    assert_same_table(table.read(), stated("transactions_upsert"))


def test_code_history_handles_out_of_order_and_replayed_batches(
    folder, disorderly, stated
):
    history = CodeHistory(folder)
    for batch in disorderly(RAW_CONTRACTS):
        history.merge(batch)
    assert_same_table(history.read(), stated("contracts_version_history"))


def test_reorg_merge_handles_out_of_order_and_replayed_batches(
    folder, disorderly, stated
):
    chain = ChainTables(folder)
    for batch in zip(disorderly(RAW_BLOCKS), disorderly(RAW_TRANSACTIONS), strict=True):
        chain.merge(*batch)
    assert_same_table(chain.read(), stated("blocks_reorg_merge"))


def test_failed_upsert_preserves_existing_rows(spark, folder):
    table = UpsertTable(folder, TRANSACTIONS, "hash")
    table.merge(
        make_source_df(spark, RAW_TRANSACTIONS, transaction(receipt_status=None))
    )
    receipt_df = make_source_df(
        spark,
        RAW_TRANSACTIONS,
        transaction(receipt_status=0, last_modified=at_minute(5)),
    )
    with dying_at("TRANSACTIONS"):
        table.merge(receipt_df)
    assert rows(table.read(), "hash", "receipt_status") == [("0xt1", None)]
    table.merge(receipt_df)
    assert rows(table.read(), "hash", "receipt_status") == [("0xt1", 0)]


@pytest.mark.parametrize("table", ["BLOCK_SIGHTINGS", "BLOCKS", "TRANSACTIONS"])
def test_reorg_removes_transactions_of_replaced_block_even_after_crash(
    spark, folder, table
):
    chain = ChainTables(folder)

    def merge_block(block_hash, modified_minute, *transactions):
        blocks_df = make_source_df(
            spark,
            RAW_BLOCKS,
            block(hash=block_hash, last_modified=at_minute(modified_minute)),
        )
        records = (
            transaction(number, block_hash=tx_block_hash)
            for number, tx_block_hash in transactions
        )
        chain.merge(blocks_df, make_source_df(spark, RAW_TRANSACTIONS, *records))

    merge_block("old", 1, (1, "old"), (2, "new"))
    with dying_at(table):
        merge_block("new", 2, (3, "old"))
    merge_block("new", 2, (3, "old"))
    assert rows(chain.blocks(), "hash", "replaced_blocks") == [("new", 1)]
    assert rows(chain.transactions(), "hash", "block_hash", "gas") == [
        ("0xt2", "new", 50_000)
    ]

    merge_block("new", 0)
    assert rows(chain.transactions(), "hash", "block_hash") == [
        ("0xt1", "old"),
        ("0xt3", "old"),
    ]


def test_late_arriving_record_splits_existing_version(spark, folder):
    history = CodeHistory(folder)
    history.merge(
        make_source_df(
            spark,
            RAW_CONTRACTS,
            contract(block_number=1),
            contract(block_number=90_000),
        )
    )
    history.merge(
        make_source_df(spark, RAW_CONTRACTS, contract(block_number=5, bytecode="0xff"))
    )
    versions = rows(
        history.read(), "version", "valid_from_block", "valid_to_block", "is_current"
    )
    assert versions == [
        (1, 1, 5, False),
        (2, 5, 90_000, False),
        (3, 90_000, None, True),
    ]


@pytest.mark.parametrize("table", ["TRANSACTIONS", "TRANSACTIONS_PROGRESS"])
def test_failed_incremental_run_can_be_retried(spark, folder, table):
    def load(run_id, *records):
        IncrementalTable(folder, TRANSACTIONS).merge(
            make_source_df(spark, RAW_TRANSACTIONS, *records), run_id
        )

    first = transaction(1, value=None)
    second = transaction(2)
    with dying_at(table):
        load(1, first)
    load(1, first, second)
    load(2, first, second, first | {"hash": " 0xt1 ", "last_modified": at_minute(1)})
    loaded_df = IncrementalTable(folder, TRANSACTIONS).read()
    assert rows(loaded_df, "hash", "load_run") == [("0xt1", 1), ("0xt2", 1)]


def test_incremental_runs_resume_from_stored_watermark(spark, folder):
    table = IncrementalTable(folder, TRANSACTIONS)
    table.merge(
        make_source_df(
            spark, RAW_TRANSACTIONS, transaction(1, last_modified=at_minute(10))
        ),
        1,
    )
    table.merge(make_source_df(spark, RAW_TRANSACTIONS), 2)
    records = [
        transaction("behind", last_modified=at_minute(9)),
        transaction("tie", last_modified=at_minute(10)),
        transaction("old-day", last_modified=at_minute(11), date="2020-01-01"),
        transaction("too-new", last_modified=at_minute(12)),
    ]
    table.merge(
        make_source_df(spark, RAW_TRANSACTIONS, *records), 3, before=at_minute(12)
    )
    assert rows(table.read(), "hash", "load_run") == [
        ("0xt1", 1),
        ("0xtold-day", 3),
        ("0xttie", 3),
    ]


def test_gap_repair_inserts_only_missing_blocks_and_is_idempotent(spark, warehouse):
    load_batch(make_source_df(spark, RAW_BLOCKS, block(1), block(3)), BLOCKS, warehouse)
    candidates = [
        block(1, hash="other"),
        block(2, hash="a"),
        block(2, hash="b"),
        block(4, hash=None),
    ]
    second_export_df = make_source_df(spark, TEXT_BLOCKS, *map(as_text, candidates))
    assert rows(repair_gaps(second_export_df, warehouse), "number", "hash") == [
        (2, "b")
    ]
    assert repair_gaps(second_export_df, warehouse).isEmpty()
    stored_df = warehouse.read("BLOCKS", BLOCKS.schema)
    assert rows(stored_df, "number", "hash") == [(1, "0xb1"), (2, "b"), (3, "0xb3")]


@pytest.mark.parametrize("build", [transaction_fee_facts, daily_chain_summary])
def test_rebuilding_daily_table_is_idempotent(
    spark, hostile_export, warehouse, stated, build
):
    build(spark, hostile_export, warehouse)
    assert_same_table(build(spark, hostile_export, warehouse), stated(build.__name__))


@pytest.mark.parametrize("build", [transaction_fee_facts, daily_chain_summary])
def test_daily_table_can_be_built_incrementally_by_date_range(
    spark, sample_export, warehouse, build
):
    partial_df = build(
        spark, sample_export, warehouse, DayRange(last=date(2026, 1, 10))
    )
    assert rows(partial_df.selectExpr("max(date)")) == [("2026-01-10",)]
    full_df = build(spark, sample_export, warehouse, DayRange(first=date(2026, 1, 11)))
    assert_same_table(
        full_df, query_export(sample_export, load_sql_definitions()[build.__name__])
    )


@pytest.mark.parametrize(
    "days",
    [None, DayRange(date(2026, 1, 31), date(2026, 2, 5))],
    ids=["whole", "ranged"],
)
@pytest.mark.parametrize(
    ("build", "table"),
    [(transaction_fee_facts, FEE_TABLE), (daily_chain_summary, SUMMARY_TABLE)],
)
def test_key_redelivered_a_month_later_is_removed_from_old_partition(
    spark, warehouse, tmp_path, build, table, days
):
    early = [transaction(1), transaction(2), transaction(3, date="2026-01-02")]
    deleted = transaction(4, date="2026-02-02")
    build(
        spark,
        write_export(
            tmp_path, raw_blocks=[block()], raw_transactions=[*early, deleted]
        ),
        warehouse,
    )

    redelivered = [
        transaction(key, date="2026-01-31", receipt_gas_used=None) for key in (2, 3)
    ]
    export = write_export(
        tmp_path, raw_blocks=[block()], raw_transactions=early + redelivered
    )
    build(spark, export, warehouse, days)
    expected = query_export(export, load_sql_definitions()[build.__name__])
    parquet_df = spark.read.parquet(f"{tmp_path}/warehouse/{table}").withColumn(
        "date", expr("string(date)")
    )
    assert_same_table(parquet_df.select(*expected.column_names), expected)


def test_address_summary_overwrites_existing_table(
    spark, sample_export, hostile_export, warehouse, tmp_path, stated
):
    address_activity_summary(spark, sample_export, warehouse)
    address_activity_summary(spark, hostile_export, warehouse)
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/warehouse/ADDRESSES"),
        stated("address_activity_summary"),
    )


def test_future_timestamp_does_not_cause_later_rows_to_be_skipped(spark, folder):
    table = IncrementalTable(folder, TRANSACTIONS)
    first_batch = [transaction(1), transaction(2, last_modified=at_minute(10**8))]
    table.merge(make_source_df(spark, RAW_TRANSACTIONS, *first_batch))
    table.merge(
        make_source_df(
            spark,
            RAW_TRANSACTIONS,
            *first_batch,
            transaction(3, last_modified=at_minute(5)),
        )
    )
    assert rows(table.read(), "hash", "load_run") == [
        ("0xt1", 1),
        ("0xt2", 1),
        ("0xt3", 2),
    ]


def make_micro_batch_runner(job):
    batch_ids = count()
    return lambda *input_dfs: job.store(job.transform(*input_dfs), next(batch_ids))


INCREMENTAL_MERGE_CASES = {
    "new rows": (
        lambda folder: IncrementalTable(folder, TRANSACTIONS).merge,
        [RAW_TRANSACTIONS],
    ),
    "chain": (lambda folder: ChainTables(folder).merge, [RAW_BLOCKS, RAW_TRANSACTIONS]),
    "code history": (lambda folder: CodeHistory(folder).merge, [RAW_CONTRACTS]),
    "alerts": (
        lambda folder: make_micro_batch_runner(ReorgAlerts(folder)),
        [RAW_BLOCKS],
    ),
    "completeness": (
        lambda folder: make_micro_batch_runner(BlockCompleteness(folder)),
        [RAW_BLOCKS, RAW_TRANSACTIONS],
    ),
}


@pytest.mark.parametrize("name", INCREMENTAL_MERGE_CASES)
def test_small_batch_scans_small_fraction_of_large_table(
    spark, folder, configure, name
):
    configure({"parquet.page.row.count.limit": "200"})
    make_merge_fn, raw_tables = INCREMENTAL_MERGE_CASES[name]
    merge = make_merge_fn(folder)
    num_stored_heights = 30_000

    def make_batch(raw_table, first_height, last_height):
        template_df = make_source_df(
            spark, raw_table, contract() | transaction() | block()
        )
        exploded_df = template_df.withColumn(
            "height",
            explode(sequence(lit(first_height).cast("long"), lit(last_height))),
        )
        key_columns = ("number", "block_number", "hash", "block_hash", "address")
        key_exprs = {
            c.name: col("height").cast(c.dataType)
            for c in raw_table.schema
            if c.name in key_columns
        }
        return exploded_df.withColumns(key_exprs).drop("height")

    merge(*(make_batch(raw_table, 1, num_stored_heights) for raw_table in raw_tables))
    num_rows_read = rows_read(
        spark,
        lambda: merge(
            *(make_batch(raw_table, 30_001, 30_003) for raw_table in raw_tables)
        ),
    )
    assert 0 < num_rows_read < num_stored_heights / 10
