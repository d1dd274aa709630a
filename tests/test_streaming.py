"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from ledgerloom import Dedup
from ledgerloom.sources.deliveries import RAW_BLOCKS, RAW_TRANSACTIONS
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sql_definitions import load_sql_definitions
from ledgerloom.streaming.chain import BlockCompleteness, ReorgAlerts
from ledgerloom.streaming.latest import LatestContractCode, SenderState
from ledgerloom.streaming.loads import StreamingLoad
from ledgerloom.streaming.metrics import ContractCalls, GasPriceWindows, RuleMonitor
from tests.comparing import assert_same_table, query_export, rows
from tests.crashing import dying_at
from tests.exports import block, make_source_df, at_minute, transaction

# Job name -> (job factory, table whose commit is interrupted by the simulated crash).
STREAMING_JOBS = {
    "stream_blocks_load": (
        lambda job_dir, _: StreamingLoad(job_dir, RAW_BLOCKS),
        "BLOCKS",
    ),
    "stream_transactions_load": (
        lambda job_dir, _: StreamingLoad(job_dir, RAW_TRANSACTIONS, Dedup.NORMALISED),
        "TRANSACTIONS",
    ),
    "stream_contracts_upsert": (
        lambda job_dir, _: LatestContractCode(job_dir),
        "CONTRACTS",
    ),
    "stream_rule_monitor": (lambda job_dir, _: RuleMonitor(job_dir), "RULE_BREAKS"),
    "stream_gas_price_windows": (
        lambda job_dir, _: GasPriceWindows(job_dir),
        "PRICE_WINDOWS",
    ),
    "stream_block_completeness": (
        lambda job_dir, _: BlockCompleteness(job_dir),
        "BLOCK_STATES",
    ),
    "stream_sender_state": (lambda job_dir, _: SenderState(job_dir), "SENDERS"),
    "stream_reorg_alerts": (lambda job_dir, _: ReorgAlerts(job_dir), "REORG_ALERTS"),
    "stream_contract_calls": (
        lambda job_dir, ledger: ContractCalls(job_dir, ledger.contract_addresses()),
        "CONTRACT_CALLS",
    ),
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_matches_reference_sql_after_random_batches_and_crashes(
    spark, hostile_export, folder, tmp_path, name
):
    job_factory, crash_table = STREAMING_JOBS[name]
    input_dir = tmp_path / "feeds"

    def create_job():
        return job_factory(folder, Ledger(spark, hostile_export))

    def write_batch(batch_id: int) -> None:
        for feed in create_job().feeds:
            raw_table = pq.read_table(feed.locate(spark, hostile_export))
            shuffled_indices = random.Random(5).sample(
                range(len(raw_table)), len(raw_table)
            )
            (input_dir / feed.spec.name).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                raw_table.take(shuffled_indices[batch_id::3]),
                input_dir / feed.spec.name / f"{batch_id}.pq",
            )

    for batch_id, after_commit in enumerate((False, True)):
        write_batch(batch_id)
        with dying_at(crash_table, after_commit):
            create_job().catch_up(str(input_dir))
        create_job().catch_up(str(input_dir))
    write_batch(2)
    create_job().catch_up(str(input_dir))
    assert_same_table(
        create_job().result(),
        query_export(hostile_export, load_sql_definitions()[name]),
    )


def test_streaming_load_reads_date_partitions_and_quarantines_invalid_rows(
    spark, source, folder, tmp_path
):
    job = StreamingLoad(folder, RAW_BLOCKS)
    for number, day in enumerate(["2026-01-01", "2026-01-02"]):
        raw_df = make_source_df(
            spark, RAW_BLOCKS, block(number, date=day), block(9, gas_limit=1)
        )
        source.land(RAW_BLOCKS.spec, raw_df)
        job.catch_up(str(tmp_path / "source"))
    loaded_df = job.result().selectExpr("number", "string(partition_date)")
    assert rows(loaded_df) == [(0, "2026-01-01"), (1, "2026-01-02")]
    assert rows(job.quarantine.read(), "number", "broken_rules") == [(9, "gas_used")]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_most_duplicates_are_dropped_before_shuffle(spark, folder, tmp_path):
    duplicates_df = make_source_df(spark, RAW_BLOCKS, block(1)).selectExpr(
        "*", "explode(sequence(1, 50000))"
    )
    duplicates_df.write.parquet(str(tmp_path / "source/blocks"))
    job = StreamingLoad(folder, RAW_BLOCKS)
    query = job.start(str(tmp_path / "source"))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.customMetrics["numDroppedDuplicateRows"] < 10
    assert rows(job.result(), "number") == [(1,)]


def test_state_store_holds_only_contract_calls(spark, source, folder, tmp_path):
    txs = [transaction(n, to_address="0xc" if n < 3 else "0xb") for n in range(50)]
    source.land(RAW_TRANSACTIONS.spec, make_source_df(spark, RAW_TRANSACTIONS, *txs))
    query = ContractCalls(folder, spark.sql("SELECT '0xc' AS address")).start(
        str(tmp_path / "source")
    )
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [3]


def test_recurring_blank_hash_does_not_reread_old_batches(
    spark, source, folder, tmp_path
):
    job = BlockCompleteness(folder)
    source.land(
        RAW_BLOCKS.spec,
        make_source_df(spark, RAW_BLOCKS, block(hash="", transaction_count=3)),
    )
    for batch_id in range(3):
        if batch_id == 2:
            # Add a synthetic corrupt file so that rereading batch 0 would fail.
            (tmp_path / "tables/ARRIVALS/batch=0/a.parquet").write_text("not Parquet")
        source.land(
            RAW_TRANSACTIONS.spec,
            make_source_df(
                spark, RAW_TRANSACTIONS, transaction(batch_id, block_hash=" ")
            ),
        )
        job.catch_up(str(tmp_path / "source"))
    assert rows(job.result(), "hash", "received", "complete") == [("", 3, True)]


def test_prices_over_one_hour_late_go_to_late_rows_table(
    spark, source, folder, tmp_path
):
    on_time_tx = transaction(1, last_modified=at_minute(60))
    late_tx = transaction(2, last_modified=at_minute(60.001), gas_price=99)
    source.land(
        RAW_TRANSACTIONS.spec,
        make_source_df(spark, RAW_TRANSACTIONS, on_time_tx, late_tx),
    )
    job = GasPriceWindows(folder)
    job.catch_up(str(tmp_path / "source"))
    assert rows(job.result(), "transactions", "max_price") == [(1, 25)] * 4
    assert rows(job.late_rows.read(), "hash", "gas_price") == [("0xt2", 99)]
