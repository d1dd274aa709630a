"""Handlers for the CLI subcommands.

Commands that validate data return the number of batches that failed validation.
"""

import json
from argparse import Namespace
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.analytics.fees import transaction_fee_facts
from ledgerloom.analytics.traffic import daily_chain_summary
from ledgerloom.catalog import CATALOG
from ledgerloom.models.base_fee import BaseFeeModel, base_fee_forecast
from ledgerloom.models.failure import FailureModel, transaction_failure_model
from ledgerloom.models.gas import GasModel, gas_used_model
from ledgerloom.operators.cleaning import Dedup
from ledgerloom.plans import gated_load
from ledgerloom.plans.catchup import DailyBackfill
from ledgerloom.plans.code_history import CodeHistory
from ledgerloom.plans.editions import publish_snapshot
from ledgerloom.plans.gap_repair import repair_gaps
from ledgerloom.plans.incremental import IncrementalTable
from ledgerloom.plans.quarantine import (
    load_text_export,
    load_with_quarantine,
    reprocess_quarantine,
)
from ledgerloom.plans.reload import STATUS_CURRENT, audit_partitions, reload_partitions
from ledgerloom.plans.reorg import ChainTables
from ledgerloom.plans.star_schema import StarSchema
from ledgerloom.plans.top_up import IncrementalDailyLoad
from ledgerloom.plans.upkeep import compact_partitions, repair_partitions
from ledgerloom.plans.upsert import UpsertTable
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sketches.estimates import approx_active_senders
from ledgerloom.sources.day_folders import DayFolders, DayRange
from ledgerloom.sources.deliveries import (
    RAW_BLOCKS,
    RAW_CONTRACTS,
    RAW_TRANSACTIONS,
    TEXT_BLOCKS,
    TEXT_TRANSACTIONS,
)
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.replay import DELIVERED_AT_COLUMN
from ledgerloom.spec import PARTITION_DATE_FIELD, TableSpec
from ledgerloom.storage import Folder
from ledgerloom.streaming.chain import BlockCompleteness, ReorgAlerts
from ledgerloom.streaming.latest import LatestContractCode, SenderState
from ledgerloom.streaming.loads import StreamingLoad
from ledgerloom.streaming.metrics import ContractCalls, GasPriceWindows, RuleMonitor
from ledgerloom.tables import BLOCKS, EXACT_TRANSACTIONS, LEDGER_SPECS, TRANSACTIONS

# Export name -> (text source, target table spec).
TEXT_EXPORTS = {
    "blocks": (TEXT_BLOCKS, BLOCKS),
    "transactions": (TEXT_TRANSACTIONS, EXACT_TRANSACTIONS),
}

DAILY_TABLES = {
    "fees": transaction_fee_facts,
    "summary": daily_chain_summary,
    "sender-sketches": approx_active_senders,
}

# Merge target -> (factory that opens the table in a folder, source feeds).
MERGES = {
    "new-transactions": (
        lambda folder: IncrementalTable(folder, TRANSACTIONS),
        [RAW_TRANSACTIONS],
    ),
    "current-transactions": (
        lambda folder: UpsertTable(folder, TRANSACTIONS, "hash"),
        [RAW_TRANSACTIONS],
    ),
    "chain": (ChainTables, [RAW_BLOCKS, RAW_TRANSACTIONS]),
    "code-history": (CodeHistory, [RAW_CONTRACTS]),
    "star": (StarSchema, [RAW_TRANSACTIONS]),
}

STREAMS = {
    "blocks": lambda folder, _: StreamingLoad(folder, RAW_BLOCKS),
    "transactions": lambda folder, _: StreamingLoad(
        folder, RAW_TRANSACTIONS, Dedup.NORMALISED
    ),
    "contracts": lambda folder, _: LatestContractCode(folder),
    "rule-monitor": lambda folder, _: RuleMonitor(folder),
    "gas-prices": lambda folder, _: GasPriceWindows(folder),
    "block-completeness": lambda folder, _: BlockCompleteness(folder),
    "sender-state": lambda folder, _: SenderState(folder),
    "reorg-alerts": lambda folder, _: ReorgAlerts(folder),
    "contract-calls": lambda folder, ledger: ContractCalls(
        folder, ledger.contract_addresses()
    ),
}

# Model name -> (model class, job that trains it and backtests it on later rows).
MODELS = {
    "failure": (FailureModel, transaction_failure_model),
    "gas": (GasModel, gas_used_model),
    "base-fee": (BaseFeeModel, base_fee_forecast),
}


def backfill(spark: SparkSession, args: Namespace) -> int:
    """Append a date range, loading each table as one all-or-nothing batch."""
    source = DayFolders(spark, args.source)
    warehouse = _warehouse(spark, args)
    outcomes = gated_load.backfill(
        source, _day_range_from_args(args), warehouse, _specs(spark, args), args.dedup
    )
    return _report_statuses(
        (outcome._asdict() for outcome in outcomes), wanted=gated_load.LOADED
    )


def catchup(spark: SparkSession, args: Namespace) -> int:
    """Load each day not yet recorded in the journal as a separate batch."""
    source = DayFolders(spark, args.source)
    journal = Folder(spark, args.journal)
    job = DailyBackfill(source, _warehouse(spark, args), journal, _specs(spark, args))
    outcomes = job.run(_day_range_from_args(args), args.retry_rejected)
    records = (
        {PARTITION_DATE_FIELD.name: day, **outcome._asdict()}
        for day, outcome in outcomes
    )
    return _report_statuses(records, wanted=gated_load.LOADED)


def topup(spark: SparkSession, args: Namespace) -> int:
    """Append rows missing from the warehouse one day at a time, including late-arriving rows."""
    source = DayFolders(spark, args.source)
    journal = Folder(spark, args.journal)
    batches = IncrementalDailyLoad(
        source, _warehouse(spark, args), journal, _specs(spark, args)
    ).run(_day_range_from_args(args))
    return _report_statuses(
        (batch._asdict() for batch in batches), wanted=gated_load.LOADED
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Append the valid rows in a date range and quarantine the rest."""
    for spec in _specs(spark, args):
        raw_df = DayFolders(spark, args.source).extract(
            spec, _day_range_from_args(args)
        )
        load_with_quarantine(raw_df, spec, _warehouse(spark, args), args.dedup)


def release(spark: SparkSession, args: Namespace) -> None:
    """Load quarantined rows that violate only waived rules."""
    for spec in _specs(spark, args):
        reprocess_quarantine(spec, _warehouse(spark, args))


def text(spark: SparkSession, args: Namespace) -> None:
    """Load a text export, quarantining rows that fail parsing or validation."""
    export, spec = TEXT_EXPORTS[args.table]
    load_text_export(
        export.read_as_stored(spark, args.source),
        spec,
        _warehouse(spark, args),
        args.strict,
    )


def reload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a date range in date-partitioned tables, without applying validation rules."""
    for spec in _specs(spark, args):
        raw_df = DayFolders(spark, args.source).extract(
            spec.by_day(), _day_range_from_args(args)
        )
        reload_partitions(
            raw_df, spec, _day_range_from_args(args), _warehouse(spark, args)
        )


def audit(spark: SparkSession, args: Namespace) -> int:
    """Report which date partitions no longer match the source."""
    records = []
    for spec in _specs(spark, args):
        raw_df = DayFolders(spark, args.source).extract(
            spec.by_day(), _day_range_from_args(args)
        )
        partition_statuses = audit_partitions(
            raw_df, spec, _day_range_from_args(args), _warehouse(spark, args)
        ).collect()
        records += (
            {"target_table": spec.target, **row.asDict()}
            for row in sorted(partition_statuses)
        )
    return _report_statuses(records, wanted=STATUS_CURRENT)


def mend(spark: SparkSession, args: Namespace) -> None:
    """Overwrite only the date partitions that differ from the source, without applying validation rules."""
    for spec in _specs(spark, args):
        raw_df = DayFolders(spark, args.source).extract(
            spec.by_day(), _day_range_from_args(args)
        )
        for row in sorted(
            repair_partitions(
                raw_df, spec, _day_range_from_args(args), _warehouse(spark, args)
            ).collect()
        ):
            print(
                json.dumps({"target_table": spec.target, **row.asDict()}, default=str)
            )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of a date-partitioned Parquet table."""
    compact_partitions(Folder(spark, args.table), args.max_rows)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish confirmed, complete blocks with their transactions and contracts as one snapshot."""
    publish_snapshot(Ledger(spark, args.source), Folder(spark, args.home))


def repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill blocks missing from the warehouse using the text export."""
    repair_gaps(TEXT_BLOCKS.read(spark, args.source), _warehouse(spark, args))


def build(spark: SparkSession, args: Namespace) -> None:
    """Build a derived table for a date range, overwriting existing data for those dates."""
    DAILY_TABLES[args.table](
        spark, args.source, _warehouse(spark, args), _day_range_from_args(args)
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge deliveries into an incrementally maintained table. The merge is idempotent."""
    open_table, feeds = MERGES[args.table]
    table = open_table(Folder(spark, args.home))
    is_recent = col(DELIVERED_AT_COLUMN) >= args.since if args.since else lit(True)
    table.merge(*(feed.read(spark, args.source).filter(is_recent) for feed in feeds))
    if args.output:
        table.read().write.parquet(args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on incoming files, resuming from its checkpoint."""
    job = STREAMS[args.job](Folder(spark, args.home), Ledger(spark, args.source))
    job.start(args.source, args.every).awaitTermination()
    if args.output:
        job.result().write.parquet(args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model on data before a cutoff time, then predict on later data."""
    _, backtest = MODELS[args.model]
    _write_or_show(backtest(spark, args.source, args.home, args.before), args.output)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score every delivered row with a saved model."""
    model_cls, _ = MODELS[args.model]
    model = model_cls.load(Folder(spark, args.home))
    _write_or_show(
        model.score(model_cls.inputs(Ledger(spark, args.source))), args.output
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a catalog job (see `list`) and write its result or show the first rows."""
    _write_or_show(CATALOG[args.job](spark, args.source), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=70)


def _report_statuses(records: Iterable[Mapping], wanted: str) -> int:
    """Print each record as a JSON line and return the number whose status is not `wanted`."""
    failure_count = 0
    for record in records:
        print(json.dumps(record, default=str))
        failure_count += record["status"] != wanted
    return failure_count


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.format, dict(args.option))


def _day_range_from_args(args: Namespace) -> DayRange:
    return DayRange(args.first, args.last)


def _specs(spark: SparkSession, args: Namespace) -> list[TableSpec]:
    selected_specs = (
        spec.without_rules(*args.waive)
        for spec in LEDGER_SPECS
        if spec.name in args.tables
    )
    return list(map(_warehouse(spark, args).fitted, selected_specs))
