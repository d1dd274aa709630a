"""All-or-nothing loads: extract, clean, validate, enrich and append.

Rows are staged in shared storage, validated there, and then published (write-audit-publish). The source
is therefore scanned and shuffled once, validation reads only the columns that the rules reference, and
the appended data is exactly what was validated, even if source files change or executors are lost in
between. Batches are named by a content fingerprint, so retrying a load is idempotent.
"""

import logging
from collections.abc import Sequence
from contextlib import suppress
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Row, SparkSession

from ledgerloom.errors import RejectedRowsError
from ledgerloom.operators.cleaning import (
    Dedup,
    Unreadable,
    clean,
    enrich,
    warehouse_schema,
    has_fallible_casts,
)
from ledgerloom.operators.clustering import Clustering
from ledgerloom.operators.rules import count_violations, build_rejection_error, validate
from ledgerloom.operators.schema_gate import check_schema
from ledgerloom.session import run_concurrently
from ledgerloom.sinks.warehouse import Warehouse, observe_fingerprint
from ledgerloom.sources.day_folders import DayFolders, DayRange
from ledgerloom.sources.deliveries import (
    RAW_BLOCKS,
    RAW_CONTRACTS,
    RAW_TABLES,
    RAW_TRANSACTIONS,
    SourceTable,
)
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.sources.replay import as_day_folders
from ledgerloom.spec import TableSpec
from ledgerloom.storage import ScratchDir
from ledgerloom.tables import LEDGER_SPECS

log = logging.getLogger(__name__)

LOADED, REJECTED = "loaded", "rejected"
OUTCOME_SCHEMA = (
    "target_table string, rows_read bigint, rows_clean bigint, status string, "
    "failed_rule string, violations bigint, rows_loaded bigint"
)


class LoadOutcome(NamedTuple):
    """The result of loading one batch. `failed_rule` and `violations` refer to the first violated rule."""

    target_table: str
    rows_read: int = 0
    rows_clean: int = 0
    status: str = LOADED
    failed_rule: str | None = None
    violations: int = 0
    rows_loaded: int = 0

    @classmethod
    def decide(cls, spec: TableSpec, rows_read: int, counts: Row) -> Self:
        """Accept or reject a batch based on its `count_violations` result."""
        outcome = cls(spec.target, rows_read, counts.rows_clean)
        if error := build_rejection_error(counts, spec):
            log.error("%s", error)
            rule, violations = next(iter(error.violations.items()))
            return outcome._replace(
                status=REJECTED, failed_rule=rule, violations=violations
            )
        return outcome._replace(rows_loaded=counts.rows_clean)


def load_batch(
    raw: DataFrame, spec: TableSpec, warehouse: Warehouse, dedup: Dedup = Dedup.RAW
) -> None:
    """Append a batch to the spec's target table, or raise a `ValueError` and leave the table unchanged."""
    prepared_df, get_batch_name = observe_fingerprint(prepare_batch(raw, spec, dedup))
    with ScratchDir(raw.sparkSession) as scratch:
        staged = scratch.stage(prepared_df)
        validate(staged.rows, spec)
        warehouse.publish(
            staged.narrowed(spec.loaded_columns), spec.target, get_batch_name()
        )
    log.info("%s: appended to %s", spec.name, spec.target)


def backfill(
    source: DayFolders,
    days: DayRange,
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = LEDGER_SPECS,
    dedup: Dedup = Dedup.RAW,
) -> list[LoadOutcome]:
    """Load a date range into several tables, each as one batch that is accepted or rejected independently.

    All sources are opened first, so a missing folder or column fails the run before any write.
    """

    def load_table(raw: DataFrame, spec: TableSpec) -> LoadOutcome:
        with ScratchDir(source.spark) as scratch:
            prepared_df, get_batch_name = observe_fingerprint(
                prepare_batch(raw, spec, dedup)
            )
            staged = scratch.stage(prepared_df)
            outcome = LoadOutcome.decide(
                spec, raw.count(), count_violations(staged.rows, spec).first()
            )
            if outcome.status == LOADED:
                warehouse.publish(
                    staged.narrowed(spec.loaded_columns), spec.target, get_batch_name()
                )
        return outcome

    raw_dfs = run_concurrently(
        source.spark, (partial(source.extract, spec, days) for spec in specs)
    )
    load_tasks = (
        partial(load_table, raw, spec) for raw, spec in zip(raw_dfs, specs, strict=True)
    )
    return run_concurrently(source.spark, load_tasks)


def prepare_batch(
    raw: DataFrame,
    spec: TableSpec,
    dedup: Dedup = Dedup.RAW,
    clustered: bool | Clustering = False,
) -> DataFrame:
    """Return cleaned, enriched rows in the warehouse schema, plus `bad_columns` if a cast can fail."""
    unreadable = Unreadable.FLAG if has_fallible_casts(raw, spec) else Unreadable.NULL
    cleaned_df = clean(raw, spec, dedup, unreadable, clustered)
    check_schema(cleaned_df, spec)
    return enrich(cleaned_df, spec)


def blocks_etl(spark: SparkSession, export: str, year: int = 2026) -> DataFrame:
    """Load a year of blocks from daily partitions, add the fee percentage, and return BLOCKS."""
    return _load_year(spark, export, RAW_BLOCKS, year)


def transactions_etl(spark: SparkSession, export: str, year: int = 2026) -> DataFrame:
    """Load a year of transactions from daily partitions and return TRANSACTIONS."""
    return _load_year(spark, export, RAW_TRANSACTIONS, year)


def contracts_etl(spark: SparkSession, export: str, year: int = 2026) -> DataFrame:
    """Load a year of contracts and their bytecode from daily partitions and return CONTRACTS."""
    return _load_year(spark, export, RAW_CONTRACTS, year)


def ledger_backfill_run(
    spark: SparkSession, export: str, year: int = 2025
) -> DataFrame:
    """Backfill a year of all three tables and return each table's row counts and any rejection reason."""
    with as_day_folders(spark, export, RAW_TABLES) as source:
        outcomes = backfill(source, DayRange.year(year), Warehouse.parquet(spark))
    return create_dataframe(spark, outcomes, OUTCOME_SCHEMA)


def _load_year(
    spark: SparkSession, export: str, source_table: SourceTable, year: int
) -> DataFrame:
    """Load a year and return the target table. If the batch is rejected, the table is empty and the reason is logged."""
    spec = source_table.spec
    warehouse = Warehouse.parquet(spark)
    with as_day_folders(spark, export, [source_table]) as source, suppress(
        RejectedRowsError
    ):
        load_batch(source.extract(spec, DayRange.year(year)), spec, warehouse)
    return warehouse.read(spec.target, warehouse_schema(spark, spec))
