"""Scheduled backfill that loads each day of each table once, as a separate batch."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.operators.clustering import distinct_sorted_by, measure_partition_sizes
from ledgerloom.operators.reshape import union_all
from ledgerloom.operators.rules import count_violations
from ledgerloom.plans.gated_load import (
    LOADED,
    OUTCOME_SCHEMA,
    REJECTED,
    LoadOutcome,
    prepare_batch,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sinks.merge_table import MergeTable, upsert_by_key
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.day_folders import DayFolders, DayRange
from ledgerloom.sources.deliveries import RAW_TABLES
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.sources.replay import as_day_folders
from ledgerloom.spec import PARTITION_DATE_FIELD, TableSpec
from ledgerloom.storage import (
    Folder,
    ScratchDir,
    repartition_for_write,
    new_temp_folder,
)
from ledgerloom.tables import LEDGER_SPECS

type DayOutcome = tuple[date, LoadOutcome]

_JOURNAL_SCHEMA = f"{PARTITION_DATE_FIELD.name} date, {OUTCOME_SCHEMA}"


class DailyBackfill:
    """Loads the daily source partitions that are not yet recorded in the journal.

    Days are validated individually but processed together: each pass handles up to `days_per_pass` days in
    one shuffle, stages them partitioned by day and counts violations per day. A day with missing columns is
    rejected without reading its data. Accepted days are written idempotently before the journal is updated,
    so an interrupted pass is safe to rerun. The sink may be file-based or a connector.
    """

    def __init__(
        self,
        source: DayFolders,
        warehouse: Warehouse,
        journal: Folder,
        specs: Sequence[TableSpec] = LEDGER_SPECS,
        days_per_pass: int = 92,
    ):
        self._source = source
        self._warehouse = warehouse
        self._journal_root = journal
        self._specs = [spec.by_day() for spec in specs]
        self._days_per_pass = days_per_pass

    def run(
        self, day_range: DayRange = DayRange(), retry_rejected: bool = False
    ) -> list[DayOutcome]:
        """Load the pending days and return their outcomes.

        Previously rejected days are skipped unless `retry_rejected` is set.
        """
        table_jobs = (
            partial(self._catch_up, spec, day_range, retry_rejected)
            for spec in self._specs
        )
        return list(
            chain.from_iterable(run_concurrently(self._source.spark, table_jobs))
        )

    def outcomes(self) -> DataFrame:
        """Return the latest outcome for each table and day."""
        journals_df = union_all(self._journal(spec).read() for spec in self._specs)
        table_col, *outcome_cols = LoadOutcome._fields
        return journals_df.select(table_col, PARTITION_DATE_FIELD.name, *outcome_cols)

    def _journal(self, spec: TableSpec) -> MergeTable:
        folder = self._journal_root / spec.target
        return MergeTable(
            folder, _JOURNAL_SCHEMA, upsert_by_key(PARTITION_DATE_FIELD.name)
        )

    def _catch_up(
        self, spec: TableSpec, day_range: DayRange, retry_rejected: bool
    ) -> list[DayOutcome]:
        journal = self._journal(spec)
        day_statuses = (
            journal.read().select(PARTITION_DATE_FIELD.name, "status").collect()
        )
        completed_days = {
            day
            for day, status in day_statuses
            if status == LOADED or not retry_rejected
        }
        pending_days = [
            day
            for day in self._source.days(spec, day_range)
            if day not in completed_days
        ]
        all_outcomes = []
        for days in batched(pending_days, self._days_per_pass):
            outcomes = self._load(spec, days).items()
            entries = [(day, *outcome) for day, outcome in outcomes]
            journal.merge(
                create_dataframe(self._source.spark, entries, _JOURNAL_SCHEMA)
            )
            all_outcomes += outcomes
        return all_outcomes

    def _load(self, spec: TableSpec, days: Sequence[date]) -> dict[date, LoadOutcome]:
        outcomes = dict.fromkeys(days, LoadOutcome(spec.target))
        raw_df, missing_columns_by_day = self._source.read_complete_days(spec, days)
        for day, columns in missing_columns_by_day.items():
            outcomes[day] = LoadOutcome(
                spec.target, status=REJECTED, failed_rule=f"missing:{','.join(columns)}"
            )
        rows_read, prepared_dfs = _prepare_daily_partitions(raw_df, spec, days)
        for df in prepared_dfs:
            with ScratchDir(self._source.spark) as scratch:
                staged = scratch.stage(df, partition_by=PARTITION_DATE_FIELD.name)
                counts_by_day = {
                    row[PARTITION_DATE_FIELD.name]: row
                    for row in count_violations(
                        staged.rows, spec, by=[PARTITION_DATE_FIELD.name]
                    ).collect()
                }
                outcomes |= {
                    day: LoadOutcome.decide(spec, rows_read[day], counts)
                    for day, counts in counts_by_day.items()
                }
                if accepted_days := [
                    day for day in sorted(counts_by_day) if outcomes[day].rows_loaded
                ]:
                    loadable = staged.narrowed(spec.loaded_columns)
                    self._warehouse.publish_days(loadable, spec.target, accepted_days)
        return outcomes


def _prepare_daily_partitions(
    raw_df: DataFrame, spec: TableSpec, days: Sequence[date]
) -> tuple[dict[date, int], list[DataFrame]]:
    """Return the raw row count per day and DataFrames of whole days, prepared for a write partitioned by day.

    One shuffle both deduplicates and clusters by day. A single day needs no clustering, and days
    skewed by duplicates are deduplicated first and then repartitioned.
    """
    if len(days) == 1:
        return {days[0]: raw_df.count()}, [prepare_batch(raw_df, spec)]
    sizes = measure_partition_sizes(raw_df, PARTITION_DATE_FIELD.source)
    partition_date = col(PARTITION_DATE_FIELD.source).cast("string")
    unskewed_sizes = {day: size for day, size in sizes.items() if not size.crowded}
    prepared_dfs = [
        prepare_batch(
            raw_df.filter(partition_date.isin([*unskewed_sizes])),
            spec,
            clustered=partial(distinct_sorted_by, sizes=unskewed_sizes),
        )
    ]
    if skewed_days := [day for day in sizes if day not in unskewed_sizes]:
        prepared_dfs.append(
            repartition_for_write(
                prepare_batch(raw_df.filter(partition_date.isin(skewed_days)), spec),
                PARTITION_DATE_FIELD.name,
            )
        )
    return {
        date.fromisoformat(day): size.rows for day, size in sizes.items()
    }, prepared_dfs


def ledger_daily_catchup(spark: SparkSession, export: str) -> DataFrame:
    """Load each day of the three ledger tables as a separate batch and return the journal of outcomes."""
    with as_day_folders(spark, export, RAW_TABLES) as source:
        job = DailyBackfill(
            source, Warehouse.parquet(spark), new_temp_folder(spark, "journal")
        )
        job.run()
    return job.outcomes()
