"""Incremental load into an append-only sink: each run appends the rows missing from each daily partition."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct

from ledgerloom.operators.cleaning import BAD_COLUMNS, warehouse_schema
from ledgerloom.operators.clustering import (
    distinct_clustered_by,
    measure_partition_sizes,
)
from ledgerloom.operators.rules import is_invalid_row
from ledgerloom.plans.gated_load import LOADED, REJECTED, prepare_batch
from ledgerloom.session import run_concurrently
from ledgerloom.sinks.batch_table import BATCH_COLUMN, BatchTable
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.day_folders import DayFolders, DayRange
from ledgerloom.sources.deliveries import RAW_TABLES
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.sources.replay import replay_in_batches
from ledgerloom.spec import PARTITION_DATE_FIELD, TableSpec
from ledgerloom.storage import Folder, ScratchDir, new_temp_folder
from ledgerloom.tables import LEDGER_SPECS

_JOURNAL_SCHEMA = (
    "target_table string, partition_date date, rows_read bigint, batch_rows bigint, bad_rows bigint, "
    "status string, rows_held bigint"
)


class DailyBatchStats(NamedTuple):
    """Row counts for one day in one run: source rows, new rows, invalid rows, and rows in the sink afterwards."""

    target_table: str
    partition_date: date
    rows_read: int | None
    batch_rows: int | None
    bad_rows: int | None
    status: str
    rows_held: int


class IncrementalDailyLoad:
    """Unlike `DailyBackfill`, this reprocesses loaded days when late rows arrive and always retries rejected days.

    Missing rows are found by comparing against the sink itself, so interruptions and reruns never create
    duplicates. The journal is only used to skip that comparison for days whose source row count is unchanged.
    """

    def __init__(
        self,
        source: DayFolders,
        warehouse: Warehouse,
        journal: Folder,
        specs: Sequence[TableSpec] = LEDGER_SPECS,
    ):
        self._source = source
        self._warehouse = warehouse
        self._spark = source.spark
        self._specs = [spec.by_day() for spec in specs]
        self._journal = BatchTable(journal, _JOURNAL_SCHEMA)

    def run(self, day_range: DayRange = DayRange()) -> list[DailyBatchStats]:
        """Append each day's missing rows unless any of them is invalid, and return stats for non-empty batches."""
        latest_entry = max_by(struct(*DailyBatchStats._fields), BATCH_COLUMN)
        latest_df = (
            self._journal.read()
            .groupBy("target_table", PARTITION_DATE_FIELD.name)
            .agg(latest_entry)
        )
        journal_stats = {
            (table, day): DailyBatchStats(*batch)
            for table, day, batch in latest_df.collect()
        }
        jobs = (
            partial(self._top_up, spec, day_range, journal_stats)
            for spec in self._specs
        )
        batches = list(chain.from_iterable(run_concurrently(self._spark, jobs)))
        self._journal.append(
            create_dataframe(self._spark, batches, _JOURNAL_SCHEMA).coalesce(1)
        )
        return [batch for batch in batches if batch.batch_rows != 0]

    def outcomes(self) -> DataFrame:
        """Return every non-empty batch with its `load_run`. Batch counts are null for days with a missing column."""
        batches_df = self._journal.read().filter("NOT batch_rows <=> 0")
        return batches_df.select(
            col(BATCH_COLUMN).cast("int").alias("load_run"), *DailyBatchStats._fields
        ).drop("rows_read")

    def _top_up(
        self,
        spec: TableSpec,
        day_range: DayRange,
        journal_stats: dict[tuple[str, date], DailyBatchStats],
    ) -> list[DailyBatchStats]:
        previous_stats = {
            day: batch
            for (table, day), batch in journal_stats.items()
            if table == spec.target
        }
        raw_df, missing_column_days = self._source.read_complete_days(
            spec, self._source.days(spec, day_range)
        )
        source_date = col(PARTITION_DATE_FIELD.source).cast("date")
        # Loaded days only need a row count, which reads no columns. New, changed and rejected days are sized once for reuse below.
        loaded_counts = {
            day: batch.rows_read
            for day, batch in previous_stats.items()
            if batch.status == LOADED
        }
        current_counts = (
            raw_df.filter(source_date.isin(list(loaded_counts)))
            .groupBy(source_date)
            .count()
            .collect()
        )
        unchanged_days = [
            day for day, count in current_counts if count == loaded_counts[day]
        ]
        partition_sizes = measure_partition_sizes(
            raw_df.filter(~source_date.isin(unchanged_days)),
            PARTITION_DATE_FIELD.source,
        )
        rows_read = {
            date.fromisoformat(day): size.rows for day, size in partition_sizes.items()
        }
        days = sorted(rows_read)

        def prepare_days(selected_days: list[date]) -> DataFrame:
            deduplicate = partial(
                distinct_clustered_by,
                sizes={day: partition_sizes[day] for day in map(str, selected_days)},
            )
            return prepare_batch(
                raw_df.filter(source_date.isin(selected_days)),
                spec,
                clustered=deduplicate,
            )

        stored_df = self._warehouse.read(
            spec.target, warehouse_schema(self._spark, spec)
        )
        with ScratchDir(self._spark) as scratch:
            stored_df = scratch.freeze(
                stored_df.filter(
                    col(PARTITION_DATE_FIELD.name).isin([*days, *missing_column_days])
                )
            )
            stored_counts = dict(
                stored_df.groupBy(PARTITION_DATE_FIELD.name).count().collect()
            )
            # Days with no rows in the sink are missing in full, so only existing days need to be compared.
            new_days = [day for day in days if day not in stored_counts]
            existing_days = [day for day in days if day in stored_counts]
            missing_df = scratch.freeze(prepare_days(new_days))
            if existing_days:
                expected_df = prepare_days(existing_days)
                late_df = expected_df.exceptAll(
                    stored_df.withColumn(BAD_COLUMNS, lit("")).select(
                        *expected_df.columns
                    )
                )
                missing_df = missing_df.union(scratch.freeze(late_df))
            counts_df = missing_df.groupBy(PARTITION_DATE_FIELD.name).agg(
                struct(F.count("*"), count_if(is_invalid_row(missing_df, spec)))
            )
            batch_counts = dict(counts_df.collect())
            if accepted_days := [
                day
                for day, (_, invalid_count) in batch_counts.items()
                if not invalid_count
            ]:
                valid_df = missing_df.filter(
                    col(PARTITION_DATE_FIELD.name).isin(accepted_days)
                ).select(*spec.loaded_columns)
                self._warehouse.append(valid_df, spec.target)

        batches = [
            DailyBatchStats(
                spec.target, day, None, None, None, REJECTED, stored_counts.get(day, 0)
            )
            for day in missing_column_days
        ]
        for day in days:
            new_count, invalid_count = batch_counts.get(day, (0, 0))
            final_count = stored_counts.get(day, 0) + (
                0 if invalid_count else new_count
            )
            if not invalid_count:
                # Include rows that an interrupted run appended but never recorded in the journal.
                new_count = max(
                    new_count,
                    final_count
                    - (previous_stats[day].rows_held if day in previous_stats else 0),
                )
            batches.append(
                DailyBatchStats(
                    spec.target,
                    day,
                    rows_read[day],
                    new_count,
                    invalid_count,
                    REJECTED if invalid_count else LOADED,
                    final_count,
                )
            )
        return batches


def ledger_connector_catchup(
    spark: SparkSession,
    export: str,
    warehouse: Warehouse | None = None,
    runs_at: Sequence[datetime] = (
        datetime(2025, 12, 24, 12, tzinfo=UTC),
        datetime(2026, 1, 20, 12, tzinfo=UTC),
    ),
) -> DataFrame:
    """Incrementally load an append-only warehouse at each of `runs_at` and once more at the end; return batch stats."""
    with ScratchDir(spark) as scratch:
        source = DayFolders(spark, scratch.folder().path)
        job = IncrementalDailyLoad(
            source,
            warehouse or Warehouse.parquet(spark),
            new_temp_folder(spark, "journal"),
        )
        for _ in replay_in_batches(export, RAW_TABLES, source, runs_at):
            job.run()
    return job.outcomes()
