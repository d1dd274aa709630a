"""Replay a flat export as it was originally delivered: partitioned by date, or in batches over time.

This allows a job to be tested end to end on a snapshot before it runs on live data. No rows are
added, modified or dropped.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.session import run_concurrently
from ledgerloom.sources.day_folders import DayFolders
from ledgerloom.sources.deliveries import SourceTable
from ledgerloom.storage import Folder, ScratchDir

DELIVERED_AT_COLUMN = "last_modified"
DEFAULT_CUTOFF = datetime(2026, 1, 15, tzinfo=UTC)


@contextmanager
def as_day_folders(
    spark: SparkSession, export_path: str, tables: Sequence[SourceTable]
) -> Iterator[DayFolders]:
    """Yield the export if it is already partitioned by date, else a temporary partitioned copy."""
    if all((Folder(spark, export_path) / table.spec.name).exists() for table in tables):
        yield DayFolders(spark, export_path)
        return
    with ScratchDir(spark) as scratch:
        source = DayFolders(spark, scratch.folder().path)

        def copy_table(table: SourceTable) -> None:
            source.land(table.spec, table.read_as_stored(spark, export_path))

        run_concurrently(spark, (partial(copy_table, table) for table in tables))
        yield source


def replay_in_batches(
    export_path: str,
    tables: Sequence[SourceTable],
    source: DayFolders,
    cutoffs: Sequence[datetime],
) -> Iterator[None]:
    """Copy an export into date partitions, yielding at each delivery-time cutoff and at the end."""
    pending_dfs = [table.read_as_stored(source.spark, export_path) for table in tables]
    for cutoff in (*cutoffs, None):
        splits = [
            split_at_cutoff(df, cutoff) if cutoff else (df, None) for df in pending_dfs
        ]
        batch_dfs, pending_dfs = zip(*splits, strict=True)
        write_tasks = (
            partial(source.land, table.spec, df)
            for table, df in zip(tables, batch_dfs, strict=True)
        )
        run_concurrently(source.spark, write_tasks)
        yield


def split_at_cutoff(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split into rows delivered before `cutoff` and the rest, including null delivery times."""
    delivered_at = col(DELIVERED_AT_COLUMN)
    is_pending = (delivered_at >= cutoff) | delivered_at.isNull()
    return df.filter(delivered_at < cutoff), df.filter(is_pending)
