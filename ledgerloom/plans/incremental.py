"""Incremental loads that append the rows delivered since the last run without creating duplicates."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerloom.functions.rows import row_digest
from ledgerloom.operators.cleaning import Dedup, clean
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.schema_gate import check_schema
from ledgerloom.sinks.batch_table import BATCH_COLUMN, BatchTable
from ledgerloom.sinks.places import SORT_KEY_COLUMN, build_range_filter
from ledgerloom.sources.deliveries import RAW_TRANSACTIONS
from ledgerloom.sources.replay import DELIVERED_AT_COLUMN
from ledgerloom.spec import TableSpec
from ledgerloom.storage import Folder, ScratchDir, new_temp_folder
from ledgerloom.tables import TRANSACTIONS

LOAD_RUN_COLUMN = "load_run"
_DIGEST, _MARK = "row_digest", "delivered_micros"


class IncrementalTable:
    """A table of cleaned, deduplicated rows with a high watermark that tracks load progress.

    The watermark is a delivery time, so late-arriving rows for old dates are picked up. It only avoids
    reprocessing old deliveries; duplicates are prevented by an anti-join on a stored row digest. The
    watermark advances after the rows are written, so if a run fails in between, the retry reads the
    same deliveries and appends nothing.

    Duplicates match on every column, including `group_column` (the block hash by default). An index maps
    each group to the batches that contain it, so a run reads only batches sharing a group with its input.
    """

    def __init__(self, root: Folder, spec: TableSpec, group_column: str = "block_hash"):
        metadata_schema = StructType.fromDDL(
            f"{LOAD_RUN_COLUMN} int, {SORT_KEY_COLUMN} bigint, {_DIGEST} binary"
        )
        self._spec, self._group = spec, group_column
        self._rows = BatchTable(
            root / spec.target, StructType([*spec.schema, *metadata_schema])
        )
        self._index = BatchTable(
            root / f"{spec.target}_INDEX", f"{SORT_KEY_COLUMN} bigint"
        )
        self._progress = BatchTable(root / f"{spec.target}_PROGRESS", f"{_MARK} bigint")

    def merge(
        self,
        source_df: DataFrame,
        run_id: int | None = None,
        before: datetime | None = None,
    ) -> None:
        """Append the new rows delivered from the watermark up to `before` (exclusive).

        Rows are tagged with `run_id`, which defaults to the number of completed runs plus one. Future-dated
        rows are loaded but don't advance the watermark, as that would make later runs skip new rows.
        """
        completed_runs = self._progress.batches()
        delivered_at = col(DELIVERED_AT_COLUMN)
        (watermark,) = (
            self._progress.read(completed_runs[-1:]).agg(F.max(_MARK)).first()
        )
        if watermark is not None:
            # Deliveries can share a timestamp, so reprocess those exactly at the watermark.
            source_df = source_df.filter(
                delivered_at >= timestamp_micros(lit(watermark))
            )
        if before is not None:
            source_df = source_df.filter(delivered_at < before)
        non_future_df = source_df.filter(delivered_at <= datetime.now(UTC))

        self.append_new(
            clean(source_df, self._spec, Dedup.NORMALISED),
            run_id or len(completed_runs) + 1,
        )
        self._progress.append(
            non_future_df.agg(
                greatest(F.max(unix_micros(delivered_at)), lit(watermark)).alias(_MARK)
            )
        )

    def append_new(self, df: DataFrame, run_id: int | None = None) -> None:
        """Append rows not already in the table, ignoring the watermark. `df` must be cleaned and deduplicated."""
        check_schema(df, self._spec)
        df = df.select(
            *self._spec.columns,
            lit(run_id or len(self._rows.batches()) + 1).alias(LOAD_RUN_COLUMN),
        )
        # Every run has rows with a null or empty group. Key them by digest, as a shared key would match every batch.
        group_key = xxhash64(
            coalesce(nullif(col(self._group), lit("")), F.hex(_DIGEST))
        )
        with ScratchDir(df.sparkSession) as scratch:
            df = df.withColumn(_DIGEST, row_digest(self._spec.schema)).withColumn(
                SORT_KEY_COLUMN, group_key
            )
            staged = scratch.stage(df.to(self._rows.schema))
            group_keys_df = scratch.freeze(
                staged.rows.select(SORT_KEY_COLUMN).distinct()
            )
            index_matches_df = lookup(
                self._index.read().filter(build_range_filter(group_keys_df)),
                group_keys_df,
                SORT_KEY_COLUMN,
                "semi",
            )
            matching_batches = set(
                index_matches_df.agg(collect_set(BATCH_COLUMN)).first()[0]
            ) & set(self._rows.batches())
            stored_digests_df = lookup(
                self._rows.read(matching_batches),
                group_keys_df,
                SORT_KEY_COLUMN,
                "semi",
            ).select(_DIGEST)
            duplicates_df = scratch.freeze(
                stored_digests_df.join(staged.rows, _DIGEST, "semi")
            )
            # Write the index first: it may reference an uncommitted batch, but must never miss a committed one.
            batch_id = self._index.append(
                group_keys_df.sortWithinPartitions(SORT_KEY_COLUMN)
            )
            if duplicates_df.isEmpty():
                self._rows.publish(staged, batch_id)
            else:
                self._rows.append(
                    staged.rows.join(duplicates_df, _DIGEST, "anti"), batch_id
                )

    def read(self) -> DataFrame:
        """Return all loaded rows, each with the ID of the run that added it."""
        return self._rows.read().select(*self._spec.columns, LOAD_RUN_COLUMN)


def transactions_incremental_load(
    spark: SparkSession,
    export: str,
    run_times: tuple[datetime, ...] = (
        datetime(2026, 1, 1, tzinfo=UTC),
        datetime(2026, 1, 20, tzinfo=UTC),
    ),
) -> DataFrame:
    """Load new transactions up to each of `run_times`, then load the remainder, and return the table."""
    source_df = RAW_TRANSACTIONS.read(spark, export)
    table = IncrementalTable(new_temp_folder(spark, "incremental"), TRANSACTIONS)
    for cutoff in [*run_times, None]:
        table.merge(source_df, before=cutoff)
    return table.read()
