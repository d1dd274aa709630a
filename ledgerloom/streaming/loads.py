"""Streaming table loads: deduplicate, clean, and quarantine rows that violate a rule."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.cleaning import (
    Dedup,
    Unreadable,
    cast_to_spec,
    warehouse_schema,
    source_columns,
)
from ledgerloom.operators.rules import BROKEN_RULES_COLUMN, split_valid_invalid
from ledgerloom.operators.schema_gate import check_schema
from ledgerloom.sinks.batch_table import BATCH_COLUMN, BatchTable
from ledgerloom.sources.deliveries import RAW_BLOCKS, RAW_TRANSACTIONS, SourceTable
from ledgerloom.storage import Folder, ScratchDir, resolve_folder
from ledgerloom.streaming.job import StreamJob, deduplicate_stream
from ledgerloom.tables import TEXT


class StreamingLoad(StreamJob):
    """Appends a source's valid rows to its target table and invalid rows to its quarantine table."""

    has_large_state = True

    def __init__(self, home: Folder, source: SourceTable, dedup: Dedup = Dedup.RAW):
        super().__init__(home, source)
        spec = source.spec
        self._spec, self._dedup = spec, dedup
        self.loaded = BatchTable(home / spec.target, warehouse_schema(self.spark, spec))
        self.quarantine = BatchTable(
            home / spec.quarantine, spec.schema.add(BROKEN_RULES_COLUMN, TEXT)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        if self._dedup == Dedup.RAW:
            clean_df = cast_to_spec(
                deduplicate_stream(source_columns(stream_df, self._spec)),
                self._spec,
                Unreadable.NULL,
            )
        else:
            clean_df = deduplicate_stream(
                cast_to_spec(stream_df, self._spec, Unreadable.NULL)
            )
        check_schema(clean_df, self._spec)
        return clean_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(self.spark) as scratch:
            valid, invalid = split_valid_invalid(batch_df, self._spec, scratch)
            self.quarantine.append(invalid, batch_id)
            self.loaded.publish(valid, batch_id)

    def result(self) -> DataFrame:
        return self.loaded.read().drop(BATCH_COLUMN)


def stream_blocks_load(
    spark: SparkSession, root: str, home: str | None = None
) -> DataFrame:
    """Load blocks as their files arrive, derive the fee percentage, and return BLOCKS."""
    return StreamingLoad(
        resolve_folder(spark, home, "block-stream"), RAW_BLOCKS
    ).catch_up(root)


def stream_transactions_load(
    spark: SparkSession, root: str, home: str | None = None
) -> DataFrame:
    """Load transactions as their files arrive, deduplicate after trimming, and return TRANSACTIONS."""
    folder = resolve_folder(spark, home, "transaction-stream")
    return StreamingLoad(folder, RAW_TRANSACTIONS, Dedup.NORMALISED).catch_up(root)
