"""Upserts that keep the latest row per key as updates, such as late-arriving receipts, come in."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import TimestampType

from ledgerloom.operators.cleaning import cast_to_spec
from ledgerloom.sinks.merge_table import MergeTable
from ledgerloom.sources.deliveries import RAW_TRANSACTIONS
from ledgerloom.sources.replay import (
    DEFAULT_CUTOFF,
    DELIVERED_AT_COLUMN,
    split_at_cutoff,
)
from ledgerloom.spec import TableSpec
from ledgerloom.storage import Folder, new_temp_folder
from ledgerloom.tables import TRANSACTIONS


class UpsertTable:
    """A table that stores the most recently delivered row per key. Updates replace the full row, including nulls.

    Ties on delivery time are broken by comparing the remaining columns in alphabetical order of name.
    The latest row is therefore a maximum, which makes merges idempotent and independent of batch order.
    """

    def __init__(self, root: Folder, spec: TableSpec, key: str):
        self._spec, self._key = spec, key
        schema = spec.schema.add(DELIVERED_AT_COLUMN, TimestampType())
        self._table = MergeTable(root / spec.target, schema, self._latest)

    def merge(self, raw_df: DataFrame) -> None:
        """Insert new keys and update existing ones. Rows with a null key are dropped."""
        typed_df = cast_to_spec(raw_df, self._spec, keep=[DELIVERED_AT_COLUMN])
        self._table.merge(self._latest(typed_df.filter(col(self._key).isNotNull())))

    def read(self) -> DataFrame:
        return self._table.read()

    def _latest(self, df: DataFrame) -> DataFrame:
        tie_breakers = sorted(set(self._spec.columns) - {self._key})
        latest = F.max(struct(DELIVERED_AT_COLUMN, *tie_breakers)).alias("latest")
        return df.groupBy(self._key).agg(latest).select(self._key, "latest.*")


def transactions_upsert(
    spark: SparkSession, export: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert transactions in two batches, split at `cutoff`, and return the latest row per hash."""
    table = UpsertTable(new_temp_folder(spark, "upsert"), TRANSACTIONS, key="hash")
    for batch_df in split_at_cutoff(RAW_TRANSACTIONS.read(spark, export), cutoff):
        table.merge(batch_df)
    return table.read()
