"""Upserts into plain Parquet, with a cost proportional to the size of the change.

Hashes and addresses are randomly distributed, so any batch touches every file of a table keyed by
them, and copy-on-write would rewrite the whole table. This module uses merge-on-read instead: a
merge only appends its own rows, reads combine them with earlier rows, and periodic compaction
stores the result as a snapshot. Stored data is immutable, so a failed merge cannot lose rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.operators.joins import lookup
from ledgerloom.sinks.batch_table import BATCH_COLUMN, BatchTable
from ledgerloom.sinks.places import SORT_KEY_COLUMN, build_range_filter, to_sort_key
from ledgerloom.storage import Folder

type Combine = Callable[[DataFrame], DataFrame]


def upsert_by_key(*keys: str) -> Combine:
    """Return a combine function that keeps one row per key, taken from that key's latest batch."""

    def combine(df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*keys, BATCH_COLUMN)
        ]
        return df.groupBy(*keys).agg(
            *(max_by(name, BATCH_COLUMN).alias(name) for name in value_columns)
        )

    return combine


def replace_groups_by_key(*keys: str) -> Combine:
    """Return a combine function that keeps all rows from each key's latest batch.

    Keys must be non-null.
    """

    def combine(df: DataFrame) -> DataFrame:
        latest_batches_df = df.groupBy(*keys).agg(
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
        )
        return lookup(df, latest_batches_df, [*keys, BATCH_COLUMN], "semi")

    return combine


class MergeTable:
    """A merge-on-read table whose contents are the result of applying `combine` to all merged rows.

    `combine` receives the stored columns plus the `batch` column. It must return the same result
    whether or not part of its input was already combined, as a per-key maximum or sum does.

    Files are sorted by the `located_by` column, or by its hash for a string column. Reading a few
    keys, or many keys in a narrow range, can then skip most of the table using Parquet statistics.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        combine: Combine,
        located_by: str | None = None,
        compact_every: int = 16,
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._columns, self._place = schema.names, None
        if located_by:
            self._place = to_sort_key(schema[located_by])
            schema = StructType([*schema, StructField(SORT_KEY_COLUMN, LongType())])
        self._changes = BatchTable(folder / "changes", schema)
        self._snapshots = BatchTable(folder / "snapshots", schema)
        self._combine = combine
        self._compact_every = compact_every

    def merge(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge `df` into the table and return the batch's rows as stored.

        Batch IDs must be increasing. Merging an already merged batch is a no-op, so retries are
        idempotent even when `combine` is additive.
        """
        snapshot_ids, pending_ids = self._live_batches()
        latest_batch_id = max([*snapshot_ids, *pending_ids], default=-1)
        if batch_id is None:
            batch_id = latest_batch_id + 1
        if batch_id > latest_batch_id:
            pending_ids.append(self._changes.append(self._sorted(df), batch_id))
            if len(pending_ids) % self._compact_every == 0 and self._outweigh(
                pending_ids, snapshot_ids
            ):
                self.compact()
        return self._changes.read([batch_id]).select(*self._columns)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current table contents, optionally filtered to rows matching `keys`.

        The filter is applied to the stored rows, before they are combined.
        """
        snapshot_ids, pending_ids = self._live_batches()
        df = self._changes.read(pending_ids)
        if snapshot_ids:
            df = df.unionByName(self._snapshots.read(snapshot_ids))
        if keys is not None and (snapshot_ids or pending_ids):
            if self._place is not None:
                df = df.filter(build_range_filter(keys.select(self._place)))
            df = lookup(df, keys, keys.columns, "semi")
        return (self._combine(df) if pending_ids else df).select(*self._columns)

    def compact(self) -> None:
        """Write the current contents as a snapshot, which can be read without a shuffle."""
        if pending_ids := self._live_batches()[1]:
            df = (
                self.read()
                if self._place is None
                else self.read().repartitionByRange(self._place)
            )
            self._snapshots.append(self._sorted(df), pending_ids[-1])

    def superseded(self) -> list[str]:
        """Return the folder paths that new readers no longer need, for the owner's retention job to expire."""
        *old_snapshot_ids, current_snapshot_id = self._snapshots.batches() or [-1]
        compacted_ids = [
            batch_id
            for batch_id in self._changes.batches()
            if batch_id <= current_snapshot_id
        ]
        folders = [
            *map(self._snapshots.batch_folder, old_snapshot_ids),
            *map(self._changes.batch_folder, compacted_ids),
        ]
        return [folder.path for folder in folders]

    def _sorted(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._place is None
            else df.withColumn(SORT_KEY_COLUMN, self._place).sortWithinPartitions(
                SORT_KEY_COLUMN
            )
        )

    def _live_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes written since."""
        snapshot_ids = self._snapshots.batches()[-1:]
        last_compacted_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches()
            if batch_id > last_compacted_id
        ]

    def _outweigh(
        self, pending_ids: Sequence[int], snapshot_ids: Sequence[int]
    ) -> bool:
        """Return whether the pending changes are at least half the size of the snapshot.

        Deferring compaction until this threshold keeps the total rewrite cost linear in the data size.
        """
        pending_size = sum(
            self._changes.batch_folder(batch_id).size() for batch_id in pending_ids
        )
        return 2 * pending_size >= sum(
            self._snapshots.batch_folder(batch_id).size() for batch_id in snapshot_ids
        )
