"""An append-only Parquet table with atomic writes of numbered batches."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.sources.literals import create_empty_dataframe
from ledgerloom.storage import Folder, Staged

BATCH_COLUMN = "batch"


class BatchTable:
    """A plain Parquet table partitioned by `batch`. Supports one writer at a time.

    Each batch is written to a hidden directory and then renamed, so a failed job exposes no partial
    data and a retry skips a batch that is already committed. Like Spark's streaming checkpoints,
    this requires a file system with atomic renames.
    """

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        prefix = f"{BATCH_COLUMN}="
        names = self.folder.names()
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def batch_folder(self, batch: int) -> Folder:
        return self.folder / f"{BATCH_COLUMN}={batch}"

    def append(self, df: DataFrame, batch: int | None = None) -> int:
        """Write `df` as a batch unless it already exists, and return its ID (by default the next one)."""
        if batch is None:
            batch = max(self.batches(), default=0) + 1
        if not self.batch_folder(batch).exists():
            staging_folder = self.folder / f"_attempt-{uuid.uuid4().hex}"
            staging_folder.write(df.to(self.schema))
            staging_folder.publish_as(self.batch_folder(batch))
        return batch

    def publish(self, staged: Staged, batch: int) -> None:
        """Like `append`, but move the staged files when possible to avoid rewriting them."""
        if not staged.moves_cheaply_to(self.folder):
            self.append(staged.rows, batch)
        elif not self.batch_folder(batch).exists():
            self.folder.create()
            staged.folder.publish_as(self.batch_folder(batch))

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (by default all committed so far), including the `batch` column."""
        selected_batches = self.batches() if batch_ids is None else batch_ids
        paths = [self.batch_folder(batch).path for batch in selected_batches]
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        spark = self.folder.spark
        if not paths:
            return create_empty_dataframe(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
