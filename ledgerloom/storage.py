"""Helpers for Hadoop-compatible file systems and for materializing intermediate results.

Intermediate results are Parquet tables under `spark.checkpoint.dir`. Unlike cached blocks, they
survive executor loss and give the planner accurate size statistics for choosing join strategies.
"""

import tempfile
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession

# File systems where a rename is a metadata-only operation. On an object store it copies the data.
_FAST_RENAME_SCHEMES = ("file", "hdfs")

# Ledger data is mostly random hex, which Snappy can't compress; zstd halves it at the same speed.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def holds(self, pattern: str) -> bool:
        """Return whether any direct child of the folder matches a glob pattern."""
        fs, path = (self / pattern)._resolve()
        return bool(fs.globStatus(path))

    def first_file_has(self, columns: Iterable[str]) -> bool:
        """Return whether the first data file is Parquet and contains all `columns` (case-sensitive)."""
        fs, pattern = (self / "[^_.]*")._resolve()
        files = fs.globStatus(pattern)
        reader_class = "org.apache.parquet.hadoop.ParquetFileReader"
        if not files:
            return False
        try:
            footer = getattr(self.spark._jvm, reader_class).readFooter(
                fs.getConf(), files[0]
            )
        except Py4JJavaError:
            return False
        return all(map(footer.getFileMetaData().getSchema().containsField, columns))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def write(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Write `df` as Parquet to this folder, which must not already exist."""
        df.write.options(**PARQUET_OPTIONS).parquet(self.path, partitionBy=partition_by)

    def moves_cheaply_to(self, target: "Folder") -> bool:
        """Return whether files can be moved to `target` without copying data."""
        source_uri, target_uri = (
            folder._resolve()[0].getUri() for folder in (self, target)
        )
        return (
            source_uri.equals(target_uri)
            and source_uri.getScheme() in _FAST_RENAME_SCHEMES
        )

    def publish_as(self, target: "Folder") -> None:
        """Rename this folder to `target`, which must not already exist."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(f"cannot publish {self.path} as {target.path}")

    def retire(self, archive_dir: "Folder") -> None:
        """Move this folder, if it exists, into `archive_dir`. Retention is left to the owner."""
        if self.exists():
            archive_dir.create()
            self.publish_as(
                archive_dir / f"{self.path.rpartition('/')[2]}-{uuid.uuid4().hex}"
            )

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class Staged(NamedTuple):
    """A materialized DataFrame. `folder` is set if its Parquet files contain exactly these rows."""

    rows: DataFrame
    folder: Folder | None = None

    def narrowed(self, columns: list[str]) -> "Staged":
        """Project to `columns`. If any column is dropped, the files can't be published directly."""
        return (
            self
            if set(columns) == set(self.rows.columns)
            else Staged(self.rows.select(*columns))
        )

    def moves_cheaply_to(self, target: Folder) -> bool:
        return self.folder is not None and self.folder.moves_cheaply_to(target)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder shared by all executors. It must be configured unless running locally."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return Folder(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return Folder(spark, sc.getCheckpointDir())


def new_temp_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path in the shared folder."""
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def resolve_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return the folder at `path`, defaulting to a unique path in the shared folder."""
    return Folder(spark, path) if path else new_temp_folder(spark, prefix)


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance for a write partitioned by `column`: few files per value, more for skewed values."""
    return df.hint("rebalance", column)


def freeze(df: DataFrame) -> DataFrame:
    """Materialize `df` and return a DataFrame that reads the stored result.

    As with a checkpoint, the files are not cleaned up. Use `ScratchDir` for results with a known lifetime.
    """
    folder = new_temp_folder(df.sparkSession, "frozen")
    folder.write(df)
    return _read_staged(df, folder).rows


class ScratchDir:
    """A temporary directory for intermediate results, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = new_temp_folder(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        fs, path = self._folder._resolve()
        fs.delete(path, True)

    def folder(self) -> Folder:
        """Return a unique path inside the scratch directory."""
        return self._folder / uuid.uuid4().hex

    def freeze(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `df`. The returned DataFrame is readable until the `with` block exits.

        Filters on the `partition_by` column benefit from partition pruning. Unless `df` went through
        `repartition_for_write` on that column, one file is written per task and partition value.
        """
        return self.stage(df, partition_by).rows

    def stage(self, df: DataFrame, partition_by: str | None = None) -> Staged:
        """Like `freeze`, but also return the folder so that its files can be published directly."""
        folder = self.folder()
        folder.write(df, partition_by)
        return _read_staged(df, folder)

    def stage_apart(self, df: DataFrame, condition: Column) -> tuple[Staged, Staged]:
        """Stage rows matching `condition` separately from the rest, in one pass without a shuffle."""
        folder = self.folder()
        folder.write(
            df.withColumn("met", condition.eqNullSafe(True)), partition_by="met"
        )
        matched_dir = folder / "met=true"
        unmatched_dir = folder / "met=false"
        matched_dir.create()
        unmatched_dir.create()
        return _read_staged(df, matched_dir), _read_staged(df, unmatched_dir)


def _read_staged(source_df: DataFrame, folder: Folder) -> Staged:
    return Staged(
        folder.spark.read.schema(source_df.schema).parquet(folder.path), folder
    )
