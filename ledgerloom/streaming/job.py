"""Shared streaming job infrastructure: source reads, checkpointing and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import ClassVar

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.rows import row_digest
from ledgerloom.sources.deliveries import SourceTable
from ledgerloom.storage import Folder

# State that is never evicted outgrows the heap, so use RocksDB unless the session sets a provider.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SESSION_CONF_LOCK = Lock()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how far apart they arrive.

    The state holds a 32-byte digest per row, and each micro-batch looks up only its own rows.
    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so a heavily
    duplicated row would skew one task. Duplicates are therefore first dropped within each Arrow batch.
    """

    @pandas_udf("boolean")
    def is_first_in_batch(digests: pd.Series) -> pd.Series:
        return ~digests.duplicated()

    return (
        stream_df.withColumn("_digest", row_digest(stream_df.schema))
        .where(is_first_in_batch.asNondeterministic()("_digest"))
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


class StreamJob(ABC):
    """Base class for jobs that stream files from a source root into tables under `home`.

    After a restart, Spark replays the last micro-batch with the same batch ID. `store` writes only
    to idempotent sinks that skip already committed batch IDs, so no row is lost or duplicated.
    """

    has_large_state: ClassVar[bool] = False

    def __init__(self, home: Folder, *sources: SourceTable):
        self.home = home
        self.feeds = sources
        self.spark = home.spark

    def transform(self, *stream_dfs: DataFrame) -> DataFrame:
        """Apply the streaming transformations to one DataFrame per source. Defaults to a pass-through."""
        (stream_df,) = stream_dfs
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of `transform`.

        Evaluating `batch_df` is what updates the stream's state. A stateful job must therefore
        materialize it first, exactly once, even when retrying a batch that is already committed.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self,
        source_root: str,
        trigger_interval: str | None = None,
        max_bytes_per_batch: int = 64 << 30,
    ) -> StreamingQuery:
        """Resume from the checkpoint and run until caught up, or indefinitely with `trigger_interval`.

        `max_bytes_per_batch` splits a backlog into micro-batches; no files are skipped.
        """
        stream_dfs = [
            source.read_stream(self.spark, source_root, max_bytes_per_batch)
            for source in self.feeds
        ]
        writer = (
            self.transform(*stream_dfs)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", (self.home / "progress").path)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        defaults = {
            "spark.sql.shuffle.partitions": str(_get_state_partition_count(self.spark))
        }
        with _temporary_conf_defaults(
            self.spark, defaults | (_ROCKSDB_STATE_CONF if self.has_large_state else {})
        ):
            return writer.start()

    def catch_up(self, source_root: str) -> DataFrame:
        """Process the files that have arrived since the last run, stop, and return `result`."""
        self.start(source_root).awaitTermination()
        return self.result()


def _get_state_partition_count(spark: SparkSession) -> int:
    """Use one state partition per core, since each state store costs a commit per micro-batch.

    The count is fixed for the lifetime of a checkpoint and a cluster may still be scaling up, so
    outside local mode it is never lower than Spark's default.
    """
    sc = spark.sparkContext
    return max(sc.defaultParallelism, 1 if sc.master.startswith("local") else 200)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset configs, locking so one query at a time copies them at start."""
    with _SESSION_CONF_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
