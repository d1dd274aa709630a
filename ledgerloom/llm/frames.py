"""DataFrame and column helpers shared by the corpus operators."""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    pmod,
    sha2,
    transform,
    unhex,
    xxhash64,
)

# A row of ids and digests takes up to 200 bytes in a hash table, so a broadcast stays below 100 MB.
BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if there are at most `BROADCAST_ROWS`.

    `df` should have only a few bounded-width columns. Broadcasting avoids shuffling the document text on
    the other side of the join. Larger inputs fall back to a regular join, with the same result.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 digest, as binary."""
    return unhex(sha2(text, 256).substr(1, 32))


def num_partitions_for(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold `total_size`, with a minimum of one."""
    return max(1, math.ceil(total_size / partition_size))


def hash_bucket(num_buckets: int | Column, *keys: Column | str) -> Column:
    """Hash the keys to a zero-based bucket index."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `body`.

    A named column isn't enough: the optimizer may inline its expression at every reference, and
    inside a higher-order array function it would then be evaluated once per element.
    """
    return transform(array(value), lambda x: body(x))[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large array from a single JSON literal, since `lit` makes one JVM call per element."""
    return from_json(
        lit(json.dumps(list(values), separators=(",", ":"))), f"array<{element_type}>"
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files when each action ends instead of waiting for garbage collection."""
    return _override_conf(spark, {_SHUFFLE_CLEANUP_KEY: "true"})


def adaptive_broadcast_only(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the broadcast threshold only to AQE runtime statistics, never to static size estimates.

    Estimates are based on compressed file sizes and count an exploded array as one row. They can be a
    hundred times too low, in which case an oversized join side is collected into a single process.
    """
    threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_KEY, None) or spark.conf.get(
        _BROADCAST_THRESHOLD_KEY
    )
    return _override_conf(
        spark, {_BROADCAST_THRESHOLD_KEY: "-1", _AQE_BROADCAST_THRESHOLD_KEY: threshold}
    )


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
