"""Deduplicate and cluster rows for a partitioned write in a single shuffle."""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from ledgerloom.functions.amounts import total
from ledgerloom.functions.hex_text import pack_hex_columns, unpack_hex_columns
from ledgerloom.sources.literals import create_dataframe

_TASK_COLUMN = "_task"
_NUM_HASH_SLOTS = 64
_ROWS_PER_TASK = 250_000
_LEAST_BYTES_PER_TASK = 16 * 2**20
# Fraction of a task that duplicates of one row may fill before they are deduplicated ahead of the shuffle.
_SKEW_THRESHOLD = 0.25


class PartitionSize(NamedTuple):
    """A value's hash, its rows, how many tasks they fill, and whether a crowd of copies is among them."""

    key: int
    rows: int
    tasks: float
    crowded: bool


type Sizes = Mapping[str | None, PartitionSize]
type Clustering = Callable[[DataFrame, str], DataFrame]


def measure_partition_sizes(rows: DataFrame, column: str) -> Sizes:
    """Measure each partition of a low-cardinality column, such as the date, keyed by its value as a string.

    Each partition's rows are hashed into slots. Duplicates share a slot, so an oversized slot indicates skew.
    """
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in _string_columns(rows)),
        lit(8 * len(rows.columns)),
    )
    task_fraction = greatest(
        row_bytes / _bytes_per_task(rows.sparkSession), lit(1 / _ROWS_PER_TASK)
    )
    slot = pmod(xxhash64(*rows.columns), lit(_NUM_HASH_SLOTS))
    slots_df = rows.groupBy(column, slot).agg(
        count("*").alias("_rows"), total(task_fraction).alias("_tasks")
    )
    is_skewed = F.max("_tasks") > total("_tasks") / _NUM_HASH_SLOTS + _SKEW_THRESHOLD
    grouped = slots_df.groupBy(col(column).cast("string"), xxhash64(column))
    return {
        value: PartitionSize(*stats)
        for value, *stats in grouped.agg(
            total("_rows"), total("_tasks"), is_skewed
        ).collect()
    }


def distinct_clustered_by(
    rows: DataFrame, column: str, sizes: Sizes | None = None
) -> DataFrame:
    """Deduplicate rows and cluster them by `column`, allocating tasks in proportion to partition size.

    Calls `measure_partition_sizes` eagerly unless `sizes` is given. If duplicates would overload
    a task, they are removed before repartitioning.
    """
    if sizes is None:
        sizes = measure_partition_sizes(rows, column)
    string_cols = [name for name in _string_columns(rows) if name != column]
    return unpack_hex_columns(
        _repartition_by_size(pack_hex_columns(rows, string_cols), column, sizes)
        .distinct()
        .drop(_TASK_COLUMN),
        string_cols,
    )


def distinct_sorted_by(rows: DataFrame, column: str, sizes: Sizes) -> DataFrame:
    """Like `distinct_clustered_by`, but uses less memory and CPU and shuffles strings unpacked.

    Deduplication reuses the sort by `column` that a partitioned write already requires, whereas
    `distinct` would also hold each task's rows in two hash tables.
    """
    repartitioned_df = _repartition_by_size(rows, column, sizes)
    dedup_window = Window.partitionBy(
        column, *(name for name in repartitioned_df.columns if name != column)
    ).orderBy(column)
    # Adding 0 normalises -0.0 to 0.0, matching `distinct`.
    normalised_floats = {
        name: (col(name) + 0).cast(dtype)
        for name, dtype in rows.dtypes
        if dtype in ("float", "double")
    }
    numbered_df = repartitioned_df.withColumns(normalised_floats).withColumn(
        "_copy", row_number().over(dedup_window)
    )
    return numbered_df.filter("_copy = 1").select(*rows.columns)


def _repartition_by_size(rows: DataFrame, column: str, sizes: Sizes) -> DataFrame:
    """Repartition evenly by assigning each value of `column` a contiguous task range proportional to its size.

    A row's hash sets its position in that range, so duplicates are co-located. Range partitioning
    would give a similar layout, but evaluates the input a second time to sample its bounds.
    """
    if any(size.crowded for size in sizes.values()):
        rows = rows.distinct()
    spark = rows.sparkSession
    estimated_tasks = sum(size.tasks for size in sizes.values())
    num_tasks = max(spark.sparkContext.defaultParallelism, math.ceil(estimated_tasks))
    task_ranges, start = {}, 0.0
    for value in sorted(sizes, key=str):
        key = sizes[value].key
        length = sizes[value].tasks / estimated_tasks * num_tasks
        # Values with colliding hashes share a range, so the join never duplicates a row.
        task_ranges[key] = key, start, length
        start += length
    task_ranges_df = create_dataframe(
        spark, task_ranges.values(), "_key bigint, _start double, _length double"
    )
    joined_df = rows.join(
        broadcast(task_ranges_df), xxhash64(column) == col("_key"), "left"
    )
    hash_fraction = xxhash64(*rows.columns) / 2.0**64 + 0.5
    task_id = zeroifnull(col("_start") + col("_length") * hash_fraction).cast("int")
    return joined_df.select(*rows.columns, task_id.alias(_TASK_COLUMN)).repartitionById(
        num_tasks, _TASK_COLUMN
    )


def _string_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def _bytes_per_task(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size, with a lower bound to avoid small files."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    advisory_bytes = java_utils.byteStringAsBytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    return max(advisory_bytes, _LEAST_BYTES_PER_TASK)
