"""Tests for deduplicating and clustering by day in a single shuffle."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from ledgerloom import TRANSACTIONS, DayRange
from ledgerloom.operators import clustering
from ledgerloom.plans.upkeep import repair_partitions
from ledgerloom.sources.deliveries import RAW_TRANSACTIONS
from tests.comparing import rows
from tests.exports import generate_transactions, write_export
from tests.measuring import measure_disk_bytes, rows_read

CLUSTERING_FUNCTIONS = [clustering.distinct_clustered_by, clustering.distinct_sorted_by]


@pytest.mark.parametrize(
    ("key", "amount"),
    [("id % 3000", "0"), ("NULL", "id"), ("IF(id < 3000, 0, id)", "0")],
    ids=["even keys", "one key", "a crowd of copies"],
)
def test_skewed_day_is_deduplicated_and_split_across_tasks(
    spark, monkeypatch, key, amount
):
    monkeypatch.setattr(clustering, "_ROWS_PER_TASK", 500)
    input_df = spark.range(6000).selectExpr(
        "IF(id % 10 = 0, id % 3, 0) AS day", f"string({key}) AS k", f"{amount} AS v"
    )
    result_df = clustering.distinct_clustered_by(input_df, "day")
    assert rows(result_df) == rows(input_df.distinct())
    rows_per_file = rows(
        result_df.withColumn("task", spark_partition_id())
        .groupBy("task", "day")
        .count(),
        "count",
    )
    assert max(rows_per_file) < (1000,)
    assert len(rows_per_file) <= result_df.rdd.getNumPartitions() + 2


@pytest.mark.parametrize("cluster", CLUSTERING_FUNCTIONS)
@pytest.mark.parametrize("count", [0, 2000])
@pytest.mark.parametrize("measured", ["true", "day = '2026-01-01'", "false"])
def test_edge_case_rows_match_distinct_even_with_incomplete_size_stats(
    spark, cluster, count, measured
):
    input_df = spark.range(count).selectExpr(
        "array('2026-01-01', 'None', NULL)[id % 3] AS day",
        "array('0xab', '0xAB', ' 0xab', '0xa', '0x', '', NULL)[id % 7] AS k",
        "double(array('0.0', '-0.0', 'NaN', '-Infinity', NULL)[id % 5]) AS v",
    )
    result_df = cluster(
        input_df,
        "day",
        clustering.measure_partition_sizes(input_df.filter(measured), "day"),
    )
    assert repr(rows(result_df)) == repr(rows(input_df.distinct()))


def test_input_is_scanned_once_for_sizing_and_once_for_shuffling(spark, scratch):
    input_df = scratch.freeze(
        spark.range(6000).selectExpr("id % 5 AS day", "string(id) AS k")
    )
    assert (
        rows_read(
            spark, lambda: clustering.distinct_clustered_by(input_df, "day").collect()
        )
        == 2 * 6000
    )


def test_wide_rows_are_split_across_more_tasks(spark, monkeypatch, configure):
    monkeypatch.setattr(clustering, "_LEAST_BYTES_PER_TASK", 0)
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    input_df = spark.range(4000).selectExpr(
        "id % 2 AS day", "rpad(id, IF(id % 2 = 0, 2000, 10), 'x') AS k"
    )
    by_task = clustering.distinct_clustered_by(input_df, "day").groupBy(
        spark_partition_id()
    )
    assert max(rows(by_task.agg(F.sum(length("k")).alias("bytes")), "bytes")) < (
        160_000,
    )


def test_partition_repair_shuffles_full_rows_only_once(spark, warehouse, tmp_path):
    raw_df = RAW_TRANSACTIONS.read(
        spark,
        write_export(
            tmp_path, raw_transactions=generate_transactions(20_000, addresses=2000)
        ),
    )
    assert (
        measure_disk_bytes(
            spark,
            lambda: repair_partitions(raw_df, TRANSACTIONS, DayRange(), warehouse),
        )
        / 20_000
        < 400
    )
