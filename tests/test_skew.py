"""Tests for skew-handling operators: correctness at band boundaries and distribution across tasks."""

import random
from itertools import accumulate, pairwise
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, lead, lit, row_number, shiftright

from ledgerloom.analytics import fees
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordered import (
    AT_HOME,
    BAND,
    OFFSET,
    with_balanced_bands,
    find_missing_ranges,
    with_overlapping_bands,
    with_neighbours,
)
from ledgerloom.operators.quantiles import quantiles_by_histogram, quantiles_by_sorting
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.sql_definitions import load_sql_definitions
from tests.comparing import assert_same_table, query_export, rows

LOWEST, HIGHEST = -(2**63), 2**63 - 1


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_triggers_aqe_skew_join_unlike_plain_join(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    dimension_df = spark.range(30_000).groupBy(expr("id % 20000 AS key")).count()

    def collect_with_plan(joined_df):
        summary_df = joined_df.groupBy("key").agg(*map(F.max, joined_df.columns[1:]))
        return (
            sorted(summary_df.collect()),
            summary_df._jdf.queryExecution().executedPlan().toString(),
        )

    actual, lookup_plan = collect_with_plan(lookup(fact_df, dimension_df, "key", how))
    expected, plain_plan = collect_with_plan(fact_df.join(dimension_df, "key", how))
    assert actual == expected
    assert "skew=true" in lookup_plan
    assert "skew=true" not in plain_plan


def test_overlapping_bands_cover_exact_window_frame(spark):
    positions = [
        *random.Random(1).sample(range(-60, 60), 70),
        LOWEST,
        LOWEST + 2,
        HIGHEST,
    ]
    banded_df = with_overlapping_bands(
        create_dataframe(spark, zip(positions), "p bigint"), "p", 3, 8, 3
    )
    range_window = Window.partitionBy(BAND).orderBy(OFFSET).rangeBetween(-8, 3)
    counts_df = banded_df.withColumn("near", count("*").over(range_window)).filter(
        AT_HOME
    )
    expected = [
        (p, sum(p - 8 <= q <= p + 3 for q in positions)) for p in sorted(positions)
    ]
    assert rows(counts_df, "p", "near") == expected
    with pytest.raises(ValueError, match="one band"):
        with_overlapping_bands(banded_df, "p", 3, look_back=9)


def test_with_neighbours_matches_lag_and_lead_across_sparse_bands(spark):
    rng = random.Random(2)
    values = [
        (key, t, rng.randint(0, 3))
        for key in "ab"
        for t in rng.sample(range(-300, 300), 60)
    ]
    df = create_dataframe(
        spark, [*values, ("alone", 5, 1)], "key string, t bigint, v int"
    )
    key_window = Window.partitionBy("key").orderBy("t")
    expected_df = df.select(
        "*", *(f.over(key_window) for f in (row_number(), lag("v"), lead("v")))
    )
    banded_df = df.withColumn(BAND, shiftright("t", 4))
    assert rows(with_neighbours(banded_df, ["key"], ["t"], "v")) == rows(expected_df)


def test_balanced_bands_split_hot_key_with_tied_timestamps(spark, scratch, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tied_df = spark.range(4000).selectExpr("'hot' AS key", "0 AS time", "id")
    banded_df = with_balanced_bands(tied_df, tied_df.columns, scratch)
    assert max(rows(banded_df.groupBy(BAND).count(), "count")) < (1000,)
    ranked_df = with_neighbours(banded_df, ["key"], ["time", "id"], "id")
    expected = [(n, n + 1, n - 1 if n else None) for n in range(4000)]
    assert rows(ranked_df, "id", "position", "previous") == expected


def test_missing_ranges_are_found_at_every_level(spark):
    boundaries = [
        sign * 2**bits for sign in (1, -1) for bits in (0, 16, 17, 32, 48, 62)
    ]
    numbers = sorted(
        {
            LOWEST,
            HIGHEST,
            *(boundary + offset for boundary in boundaries for offset in (-1, 0, 3)),
        }
    )
    df = create_dataframe(spark, zip([*numbers, *numbers, None]), "n bigint")
    expected = [
        (low + 1, high - 1) for low, high in pairwise(numbers) if high > low + 1
    ]
    assert rows(find_missing_ranges(df, "n")) == expected


@pytest.mark.parametrize("quantiles", [quantiles_by_histogram, quantiles_by_sorting])
def test_weighted_quantiles_match_full_sort(spark, quantiles):
    rng = random.Random(3)
    groups = {
        "spread": [
            (rng.randint(-(10**9), 10**9), rng.randint(1, 9)) for _ in range(400)
        ],
        "one band": [
            (2**60 + rng.randint(0, 50), rng.randint(1, 9)) for _ in range(200)
        ],
        "on the line": [(value, 1) for value in range(-5, 5)],
        "extremes": [(LOWEST, HIGHEST), (0, 1), (HIGHEST, HIGHEST)],
        "single": [(7, 3)],
    }
    percentiles = {f"p{percent}": percent for percent in (1, 10, 50, 99, 100)}

    def compute_expected_quantile(weighted_values, percent):
        values, weights = zip(*sorted(weighted_values), strict=True)
        cumulative_weights = zip(values, accumulate(weights), strict=True)
        return next(
            value
            for value, weight in cumulative_weights
            if weight * 100 >= percent * sum(weights)
        )

    values = [
        (key, *pair)
        for key, weighted_values in groups.items()
        for pair in weighted_values
    ]
    df = create_dataframe(spark, values, "key string, v bigint, w bigint")
    actual_df = quantiles(df, ["key"], "v", "w", percentiles, {"n": lit(1)})
    assert rows(actual_df) == sorted(
        (
            key,
            len(weighted_values),
            *(
                compute_expected_quantile(weighted_values, p)
                for p in percentiles.values()
            ),
        )
        for key, weighted_values in groups.items()
    )


def test_blocks_over_sort_threshold_get_same_percentiles(
    spark, hostile_export, monkeypatch
):
    monkeypatch.setattr(fees, "_MAX_SORTED_ROWS", 6)
    expected = query_export(
        hostile_export, load_sql_definitions()["block_tip_percentiles"]
    )
    assert_same_table(fees.block_tip_percentiles(spark, hostile_export), expected)


def test_skewed_partition_is_written_by_multiple_tasks(
    spark, warehouse, configure, tmp_path
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"})
    df = spark.range(2_000_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 100) AS day", "id"
    )
    warehouse.replace_days(df, "T", "day")
    skewed_count, *other_counts = (
        len(list(tmp_path.glob(f"warehouse/T/day={day}/*.parquet")))
        for day in range(100)
    )
    assert skewed_count >= 4 > median(other_counts)
