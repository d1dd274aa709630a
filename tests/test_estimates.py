"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from ledgerloom import DayRange
from ledgerloom.sketches.estimates import (
    SenderSketches,
    approx_active_senders,
    approx_gas_price_quantiles,
    approx_heavy_recipients,
)
from tests.comparing import query_export, rows


def write_generated_export(spark, tmp_path, num_rows: int, *column_exprs: str) -> str:
    generated_df = spark.range(num_rows, numPartitions=6).selectExpr(*column_exprs)
    generated_df.write.parquet(str(tmp_path / "raw_transactions.parquet"))
    return str(tmp_path)


def test_active_sender_estimates_are_within_five_percent(spark, any_export):
    sql = """
        SELECT try_cast(date AS DATE) AS day, list(DISTINCT trim(from_address, ' ')) AS senders
        FROM raw_transactions WHERE from_address IS NOT NULL AND day::VARCHAR = date GROUP BY day
    """
    senders_by_day = dict(rows(query_export(any_export, sql)))
    actual = rows(approx_active_senders(spark, any_export))
    assert [day for day, *_ in actual] == sorted(senders_by_day)
    for day, daily_estimate, weekly_estimate in actual:
        weekly_senders = {
            s
            for other_day, senders in senders_by_day.items()
            if 0 <= (day - other_day).days < 7
            for s in senders
        }
        assert daily_estimate == pytest.approx(
            len(senders_by_day[day]), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_senders), rel=0.05, abs=2)


def test_stored_sketches_estimate_arbitrary_date_range(spark, warehouse):
    transactions_df = spark.range(600_000).selectExpr(
        "concat('2026-01-0', id % 3 + 1) AS date",
        "string(id div 3 + id % 3 * 50000) AS from_address",
    )
    SenderSketches(warehouse).update(transactions_df)
    estimate_df = SenderSketches(warehouse).estimate(
        DayRange(date(2026, 1, 2), date(2026, 1, 9))
    )
    assert estimate_df.first().senders == pytest.approx(250_000, rel=0.03)


def assert_ranks_are_close(spark, export: str) -> None:
    prices_by_group = defaultdict(list)
    priced_df = spark.read.parquet(f"{export}/raw_transactions.parquet").filter(
        "gas_price IS NOT NULL"
    )
    for day, transaction_type, price in rows(
        priced_df, "date", "transaction_type", "gas_price"
    ):
        prices_by_group[day, transaction_type].append(price)
    actual = rows(approx_gas_price_quantiles(spark, export))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(prices) for key, prices in prices_by_group.items()
    }
    for day, transaction_type, n, *estimates in actual:
        prices = prices_by_group[day, transaction_type]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in prices
            assert bisect_left(prices, estimate) <= (quantile + 0.005) * n + 1
            assert bisect_right(prices, estimate) >= (quantile - 0.005) * n - 1


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, any_export):
    assert_ranks_are_close(spark, any_export)


def test_price_quantiles_preserve_64_bit_precision_in_large_group(spark, tmp_path):
    column_exprs = (
        "'any' AS date",
        "bigint(NULL) AS transaction_type",
        "xxhash64(id) AS gas_price",
    )
    assert_ranks_are_close(
        spark, write_generated_export(spark, tmp_path, 200_000, *column_exprs)
    )


def test_heavy_recipients_at_threshold_are_found_regardless_of_partitioning(
    spark, tmp_path
):
    recipient_expr = """
        CASE WHEN id % 200 = 0 THEN 'scattered' WHEN id <= 1005 THEN 'first'
             WHEN id >= 198995 THEN 'last' WHEN id % 300 = 1 THEN 'light' ELSE string(id)
        END AS to_address
    """
    result_df = approx_heavy_recipients(
        spark, write_generated_export(spark, tmp_path, 200_000, recipient_expr)
    )
    assert rows(result_df) == [
        (name, 1000, 200_000) for name in ("first", "last", "scattered")
    ]
