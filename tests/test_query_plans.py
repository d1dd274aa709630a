"""Tests for the physical plans of loads and reports: column pruning, partition pruning and shuffles."""

import re
from datetime import date

import pytest

from ledgerloom import BLOCKS, TRANSACTIONS, DayRange, Dedup, clean, enrich
from ledgerloom.catalog import CATALOG
from ledgerloom.sources.deliveries import RAW_BLOCKS, RAW_TRANSACTIONS
from tests.exports import block, make_source_df
from tests.measuring import rows_read

JANUARY = DayRange(date(2026, 1, 1), date(2026, 1, 31))


@pytest.fixture
def plan(capsys):
    def explain_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def parse_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize("dedup", Dedup)
@pytest.mark.parametrize(
    ("delivery", "spec"), [(RAW_BLOCKS, BLOCKS), (RAW_TRANSACTIONS, TRANSACTIONS)]
)
def test_load_prunes_columns_and_pre_aggregates_before_single_shuffle(
    spark, sample_export, plan, delivery, spec, dedup
):
    plan_text = plan(
        enrich(clean(delivery.read(spark, sample_export), spec, dedup), spec)
    )
    operators = [
        name
        for name in parse_plan_operators(plan_text)
        if name not in ("Project", "AdaptiveSparkPlan")
    ]
    assert operators == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]
    assert parse_scanned_columns(plan_text) == set(spec.source_columns)


def test_date_range_prunes_partitions_and_row_groups(
    spark, sample_export, source, tmp_path, plan
):
    source.land(BLOCKS, make_source_df(spark, RAW_BLOCKS, block()))
    partitioned_df, flat_df = (
        RAW_BLOCKS.read(spark, root)
        for root in (str(tmp_path / "source"), sample_export)
    )
    assert re.search(
        "PartitionFilters: .* >= 2026-01-01",
        plan(partitioned_df.filter(JANUARY.covers("date"))),
    )
    assert "GreaterThanOrEqual(date,2026-01-01)" in plan(
        flat_df.filter(JANUARY.covers("date"))
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("day_completeness", {"date"}),
        ("block_number_gaps", {"number"}),
        ("sender_nonce_audit", {"from_address", "nonce", "hash"}),
        ("arrival_lag_daily", {"date", "block_timestamp", "last_modified"}),
        (
            "top_gas_recipients_daily",
            {"hash", "date", "to_address", "receipt_gas_used"},
        ),
    ],
)
def test_reports_read_only_required_columns(spark, sample_export, plan, job, columns):
    assert parse_scanned_columns(plan(CATALOG[job](spark, sample_export))) == columns


def test_sender_sessions_does_not_rescan_raw_transactions(spark, sample_export, plan):
    assert "raw_transactions" not in plan(
        CATALOG["sender_sessions"](spark, sample_export)
    )


def test_orphan_transactions_scans_once_and_deduplicates_first(
    spark, sample_export, plan
):
    job = CATALOG["orphan_transactions"]
    operators = parse_plan_operators(plan(job(spark, sample_export)))
    assert operators.index("HashAggregate") < operators.index("Scan", 1)
    source_count = RAW_TRANSACTIONS.read(spark, sample_export).count()
    assert (
        rows_read(spark, lambda: job(spark, sample_export).collect())
        < 1.5 * source_count
    )


def test_daily_top_n_applies_window_group_limit_before_shuffle(
    spark, sample_export, plan
):
    operators = " ".join(
        parse_plan_operators(
            plan(CATALOG["top_gas_recipients_daily"](spark, sample_export))
        )
    )
    assert "WindowGroupLimit Exchange" in operators
