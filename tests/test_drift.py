"""Tests for day-over-day column drift detection."""

from datetime import date

import pytest

from ledgerloom.quality.drift import compute_daily_drift
from ledgerloom.sources.deliveries import RAW_TRANSACTIONS
from tests.comparing import rows
from tests.exports import make_source_df, transaction


def test_flags_unit_change_and_null_spike_but_not_market_move(spark):
    def make_daily_transactions(day, gas_price, **overrides):
        return [
            transaction(n, date=f"2026-01-{day:02}", gas_price=gas_price, **overrides)
            for n in range(4)
        ]

    records = [
        *make_daily_transactions(1, 10**10),
        *make_daily_transactions(2, 10**11),
        *make_daily_transactions(3, 100),
        *make_daily_transactions(3, 100, gas=None),
        *make_daily_transactions(11, 0),
    ]
    drift_df = compute_daily_drift(
        make_source_df(spark, RAW_TRANSACTIONS, *records), ["gas", "gas_price"]
    )
    flagged_df = drift_df.filter("drifted != ''")
    assert rows(
        flagged_df, "partition_date", "column_name", "drifted", "null_share"
    ) == [
        (date(2026, 1, 3), "gas", "null_share", 0.5),
        (date(2026, 1, 3), "gas_price", "magnitude", 0.0),
    ]
    assert rows(flagged_df, "magnitude", "usual_magnitude")[0] == pytest.approx(
        (2, 10.5)
    )
    no_baseline_df = (
        drift_df.filter("usual_null_share IS NULL").select("partition_date").distinct()
    )
    assert rows(no_baseline_df) == [(date(2026, 1, 1),), (date(2026, 1, 11),)]
