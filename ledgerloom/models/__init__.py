"""Models of transactions, fees and senders. All training and scoring runs on the cluster."""

from datetime import UTC, datetime

# Train/test cutoff: backtests train on data before this time and predict on the rest.
DEFAULT_SPLIT_TIME = datetime(2026, 1, 26, tzinfo=UTC)
