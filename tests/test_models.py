"""Tests for model accuracy on held-out data, label leakage and robustness."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.models import DEFAULT_SPLIT_TIME
from ledgerloom.models.base_fee import BaseFeeModel, base_fee_forecast, with_parents
from ledgerloom.models.failure import FailureModel, transaction_failure_model
from ledgerloom.models.gas import GasModel, gas_used_model
from ledgerloom.models.senders import sender_segments, transaction_anomaly_scores
from ledgerloom.sources.ledger import Ledger
from tests.comparing import assert_same_table, query_export, rows
from tests.exports import block, transaction, write_export

SPLIT_TIMESTAMP = int(DEFAULT_SPLIT_TIME.timestamp())
MERGED_TRANSACTIONS_SQL = """(
    SELECT trim(hash, ' ') AS hash, max(trim(from_address, ' ')) AS from_address,
           max(trim(to_address, ' ')) AS to_address, max(COLUMNS('value|gas|status|block_timestamp'))
    FROM raw_transactions WHERE hash IS NOT NULL GROUP BY 1
)"""


def query_hashes(export: str, condition: str) -> list[tuple]:
    return rows(
        query_export(
            export, f"SELECT hash FROM {MERGED_TRANSACTIONS_SQL} WHERE {condition}"
        )
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_failure_model_has_high_auc_and_is_calibrated(spark, data_dir, folder, size):
    export = str(data_dir / size)
    result_df = transaction_failure_model(spark, export, folder.path)
    scored = result_df.toPandas()
    ranks = scored.failure_probability.rank()
    failure_count = scored.failed.sum()
    roc_auc = (ranks[scored.failed].mean() - (failure_count + 1) / 2) / (
        len(scored) - failure_count
    )
    assert roc_auc > 0.8
    assert scored.failure_probability.mean() == pytest.approx(
        scored.failed.mean(), rel=0.3
    )

    unlabeled_df = Ledger(spark, export).transactions("to_address", "gas", "value")
    rescored_df = (
        FailureModel.load(folder).score(unlabeled_df).join(result_df, "hash", "semi")
    )
    assert_same_table(
        rescored_df.select("hash", "failure_probability"), result_df.drop("failed")
    )


def test_gas_model_beats_median_baseline(spark, sample_export, folder):
    result_df = gas_used_model(spark, sample_export, folder.path)
    scored = result_df.toPandas()
    sql = f"SELECT median(receipt_gas_used) FROM {MERGED_TRANSACTIONS_SQL} WHERE block_timestamp < {SPLIT_TIMESTAMP}"
    [(median,)] = rows(query_export(sample_export, sql))
    mean_abs_error = (scored.predicted_gas - scored.receipt_gas_used).abs().mean()
    assert mean_abs_error < 0.3 * (scored.receipt_gas_used - median).abs().mean()

    unlabeled_df = Ledger(spark, sample_export).transactions(
        "to_address", "gas", "value"
    )
    rescored_df = (
        GasModel.load(folder).score(unlabeled_df).join(result_df, "hash", "semi")
    )
    assert_same_table(
        rescored_df.select("hash", "predicted_gas"), result_df.drop("receipt_gas_used")
    )


def test_base_fee_forecast_beats_parent_fee_baseline(spark, sample_export, folder):
    result_df = base_fee_forecast(spark, sample_export, folder.path)
    scored = result_df.toPandas()
    median_abs_error = (
        (scored.predicted_base_fee - scored.base_fee_per_gas).abs().median()
    )
    assert (
        median_abs_error
        < 0.75 * (scored.parent_base_fee - scored.base_fee_per_gas).abs().median()
    )

    block_columns = ("parent_hash", "base_fee_per_gas", "gas_used", "gas_limit")
    unlabeled_df = with_parents(
        Ledger(spark, sample_export).blocks(*block_columns)
    ).drop(*block_columns)
    rescored_df = (
        BaseFeeModel.load(folder).score(unlabeled_df).join(result_df, "hash", "semi")
    )
    columns = ("hash", "predicted_base_fee")
    assert_same_table(rescored_df.select(*columns), result_df.select(*columns))


@pytest.mark.parametrize("model", [transaction_failure_model, gas_used_model])
def test_receipt_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path, model):
    export = str(data_dir / "sf0.001")
    before_df = model(spark, export)
    scored_hashes = {hash_ for (hash_,) in rows(before_df, "hash")}
    raw_rows = pq.read_table(f"{export}/raw_transactions.parquet").to_pylist()
    for row in raw_rows:
        if (row["hash"] or "").strip(" ") in scored_hashes:
            row |= {
                "receipt_status": 0,
                "receipt_gas_used": 7,
                "receipt_contract_address": "0xc",
            }
    after_df = model(spark, write_export(tmp_path, raw_transactions=raw_rows))
    columns = ("hash", before_df.columns[-1])
    assert_same_table(after_df.select(*columns), before_df.select(*columns))


def test_edge_case_rows_get_predictions_within_bounds(spark, hostile_export):
    holdout_filter = f"block_timestamp >= {SPLIT_TIMESTAMP}"
    failures_df = transaction_failure_model(spark, hostile_export)
    failures_df = failures_df.where("failure_probability BETWEEN 0 AND 1")
    assert rows(failures_df, "hash") == query_hashes(
        hostile_export, f"{holdout_filter} AND receipt_status IN (0, 1)"
    )

    predicted_gas = dict(
        rows(gas_used_model(spark, hostile_export), "hash", "predicted_gas")
    )
    sql = f"SELECT hash, gas FROM {MERGED_TRANSACTIONS_SQL} WHERE {holdout_filter} AND gas > 0 AND receipt_gas_used > 0"
    gas_limits = dict(rows(query_export(hostile_export, sql)))
    assert predicted_gas.keys() == gas_limits.keys()
    assert all(
        0 <= predicted_gas[hash_] <= float(gas) for hash_, gas in gas_limits.items()
    )

    forecasts = rows(base_fee_forecast(spark, hostile_export), "predicted_base_fee")
    assert forecasts and all(0 < fee < math.inf for (fee,) in forecasts)


@pytest.mark.parametrize("history", [0, 1, 3], ids=["none", "one row", "all alike"])
def test_models_handle_minimal_training_data(spark, tmp_path, history):
    blocks = [
        *map(block, range(history + 1)),
        block(history + 1, timestamp=SPLIT_TIMESTAMP),
    ]
    txs = [
        *map(transaction, range(history)),
        transaction("new", block_timestamp=SPLIT_TIMESTAMP, to_address=None),
    ]
    export = write_export(tmp_path, raw_blocks=blocks, raw_transactions=txs)
    assert (
        0 < transaction_failure_model(spark, export).first().failure_probability <= 0.5
    )
    assert 0 < gas_used_model(spark, export).first().predicted_gas <= 50_000
    assert base_fee_forecast(spark, export).first().predicted_base_fee == pytest.approx(
        21
    )


def test_sender_segments_converge_with_low_inertia(spark, any_export):
    result_df = sender_segments(spark, any_export)
    sql = f"""
        SELECT from_address, count(*) AS transactions, count(DISTINCT to_address) AS recipients,
               coalesce(sum(value) FILTER (isfinite(value) AND value > 0), 0) AS value_sent
        FROM {MERGED_TRANSACTIONS_SQL} WHERE from_address IS NOT NULL GROUP BY from_address
    """
    assert_same_table(result_df.drop("segment"), query_export(any_export, sql))
    senders = result_df.toPandas()
    if senders.empty:
        return
    features = np.log1p(
        senders[["transactions", "recipients", "value_sent"]] / [1, 1, 1e18]
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(senders.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert set(centroids.index) <= set(range(8))
    assert (
        centroids.index[squared_distances.argmin(axis=1)] == senders.segment
    ).mean() > 0.97
    assert squared_distances.min(axis=1).sum() < 0.2 * (features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("senders", [1, 5])
def test_identical_senders_share_a_segment(spark, tmp_path, senders):
    txs = [transaction(n, from_address=f"0x{n}") for n in range(senders)]
    segments = rows(
        sender_segments(spark, write_export(tmp_path, raw_transactions=txs)), "segment"
    )
    assert segments == segments[:1] * senders


def test_outliers_get_highest_anomaly_scores(spark, tmp_path):
    rng = random.Random(1)

    def make_typical_tx(name, sender, price_level=100, **overrides):
        defaults = {
            "from_address": f"0x{sender}",
            "value": 10.0 ** (14 + sender) * rng.uniform(0.8, 1.2),
            "gas": rng.randint(45_000, 55_000),
            "gas_price": int(price_level * rng.uniform(0.9, 1.1)),
        }
        return transaction(name, **defaults | overrides)

    txs = [make_typical_tx(n, n % 6) for n in range(600)]
    txs += [
        make_typical_tx(f"spike{n}", n % 6, 50_000, date="2026-01-02")
        for n in range(30)
    ]
    txs += [make_typical_tx(f"call{n}", 0, value=0.0) for n in range(10)]
    txs += [
        make_typical_tx("-refund", 4, gas_price=-1),
        make_typical_tx("-rich", 0, value=1e19),
        make_typical_tx("-nan", 1, value=math.nan),
        make_typical_tx("-gas", 2, gas=5_000_000),
        make_typical_tx("-price", 3, gas_price=50_000),
        transaction("-blank", from_address=None, value=None, gas=None, gas_price=None),
    ]
    scores_df = transaction_anomaly_scores(
        spark, write_export(tmp_path, raw_transactions=txs)
    )
    assert rows(scores_df.where("anomaly_score > 5"), "hash", "main_reason") == [
        ("0xt-gas", "gas"),
        ("0xt-nan", "value"),
        ("0xt-price", "price"),
        ("0xt-refund", "price"),
        ("0xt-rich", "value"),
    ]
    assert rows(
        scores_df.where("hash = '0xt-blank'"), "anomaly_score", "main_reason"
    ) == [(0.0, None)]


def test_every_transaction_gets_a_finite_anomaly_score(spark, any_export):
    scores_df = transaction_anomaly_scores(spark, any_export).where(
        "anomaly_score BETWEEN 0 AND 1e9"
    )
    assert rows(scores_df, "hash") == query_hashes(any_export, "true")
