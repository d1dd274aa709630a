"""Predict a transaction's failure probability from features available before execution."""

import math
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, pmod, xxhash64

from ledgerloom.models import DEFAULT_SPLIT_TIME
from ledgerloom.models.linear import LinearScore
from ledgerloom.operators.joins import lookup
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import Folder, ScratchDir, freeze, resolve_folder

_NUM_FOLDS = 5
_PLAIN_TRANSFER_GAS = 21_000

# Additive statistics over each recipient's historical transactions.
_RECIPIENT_AGGREGATES = {
    "calls": "count(*)",
    "failures": "count_if(failed)",
    "measured": "count_if(NOT failed AND receipt_gas_used > 0)",
    "log_gas_needed": "coalesce(sum(IF(failed, NULL, ln(receipt_gas_used))), 0)",
}

# Features that are null because of missing data are imputed as 0.
_FEATURES = {
    "recipient_log_odds": "ln((failures + 0.25) / (calls - failures + 5))",
    "plain_transfer": f"gas <= {_PLAIN_TRANSFER_GAS}",
    "creates_contract": "to_address IS NULL",
    "moves_value": "value > 0",
    "log_gas": f"ln(gas / {_PLAIN_TRANSFER_GAS})",
    "tight_gas": (
        f"gas > {_PLAIN_TRANSFER_GAS} AND ln(gas) - try_divide(log_gas_needed, measured) < ln(1.25)"
    ),
}


@dataclass(frozen=True)
class FailureModel:
    """Logistic regression on the recipient's historical statistics and the transaction's gas limit."""

    records: DataFrame
    log_odds: LinearScore

    @classmethod
    def train(
        cls, history_df: DataFrame, folder: Folder, max_examples: int = 10_000_000
    ) -> Self:
        """Train on transactions with a `failed` column, and save the model to a new folder.

        Each example uses out-of-fold recipient statistics to prevent target leakage, which would make
        the regression overfit to recipients with few transactions. The statistics cover the full
        history; the regression is fitted on a hash-based sample of up to roughly `max_examples` rows.
        """
        history_df = history_df.withColumn("fold", pmod(xxhash64("hash"), _NUM_FOLDS))
        aggregates = (
            expr(sql).alias(name) for name, sql in _RECIPIENT_AGGREGATES.items()
        )
        with ScratchDir(folder.spark) as scratch:
            fold_stats_df = scratch.freeze(
                history_df.groupBy("to_address", "fold").agg(*aggregates)
            )
            recipient_stats_df = fold_stats_df.groupBy("to_address").agg(
                *(F.sum(n).alias(n) for n in _RECIPIENT_AGGREGATES)
            )
            (folder / "records").write(recipient_stats_df)

            recipient_window = Window.partitionBy("to_address")
            out_of_fold_df = fold_stats_df.withColumns(
                {
                    n: F.sum(n).over(recipient_window) - col(n)
                    for n in _RECIPIENT_AGGREGATES
                }
            )
            num_calls, num_failures = (
                fold_stats_df.selectExpr("sum(calls)", "sum(failures)")
                .fillna(0)
                .first()
            )
            if 0 < num_failures < num_calls:
                sample_df = history_df.filter(
                    pmod(xxhash64("fold", "hash"), lit(num_calls)) < max_examples
                )
                examples_df = _with_features(
                    lookup(sample_df, out_of_fold_df, ["to_address", "fold"], "left")
                )
                log_odds = _fit_log_odds(examples_df, scratch)
            else:
                log_odds = LinearScore(
                    math.log((num_failures + 1) / (num_calls - num_failures + 1))
                )
        log_odds.save(folder / "log_odds")
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        recipient_stats_df = folder.spark.read.parquet((folder / "records").path)
        return cls(recipient_stats_df, LinearScore.load(folder / "log_odds"))

    @staticmethod
    def inputs(ledger: Ledger) -> DataFrame:
        """Return all transactions, with only the columns `score` needs."""
        return ledger.transactions("to_address", "gas", "value")

    def score(self, transactions_df: DataFrame) -> DataFrame:
        """Add `failure_probability`, using only `to_address`, `gas` and `value`."""
        features_df = _with_features(
            lookup(transactions_df, self.records, "to_address", "left")
        )
        probability = 1 / (1 + exp(-self.log_odds.column()))
        return features_df.select(
            *transactions_df.columns, probability.alias("failure_probability")
        )


def _with_features(df: DataFrame) -> DataFrame:
    features = {
        name: expr(f"coalesce(double({sql}), 0)") for name, sql in _FEATURES.items()
    }
    return df.fillna(0, list(_RECIPIENT_AGGREGATES)).withColumns(features)


def _fit_log_odds(examples_df: DataFrame, scratch: ScratchDir) -> LinearScore:
    train_df = scratch.freeze(
        examples_df.select(*_FEATURES, col("failed").cast("double").alias("label"))
    )
    return LinearScore.fit(
        LogisticRegression(regParam=1e-3, tol=1e-3), train_df, list(_FEATURES)
    )


def transaction_failure_model(
    spark: SparkSession,
    root: str,
    model_path: str | None = None,
    split_time: datetime = DEFAULT_SPLIT_TIME,
) -> DataFrame:
    """Train on transactions before `split_time`, save the model, and score the remaining transactions."""
    columns = (
        "to_address",
        "gas",
        "value",
        "receipt_gas_used",
        "receipt_status",
        "block_timestamp",
    )
    labelled_df = freeze(
        Ledger(spark, root)
        .transactions(*columns)
        .filter("receipt_status IN (0, 1)")
        .withColumn("failed", col("receipt_status") == 0)
    )
    is_train = col("block_timestamp") < int(split_time.timestamp())
    folder = resolve_folder(spark, model_path, "failure-model")
    model = FailureModel.train(labelled_df.filter(is_train), folder)
    return model.score(labelled_df.filter(~is_train)).select(
        "hash", "failed", "failure_probability"
    )
