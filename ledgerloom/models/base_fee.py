"""Forecast a block's base fee from its parent block."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, log

from ledgerloom.models import DEFAULT_SPLIT_TIME
from ledgerloom.models.linear import LinearScore
from ledgerloom.operators.joins import lookup
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import Folder, freeze, resolve_folder

# Fullness outside [0, 1) means a block at its gas limit or bad export data, and carries little signal.
_FEATURES = {
    "fullness": "IF(parent_fullness >= 0 AND parent_fullness < 1, parent_fullness, 0D)",
    "fullness_unknown": "IF(parent_fullness >= 0 AND parent_fullness < 1, 0D, 1D)",
}


def with_parents(blocks_df: DataFrame) -> DataFrame:
    """Add `parent_base_fee` and `parent_fullness`, keeping only blocks whose parent has a positive base fee."""
    parents_df = blocks_df.filter("base_fee_per_gas > 0").selectExpr(
        "hash AS parent_hash",
        "base_fee_per_gas AS parent_base_fee",
        "try_divide(gas_used, gas_limit) AS parent_fullness",
    )
    return lookup(blocks_df, parents_df, "parent_hash")


@dataclass(frozen=True)
class BaseFeeModel:
    """Linear regression of the log change in base fee on the parent block's gas utilisation."""

    log_step: LinearScore

    @classmethod
    def train(cls, history_df: DataFrame, folder: Folder) -> Self:
        """Train on `with_parents` rows that have a base fee, and save the model to a new folder.

        The Huber loss keeps rare fee spikes from dominating the fit. If the history is empty, the model
        forecasts no change.
        """
        log_fee_change = log(col("base_fee_per_gas") / col("parent_base_fee"))
        log_step = LinearScore()
        if not history_df.isEmpty():
            examples_df = _with_features(history_df).withColumn("label", log_fee_change)
            estimator = LinearRegression(loss="huber", tol=1e-4)
            log_step = LinearScore.fit(estimator, examples_df, list(_FEATURES))
        log_step.save(folder)
        return cls(log_step)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(LinearScore.load(folder))

    @staticmethod
    def inputs(ledger: Ledger) -> DataFrame:
        """Return all blocks that `score` can forecast."""
        columns = (
            "parent_hash",
            "timestamp",
            "base_fee_per_gas",
            "gas_used",
            "gas_limit",
        )
        return with_parents(ledger.blocks(*columns))

    def score(self, blocks_df: DataFrame) -> DataFrame:
        """Add `predicted_base_fee`, using only `parent_base_fee` and `parent_fullness`."""
        forecast = col("parent_base_fee") * exp(self.log_step.column())
        return _with_features(blocks_df).select(
            *blocks_df.columns, forecast.alias("predicted_base_fee")
        )


def _with_features(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.withColumns({name: expr(sql) for name, sql in _FEATURES.items()})


def base_fee_forecast(
    spark: SparkSession,
    root: str,
    model_path: str | None = None,
    split_time: datetime = DEFAULT_SPLIT_TIME,
) -> DataFrame:
    """Train on blocks before `split_time`, save the model, and forecast the base fee of the remaining blocks."""
    blocks_df = freeze(
        BaseFeeModel.inputs(Ledger(spark, root)).filter("base_fee_per_gas > 0")
    )
    is_train = col("timestamp") < int(split_time.timestamp())
    folder = resolve_folder(spark, model_path, "base-fee-model")
    forecasts_df = BaseFeeModel.train(blocks_df.filter(is_train), folder).score(
        blocks_df.filter(~is_train)
    )
    return forecasts_df.select(
        "hash", "base_fee_per_gas", "parent_base_fee", "predicted_base_fee"
    )
