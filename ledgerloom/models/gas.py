"""Predict a transaction's actual gas usage, so its cost can be quoted before it is sent."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, percentile_approx

from ledgerloom.models import DEFAULT_SPLIT_TIME
from ledgerloom.operators.joins import lookup
from ledgerloom.session import run_concurrently
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import Folder, freeze, resolve_folder

# Approximate medians have at most 1% rank error and use sketches that support map-side aggregation.
_MEDIAN_ACCURACY = 100


@dataclass(frozen=True)
class GasModel:
    """Predict gas usage from historical medians, which minimise the absolute error of a quote.

    A recipient runs the same code each time, so its median gas usage is the best predictor. Unseen
    recipients fall back to the median fraction of the gas limit used by the transaction's category.
    """

    by_recipient: DataFrame
    by_kind: DataFrame

    @classmethod
    def train(cls, history_df: DataFrame, folder: Folder) -> Self:
        """Train on transactions with positive gas limit and usage, and save the model to a new folder."""
        median = partial(percentile_approx, percentage=0.5, accuracy=_MEDIAN_ACCURACY)
        gas_used = col("receipt_gas_used").cast("double")
        tables = {
            "by_recipient": history_df.groupBy("to_address").agg(
                median(gas_used).alias("usual_gas")
            ),
            "by_kind": history_df.groupBy(_transaction_category()).agg(
                median(gas_used / col("gas")).alias("usual_share")
            ),
        }
        run_concurrently(
            folder.spark,
            (partial((folder / name).write, df) for name, df in tables.items()),
        )
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        def read_table(name: str, schema: str) -> DataFrame:
            return folder.spark.read.schema(schema).parquet((folder / name).path)

        return cls(
            read_table("by_recipient", "to_address string, usual_gas double"),
            read_table("by_kind", "kind string, usual_share double"),
        )

    @staticmethod
    def inputs(ledger: Ledger) -> DataFrame:
        """Return all transactions, with only the columns `score` needs."""
        return ledger.transactions("to_address", "gas", "value")

    def score(self, transactions_df: DataFrame) -> DataFrame:
        """Add `predicted_gas`, capped at `gas`, using only `to_address`, `gas` and `value`."""
        enriched_df = lookup(
            transactions_df.select("*", _transaction_category()),
            self.by_kind,
            "kind",
            "left",
        )
        return lookup(enriched_df, self.by_recipient, "to_address", "left").selectExpr(
            *transactions_df.columns,
            "least(gas, coalesce(usual_gas, gas * usual_share, gas)) AS predicted_gas",
        )


def _transaction_category() -> Column:
    """Categorise by type (creation, payment or call) and log-scale gas limit bucket, each about 25% wide."""
    transaction_type = "CASE WHEN to_address IS NULL THEN 'create' WHEN value > 0 THEN 'pay' ELSE 'call' END"
    return expr(f"concat_ws(' ', {transaction_type}, floor(4 * ln(gas)))").alias("kind")


def gas_used_model(
    spark: SparkSession,
    root: str,
    model_path: str | None = None,
    split_time: datetime = DEFAULT_SPLIT_TIME,
) -> DataFrame:
    """Train on transactions before `split_time`, save the model, and predict gas usage for the rest."""
    valid_df = freeze(
        Ledger(spark, root)
        .transactions(
            "to_address", "gas", "value", "receipt_gas_used", "block_timestamp"
        )
        .filter("gas > 0 AND receipt_gas_used > 0")
    )
    is_train = col("block_timestamp") < int(split_time.timestamp())
    folder = resolve_folder(spark, model_path, "gas-model")
    model = GasModel.train(valid_df.filter(is_train), folder)
    return model.score(valid_df.filter(~is_train)).select(
        "hash", "receipt_gas_used", "predicted_gas"
    )
