"""Linear models as plain coefficients, scored with native column expressions and saved as one row."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ledgerloom.sources.literals import create_dataframe
from ledgerloom.storage import Folder

_MODEL_SCHEMA = "intercept double, weights map<string,double>"


@dataclass(frozen=True)
class LinearScore:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        training_df: DataFrame,
        feature_cols: Sequence[str],
    ) -> Self:
        """Fit the estimator on a DataFrame containing the feature columns and a `label` column."""
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        model = estimator.fit(assembler.transform(training_df))
        weights = zip(feature_cols, map(float, model.coefficients), strict=True)
        return cls(model.intercept, dict(weights))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(
            *folder.spark.read.schema(_MODEL_SCHEMA).parquet(folder.path).first()
        )

    def save(self, folder: Folder) -> None:
        row = (self.intercept, list(self.weights.items()))
        create_dataframe(folder.spark, [row], _MODEL_SCHEMA).write.parquet(folder.path)

    def column(self) -> Column:
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))
