"""Base classes and helpers shared by all model types."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.joins import union_all
from gridcast.settings import FOLDS
from gridcast.workspace import run_concurrently, materialise

# Error sums on a held-out fold for one hyperparameter setting, identified by its index.
FOLD_ERRORS_SCHEMA = "setting bigint, fold bigint, absolute double, squared double"


def as_examples(
    df: DataFrame, features: Sequence[str], label: str, *passthrough_cols: str
) -> DataFrame:
    feature_vector = F.array(*features).cast("array<double>").alias("features")
    return df.select(
        *passthrough_cols, feature_vector, F.col(label).cast("double").alias("label")
    )


class Model(ABC):
    """A fitted model. `name` is a human-readable label for the model type."""

    name: str

    @abstractmethod
    def predict(self, rows: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a column with the prediction for each row's `features`."""

    def importances(self) -> list[float] | None:
        """Return feature importances, or None if the model type does not support them."""
        return None

    @abstractmethod
    def save(self, spark: SparkSession, folder: str) -> dict:
        """Write large artifacts to `folder` and return the remaining JSON-serializable state."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, folder: str, state: dict) -> "Model":
        """Restore a model from the artifacts and state produced by `save`."""


class Trainer(ABC):
    """Prepares training data once and reuses it across fits of one model type."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self.spark = rows.sparkSession

    @abstractmethod
    def fit(self, setting, without_fold: int | None = None) -> Model:
        """Fit a model on the training rows, optionally holding out one fold."""

    def without(self, fold: int | None) -> DataFrame:
        return self.rows if fold is None else self.rows.filter(F.col("fold") != fold)

    def fit_folds(self, setting) -> list[Model]:
        """Fit one model per fold, with that fold held out."""
        return run_concurrently(
            self.spark, *(partial(self.fit, setting, k) for k in range(FOLDS))
        )

    def out_of_fold(self, setting, output_col: str = "predicted") -> DataFrame:
        """Return every training row with its out-of-fold prediction."""
        return union_all(
            model.predict(self.rows.filter(F.col("fold") == fold), output_col)
            for fold, model in enumerate(self.fit_folds(setting))
        )

    def fold_errors(self, settings: Sequence) -> DataFrame:
        """Return `FOLD_ERRORS_SCHEMA` rows that sum to the total errors per setting and fold."""
        error = F.col("label") - F.col("predicted")
        return union_all(
            materialise(
                self.out_of_fold(setting)
                .groupBy("fold")
                .agg(
                    F.sum(F.abs(error)).alias("absolute"),
                    F.sum(error * error).alias("squared"),
                )
                .withColumn("setting", F.lit(index))
            )
            for index, setting in enumerate(settings)
        )
