"""Least squares regression from Gram matrices, aggregated for all folds in one pass.

Using the minimum-norm solution of the normal equations prevents constant and duplicate features
from failing the fit, or from getting large offsetting coefficients that would distort importances.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.ml.arrays import column, feature_matrix
from gridcast.ml.base import Model, Trainer
from gridcast.settings import FOLDS

# Relative tolerance below which variances and singular values are treated as rounding noise.
_NOISE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel(Model):
    intercept: float
    coefficients: list[float]

    name = "linear_regression"

    def predict(self, rows: DataFrame, output: str = "predicted") -> DataFrame:
        terms = [
            f"{weight!r}D * features[{i}]" for i, weight in enumerate(self.coefficients)
        ]
        return rows.withColumn(
            output, F.expr(" + ".join([f"{self.intercept!r}D", *terms]))
        )

    def importances(self) -> list[float]:
        return [abs(weight) for weight in self.coefficients]

    def save(self, spark: SparkSession, folder: str) -> dict:
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict) -> "LinearModel":
        return cls(**state)


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    gram_by_fold: dict[int, np.ndarray] = {}
    for batch in batches:
        labels = column(batch, "label")
        folds = column(batch, "fold")
        augmented = np.column_stack(
            [np.ones(len(batch)), feature_matrix(batch), labels]
        )
        for fold in np.unique(folds).tolist():
            fold_rows = augmented[folds == fold]
            gram_by_fold[fold] = gram_by_fold.get(fold, 0) + fold_rows.T @ fold_rows
    for fold, gram in gram_by_fold.items():
        yield pa.record_batch({"fold": [fold], "products": [gram.ravel()]})


class LinearTrainer(Trainer):
    def __init__(self, rows: DataFrame):
        super().__init__(rows)
        gram_entries = (
            rows.select("features", "label", "fold")
            .mapInArrow(_compute_gram_matrices, "fold bigint, products array<double>")
            .select("fold", F.posexplode("products").alias("cell", "product"))
            .groupBy("fold", "cell")
            .agg(F.sum("product").alias("product"))
            .toArrow()
            .sort_by([("fold", "ascending"), ("cell", "ascending")])
        )
        folds = column(gram_entries, "fold")
        products = column(gram_entries, "product")
        self._products = {
            fold: products[folds == fold] for fold in np.unique(folds).tolist()
        }

    def fit(self, setting=None, without_fold: int | None = None) -> LinearModel:
        train_grams = [
            products
            for fold, products in self._products.items()
            if fold != without_fold
        ]
        if not train_grams:
            raise ValueError("There are no training rows to fit")
        gram = np.sum(train_grams, axis=0)
        moments = gram.reshape(round(len(gram) ** 0.5), -1) / gram[0]
        means = moments[0, 1:]
        covariance = moments[1:, 1:] - np.outer(means, means)

        variances = np.diag(covariance)[:-1]
        has_variance = variances > _NOISE_TOLERANCE * np.diag(moments)[1:-1]
        scale = np.where(
            has_variance, 1 / np.sqrt(np.where(has_variance, variances, 1)), 0
        )
        correlation = covariance[:-1, :-1] * np.outer(scale, scale)
        weights = (
            scale
            * np.linalg.lstsq(
                correlation, scale * covariance[:-1, -1], _NOISE_TOLERANCE
            )[0]
        )
        return LinearModel(float(means[-1] - weights @ means[:-1]), weights.tolist())

    def out_of_fold(self, setting=None, output: str = "predicted") -> DataFrame:
        """Compute out-of-fold predictions in one scan by looking up coefficients by fold."""
        models = [self.fit(setting, fold) for fold in range(FOLDS)]
        intercept, *weights = (
            f"array({', '.join(f'{value!r}D' for value in fold_values)})[fold]"
            for fold_values in zip(
                *([model.intercept, *model.coefficients] for model in models)
            )
        )
        terms = [f"{weight} * features[{i}]" for i, weight in enumerate(weights)]
        cv_df = self.rows.filter(F.col("fold").between(0, FOLDS - 1))
        return cv_df.withColumn(output, F.expr(" + ".join([intercept, *terms])))
