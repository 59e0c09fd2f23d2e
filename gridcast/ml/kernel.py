"""Support-vector regression with a Gaussian (RBF) kernel, which MLlib does not provide.

The kernel is approximated by random Fourier features (Rahimi and Recht, 2007), which makes the
model linear and of fixed size. The loss is minimised by iteratively reweighted least squares: each
pass sums one weighted Gram matrix over all partitions and never increases the loss.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.ml.arrays import column, feature_matrix
from gridcast.ml.base import Model, Trainer
from gridcast.ml.kinds import Kernel

# Lower bound on a row's distance from the epsilon-tube boundary, which caps its sample weight.
_MIN_DISTANCE = 1e-3

# Small enough for a chunk's design matrix to stay in the CPU cache.
_ROWS_PER_CHUNK = 1000


def _random_fourier_features(
    setting: Kernel, features: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a row slice and its design matrix for each chunk of rows.

    The matrix has an intercept column, then features whose inner products approximate the kernel.
    Sine and cosine come from the tangent half-angle formulas, twice as fast as computing both.
    """
    rng = np.random.default_rng(setting.seed)
    num_frequencies = setting.features // 2
    gamma = setting.gamma or 1 / features.shape[1]
    amplitude = 1 / math.sqrt(num_frequencies)
    half_frequencies = (
        rng.normal(0, math.sqrt(2 * gamma), (features.shape[1], num_frequencies)).T / 2
    )
    for start in range(0, len(features), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        tangents = np.tan(half_frequencies @ features[chunk].T)
        design = np.ones((1 + 2 * num_frequencies, tangents.shape[1]))
        cosines = design[1 : 1 + num_frequencies]
        sines = design[1 + num_frequencies :]
        cosines += np.square(tangents, out=sines)
        np.divide(2 * amplitude, cosines, out=cosines)
        np.multiply(tangents, cosines, out=sines)
        cosines -= amplitude
        yield chunk, design.T


@dataclass(frozen=True)
class KernelModel(Model):
    setting: Kernel
    weights: list[float]

    name = "kernel_regression"

    def predict(self, rows: DataFrame, output: str = "predicted") -> DataFrame:
        setting = self.setting
        weights = np.array(self.weights)

        @F.arrow_udf("double")
        def predict_batch(features: pa.Array) -> pa.Array:
            chunks = _random_fourier_features(
                setting, feature_matrix(pa.table({"features": features}))
            )
            return pa.array(np.concatenate([design @ weights for _, design in chunks]))

        # Round away floating-point noise that depends on a row's position in its batch.
        return rows.withColumn(output, F.round(predict_batch("features"), 9))

    def save(self, spark: SparkSession, folder: str) -> dict:
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict) -> "KernelModel":
        return cls(Kernel(**state["setting"]), state["weights"])


def _normal_equations(
    setting: Kernel, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's partial normal equations, with the right-hand side as the last column.

    Up to a constant, the loss is the residual's mean distance from the two epsilon-tube bounds.
    Each distance is majorised by the quadratic that is tangent to it at the current weights.
    """
    equations = np.zeros((len(weights), len(weights) + 1))
    for batch in batches:
        tube_bounds = column(batch, "label") + np.array(
            [[-setting.epsilon], [setting.epsilon]]
        )
        for chunk, design in _random_fourier_features(setting, feature_matrix(batch)):
            sample_weights = 0.5 / np.maximum(
                np.abs(tube_bounds[:, chunk] - design @ weights), _MIN_DISTANCE
            )
            equations[:, -1] += design.T @ (sample_weights * tube_bounds[:, chunk]).sum(
                axis=0
            )
            design *= np.sqrt(sample_weights.sum(axis=0))[:, None]
            equations[:, :-1] += design.T @ design
    yield pa.record_batch(
        {"row": np.arange(len(equations)), "features": list(equations)}
    )


class KernelTrainer(Trainer):
    def fit(self, setting: Kernel, without_fold: int | None = None) -> KernelModel:
        train_df = self.without(without_fold).select("features", "label")
        if (mean_label := train_df.agg(F.avg("label")).first()[0]) is None:
            raise ValueError("There are no training rows to fit")
        weights = np.append(mean_label, np.zeros(setting.features // 2 * 2))
        penalty = np.diag(np.arange(len(weights)) > 0) / setting.cost
        vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("features"))))
        for _ in range(setting.passes):
            partials_df = train_df.mapInArrow(
                partial(_normal_equations, setting, weights),
                "row bigint, features array<double>",
            )
            totals = (
                partials_df.groupBy("row")
                .agg(vector_sum.alias("features"))
                .toArrow()
                .sort_by("row")
            )
            equations = feature_matrix(totals)
            weights = np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1])
        return KernelModel(setting, weights.tolist())
