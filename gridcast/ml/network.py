"""A small neural network regressor, which MLlib lacks, trained by parameter averaging.

Rows are hash-partitioned across replicas and as many shards as needed. In each round, every
replica starts from the shared weights and takes a fixed number of Adam steps on its rows of one
shard, then Spark averages the results. The model therefore depends on its hyperparameters and
data, not on the cluster. All hyperparameter sets and folds of a search are trained together, and
only weights ever leave the executors.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridcast.ml.arrays import column, fold_error_row, feature_matrix
from gridcast.ml.base import FOLD_ERRORS_SCHEMA, Model, Trainer
from gridcast.ml.kinds import Network
from gridcast.settings import FOLDS
from gridcast.workspace import materialise

BATCH_ROWS = 200
LEARNING_RATE = 0.003

# Hash partitions vary in size, so on average they hold only this fraction of the rows that a
# replica's steps can cover.
_FILL_FACTOR = 0.8

# Above this many replicas, weights are averaged in two stages rather than by a single task.
MAX_FAN_IN = 256

# Early stopping: training ends once the loss, relative to the label variance, has improved by less
# than TOLERANCE per pass for PATIENCE consecutive cycles through the shards.
TOLERANCE, PATIENCE = 1e-4, 2

_RESULT_SCHEMA = pa.schema(
    {
        "number": pa.int64(),
        "rows": pa.int64(),
        "loss": pa.float64(),
        "passes": pa.int64(),
        "weights": pa.list_(pa.float32()),
    }
)


@dataclass(frozen=True)
class _Candidate:
    """A network being trained. Weights are a flat vector: each layer's matrix, then its bias."""

    setting: Network
    without_fold: int | None
    sizes: list[int]


def _unpack_layers(
    layer_sizes: Sequence[int], weights: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weight matrix and bias as views of the flat weight vector."""
    layers, start = [], 0
    for fan_in, fan_out in pairwise(layer_sizes):
        end = start + fan_in * fan_out
        layers.append(
            (weights[start:end].reshape(fan_in, fan_out), weights[end : end + fan_out])
        )
        start = end + fan_out
    return layers


def _initial_weights(layer_sizes: Sequence[int], seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    layer_weights = [
        rng.uniform(-1, 1, (fan_in + 1) * fan_out) * math.sqrt(2 / (fan_in + fan_out))
        for fan_in, fan_out in pairwise(layer_sizes)
    ]
    return np.concatenate(layer_weights).astype(np.float32)


def _forward(layers, features: np.ndarray) -> list[np.ndarray]:
    """Run a forward pass and return the inputs, each hidden layer's activations and the output."""
    activations = [features]
    for matrix, bias in layers[:-1]:
        activations.append(np.maximum(activations[-1] @ matrix + bias, 0))
    return [*activations, activations[-1] @ layers[-1][0] + layers[-1][1]]


def _predict(
    layer_sizes: Sequence[int], weights: np.ndarray, features: np.ndarray
) -> np.ndarray:
    return _forward(_unpack_layers(layer_sizes, weights), features)[-1][:, 0]


class _Adam:
    """Minibatch Adam optimiser for one network within one task."""

    def __init__(
        self, candidate: _Candidate, weights: np.ndarray, learning_rate: float
    ):
        self.alpha = candidate.setting.alpha
        self.rate = learning_rate
        self.weights = weights.copy()
        self.gradient, self.drift, self.spread = (
            np.zeros_like(self.weights) for _ in range(3)
        )
        self.layers = _unpack_layers(candidate.sizes, self.weights)
        self.slopes = _unpack_layers(candidate.sizes, self.gradient)
        self.steps, self.rows, self.loss = 0, 0, 0.0

    def step(self, features: np.ndarray, targets: np.ndarray) -> None:
        *activations, output = _forward(self.layers, features)
        error = output - targets[:, None]
        self.steps, self.rows = self.steps + 1, self.rows + len(targets)
        self.loss += float(np.sum(error * error))
        for index in reversed(range(len(self.layers))):
            matrix, (matrix_grad, bias_grad) = self.layers[index][0], self.slopes[index]
            matrix_grad[:] = activations[index].T @ error + self.alpha * matrix
            bias_grad[:] = error.sum(axis=0)
            if index:
                error = (error @ matrix.T) * (activations[index] > 0)
        self.gradient /= BATCH_ROWS
        self.drift += 0.1 * (self.gradient - self.drift)
        self.spread += 0.001 * (self.gradient * self.gradient + 1e-16 - self.spread)
        step_size = self.rate * math.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        self.weights -= step_size * self.drift / np.sqrt(self.spread)


def _train_replica(
    candidates: Sequence[_Candidate],
    weights: dict[int, np.ndarray],
    round_index: int,
    max_passes: int,
    rows: pa.Table,
) -> pa.Table:
    """Train one replica for one round, making multiple passes if it has too few rows."""
    features = feature_matrix(rows, np.float32)
    folds = column(rows, "fold")
    targets = column(rows, "target").astype(np.float32)
    key_order = np.argsort(column(rows, "key"))
    results = []
    for index, start_weights in weights.items():
        candidate = candidates[index]
        optimiser = _Adam(
            candidate, start_weights, LEARNING_RATE / math.sqrt(1 + round_index)
        )
        rng = np.random.default_rng([candidate.setting.seed, round_index])
        train_indices = key_order[folds[key_order] != candidate.without_fold]
        minibatches = (
            shuffled[offset : offset + BATCH_ROWS]
            for shuffled in (rng.permutation(train_indices) for _ in range(max_passes))
            for offset in range(0, len(train_indices), BATCH_ROWS)
        )
        for batch_indices in islice(minibatches, candidate.setting.steps):
            optimiser.step(features[batch_indices], targets[batch_indices])
        if optimiser.rows:
            passes = math.ceil(optimiser.rows / len(train_indices))
            results.append(
                (index, optimiser.rows, optimiser.loss, passes, optimiser.weights)
            )
    return pa.Table.from_pylist(
        [dict(zip(_RESULT_SCHEMA.names, row)) for row in results], _RESULT_SCHEMA
    )


def _score_rows(
    candidates: Sequence[_Candidate],
    weights: dict[int, np.ndarray],
    label_std: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = feature_matrix(batch, np.float32)
        folds = column(batch, "fold")
        error_rows = []
        for index, candidate in enumerate(candidates):
            holdout_mask = folds == candidate.without_fold
            predictions = _predict(
                candidate.sizes, weights[index], features[holdout_mask]
            )
            errors = label_std * (column(batch, "target")[holdout_mask] - predictions)
            error_rows.append(
                fold_error_row(index // FOLDS, candidate.without_fold, errors)
            )
        yield pa.RecordBatch.from_pylist(error_rows)


@dataclass(frozen=True)
class NetworkModel(Model):
    """A network fitted to standardised labels. `mean` and `deviation` restore the label scale."""

    sizes: list[int]
    weights: np.ndarray
    mean: float
    deviation: float

    name = "neural_network"

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weight matrix and bias."""
        return _unpack_layers(self.sizes, self.weights.astype(np.float64))

    def predict(self, rows: DataFrame, output: str = "predicted") -> DataFrame:
        layer_sizes = self.sizes
        weights = self.weights.astype(np.float64)

        @F.arrow_udf("double")
        def predict_udf(features: pa.Array) -> pa.Array:
            inputs = feature_matrix(pa.table({"features": features}))
            return pa.array(_predict(layer_sizes, weights, inputs))

        return rows.withColumn(
            output, self.mean + self.deviation * predict_udf("features")
        )

    def save(self, spark: SparkSession, folder: str) -> dict:
        return {**vars(self), "weights": self.weights.tolist()}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict) -> "NetworkModel":
        return cls(**{**state, "weights": np.array(state["weights"], np.float32)})


def _aggregate_results(results: DataFrame, *keys: str) -> DataFrame:
    weighted_mean = Summarizer.mean(
        array_to_vector(F.col("weights")), F.col("rows").cast("double")
    )
    return results.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("loss").alias("loss"),
        F.max("passes").alias("passes"),
        vector_to_array(weighted_mean, "float32").alias("weights"),
    )


def _average_replicas(results: DataFrame, replicas: int) -> DataFrame:
    if replicas > MAX_FAN_IN:
        branch = F.spark_partition_id() % math.ceil(math.sqrt(replicas))
        results = _aggregate_results(
            results.withColumn("branch", branch), "number", "branch"
        )
    return _aggregate_results(results, "number")


class NetworkTrainer(Trainer):
    def __init__(self, rows: DataFrame):
        super().__init__(rows)
        self._count, self._mean, label_std, self._inputs = rows.agg(
            F.count("*"),
            F.avg("label"),
            F.stddev_pop("label"),
            F.max(F.size("features")),
        ).first()
        if not self._count:
            raise ValueError("There are no training rows to fit")
        self._deviation = label_std or 1.0
        self._standardised = rows.select(
            F.col("features").cast("array<float>"),
            ((F.col("label") - self._mean) / self._deviation).alias("target"),
            "fold",
            F.xxhash64(*rows.columns).alias("key"),
        )

    def _turns(self, replicas: int, steps: int) -> tuple[DataFrame, int]:
        """Assign each row a shard (`turn`) and `replica`; return the rows and the shard count.

        The rows are materialised in sorted order so that each shard can be read on its own.
        """
        num_shards = math.ceil(
            self._count / (replicas * steps * BATCH_ROWS * _FILL_FACTOR)
        )
        bucket = F.pmod("key", F.lit(num_shards * replicas))
        shard_cols = {
            "turn": F.floor(bucket / replicas),
            "replica": (bucket % replicas).cast("int"),
        }
        return (
            materialise(
                self._standardised.withColumns(shard_cols).orderBy("turn", "replica")
            ),
            num_shards,
        )

    def _train(self, candidates: Sequence[_Candidate]) -> dict[int, np.ndarray]:
        """Train all candidates together and return their final weights by candidate index."""
        schedules = {(c.setting.replicas, c.setting.steps) for c in candidates}
        if len(schedules) > 1:
            raise ValueError(
                "Networks that train together need the same replicas and steps"
            )
        ((replicas, steps),) = schedules
        sharded_df, num_shards = self._turns(replicas, steps)
        weights = {
            i: _initial_weights(c.sizes, c.setting.seed)
            for i, c in enumerate(candidates)
        }
        passes_left = {
            i: candidate.setting.max_passes for i, candidate in enumerate(candidates)
        }
        best_loss = defaultdict(lambda: math.inf)
        stalled_cycles = defaultdict(int)

        def run_round(round_index: int, active: list[int]) -> pa.Table:
            weights_bc = self.spark.sparkContext.broadcast(
                {i: weights[i] for i in active}
            )
            max_passes = min(passes_left[i] for i in active)
            results_df = (
                sharded_df.where(F.col("turn") == round_index % num_shards)
                .repartitionById(replicas, "replica")
                .groupBy("replica")
                .applyInArrow(
                    lambda rows: _train_replica(
                        candidates, weights_bc.value, round_index, max_passes, rows
                    ),
                    from_arrow_schema(_RESULT_SCHEMA),
                )
            )
            try:
                return _average_replicas(results_df, replicas).toArrow()
            finally:
                weights_bc.destroy()

        for first_round in count(0, num_shards):
            active = [
                i
                for i in weights
                if stalled_cycles[i] < PATIENCE and passes_left[i] > 0
            ]
            if not active:
                return weights
            loss, row_counts, passes = np.zeros((3, len(candidates)))
            for round_index in range(first_round, first_round + num_shards):
                result = run_round(round_index, active)
                trained = column(result, "number")
                weights.update(zip(trained.tolist(), column(result, "weights")))
                loss[trained] += column(result, "loss")
                row_counts[trained] += column(result, "rows")
                passes[trained] = np.maximum(passes[trained], column(result, "passes"))
            for i in active:
                mean_loss = loss[i] / max(1, row_counts[i])
                improved = mean_loss < best_loss[i] - TOLERANCE * passes[i]
                best_loss[i] = min(mean_loss, best_loss[i])
                stalled_cycles[i] = 0 if improved else stalled_cycles[i] + 1
                passes_left[i] -= int(passes[i])

    def _candidate(self, setting: Network, without_fold: int | None) -> _Candidate:
        return _Candidate(setting, without_fold, setting.layer_sizes(self._inputs))

    def fit(self, setting: Network, without_fold: int | None = None) -> NetworkModel:
        candidate = self._candidate(setting, without_fold)
        weights = self._train([candidate])[0]
        return NetworkModel(candidate.sizes, weights, self._mean, self._deviation)

    def fold_errors(self, settings: Sequence[Network]) -> DataFrame:
        candidates = [
            self._candidate(params, fold)
            for params in settings
            for fold in range(FOLDS)
        ]
        weights_bc = self.spark.sparkContext.broadcast(self._train(candidates))
        label_std = self._deviation
        return self._standardised.mapInArrow(
            lambda batches: _score_rows(
                candidates, weights_bc.value, label_std, batches
            ),
            FOLD_ERRORS_SCHEMA,
        )
