"""Fitted tree ensembles, stored as DataFrames so they need not fit in one process's memory."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.ml.arrays import column, feature_matrix
from gridcast.ml.base import Model
from gridcast.ml.histograms import NODE_TYPES, Tree
from gridcast.workspace import materialise


def binned(table: pa.Table, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Return the bin indices of the `features` column, with shape (features, rows)."""
    return np.array(
        list(map(np.searchsorted, edges, feature_matrix(table).T)), np.uint8
    )


def _broadcast_trees(trees_df: DataFrame) -> Broadcast:
    """Broadcast the serialised node arrays of each tree, in training order."""
    arrays = (
        trees_df.toArrow().sort_by("number").select(Tree._fields).to_pydict().values()
    )
    return trees_df.sparkSession.sparkContext.broadcast(list(zip(*arrays)))


@dataclass(frozen=True)
class TreeEnsemble(Model):
    """An additive model: `base` plus the sum of tree predictions on features binned by `edges`.

    The trees are divided into `parts` groups, each small enough to broadcast. Scoring takes one
    pass per part and requires no shuffle.
    """

    name: str
    base: float
    edges: list[list[float]]
    parts: int
    trees: DataFrame

    def _part_sum(self, part: int) -> Column:
        trees_bc = _broadcast_trees(self.trees.filter(F.col("part") == part))
        edges = self.edges

        @F.arrow_udf("double")
        def sum_tree_predictions(features: pa.Array) -> pa.Array:
            bins = binned(pa.table({"features": features}), edges)
            trees = (
                Tree(*map(np.frombuffer, buffers, NODE_TYPES))
                for buffers in trees_bc.value
            )
            return pa.array(sum(tree.predict(bins) for tree in trees))

        return sum_tree_predictions("features")

    def predict(self, rows: DataFrame, output: str = "predicted") -> DataFrame:
        rows = rows.withColumn(output, self.base + self._part_sum(0))
        for part in range(1, self.parts):
            rows = materialise(rows).withColumn(
                output, F.col(output) + self._part_sum(part)
            )
        return rows

    def importances(self) -> list[float]:
        gain_sums = (F.sum(F.get("gains", i)) for i in range(len(self.edges)))
        gains = self.trees.agg(*gain_sums).first()
        return [gain / (sum(gains) or 1) for gain in gains]

    def staged_errors(self, examples: DataFrame) -> list[float]:
        """Return the mean squared error of the base prediction and after each boosting round."""
        trees_bc = _broadcast_trees(self.trees)
        base = self.base
        edges = self.edges

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trees = [
                Tree(*map(np.frombuffer, buffers, NODE_TYPES))
                for buffers in trees_bc.value
            ]
            sums, count = np.zeros(len(trees) + 1), 0
            for batch in batches:
                bins = binned(batch, edges)
                residuals = column(batch, "label") - base
                sums[0] += np.square(residuals).sum()
                for stage, tree in enumerate(trees, 1):
                    residuals -= tree.predict(bins)
                    sums[stage] += np.square(residuals).sum()
                count += len(batch)
            stages = np.arange(len(sums))
            yield pa.record_batch(
                {"stage": stages, "sum": sums, "n": np.full_like(stages, count)}
            )

        mse_df = (
            examples.select("features", "label")
            .mapInArrow(sum_squared_errors, "stage bigint, sum double, n bigint")
            .groupBy("stage")
            .agg(F.try_divide(F.sum("sum"), F.sum("n")))
        )
        return [mse for _, mse in sorted(mse_df.collect())]

    def save(self, spark: SparkSession, folder: str) -> dict:
        self.trees.write.parquet(f"{folder}/trees")
        return {
            "name": self.name,
            "base": self.base,
            "edges": self.edges,
            "parts": self.parts,
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict) -> "TreeEnsemble":
        return cls(**state, trees=spark.read.parquet(f"{folder}/trees"))
