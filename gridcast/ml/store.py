"""Versioned model persistence for all model types, and an averaging ensemble."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numbers import sum_columns
from gridcast.ml.base import Model
from gridcast.ml.kernel import KernelModel
from gridcast.ml.levelwise import TreeEnsemble
from gridcast.ml.linear import LinearModel
from gridcast.ml.mllib import MLlibModel
from gridcast.ml.network import NetworkModel
from gridcast.sources import filesystem
from gridcast.sources.registry import Registry, Version
from gridcast.workspace import run_concurrently, materialise


@dataclass(frozen=True)
class AverageModel(Model):
    """An ensemble that returns the unweighted mean of its members' predictions."""

    members: list[Model]

    name = "ensemble"

    def predict(self, rows: DataFrame, output: str = "predicted") -> DataFrame:
        prediction_cols = [f"_vote_{index}" for index in range(len(self.members))]
        for member, col_name in zip(self.members, prediction_cols):
            rows = materialise(member.predict(rows, col_name))
        mean = sum_columns([F.col(col_name) for col_name in prediction_cols]) / len(
            prediction_cols
        )
        return rows.withColumn(output, mean).drop(*prediction_cols)

    def save(self, spark: SparkSession, folder: str) -> dict:
        for index, member in enumerate(self.members):
            write_model(spark, f"{folder}/member-{index}", member)
        return {"members": len(self.members)}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict) -> "AverageModel":
        return cls(
            [read_model(spark, f"{folder}/member-{i}") for i in range(state["members"])]
        )


_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        AverageModel,
        KernelModel,
        LinearModel,
        MLlibModel,
        NetworkModel,
        TreeEnsemble,
    )
}


def write_model(spark: SparkSession, folder: str, model: Model) -> None:
    """Write a model's files to a new folder, such as a draft version in the registry."""
    metadata = {"kind": type(model).__name__, "state": model.save(spark, folder)}
    filesystem.write_json(spark, f"{folder}/model.json", metadata)


def read_model(spark: SparkSession, folder: str) -> Model:
    metadata = filesystem.read_json(spark, f"{folder}/model.json")
    return _MODEL_CLASSES[metadata["kind"]].load(spark, folder, metadata["state"])


def model_registry(spark: SparkSession, folder: str) -> Registry:
    return Registry(spark, folder, "model")


def is_saved(spark: SparkSession, folder: str) -> bool:
    return len(model_registry(spark, folder)) > 0


def save_model(
    spark: SparkSession,
    folder: str,
    model: Model,
    *artifact_writers: Callable[[str], None],
    **details,
) -> Version:
    """Publish a model as the folder's next version, along with the output of `artifact_writers`."""
    registry = model_registry(spark, folder)
    draft_dir = registry.draft()
    write_tasks = (partial(writer, draft_dir) for writer in artifact_writers)
    run_concurrently(spark, lambda: write_model(spark, draft_dir, model), *write_tasks)
    return registry.publish(draft_dir, kind=model.name, **details)


def load_model(spark: SparkSession, folder: str, version: int | None = None) -> Model:
    """Load the given version, or the current one by default. Later saves do not modify it."""
    return read_model(spark, model_registry(spark, folder).get(version).folder)
