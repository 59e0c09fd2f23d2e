"""A lap-time model bundled with its fitted preprocessing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.ml.base import Model, as_examples
from gridcast.ml.kinds import ModelParams
from gridcast.ml.search import fit
from gridcast.ml.store import model_registry, read_model, save_model, write_model
from gridcast.operators.splits import split_at_random
from gridcast.plans import errors
from gridcast.plans.features import LAP_TIME_FEATURES, TARGET
from gridcast.plans.matrices import (
    Preparation,
    fit_lap_time_preprocessing,
    preprocess_lap_times,
    filter_labelled_rows,
)
from gridcast.sources.registry import Version
from gridcast.workspace import materialise


@dataclass(frozen=True)
class LapTimeExamples:
    """Materialised, randomly split examples, with preprocessing fitted on training rows only."""

    rows: DataFrame
    preparation: Preparation

    @classmethod
    def from_matrix(cls, matrix: DataFrame, hold_out: bool = True) -> "LapTimeExamples":
        split = split_at_random(filter_labelled_rows(matrix), "qualify_id")
        if not hold_out:
            split = split.withColumn("is_test", F.lit(False)).fillna({"fold": 0})
        preprocessing = fit_lap_time_preprocessing(split.filter(~F.col("is_test")))
        preprocessed = preprocess_lap_times(split, preprocessing)
        examples = as_examples(
            preprocessed, LAP_TIME_FEATURES, TARGET, "qualify_id", "is_test", "fold"
        )
        return cls(materialise(examples), preprocessing)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~F.col("is_test"))

    def fit(self, params: ModelParams) -> "Forecaster":
        return Forecaster(fit(params, self.train), self.preparation)


@dataclass(frozen=True)
class Forecaster:
    """Scores raw feature rows using the encoding, imputation and scaling fitted in training."""

    model: Model
    preparation: Preparation

    def predict(
        self,
        features: DataFrame,
        output_col: str = "predicted_time",
        is_materialised: bool = False,
    ) -> DataFrame:
        """Replace the feature columns with the predicted lap time in seconds.

        The preprocessed inputs are materialised before scoring, unless `is_materialised`
        indicates that `features` already is.
        """
        feature_cols = self.preparation.scaler.columns
        preprocessed = preprocess_lap_times(features, self.preparation)
        vectors = preprocessed.withColumn("features", F.array(*feature_cols)).drop(
            *feature_cols
        )
        scored = self.model.predict(
            vectors if is_materialised else materialise(vectors), output_col
        )
        return scored.drop("features")

    def held_out_errors(self, matrix: DataFrame) -> dict[str, float | None]:
        """Compute `r2` and `mae` on the deterministic test split of a feature matrix."""
        test_df = split_at_random(filter_labelled_rows(matrix), "qualify_id").filter(
            "is_test"
        )
        scores = self.predict(test_df, "predicted").withColumnRenamed(TARGET, "actual")
        return errors.metrics(scores, []).select("r2", "mae").first().asDict()

    def write(self, spark: SparkSession, staging_dir: str) -> None:
        self.preparation.save(staging_dir)
        write_model(spark, staging_dir, self.model)

    def save(self, spark: SparkSession, folder: str, **metadata) -> Version:
        """Publish the model and its preprocessing together as the next version in `folder`."""
        return save_model(spark, folder, self.model, self.preparation.save, **metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "Forecaster":
        """Load the given version, or the current one by default. Later saves do not affect it."""
        version_dir = model_registry(spark, folder).get(version).folder
        return cls(read_model(spark, version_dir), Preparation.load(spark, version_dir))
