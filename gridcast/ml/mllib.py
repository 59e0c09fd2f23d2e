"""MLlib random forests and boosted trees: one global ensemble, one pass per tree level."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.ml.base import Model, Trainer
from gridcast.ml.kinds import BINS, Boosting, Forest, Trees

# Boosting runs hundreds of short stages, so tasks with fewer rows than this only add overhead.
MIN_TASK_ROWS = 25_000

# MLlib aggregates every bin of every node, so the cost doubles with each level. Anchor labels
# also grow fourfold per level, and would dominate the real labels in deeper trees.
MAX_MLLIB_DEPTH = 8

_ANCHOR_WEIGHT = 2.0**-10

_MODEL_CLASSES = {
    cls.__name__: cls for cls in (GBTRegressionModel, RandomForestRegressionModel)
}


def _vector(anchored: bool) -> Column:
    features = F.array_append("features", 0.0) if anchored else F.col("features")
    return array_to_vector(features).alias("_vector")


def _with_unit_weight(rows: DataFrame) -> DataFrame:
    return rows.select(_vector(anchored=True), "label", F.lit(1.0).alias("_weight"))


@dataclass(frozen=True)
class MLlibModel(Model):
    ensemble: GBTRegressionModel | RandomForestRegressionModel
    anchored: bool

    @property
    def name(self) -> str:
        return (
            Boosting if isinstance(self.ensemble, GBTRegressionModel) else Forest
        ).name

    def predict(self, rows: DataFrame, output: str = "predicted") -> DataFrame:
        scored_df = self.ensemble.transform(rows.select("*", _vector(self.anchored)))
        return scored_df.withColumnRenamed("_prediction", output).drop("_vector")

    def importances(self) -> list[float]:
        importances = self.ensemble.featureImportances.toArray()[
            : -1 if self.anchored else None
        ]
        return (importances / (importances.sum() or 1)).tolist()

    def staged_errors(self, examples: DataFrame) -> list[float]:
        """Return the mean squared error of the base prediction and after each boosting round."""
        return list(
            self.ensemble.evaluateEachIteration(_with_unit_weight(examples), "squared")
        )

    def save(self, spark: SparkSession, folder: str) -> dict:
        self.ensemble.write().save(f"{folder}/ensemble")
        return {"class": type(self.ensemble).__name__, "anchored": self.anchored}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict) -> "MLlibModel":
        return cls(
            _MODEL_CLASSES[state["class"]].load(f"{folder}/ensemble"), state["anchored"]
        )


def _anchor_at_mean(rows: DataFrame, depth: int) -> DataFrame:
    """Add anchor rows so that MLlib starts from the mean label, as in standard gradient boosting.

    MLlib instead starts from a full tree with weight 1, regardless of the learning rate. As a
    workaround, one synthetic row with an outlier label is added per level, identified by an extra
    feature. The first tree uses every split to isolate these anchors, leaving all real rows in one
    leaf that predicts their mean. Later trees still count the anchors, but with negligible weight.
    """
    stats = rows.agg(
        F.avg("label").alias("mean"),
        F.sqrt(F.var_pop("label") * F.count("*")).alias("scatter"),
        F.max(F.size("features")).alias("inputs"),
    ).first()
    if stats.mean is None:
        raise ValueError("There are no training rows to fit")
    level = F.col("id").cast("double")
    anchors_df = rows.sparkSession.range(1, depth + 1, numPartitions=1).select(
        array_to_vector(
            F.array_append(F.array_repeat(F.lit(0.0), stats.inputs), level)
        ),
        stats.mean + (1 + stats.scatter) * F.pow(4.0, level) / _ANCHOR_WEIGHT**0.5,
        F.lit(_ANCHOR_WEIGHT),
    )
    categorical_attrs = {"nominal": [{"idx": stats.inputs, "num_vals": depth + 1}]}
    return (
        _with_unit_weight(rows)
        .union(anchors_df)
        .withMetadata(
            "_vector",
            {"ml_attr": {"attrs": categorical_attrs, "num_attrs": stats.inputs + 1}},
        )
    )


class MLlibTrainer(Trainer):
    def __init__(self, rows: DataFrame):
        super().__init__(rows)
        if not (count := rows.count()):
            raise ValueError("There are no training rows to fit")
        self._count = count

    @staticmethod
    def supports(setting: Trees) -> bool:
        """Return whether MLlib can apply these hyperparameters exactly as specified.

        MLlib has no `min_split` or `leaf_penalty`, and subsampling or `min_leaf > 1` would prevent
        the first boosted tree from isolating the anchor rows.
        """
        if (
            setting.depth > MAX_MLLIB_DEPTH
            or setting.min_split > 2
            or setting.leaf_penalty
        ):
            return False
        if isinstance(setting, Boosting):
            return (setting.subsample, setting.min_leaf, setting.max_features) == (
                1,
                1,
                "all",
            )
        return setting.max_features in ("all", "onethird")

    def fit(self, setting: Trees, without_fold: int | None = None) -> MLlibModel:
        if not self.supports(setting):
            raise ValueError(f"MLlib cannot fit {setting}")
        train_df = self.without(without_fold).coalesce(
            max(2, self._count // MIN_TASK_ROWS)
        )
        common_params = {
            "featuresCol": "_vector",
            "predictionCol": "_prediction",
            "maxDepth": setting.depth,
            "maxBins": BINS,
            "minInstancesPerNode": setting.min_leaf,
            "minInfoGain": setting.min_gain,
            "featureSubsetStrategy": setting.max_features,
            "seed": setting.seed,
        }
        if isinstance(setting, Forest):
            forest = RandomForestRegressor(numTrees=setting.trees, **common_params)
            vectors_df = train_df.select(_vector(anchored=False), "label")
            return MLlibModel(forest.fit(vectors_df), anchored=False)
        gbt = GBTRegressor(
            maxIter=setting.trees + 1,
            # MLlib fits each tree to the gradient, which is twice the residual.
            stepSize=setting.learning_rate / 2,
            weightCol="_weight",
            **common_params,
        )
        return MLlibModel(
            gbt.fit(_anchor_at_mean(train_df, setting.depth)), anchored=True
        )
