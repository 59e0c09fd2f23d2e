"""Model fitting and cross-validated hyperparameter search for all model types."""

import json
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.ml.base import Model, Trainer
from gridcast.ml.kernel import KernelTrainer
from gridcast.ml.kinds import Boosting, Kernel, Linear, Network, ModelParams, Trees
from gridcast.ml.levelwise import LevelwiseTrainer
from gridcast.ml.linear import LinearTrainer
from gridcast.ml.mllib import MLlibTrainer
from gridcast.ml.network import NetworkTrainer
from gridcast.settings import SEED
from gridcast.workspace import materialise

ParamGrid = Mapping[str, Sequence]

_TRAINERS = {Linear: LinearTrainer, Network: NetworkTrainer, Kernel: KernelTrainer}

# With at least this many rows and tree levels, boosting amortises the cost of building row blocks.
# Fewer levels need proportionally more rows to break even.
LONG_BOOSTING_ROWS = 1_000_000
LONG_BOOSTING_LEVELS = 200


def create_trainer(params: ModelParams, train_df: DataFrame) -> Trainer:
    """Create a trainer that prepares materialised data for repeated fits of this model type."""
    return _TRAINERS.get(type(params), LevelwiseTrainer)(train_df)


def should_use_blocks(params: Boosting, num_rows: int) -> bool:
    """Return whether boosting has enough levels and rows to justify block-based training."""
    num_levels = min(params.trees * params.depth, LONG_BOOSTING_LEVELS)
    return num_rows * num_levels >= LONG_BOOSTING_ROWS * LONG_BOOSTING_LEVELS


def _is_long_boosting(params: Trees, train_df: DataFrame) -> bool:
    if not isinstance(params, Boosting) or "fold" not in train_df.columns:
        return False
    return should_use_blocks(params, train_df.count())


def select_trainer(
    params: ModelParams, train_df: DataFrame, trainer: Trainer | None = None
) -> Trainer:
    """Select the trainer for a single fit. Tree models use MLlib if it supports all of `params`.

    Long boosting runs on large data are the exception: MLlib caches new objects for every row and
    tree, which takes several times as long as a pass over blocks. Both trainers use every row and
    the given parameters, but MLlib computes its bins from a sample, so thresholds differ slightly.

    Pass `trainer` to reuse an existing result of `create_trainer` for the same data.
    """
    mllib_supported = isinstance(params, Trees) and MLlibTrainer.supports(params)
    if mllib_supported and not _is_long_boosting(params, train_df):
        return MLlibTrainer(train_df)
    return trainer or create_trainer(params, train_df)


def fit(
    params: ModelParams, train_df: DataFrame, trainer: Trainer | None = None
) -> Model:
    """Fit a single model with the trainer chosen by `select_trainer`."""
    return select_trainer(params, train_df, trainer).fit(params)


def expand_param_grid(base_params: ModelParams, grid: ParamGrid) -> list[ModelParams]:
    """Apply every grid combination to `base_params`; the last parameter varies fastest."""
    return [
        replace(base_params, **dict(zip(grid, values)))
        for values in product(*grid.values())
    ]


def sample_param_grid(
    base_params: ModelParams, grid: ParamGrid, num_samples: int, seed: int = SEED
) -> list[ModelParams]:
    """Sample distinct grid combinations reproducibly, without enumerating the full grid."""
    grid_size = math.prod(len(values) for values in grid.values())
    param_sets = []
    for flat_index in random.Random(seed).sample(
        range(grid_size), min(num_samples, grid_size)
    ):
        overrides = {}
        for name, values in grid.items():
            flat_index, value_index = divmod(flat_index, len(values))
            overrides[name] = values[value_index]
        param_sets.append(replace(base_params, **overrides))
    return param_sets


@dataclass(frozen=True)
class SearchResult:
    """The result of a hyperparameter search.

    `fold_scores` has `parameters`, `r2` and `mae` for each `setting` (numbered from 1) and `fold`.
    `cv_mean` and `cv_std` summarise the selection metric across the best parameter set's folds.
    """

    settings: list[ModelParams]
    fold_scores: DataFrame
    best_number: int
    cv_mean: float | None
    cv_std: float | None
    model: Model

    @property
    def best(self) -> ModelParams:
        return self.settings[self.best_number - 1]


def search(
    param_sets: Sequence[ModelParams], train_df: DataFrame, metric: str = "r2"
) -> SearchResult:
    """Cross-validate parameter sets of one model type on the same folds and refit the best.

    The best set has the highest mean `r2` or the lowest mean `mae`; ties go to the earlier set. It
    is refitted on all rows with `fit`, so the model matches what any job gets for those parameters.
    """
    if not param_sets:
        raise ValueError("A search needs at least one setting")
    trainer = create_trainer(param_sets[0], train_df)
    fold_stats_df = train_df.groupBy("fold").agg(
        F.count("*").alias("rows"), F.var_pop("label").alias("variance")
    )
    params_json = F.lit([json.dumps(asdict(params)) for params in param_sets])
    fold_scores_df = materialise(
        trainer.fold_errors(param_sets)
        .groupBy(F.col("setting").cast("int").alias("index"), F.col("fold").cast("int"))
        .agg(F.sum("absolute").alias("absolute"), F.sum("squared").alias("squared"))
        .join(fold_stats_df, "fold")
        .select(
            (F.col("index") + 1).alias("setting"),
            F.get(params_json, F.col("index")).alias("parameters"),
            "fold",
            (1 - F.try_divide(F.col("squared") / F.col("rows"), "variance")).alias(
                "r2"
            ),
            (F.col("absolute") / F.col("rows")).alias("mae"),
        )
    )
    sort_order = {"r2": F.desc_nulls_last, "mae": F.asc_nulls_last}[metric]
    best_number, cv_mean, cv_std = (
        fold_scores_df.groupBy("setting")
        .agg(F.avg(metric).alias("mean"), F.stddev_pop(metric))
        .orderBy(sort_order("mean"), "setting")
        .first()
    )
    model = fit(param_sets[best_number - 1], train_df, trainer)
    return SearchResult(
        list(param_sets), fold_scores_df, best_number, cv_mean, cv_std, model
    )
