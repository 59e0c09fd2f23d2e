"""Error reports over scores: rows with a `model`, an `actual` and a `predicted` value.

`model` has low cardinality, so every value is a hot key; nothing here shuffles all of a model's
scores into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.formatting import title_case
from gridcast.functions.numbers import bin_by_edges, finite
from gridcast.operators.histograms import histogram, with_empty_bins
from gridcast.operators.joins import lookup
from gridcast.operators.ordering import number_rows, number_within_groups
from gridcast.operators.quantiles import box_stats
from gridcast.operators.selection import column_quantiles
from gridcast.settings import TARGET_R2
from gridcast.workspace import materialise

QUINTILES = 5
ENSEMBLE_SIZE = 3

# Accuracy for percentile_approx: the relative rank error is at most 1 / CURVE_ACCURACY.
CURVE_ACCURACY = 10_000


def residual() -> Column:
    return F.col("actual") - F.col("predicted")


def _percent_error() -> Column:
    return 100 * F.abs(F.try_divide(residual(), F.col("actual")))


def is_evaluable() -> Column:
    return finite(F.col("actual")).isNotNull() & finite(F.col("predicted")).isNotNull()


def logged_scores(prediction_log: DataFrame) -> DataFrame:
    """Return the deduplicated logged predictions with finite actual and predicted values."""
    columns = ("session_id", "driver_id", "model", "actual", "predicted")
    return prediction_log.filter(is_evaluable()).select(*columns).distinct()


def metrics(scores: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Compute `n_scores`, `r2` (null if `actual` is constant) and error metrics per group."""
    mse = F.avg(residual() * residual())
    r2 = F.when(
        F.min("actual") < F.max("actual"), 1 - F.try_divide(mse, F.var_pop("actual"))
    )
    return scores.groupBy(*keys).agg(
        F.count("*").alias("n_scores"),
        r2.alias("r2"),
        F.avg(F.abs(residual())).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.avg(_percent_error()).alias("mape"),
        mse.alias("mse"),
    )


def order_by_r2(column: str = "r2") -> list[Column]:
    """Return sort expressions for descending R2, breaking ties by model name."""
    return [F.desc_nulls_last(column), F.asc("model")]


def error_report(scores: DataFrame, target_r2: float = TARGET_R2) -> DataFrame:
    """Rank models by R2, flag the best and worst by MAE, and check each against `target_r2`."""
    ranked = number_rows(
        materialise(metrics(scores).drop("mse")), order_by_r2(), "r2_rank"
    ).rows
    model, mae = F.col("model"), F.col("mae")
    extremes = ranked.agg(
        F.min_by(model, F.struct(mae, model)).alias("best"),
        F.min_by(model, F.struct(-mae, model)).alias("worst"),
        F.max(mae).alias("worst_mae"),
    ).first()
    worst_mae = F.lit(extremes.worst_mae).cast("double")
    return ranked.withColumns(
        {
            "r2_rank": F.col("r2_rank").cast("int"),
            "is_best": model == extremes.best,
            "is_worst": model == extremes.worst,
            "improvement_pct": F.try_divide(100 * (worst_mae - mae), worst_mae),
            "target_met": F.coalesce(F.col("r2") >= target_r2, F.lit(False)),
        }
    )


def normalised_scores(scores: DataFrame) -> DataFrame:
    """Normalise R2, MAE and RMSE by their maxima, inverting the errors so higher is better."""
    model_metrics = metrics(scores)
    maxima = F.struct(*(F.max(name).alias(name) for name in ("r2", "mae", "rmse")))

    def ratio_to_max(name: str) -> Column:
        return F.try_divide(F.col(name), F.col(f"greatest.{name}"))

    return model_metrics.withColumn(
        "greatest", model_metrics.agg(maxima).scalar()
    ).select(
        "model",
        title_case(F.col("model")).alias("label"),
        ratio_to_max("r2").alias("r2_score"),
        (1 - ratio_to_max("mae")).alias("mae_score"),
        (1 - ratio_to_max("rmse")).alias("rmse_score"),
    )


def actual_and_predicted(scores: DataFrame) -> DataFrame:
    """Add each score's errors and the range shared by both axes of its model's plot."""
    ranges = scores.groupBy("model").agg(
        F.min(F.least("actual", "predicted")).alias("range_low"),
        F.max(F.greatest("actual", "predicted")).alias("range_high"),
    )
    errors = scores.withColumns(
        {"residual": residual(), "abs_pct_error": _percent_error()}
    )
    return lookup(errors, materialise(ranges), ["model"])


def residual_histogram(scores: DataFrame) -> DataFrame:
    residuals = scores.select("model", residual().alias("residual"))
    moments = residuals.groupBy("model").agg(
        F.avg("residual").alias("residual_mean"),
        F.stddev_pop("residual").alias("residual_std"),
    )
    bins = histogram(residuals, ["model"], "residual").withColumnRenamed(
        "n_values", "n_scores"
    )
    return bins.join(moments, "model")


def _bin_by_quintile(scores: DataFrame, column: str) -> tuple[DataFrame, list[Column]]:
    """Return the scores with their quintile `bin` for `column`, and expressions for its edges."""
    edges = F.lit(
        column_quantiles(scores, [column], QUINTILES)[column] or [0.0] * (QUINTILES + 1)
    )
    bounds = [
        F.get(edges, F.col("bin")).alias("bin_low"),
        F.get(edges, F.col("bin") + 1).alias("bin_high"),
    ]
    return (
        scores.withColumn("bin", bin_by_edges(F.col(column), edges, QUINTILES)),
        bounds,
    )


def mae_by_actual_quintile(scores: DataFrame) -> DataFrame:
    binned, bounds = _bin_by_quintile(scores, "actual")
    errors = binned.groupBy("model", "bin").agg(
        F.count("*").alias("n_scores"), F.avg(F.abs(residual())).alias("mae")
    )
    all_bins = with_empty_bins(errors, ["model"], QUINTILES)
    return all_bins.select("model", "bin", *bounds, "n_scores", "mae")


def error_boxes(scores: DataFrame) -> DataFrame:
    boxes = box_stats(
        scores.select("model", residual().alias("error")), ["model"], "error"
    )
    return boxes.withColumnRenamed("n_values", "n_scores")


def cumulative_errors(scores: DataFrame) -> DataFrame:
    """Rank each model's absolute errors in ascending order and add the cumulative percentage."""
    # Salt the sort key with a hash so that many equal errors can be split across tasks.
    # The salt does not appear in the output.
    errors = scores.select(
        "model",
        F.abs(residual()).alias("abs_error"),
        F.hash(*scores.columns).alias("spread"),
    )
    ranked = number_within_groups(
        errors,
        ["model"],
        ["abs_error", "spread"],
        "error_rank",
        {"n_scores": F.count("*")},
    )
    percent = 100.0 * F.col("error_rank") / F.col("n_scores")
    return ranked.select(
        "model", "error_rank", "abs_error", percent.alias("cumulative_pct")
    )


def approximate_error_curve(scores: DataFrame) -> DataFrame:
    """Approximate the error CDF at each percentile, using a mergeable sketch to avoid a sort."""
    error = F.abs(residual())
    estimates = F.percentile_approx(
        error, [step / 100 for step in range(1, 100)], CURVE_ACCURACY
    )
    return (
        scores.groupBy("model")
        .agg(
            F.count("*").alias("n_scores"),
            F.array_append(estimates, F.max(error)).alias("curve"),
        )
        .select(
            "model",
            "n_scores",
            F.posexplode(F.sort_array("curve")).alias("step", "abs_error"),
        )
        .select("model", (F.col("step") + 1).alias("percent"), "n_scores", "abs_error")
    )


def best_model_boxes(scores: DataFrame) -> DataFrame:
    """Compute box plot stats of the lowest-MAE model's absolute errors per prediction quintile."""
    best = metrics(scores).orderBy("mae", "model").first()
    binned, bounds = _bin_by_quintile(
        scores.filter(F.col("model") == (best.model if best else None)), "predicted"
    )
    errors = binned.select("model", "bin", F.abs(residual()).alias("error"))
    return box_stats(errors, ["model", "bin"], "error").select(
        "model",
        "bin",
        *bounds,
        F.col("n_values").alias("n_scores"),
        "whisker_low",
        "p25",
        "p50",
        "p75",
        "whisker_high",
    )


def best_models(scores: DataFrame, count: int = ENSEMBLE_SIZE) -> list[str]:
    """Return the names of the top `count` models by R2, best first."""
    return [row.model for row in metrics(scores).orderBy(*order_by_r2()).take(count)]


def average_predictions(
    scores: DataFrame, model_names: Sequence[str], example_keys: Sequence[str]
) -> DataFrame:
    """Average the given models' predictions for each example that all of them scored."""
    model = F.col("model")
    return (
        scores.filter(model.isin(list(model_names)))
        .groupBy(*example_keys)
        .agg(
            F.max(F.when(model.isin(list(model_names[:1])), F.col("actual"))).alias(
                "actual"
            ),
            F.avg("predicted").alias("predicted"),
            F.count("*").alias("_votes"),
        )
        .filter(F.col("_votes") == len(model_names))
        .drop("_votes")
    )


REPORTS = {
    "metrics": error_report,
    "normalised_scores": normalised_scores,
    "actual_vs_predicted": actual_and_predicted,
    "residual_histogram": residual_histogram,
    "mae_by_quintile": mae_by_actual_quintile,
    "error_boxes": error_boxes,
    "cumulative_errors": cumulative_errors,
    "best_model_boxes": best_model_boxes,
}
