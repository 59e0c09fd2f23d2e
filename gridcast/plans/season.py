"""Features for forecasting a full season before any of its lap times are known."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import flag
from gridcast.operators.joins import lookup
from gridcast.workspace import materialise

SEASON_FEATURES = (
    "year",
    "circuit_effect",
    "constructor_effect",
    "driver_effect",
    "avg_time_offset",
    "best_time_offset",
    "has_appearances",
    "log_appearances",
)

# Smoothing pseudo-counts: each effect is shrunk as if it had this many extra zero-effect entries.
PRIOR_ENTRIES = {"circuit": 0, "constructor": 20, "driver": 20}


@dataclass(frozen=True)
class _Effects:
    """The global mean best time and a lookup table of effects for each entity type."""

    mean: float
    tables: dict[str, DataFrame]

    def add_to(self, df: DataFrame) -> DataFrame:
        for entity, table in self.tables.items():
            df = lookup(df, table, [f"{entity}_id"]).fillna(0.0, [f"{entity}_effect"])
        effect_cols = (F.col(f"{entity}_effect") for entity in self.tables)
        return df.withColumn("expected", sum(effect_cols, F.lit(self.mean)))


def _fit_effects(train_df: DataFrame) -> _Effects | None:
    """Fit all effects from one aggregation of the entries, or return None if none are timed."""
    totals = materialise(
        train_df.groupBy(*(f"{entity}_id" for entity in PRIOR_ENTRIES)).agg(
            F.count("*").alias("entries"), F.sum("best_time").alias("seconds")
        )
    )
    if (mean := totals.agg(F.sum("seconds") / F.sum("entries")).first()[0]) is None:
        return None
    effects = _Effects(mean, {})
    residual_sum = F.expr("sum(seconds - entries * expected)")
    for entity, prior in PRIOR_ENTRIES.items():
        smoothed_effect = (residual_sum / (F.sum("entries") + prior)).alias(
            f"{entity}_effect"
        )
        effects.tables[entity] = materialise(
            effects.add_to(totals).groupBy(f"{entity}_id").agg(smoothed_effect)
        )
    return effects


def with_season_features(records: DataFrame, prediction_year: int) -> DataFrame:
    """Encode IDs and track history as numeric features for a linear model.

    IDs are categorical, so each is target-encoded as its mean effect on the best time in the
    training years. Effects are fitted sequentially on the residuals: circuit, team, then driver.
    Unseen IDs get a zero effect, and drivers with no history at the circuit get zero time offsets.
    """
    effects = _fit_effects(records.filter(F.col("year") < prediction_year))
    if effects is None:
        raise ValueError(
            f"There are no timed entries before {prediction_year} to learn from"
        )
    encoded = effects.add_to(records)

    def offset_from_expected(time_col: str):
        return F.coalesce(F.col(time_col) - F.col("expected"), F.lit(0.0))

    appearances = F.col("driver_track_appearances")
    return encoded.withColumns(
        {
            "avg_time_offset": offset_from_expected("driver_track_avg_time"),
            "best_time_offset": offset_from_expected("driver_track_best_time"),
            "has_appearances": flag(appearances > 0),
            "log_appearances": F.log1p(appearances),
        }
    )
