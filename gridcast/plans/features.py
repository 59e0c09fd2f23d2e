"""The 38 features of the lap-time models, for historical entries and upcoming sessions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.weather import WEATHER_FLAGS
from gridcast.operators.grouping import Grouping
from gridcast.operators.joins import lookup
from gridcast.plans import history, rivals
from gridcast.plans.circuits import (
    CIRCUIT_ATTRIBUTES,
    time_stats,
    with_circuit_attributes,
)
from gridcast.plans.entries import clean_entries
from gridcast.plans.history import CIRCUIT_HISTORY, GENERAL_HISTORY, DRIVER_CIRCUIT_KEYS
from gridcast.plans.weather import rain_flags
from gridcast.settings import FeatureThresholds
from gridcast.workspace import run_concurrently, materialise

TARGET = "q1_time"
MATRIX_ID_COLUMNS = (
    "qualify_id",
    "race_id",
    "driver_id",
    "circuit_id",
    "constructor_id",
    "year",
    "position",
)
DRIVER_FEATURES = (
    "has_circuit_history",
    *CIRCUIT_HISTORY,
    *GENERAL_HISTORY,
    "has_comparison_data",
    *rivals.FIELD_COMPARISON,
    *rivals.TEAMMATE_COMPARISON,
)
LAP_TIME_FEATURES = (
    "q2_time",
    "q3_time",
    *WEATHER_FLAGS,
    *DRIVER_FEATURES,
    *CIRCUIT_ATTRIBUTES,
)

# Default Q2 and Q3 times, in seconds, for circuits with no recorded times.
DEFAULT_TIMES = {"q2_time": 85.0, "q3_time": 84.5}

MIDFIELD_POSITION = 10

# Driver feature defaults, keyed by the availability flag. They apply unless the flag is true.
COLD_START_DEFAULTS = {
    "has_circuit_history": {
        "circuit_races_count": 0,
        "circuit_avg_position": MIDFIELD_POSITION,
        "circuit_best_position": 20,
        "circuit_recent_form": MIDFIELD_POSITION,
        "circuit_improvement_trend": 0,
    },
    "has_general_history": {
        "total_races": 0,
        "general_avg_position": MIDFIELD_POSITION,
        "general_best_position": 20,
        "recent_form_position": MIDFIELD_POSITION,
        "recent_form_trend": 0,
        "consistency_score": 0.4,
        "q3_reach_rate": 0.2,
        "top_five_rate": 0.1,
        "pole_rate": 0.02,
    },
    "has_comparison_data": {
        "position_vs_field": 0,
        "percentile_rank": 50,
        "outperformance_rate": 0.5,
    },
    "has_teammate_data": {"teammate_gap": 0, "beats_teammate": 0.5},
}

# Seconds added to a circuit's mean Q1 time when imputing it for a driver with no history there.
COLD_START_TIME_PENALTY = 0.5


@dataclass(frozen=True)
class Record:
    """All cleaned entries, their skew-aware driver and race groupings, and feature thresholds."""

    entries: DataFrame
    by_driver: Grouping
    by_race: Grouping
    rules: FeatureThresholds

    @classmethod
    def build(
        cls,
        qualifying: DataFrame,
        races: DataFrame | None,
        thresholds: FeatureThresholds = FeatureThresholds(),
    ) -> "Record":
        """Clean the entries and detect hot keys. Pass None for `races` if already enriched.

        `qualifying` may be expensive to scan (e.g. CSV), so later steps read the materialised
        entries.
        """
        entries = clean_entries(qualifying, races).rows
        groupings = run_concurrently(
            qualifying.sparkSession,
            lambda: Grouping.of(entries, "driver_id"),
            lambda: Grouping.of(entries, "race_id"),
        )
        return cls(entries, *groupings, thresholds)

    def mean_q1_time(self) -> float | None:
        return self.entries.agg(F.avg(TARGET)).first()[0]


def driver_circuit_features(dataset: Record) -> DataFrame:
    """Compute all features keyed only by driver and circuit, so entries need a single join."""
    histories = materialise(
        history.pair_histories(dataset.entries, dataset.by_driver, dataset.rules)
    )
    pair_features = rivals.with_field_rank(
        histories, dataset.entries, "circuit_id", "circuit_avg_position"
    )
    has_circuit = F.isnotnull("circuit_id")
    has_history = has_circuit & (
        F.col("circuit_races_count") >= dataset.rules.min_circuit_entries
    )
    masked_history = {
        name: F.when(has_history, F.col(name)) for name in CIRCUIT_HISTORY
    }
    return pair_features.withColumns(
        {
            "has_circuit_history": has_history,
            "has_comparison_data": has_circuit,
            **masked_history,
        }
    )


def build_training_matrix(
    dataset: Record,
    pair_features: DataFrame,
    race_weather: DataFrame,
    circuits: DataFrame,
) -> DataFrame:
    """Return one row per cleaned entry with its ids, target and features.

    Narrow columns are joined first, so the wide driver-circuit features are not shuffled again
    unless the circuits table is too large to broadcast.
    """
    df = rivals.with_teammate(dataset.entries, dataset.by_race)
    rain = rain_flags(race_weather, dataset.rules.wet_threshold_mm)
    df = lookup(df, rain, ["race_id"]).fillna(0, list(WEATHER_FLAGS))
    df = dataset.by_driver.lookup(df, pair_features, DRIVER_CIRCUIT_KEYS, "qualify_id")
    return with_circuit_attributes(df, circuits).select(
        *MATRIX_ID_COLUMNS, TARGET, *LAP_TIME_FEATURES
    )


def driver_features(dataset: Record) -> DataFrame:
    """Return each entry's circuit history, general history, and field and teammate comparisons."""
    df = rivals.with_teammate(dataset.entries, dataset.by_race)
    enriched = dataset.by_driver.lookup(
        df, driver_circuit_features(dataset), DRIVER_CIRCUIT_KEYS, "qualify_id"
    )
    return enriched.select(
        "qualify_id", "race_id", *DRIVER_CIRCUIT_KEYS, *DRIVER_FEATURES
    )


def with_cold_start_defaults(features: DataFrame) -> DataFrame:
    """Fill unavailable driver feature groups with defaults, leaving their flags unchanged."""
    imputed = {
        name: F.when(F.col(availability_flag), F.col(name)).otherwise(default)
        for availability_flag, defaults in COLD_START_DEFAULTS.items()
        if availability_flag in features.columns
        for name, default in defaults.items()
    }
    beats_teammate = F.col("beats_teammate").cast("double")
    return features.withColumn("beats_teammate", beats_teammate).withColumns(imputed)


def with_cold_start_time(features: DataFrame, dataset: Record) -> DataFrame:
    """Impute a null `circuit_avg_q1_time` as the circuit mean (or global mean) plus a penalty."""
    circuit_times = materialise(
        time_stats(dataset.entries).select("circuit_id", "avg_q1_time")
    )
    fallback_time = (
        F.coalesce("avg_q1_time", F.lit(dataset.mean_q1_time()))
        + COLD_START_TIME_PENALTY
    )
    return (
        lookup(features, circuit_times, ["circuit_id"])
        .withColumn(
            "circuit_avg_q1_time", F.coalesce("circuit_avg_q1_time", fallback_time)
        )
        .drop("avg_q1_time")
    )


def with_pre_session_estimates(
    df: DataFrame, circuit_times: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Estimate the features that are unknown before a session. `df` must include circuit history.

    Q2 and Q3 times use the driver's circuit averages, falling back to the circuit-wide averages
    and then to constants; `source` records which. Teammate stats come from the driver's profile.
    """
    df = lookup(lookup(df, circuit_times, ["circuit_id"]), profiles, ["driver_id"])

    def select_by_source(
        driver_value: Column | str, circuit_value: Column | str, default: float | str
    ) -> Column:
        return (
            F.when(F.isnotnull("circuit_races_count"), driver_value)
            .when(F.isnotnull("entries"), circuit_value)
            .otherwise(default)
        )

    estimates = {
        time_col: select_by_source(
            F.col(f"circuit_avg_{time_col}"), F.col(f"avg_{time_col}"), default
        )
        for time_col, default in DEFAULT_TIMES.items()
    }
    teammate_defaults = {
        "teammate_gap_sec": rivals.NEUTRAL_GAP,
        "beat_teammate_rate": rivals.NEUTRAL_BEAT_RATE,
    }
    source = select_by_source("driver", "circuit", "default")
    return df.withColumns({"source": source, **estimates}).fillna(teammate_defaults)
