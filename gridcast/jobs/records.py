"""Jobs that compute all-time statistics for drivers, teams and circuits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.grouping import Grouping
from gridcast.plans import history, rivals
from gridcast.plans.circuits import time_stats
from gridcast.plans.entries import (
    STAGE_TIMES,
    impute_stage_times,
    timed_entries,
    with_race,
)
from gridcast.plans.history import CIRCUIT_HISTORY, GENERAL_HISTORY, DRIVER_CIRCUIT_KEYS
from gridcast.settings import CHRONOLOGY, MIN_GENERAL_ENTRIES, FeatureThresholds
from gridcast.sources.tables import TableLoader
from gridcast.workspace import run_concurrently, materialise

_RECORD_COLUMNS = (
    *DRIVER_CIRCUIT_KEYS,
    *CHRONOLOGY,
    "position",
    *STAGE_TIMES,
    "q3_set",
)
_STINT_COLUMNS = ("constructor_id", "driver_id", "position", "q1_time")


def _select_timed_entries(tables: TableLoader, *columns: str) -> DataFrame:
    """Select columns from the timed entries, joining races only if a requested column needs it."""
    entries = timed_entries(tables["qualifying"])
    if not set(columns) <= set(entries.columns):
        entries = with_race(entries, tables["races"])
    return entries.select(*columns)


def circuit_time_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean and spread of each stage time per circuit."""
    entries = _select_timed_entries(
        TableLoader(spark, source), "circuit_id", *STAGE_TIMES
    )
    return time_stats(impute_stage_times(entries).rows)


def driver_career_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute each driver's entry count, stage time means and variability, and mean position."""
    entries = _select_timed_entries(
        TableLoader(spark, source), "driver_id", "position", *STAGE_TIMES
    )
    return history.career_stats(impute_stage_times(entries).rows)


def driver_circuit_history(spark: SparkSession, source: str) -> DataFrame:
    """Compute position and time statistics, recent form and trend per driver and circuit."""
    tables = TableLoader(spark, source)
    entries, by_driver = run_concurrently(
        spark,
        lambda: impute_stage_times(
            _select_timed_entries(tables, *_RECORD_COLUMNS)
        ).rows,
        lambda: Grouping.of(tables["qualifying"], "driver_id"),
    )
    history_df = history.pair_histories(
        entries.filter(F.isnotnull("circuit_id")), by_driver
    )
    return history_df.select(*DRIVER_CIRCUIT_KEYS, *CIRCUIT_HISTORY)


def driver_general_history(
    spark: SparkSession, source: str, min_entries: int = MIN_GENERAL_ENTRIES
) -> DataFrame:
    """For each circuit a driver entered, compute the driver's statistics at all other circuits."""
    tables = TableLoader(spark, source)
    by_driver = Grouping.of(tables["qualifying"], "driver_id")
    thresholds = FeatureThresholds(min_general_entries=min_entries)
    history_df = history.pair_histories(
        _select_timed_entries(tables, *_RECORD_COLUMNS), by_driver, thresholds
    )
    return history_df.filter(F.isnotnull("circuit_id")).select(
        *DRIVER_CIRCUIT_KEYS, *GENERAL_HISTORY
    )


def driver_overall_history(
    spark: SparkSession, source: str, min_entries: int = MIN_GENERAL_ENTRIES
) -> DataFrame:
    """Compute each driver's performance, consistency, recent form, and Q3, top-five and pole rates."""
    return history.overall_history(
        _select_timed_entries(TableLoader(spark, source), *_RECORD_COLUMNS), min_entries
    )


def driver_vs_field_by_circuit(spark: SparkSession, source: str) -> DataFrame:
    """Compare each driver with the field at each circuit."""
    entries = _select_timed_entries(
        TableLoader(spark, source), *DRIVER_CIRCUIT_KEYS, "race_id", "position"
    )
    return rivals.compare_to_field(
        materialise(entries.filter(F.isnotnull("circuit_id"))), "circuit_id"
    )


def driver_vs_field_overall(spark: SparkSession, source: str) -> DataFrame:
    """Compare each driver with the field across all races."""
    entries = _select_timed_entries(
        TableLoader(spark, source), "driver_id", "race_id", "position"
    )
    single_group_df = materialise(entries.withColumn("field", F.lit(0)))
    return rivals.compare_to_field(single_group_df, "field").drop("field")


def teammate_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare each driver's position with their teammate's in the same race."""
    tables = TableLoader(spark, source)
    key_columns = ("race_id", "driver_id", "constructor_id")
    entries = _select_timed_entries(tables, *key_columns, "qualify_id", "position")
    return (
        rivals.with_teammate(entries, Grouping.of(tables["qualifying"], "race_id"))
        .filter("is_first_entry")
        .select(*key_columns, "teammate_id", *rivals.TEAMMATE_COMPARISON)
    )


def team_driver_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Compare each driver's times and positions with those of all other drivers for the same team."""
    return rivals.compare_to_teammates(
        impute_stage_times(
            _select_timed_entries(TableLoader(spark, source), *_STINT_COLUMNS)
        ).rows
    )


def driver_teammate_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return each driver's teammate gap and head-to-head win rate for their latest team."""
    entries = _select_timed_entries(
        TableLoader(spark, source), *_STINT_COLUMNS, *CHRONOLOGY
    )
    return rivals.teammate_profile(impute_stage_times(entries).rows)
