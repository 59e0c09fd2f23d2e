"""Enrich qualifying entries with race data, then parse and clean them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.text import (
    is_standard_lap_time,
    lap_seconds,
    lap_seconds_lenient,
)
from gridcast.operators.joins import lookup
from gridcast.operators.summaries import fill_nulls, medians
from gridcast.settings import PREDICTION_YEAR, STAGES
from gridcast.workspace import materialise

STAGE_TIMES = tuple(f"{stage}_time" for stage in STAGES)
RACE_COLUMNS = ("circuit_id", "year", "date")
_ID_COLUMNS = (
    "qualify_id",
    "circuit_id",
    "race_id",
    "driver_id",
    "constructor_id",
    "year",
    "date",
)
ENRICHED_COLUMNS = (*_ID_COLUMNS, "number", "position", *STAGES)
CLEAN_COLUMNS = (*_ID_COLUMNS, "position", *STAGE_TIMES, "q3_set")


class CleanedEntries(NamedTuple):
    rows: DataFrame
    medians: dict[str, float | None]


def with_race(
    entries_df: DataFrame,
    races_df: DataFrame,
    columns: Sequence[str] = RACE_COLUMNS,
    how: str = "left",
) -> DataFrame:
    """Join race columns onto each entry. The default left join keeps unmatched entries."""
    return lookup(entries_df, races_df.select("race_id", *columns), ["race_id"], how)


def enrich_entries(qualifying_df: DataFrame, races_df: DataFrame) -> DataFrame:
    """Add the race's circuit, year and date to every entry, leaving its values unchanged."""
    return with_race(qualifying_df, races_df).select(*ENRICHED_COLUMNS)


def with_stage_times(qualifying_df: DataFrame) -> DataFrame:
    """Add `q1_time` to `q3_time` in seconds, null where the text cannot be parsed."""
    time_columns = {
        name: lap_seconds(F.col(stage)) for stage, name in zip(STAGES, STAGE_TIMES)
    }
    return qualifying_df.withColumns(time_columns)


def timed_entries(qualifying_df: DataFrame) -> DataFrame:
    """Return entries with at least one parseable stage time, with the times in seconds."""
    # Spark re-evaluates derived columns in a filter, so check the format first to avoid reparsing.
    has_time = is_standard_lap_time(F.col("q1")) | F.coalesce(*STAGE_TIMES).isNotNull()
    return (
        with_stage_times(qualifying_df)
        .filter(has_time)
        .withColumn("q3_set", F.col("q3_time").isNotNull())
        .drop("number", *STAGES)
    )


def impute_stage_times(timed_df: DataFrame) -> CleanedEntries:
    """Impute nulls in each stage time column present in `timed_df` with its exact median.

    The parsed rows are materialised first because the median computation and all downstream steps
    reuse them, and reparsing costs more than rereading.
    """
    materialised_df = materialise(timed_df)
    stage_medians = medians(
        materialised_df, [name for name in STAGE_TIMES if name in timed_df.columns]
    )
    return CleanedEntries(fill_nulls(materialised_df, stage_medians), stage_medians)


def clean_entries(
    qualifying_df: DataFrame, races_df: DataFrame | None
) -> CleanedEntries:
    """Return timed entries with race columns and imputed times; `q3_set` flags an actual Q3 time.

    Pass None for `races_df` if the entries are already enriched.
    """
    timed_df = timed_entries(qualifying_df)
    return impute_stage_times(
        (timed_df if races_df is None else with_race(timed_df, races_df)).select(
            *CLEAN_COLUMNS
        )
    )


def with_best_time(qualifying_df: DataFrame) -> DataFrame:
    """Add leniently parsed `q1_seconds` to `q3_seconds`, and their minimum as `best_time`."""
    seconds_columns = {
        f"{stage}_seconds": lap_seconds_lenient(F.col(stage)) for stage in STAGES
    }
    return qualifying_df.withColumns(seconds_columns).withColumn(
        "best_time", F.least(*seconds_columns)
    )


def best_time_entries(qualifying_df: DataFrame) -> DataFrame:
    """Return entries with a non-null `best_time`."""
    # Drop nulls with explode, since a filter would parse the stage times a second time.
    non_null_best_time = F.explode(
        F.when(F.isnotnull("best_time"), F.array("best_time"))
    )
    return with_best_time(qualifying_df).withColumn("best_time", non_null_best_time)


def season_split_label(prediction_year: int = PREDICTION_YEAR) -> Column:
    """Return `train` before `prediction_year`, `predict` for that year, and null after it."""
    year = F.col("year")
    return F.when(year < prediction_year, "train").when(
        year == prediction_year, "predict"
    )
