"""Jobs that turn raw tables into typed, joined datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.formatting import lap_text
from gridcast.functions.text import lap_seconds
from gridcast.operators.joins import lookup
from gridcast.plans.circuits import encode_circuit_type, with_circuit_attributes
from gridcast.plans.entries import (
    best_time_entries,
    clean_entries,
    season_split_label,
    with_race,
)
from gridcast.plans.form import build_position_dataset
from gridcast.settings import FIRST_MODELLED_YEAR, PREDICTION_YEAR, STAGES
from gridcast.sources.output import JobOutput
from gridcast.sources.tables import TableLoader

_ENTRY_ID_COLUMNS = (
    "qualify_id",
    "race_id",
    "driver_id",
    "constructor_id",
    "circuit_id",
    "year",
)


def clean_qualifying(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse stage times into seconds, drop entries with none, and median-impute missing times."""
    tables = TableLoader(spark, source)
    cleaned_df, medians = clean_entries(tables["qualifying"], tables["races"])
    JobOutput(spark, output).report(
        "cleaning",
        rows_before=tables["qualifying"].count(),
        rows_after=cleaned_df.count(),
        medians=medians,
    )
    return cleaned_df


def lap_times_to_seconds(spark: SparkSession, source: str) -> DataFrame:
    """Parse race lap times into seconds and reformat them as normalised strings."""
    laps = TableLoader(spark, source)["lap_times"].withColumn(
        "time_seconds", lap_seconds(F.col("time"))
    )
    return laps.withColumn("time_text", lap_text(F.col("time_seconds"))).drop("time")


def build_best_time_dataset(
    spark: SparkSession, source: str, prediction_year: int = PREDICTION_YEAR
) -> DataFrame:
    """Join best times with race, driver and team data, and label the training/prediction split."""
    tables = TableLoader(spark, source)
    races = tables["races"].withColumnRenamed("name", "race_name")
    drivers = tables["drivers"].withColumnRenamed("nationality", "driver_nationality")
    teams = tables["constructors"].withColumnsRenamed(
        {"name": "constructor_name", "nationality": "constructor_nationality"}
    )
    entries = best_time_entries(tables["qualifying"])
    joined_df = with_race(entries, races, ["circuit_id", "year", "race_name"])
    return lookup(
        lookup(joined_df, drivers, ["driver_id"]), teams, ["constructor_id"]
    ).select(
        *_ENTRY_ID_COLUMNS,
        "position",
        *(f"{stage}_seconds" for stage in STAGES),
        "best_time",
        "race_name",
        "forename",
        "surname",
        "driver_nationality",
        "constructor_name",
        "constructor_nationality",
        season_split_label(prediction_year).alias("split"),
    )


def merge_position_dataset(
    spark: SparkSession, source: str, first_year: int = FIRST_MODELLED_YEAR
) -> DataFrame:
    """Join entries with race and rainfall data to build the position model's base dataset."""
    tables = TableLoader(spark, source)
    joined_df = build_position_dataset(
        tables["qualifying"], tables["races"], tables["race_weather"], first_year
    )
    return joined_df.select(
        *_ENTRY_ID_COLUMNS, "date", "position", "race_prcp", "quali_prcp", "is_raining"
    )


def circuit_features(spark: SparkSession, source: str) -> DataFrame:
    """Return each circuit's length, type and altitude, using defaults for unlisted circuits."""
    tables = TableLoader(spark, source)
    circuit_ids = (
        tables["circuits"]
        .select("circuit_id")
        .union(tables["races"].select("circuit_id"))
    )
    attributes_df = with_circuit_attributes(circuit_ids.distinct(), tables["circuits"])
    return attributes_df.withColumn(
        "type_code", encode_circuit_type(F.col("circuit_type"))
    )
