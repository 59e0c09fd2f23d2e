"""Jobs that parse and resolve forecast requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.grouping import Grouping
from gridcast.operators.joins import lookup, disable_broadcast_if_large
from gridcast.plans import requests
from gridcast.plans.entries import best_time_entries, with_race
from gridcast.plans.history import DRIVER_CIRCUIT_KEYS
from gridcast.sources.tables import TableLoader
from gridcast.workspace import run_concurrently, materialise


def driver_name_directory(spark: SparkSession, source: str) -> DataFrame:
    """Map each full name to a driver id, using the lowest id when drivers share a name."""
    return (
        requests.driver_names(TableLoader(spark, source)["drivers"])
        .groupBy("full_name")
        .agg(F.min("driver_id").alias("driver_id"), F.count("*").alias("namesakes"))
    )


def resolve_circuit_names(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each request's circuit by exact, then case-insensitive, then substring match."""
    tables = TableLoader(spark, source)
    return requests.resolve_circuits(tables["prediction_requests"], tables["circuits"])


def resolve_driver_names(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each requested driver name by exact, then case-insensitive, then substring match."""
    tables = TableLoader(spark, source)
    return requests.resolve_drivers(tables["prediction_requests"], tables["drivers"])


def request_weather_flags(spark: SparkSession, source: str) -> DataFrame:
    """Convert user-entered weather into the model's input flags."""
    return requests.weather_flags(TableLoader(spark, source)["prediction_requests"])


def request_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Return the driver-circuit pairs to score, using the current drivers if a request names none."""
    tables = TableLoader(spark, source)
    requests_df = tables["prediction_requests"]
    return requests.build_candidates(
        requests_df,
        requests.resolve_circuits(requests_df, tables["circuits"]),
        requests.resolve_drivers(requests_df, tables["drivers"]),
        requests.current_field(tables["qualifying"], tables["races"]),
    )


def requested_track_appearances(spark: SparkSession, source: str) -> DataFrame:
    """Return each requested driver's appearances at the requested circuit, numbered in season order."""
    tables = TableLoader(spark, source)
    requested_pairs, driver_grouping = run_concurrently(
        spark,
        lambda: materialise(
            request_candidates(spark, source).select(*DRIVER_CIRCUIT_KEYS).distinct()
        ),
        lambda: Grouping.of(tables["qualifying"], "driver_id"),
    )
    races = disable_broadcast_if_large(tables["races"])
    entries = with_race(best_time_entries(tables["qualifying"]), races, how="inner")
    order_cols = ["year", "race_id", "qualify_id"]
    appearances = lookup(
        entries,
        disable_broadcast_if_large(requested_pairs),
        DRIVER_CIRCUIT_KEYS,
        "left_semi",
    ).select(*DRIVER_CIRCUIT_KEYS, *order_cols, "best_time", "position")
    numbered = driver_grouping.apply(
        appearances,
        lambda df, grouping: grouping.number(
            df, DRIVER_CIRCUIT_KEYS, order_cols, "appearance_no"
        ),
    )
    return numbered.select(
        "qualify_id",
        *DRIVER_CIRCUIT_KEYS,
        "appearance_no",
        "year",
        "best_time",
        "position"
    )
