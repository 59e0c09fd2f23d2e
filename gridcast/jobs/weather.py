"""Jobs that compute rainfall totals and wet-session flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.weather import WEATHER_FLAGS
from gridcast.plans import weather
from gridcast.settings import FIRST_MODELLED_YEAR, PREDICTION_YEAR, WET_THRESHOLD_MM
from gridcast.sources.output import JobOutput
from gridcast.sources.tables import TableLoader
from gridcast.workspace import materialise


def session_windows(spark: SparkSession, source: str) -> DataFrame:
    """Return every session in the calendar with its start time and weather observation window."""
    return weather.build_session_calendar(TableLoader(spark, source)["races"])


def race_rain_flags(
    spark: SparkSession, source: str, threshold: float = WET_THRESHOLD_MM
) -> DataFrame:
    """Flag the wet sessions of every race. A race without a weather report is treated as dry."""
    tables = TableLoader(spark, source)
    flags = weather.rain_flags(tables["race_weather"], threshold)
    return (
        tables["races"]
        .join(flags, "race_id", "full")
        .select(
            "race_id", F.isnotnull("is_raining").alias("has_report"), *WEATHER_FLAGS
        )
        .fillna(0, list(WEATHER_FLAGS))
    )


def build_session_weather(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_year: int = FIRST_MODELLED_YEAR,
    last_year: int = PREDICTION_YEAR,
) -> DataFrame:
    """Sum the hourly rainfall around each session of every race.

    Writes `race_weather.csv`, which the other jobs can read in place of the trackside reports.
    """
    tables = TableLoader(spark, source)
    job_output = JobOutput(spark, output)
    sessions = weather.sessions_with_location(
        tables["races"], tables["circuits"], first_year, last_year
    )
    rainfall = materialise(weather.rain_per_race(sessions, tables["weather_hourly"]))
    job_output.csv("race_weather", rainfall)
    job_output.report("session_weather", races_written=rainfall.count())
    return rainfall
