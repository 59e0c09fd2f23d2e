"""Per-race rain flags from trackside reports and precipitation totals from hourly readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import finite
from gridcast.functions.weather import (
    SESSION_FLAGS,
    session_flags,
    session_start,
    weather_window,
)
from gridcast.operators.joins import lookup
from gridcast.operators.ordering import first_per_group
from gridcast.settings import SESSIONS, WET_THRESHOLD_MM

PRECIPITATION_COLUMNS = tuple(f"{session}_prcp" for session in SESSIONS)


def rain_flags(
    race_weather: DataFrame, threshold: float = WET_THRESHOLD_MM
) -> DataFrame:
    """Flag wet sessions from each race's first report; `is_raining` is set if any session is wet."""
    first_reports = first_per_group(race_weather, ["race_id"], ["report_id"])
    flags = first_reports.select("race_id", *session_flags(threshold))
    return flags.withColumn("is_raining", F.greatest(*SESSION_FLAGS))


def build_session_calendar(races: DataFrame) -> DataFrame:
    """Explode each race into six session rows, each with its start time and weather window."""

    def build_session_struct(session: str):
        prefix = "" if session == "race" else f"{session}_"
        start = session_start(
            F.col(f"{prefix}date").cast("string"), F.col(f"{prefix}time")
        )
        return F.struct(F.lit(session).alias("session"), start.alias("starts_at"))

    sessions = races.select(
        "race_id", "circuit_id", F.inline(F.array(*map(build_session_struct, SESSIONS)))
    )
    window_start, window_end = weather_window(F.col("starts_at"))
    return sessions.select(
        "race_id",
        "session",
        "circuit_id",
        "starts_at",
        window_start.alias("window_start"),
        window_end.alias("window_end"),
    )


def sessions_with_location(
    races: DataFrame, circuits: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return the given seasons' sessions at known circuits, with their coordinates and date."""
    coordinates = circuits.select(
        "circuit_id",
        *(F.when(~F.isnan(axis), F.col(axis)).alias(axis) for axis in ("lat", "lng")),
    )
    sessions = build_session_calendar(
        races.filter(F.col("year").between(first_year, last_year))
    )
    joined = lookup(sessions, coordinates, ["circuit_id"], "inner")
    return joined.withColumn("day", F.col("starts_at").cast("date"))


def latest_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by location and time, keeping the last fetched. Supports streaming."""
    return readings.groupBy("lat", "lng", "obs_time").agg(
        finite(F.max_by("prcp", "reading_id")).alias("prcp")
    )


def join_session_readings(sessions: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each session to the deduplicated readings within its weather window.

    Windows never cross midnight, so the interval join runs as an equi-join on location and day.
    Each session matches only one day's readings, however many sessions share that join key.
    """
    readings_with_day = readings.withColumn("day", F.col("obs_time").cast("date"))
    return (
        lookup(sessions, readings_with_day, ["lat", "lng", "day"], "inner")
        .filter(F.col("obs_time").between(F.col("window_start"), F.col("window_end")))
        .select("race_id", "session", "obs_time", "prcp")
    )


def rain_per_race(sessions: DataFrame, readings: DataFrame) -> DataFrame:
    """Sum rainfall (mm) per race and session: 0 with no readings, null with no start or location."""
    has_join_keys = F.isnotnull("day") & F.isnotnull("lat") & F.isnotnull("lng")
    baseline = sessions.select(
        "race_id", "session", "circuit_id", F.when(has_join_keys, 0.0).alias("prcp")
    )
    session_readings = join_session_readings(sessions, latest_readings(readings))
    session_totals = [
        F.sum(F.when(F.col("session") == session, F.col("prcp"))).alias(name)
        for session, name in zip(SESSIONS, PRECIPITATION_COLUMNS)
    ]
    return (
        baseline.unionByName(session_readings, allowMissingColumns=True)
        .groupBy("race_id")
        .agg(F.max("circuit_id").alias("circuit_id"), *session_totals)
        .select("circuit_id", "race_id", *PRECIPITATION_COLUMNS)
    )
