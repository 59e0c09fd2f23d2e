"""Streaming job that incrementally updates each session's rainfall total."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numbers import array_sum, flag
from gridcast.plans import weather
from gridcast.settings import FIRST_MODELLED_YEAR, PREDICTION_YEAR, WET_THRESHOLD_MM
from gridcast.sources.output import JobOutput
from gridcast.sources.stored_table import StoredTable
from gridcast.sources.tables import TableLoader
from gridcast.streaming.runner import empty_table, run_available
from gridcast.workspace import materialise

_SESSION_KEYS = ["race_id", "session"]
_SESSION_RAIN_SCHEMA = (
    "race_id bigint, session string, hours array<struct<obs_time: timestamp_ntz, prcp: double>>, "
    "n_hours bigint, prcp double, is_wet int"
)


def compute_updated_totals(readings: DataFrame, existing: DataFrame) -> DataFrame:
    """Recompute the rainfall totals of the sessions affected by `readings`.

    Each session stores the few hourly readings in its window alongside its total, so a revised
    reading replaces the earlier value instead of being double-counted.
    """
    updates = readings.groupBy(*_SESSION_KEYS).agg(
        F.collect_list(F.struct("obs_time", "prcp")).alias("arrived")
    )
    unchanged_hours = F.filter(
        "hours",
        lambda hour: ~F.array_contains(F.col("arrived.obs_time"), hour["obs_time"]),
    )
    merged_hours = F.sort_array(
        F.concat("arrived", F.coalesce(unchanged_hours, F.array()))
    )
    return (
        updates.join(existing.select(*_SESSION_KEYS, "hours"), _SESSION_KEYS, "left")
        .select(*_SESSION_KEYS, merged_hours.alias("hours"))
        .withColumn("n_hours", F.size("hours").cast("bigint"))
        .withColumn("prcp", array_sum(F.col("hours"), lambda hour, _: hour["prcp"]))
        .withColumn("is_wet", flag(F.col("prcp") > WET_THRESHOLD_MM))
    )


def stream_session_rain(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    first_year: int = FIRST_MODELLED_YEAR,
    last_year: int = PREDICTION_YEAR,
) -> DataFrame:
    """Update each session's rainfall total as new and revised hourly readings arrive.

    The state store holds the latest reading per location and hour, and emits only updated rows.
    """
    tables = TableLoader(spark, source)
    out = JobOutput(spark, output)
    target = empty_table(out, "session_rain", _SESSION_RAIN_SCHEMA, _SESSION_KEYS)
    sessions = weather.sessions_with_location(
        tables["races"], tables["circuits"], first_year, last_year
    )

    def process_batch(readings: DataFrame) -> dict[StoredTable, DataFrame]:
        matched = materialise(weather.join_session_readings(sessions, readings))
        return {target: compute_updated_totals(matched, target.rows_for(matched))}

    latest_readings = weather.latest_readings(
        tables.stream("weather_hourly", files_per_batch)
    )
    run_available(latest_readings, out, "session_rain", process_batch, "update")
    return target.read().drop("hours")
