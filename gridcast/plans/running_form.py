"""Fixed-size summaries of driver form that can be updated incrementally with out-of-order entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import array_mean
from gridcast.operators.ordering import last_per_group
from gridcast.settings import CHRONOLOGY, RECENT_ENTRIES

SUMMARY_SCHEMA = (
    "driver_id bigint, total_races bigint, placed bigint, position_sum bigint, poles bigint, "
    "best_position int, "
    "latest array<struct<date: date, race_id: bigint, qualify_id: bigint, position: int>>"
)
_SUM_COLUMNS = ("total_races", "placed", "position_sum", "poles")


def summarise_drivers(entries: DataFrame) -> DataFrame:
    """Aggregate each driver's totals, best position and `latest` entries (newest first)."""
    totals = entries.groupBy("driver_id").agg(
        F.count("*").alias("total_races"),
        F.count("position").alias("placed"),
        F.coalesce(F.sum("position"), F.lit(0)).alias("position_sum"),
        F.count_if(F.col("position") == 1).alias("poles"),
        F.min("position").alias("best_position"),
    )
    newest_first = F.sort_array(
        F.collect_list(F.struct(*CHRONOLOGY, "position")), asc=False
    )
    latest_entries = (
        last_per_group(entries, ["driver_id"], CHRONOLOGY, RECENT_ENTRIES)
        .groupBy("driver_id")
        .agg(newest_first.alias("latest"))
    )
    return totals.join(latest_entries, "driver_id")


def merge_summaries(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge incoming summaries with existing ones, returning only the drivers in `incoming`."""
    previous = existing.select(
        "driver_id", F.struct(*_SUM_COLUMNS, "best_position", "latest").alias("old")
    )
    combined_entries = F.concat("latest", F.coalesce("old.latest", F.array()))
    return incoming.join(previous, "driver_id", "left").select(
        "driver_id",
        *(
            (F.col(name) + F.coalesce(f"old.{name}", F.lit(0))).alias(name)
            for name in _SUM_COLUMNS
        ),
        F.least("best_position", "old.best_position").alias("best_position"),
        F.slice(F.sort_array(combined_entries, asc=False), 1, RECENT_ENTRIES).alias(
            "latest"
        ),
    )


def current_form(summaries: DataFrame) -> DataFrame:
    return summaries.select(
        "driver_id",
        "total_races",
        F.col("latest")[0]["date"].alias("last_date"),
        F.try_divide("position_sum", "placed").alias("avg_position"),
        "best_position",
        "poles",
        array_mean(F.col("latest.position")).alias("recent_form_position"),
    )
