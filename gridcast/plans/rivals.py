"""Driver performance relative to the field and to teammates.

Comparisons use sums and counts per grid position, which avoids a pairwise self-join of entries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.grouping import Grouping, GroupStrategy
from gridcast.operators.joins import lookup, union_all
from gridcast.operators.ordering import first_per_group
from gridcast.settings import CHRONOLOGY
from gridcast.workspace import materialise

FIELD_COMPARISON = ("position_vs_field", "percentile_rank", "outperformance_rate")
TEAMMATE_COMPARISON = ("has_teammate_data", "teammate_gap", "beats_teammate")

# Default gap (in seconds) and beat rate for a driver with no teammate to compare against.
NEUTRAL_GAP, NEUTRAL_BEAT_RATE = 0.5, 0.5


def _count_entries_where(condition: Column) -> Column:
    """Sum the pre-aggregated `count` column over rows that match the condition."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def with_field_rank(
    df: DataFrame, entries: DataFrame, field_col: str, mean_col: str
) -> DataFrame:
    """Rank each row's mean position against the entries with the same `field_col` value.

    `df` should already be materialised. Positions are integers, so `position < mean` is equivalent
    to `position < ceil(mean)`. The rounded means are unioned with the field's counts per position,
    and a cumulative sum gives the rank.
    """
    with_threshold = df.withColumn("mark", F.ceil(mean_col))
    counts = entries.groupBy(
        field_col, F.col("position").cast("bigint").alias("mark")
    ).count()
    race_means = entries.groupBy(field_col, "race_id").agg(
        F.avg("position").alias("race_mean")
    )
    field_window = Window.partitionBy(field_col)
    has_position = F.isnotnull("mark")
    num_ahead = _count_entries_where(has_position).over(
        field_window.orderBy("mark")
    ) - F.col("count")
    ranks = materialise(
        union_all([with_threshold.select(field_col, "mark"), counts, race_means])
        .filter(F.isnotnull(field_col))
        .groupBy(field_col, "mark")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("count"),
            F.avg("race_mean").alias("level"),
        )
        .select(
            field_col,
            "mark",
            F.max("level").over(field_window).alias("level"),
            F.when(has_position, 100 * num_ahead / F.sum("count").over(field_window))
            .otherwise(0.0)
            .alias("percentile_rank"),
        )
    )
    return (
        lookup(with_threshold, ranks, [field_col, "mark"], null_safe=True)
        .withColumn("position_vs_field", F.col(mean_col) - F.col("level"))
        .drop("mark", "level")
    )


def compare_to_field(entries: DataFrame, field_col: str) -> DataFrame:
    """Compare each driver's mean position with every field the driver competed in.

    `outperformance_rate` is the fraction of entries in which the driver beat their own mean.
    """
    position = F.col("position")
    driver_window = Window.partitionBy("driver_id", field_col)
    mean_position = F.try_divide(
        F.sum(position * F.col("count")).over(driver_window),
        _count_entries_where(position.isNotNull()).over(driver_window),
    )
    driver_stats = materialise(
        entries.groupBy("driver_id", field_col, position)
        .count()
        .withColumn("mean", mean_position)
        .groupBy("driver_id", field_col, "mean")
        .agg(
            (_count_entries_where(position < F.col("mean")) / F.sum("count")).alias(
                "outperformance_rate"
            )
        )
    )
    ranked = with_field_rank(driver_stats, entries, field_col, "mean")
    return ranked.select("driver_id", field_col, *FIELD_COMPARISON)


def with_teammate(entries: DataFrame, by_race: Grouping) -> DataFrame:
    """Compare each driver's first entry in a race with a teammate's first entry.

    Ordered by `qualify_id`, a team's first driver is compared with its second, and all others with
    its first. A driver's later entries in the race get the same values, with `is_first_entry` false.
    """
    team_keys = ["race_id", "constructor_id"]
    driver_keys = ["race_id", "driver_id"]
    entry_id = F.col("qualify_id")
    is_not_first_driver = F.col("driver_id") != F.col("first_driver_id")

    def first_entry_aggs(prefix: str, order_by: Column) -> dict[str, Column]:
        return {
            f"{prefix}_{name}": F.min_by(name, order_by)
            for name in ("driver_id", "position")
        }

    def teammate_col(name: str) -> Column:
        return F.when(is_not_first_driver, F.col(f"first_{name}")).otherwise(
            F.col(f"second_{name}")
        )

    def add_teammate_columns(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        df = strategy.attach(df, team_keys, first_entry_aggs("first", entry_id))
        df = strategy.attach(
            df,
            team_keys,
            first_entry_aggs("second", F.when(is_not_first_driver, entry_id)),
        )
        driver_aggs = {
            "first_entry": F.min(entry_id),
            "teammate_id": F.min_by(teammate_col("driver_id"), entry_id),
            "teammate_gap": F.min_by(
                F.try_subtract("position", teammate_col("position")), entry_id
            ),
        }
        return strategy.attach(df, driver_keys, driver_aggs)

    has_teammate = F.isnotnull("teammate_id")
    is_ahead = F.coalesce(F.col("teammate_gap") < 0, F.lit(False))
    return by_race.apply(entries, add_teammate_columns).select(
        *entries.columns,
        (entry_id == F.col("first_entry")).alias("is_first_entry"),
        "teammate_id",
        has_teammate.alias("has_teammate_data"),
        "teammate_gap",
        F.when(has_teammate, is_ahead).alias("beats_teammate"),
    )


def compare_to_teammates(entries: DataFrame) -> DataFrame:
    """For each team and driver, compute the absolute gap in mean Q1 time to the team's other
    drivers across all seasons, and how often the driver beat their mean position.

    Teammate totals are derived by subtracting the driver's totals from the team's.
    """
    group_keys = ["constructor_id", "driver_id"]
    aggs = {
        "count": F.count("*"),
        "placed": F.count("position"),
        "positions": F.coalesce(F.sum("position"), F.lit(0)),
        "seconds": F.sum("q1_time"),
    }
    team_totals = entries.groupBy("constructor_id").agg(
        *(agg.alias(f"team_{name}") for name, agg in aggs.items())
    )
    position_totals = entries.groupBy(*group_keys, "position").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )

    def teammate_total(name: str) -> Column:
        return F.col(f"team_{name}") - F.sum(name).over(Window.partitionBy(*group_keys))

    teammate_stats = {
        "other_entries": teammate_total("count"),
        "other_time": F.try_divide(teammate_total("seconds"), teammate_total("count")),
        "other_position": F.try_divide(
            teammate_total("positions"), teammate_total("placed")
        ),
    }
    entry_count = F.sum("count")
    has_no_teammate = F.max("other_entries") == 0
    gap = F.abs(F.sum("seconds") / entry_count - F.max("other_time"))
    beat_rate = (
        _count_entries_where(F.col("position") < F.col("other_position")) / entry_count
    )
    return (
        lookup(position_totals, materialise(team_totals), ["constructor_id"])
        .withColumns(teammate_stats)
        .groupBy(*group_keys)
        .agg(
            entry_count.alias("entries"),
            F.max("other_entries").alias("other_entries"),
            F.when(has_no_teammate, NEUTRAL_GAP)
            .otherwise(gap)
            .alias("teammate_gap_sec"),
            F.when(has_no_teammate, NEUTRAL_BEAT_RATE)
            .otherwise(beat_rate)
            .alias("beat_teammate_rate"),
        )
    )


def teammate_profile(entries: DataFrame) -> DataFrame:
    """Return each driver's `compare_to_teammates` metrics for whichever of their teams debuted last."""
    team_debuts = first_per_group(
        entries.select("constructor_id", *CHRONOLOGY), ["constructor_id"], CHRONOLOGY
    )
    metrics = F.struct("constructor_id", "teammate_gap_sec", "beat_teammate_rate")
    return (
        lookup(compare_to_teammates(entries), team_debuts, ["constructor_id"])
        .groupBy("driver_id")
        .agg(
            F.max_by(metrics, F.struct(*CHRONOLOGY)).alias("newest"),
            F.count("*").alias("teams"),
        )
        .select(
            "driver_id",
            "newest.constructor_id",
            "teams",
            "newest.teammate_gap_sec",
            "newest.beat_teammate_rate",
        )
    )
