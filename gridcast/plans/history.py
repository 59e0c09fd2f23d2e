"""Driver history aggregates over all entries: per circuit, at all other circuits, and overall.

These aggregates include entries later than the one they describe; see `form` for point-in-time
features.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.numbers import array_mean, array_slope, row_mean, row_slope
from gridcast.operators.grouping import Grouping, GroupStrategy
from gridcast.operators.ordering import last_per_group
from gridcast.plans.entries import STAGE_TIMES
from gridcast.settings import (
    CHRONOLOGY,
    MIN_GENERAL_ENTRIES,
    RECENT_ENTRIES,
    FeatureThresholds,
)

DRIVER_CIRCUIT_KEYS = ["driver_id", "circuit_id"]

# Recent form over up to this many entries is unrolled into expressions that support Spark codegen.
_MAX_UNROLLED_ENTRIES = 12

CIRCUIT_HISTORY = (
    "circuit_races_count",
    "circuit_avg_position",
    "circuit_best_position",
    *(f"circuit_avg_{time_col}" for time_col in STAGE_TIMES),
    "circuit_recent_form",
    "circuit_improvement_trend",
)
GENERAL_HISTORY = (
    "has_general_history",
    "total_races",
    "general_avg_position",
    "general_best_position",
    "recent_form_position",
    "recent_form_trend",
    "consistency_score",
    "q3_reach_rate",
    "top_five_rate",
    "pole_rate",
)


def career_stats(entries: DataFrame) -> DataFrame:
    """Compute each driver's entry count, mean stage times, Q1 time stddev and mean position."""
    return entries.groupBy("driver_id").agg(
        F.count("*").alias("total_races"),
        *(F.avg(time_col).alias(f"avg_{time_col}") for time_col in STAGE_TIMES),
        F.stddev_samp("q1_time").alias("performance_variation"),
        F.avg("position").alias("avg_position"),
    )


def _entry_struct() -> Column:
    """Pack an entry into a struct that sorts chronologically."""
    return F.struct(*CHRONOLOGY, "circuit_id", "position")


def _last_positions(entries: Column, count: int = RECENT_ENTRIES) -> Column:
    """Return the positions of the latest `count` entries in an array, oldest first."""
    newest_first = F.sort_array(entries, asc=False)["position"]
    return F.reverse(F.slice(newest_first, 1, count))


def _levels() -> list[Column]:
    return [
        F.count("*").alias("circuit_races_count"),
        F.avg("position").alias("circuit_avg_position"),
        F.min("position").alias("circuit_best_position"),
        *(F.avg(time_col).alias(f"circuit_avg_{time_col}") for time_col in STAGE_TIMES),
    ]


def circuit_base_stats(entries: DataFrame) -> DataFrame:
    """Compute the order-independent circuit history aggregates per driver and circuit."""
    return entries.groupBy(*DRIVER_CIRCUIT_KEYS).agg(*_levels())


def _additive_aggregates() -> dict[str, Column]:
    """Return integer counts and sums, so subtotals can be subtracted without rounding error."""
    position = F.col("position")
    position_or_zero = F.coalesce(position, F.lit(0)).cast("bigint")
    return {
        "entries": F.count("*"),
        "placed": F.count(position),
        "position_sum": F.sum(position_or_zero),
        "position_squares": F.sum(
            (position_or_zero * position_or_zero).cast("decimal(19,0)")
        ),
        "finals": F.count_if("q3_set"),
        "top_fives": F.count_if(position <= 5),
        "poles": F.count_if(position == 1),
    }


def _recent_form(max_length: int) -> tuple[Column, Column]:
    """Return the mean and slope of the `recent` array, which has at most `max_length` positions."""
    recent = F.col("recent")
    if not 0 < max_length <= _MAX_UNROLLED_ENTRIES:
        return array_mean(recent), array_slope(recent)
    positions = [F.get(recent, index) for index in range(max_length)]
    return row_mean(positions), row_slope(positions)


def _general_features(min_entries: int, recent_entries: int) -> list[Column]:
    """Derive the general history columns from the additive aggregates, `best` and `recent`."""
    entry_count = F.col("entries")
    position_count = F.col("placed")
    recent_mean, recent_slope = _recent_form(recent_entries)
    position_sum = F.col("position_sum").cast("decimal(19,0)")
    variance_numerator = (
        position_count * F.col("position_squares") - position_sum * position_sum
    ).cast("double")
    stddev = F.sqrt(
        F.try_divide(variance_numerator, position_count * (position_count - 1.0))
    )
    features = {
        "total_races": entry_count,
        "general_avg_position": F.try_divide("position_sum", position_count),
        "general_best_position": F.col("best"),
        "recent_form_position": recent_mean,
        "recent_form_trend": recent_slope,
        "consistency_score": 1 / (1 + stddev),
        "q3_reach_rate": F.try_divide("finals", entry_count),
        "top_five_rate": F.try_divide("top_fives", entry_count),
        "pole_rate": F.try_divide("poles", entry_count),
    }
    has_history = entry_count >= min_entries
    return [
        has_history.alias("has_general_history"),
        *(F.when(has_history, value).alias(name) for name, value in features.items()),
    ]


def overall_history(
    entries: DataFrame,
    min_entries: int = MIN_GENERAL_ENTRIES,
    recent_entries: int = RECENT_ENTRIES,
) -> DataFrame:
    """Compute each driver's position stats, consistency, recent form and rates over all entries."""
    recent_positions = (
        last_per_group(entries, ["driver_id"], CHRONOLOGY, recent_entries)
        .groupBy("driver_id")
        .agg(_last_positions(F.collect_list(_entry_struct())).alias("recent"))
    )
    return (
        entries.groupBy("driver_id")
        .agg(
            *(
                agg_expr.alias(name)
                for name, agg_expr in _additive_aggregates().items()
            ),
            F.min("position").alias("best"),
        )
        .join(recent_positions, "driver_id")
        .select("driver_id", *_general_features(min_entries, recent_entries))
    )


def _aggregate_driver_circuits(
    entries: DataFrame, strategy: GroupStrategy, recent_entries: int
) -> DataFrame:
    """Compute circuit history, additive aggregates and `latest` entries per driver and circuit."""
    position = F.col("position")
    recency_rank = F.col("age")
    newest_first = [F.desc_nulls_last(name) for name in CHRONOLOGY]
    is_recent = recency_rank <= RECENT_ENTRIES
    # Unlike collect_list, these let Spark aggregate the sorted rows without sorting them again.
    latest_entries = [
        F.max(F.when(recency_rank == offset + 1, _entry_struct()))
        for offset in range(recent_entries)
    ]
    return (
        strategy.number(
            entries,
            DRIVER_CIRCUIT_KEYS,
            newest_first,
            "age",
            {"own_mean": F.avg(position)},
        )
        .groupBy(*DRIVER_CIRCUIT_KEYS)
        .agg(
            *_levels(),
            F.avg(F.when(is_recent, position)).alias("circuit_recent_form"),
            F.coalesce(F.regr_slope(position, -recency_rank), F.lit(0.0)).alias(
                "circuit_improvement_trend"
            ),
            (F.count_if(position < F.col("own_mean")) / F.count("*")).alias(
                "outperformance_rate"
            ),
            *(
                agg_expr.alias(name)
                for name, agg_expr in _additive_aggregates().items()
            ),
            F.array_compact(F.array(*latest_entries)).alias("latest"),
        )
    )


def _leave_one_circuit_out(circuit_stats: DataFrame, recent_entries: int) -> DataFrame:
    """Replace each circuit's aggregates with those over all of the driver's other circuits.

    This avoids a self-join. Sums are the driver's total minus the circuit's subtotal, the best
    position changes only for the circuit where it was set, and the last n entries at other circuits
    come from the n + 1 most recently visited ones. The null-circuit row (unknown races) excludes
    nothing. The windows process one row per circuit, regardless of the driver's entry count.
    """
    circuit_id = F.col("circuit_id")
    best_position = F.col("circuit_best_position")
    recency_window = Window.partitionBy("driver_id").orderBy(
        F.array_max("latest").desc()
    )
    unbounded_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_recent_circuit = F.row_number().over(recency_window) <= recent_entries + 1
    other_circuit_sums = {
        name: F.sum(name).over(unbounded_window)
        - F.when(circuit_id.isNotNull(), F.col(name)).otherwise(0)
        for name in _additive_aggregates()
    }
    flagged = circuit_stats.withColumns(
        {
            **other_circuit_sums,
            "latest": F.when(is_recent_circuit, F.col("latest")),
            "holds_best": F.coalesce(
                circuit_id
                == F.min_by(circuit_id, best_position).over(unbounded_window),
                F.lit(False),
            ),
        }
    )

    driver_window = Window.partitionBy("driver_id")
    is_best_circuit = F.col("holds_best")
    next_best_position = F.min(F.when(~is_best_circuit, best_position)).over(
        driver_window
    )
    other_circuit_entries = F.filter(
        "latest",
        lambda entry: F.coalesce(entry["circuit_id"] != circuit_id, F.lit(True)),
    )
    return flagged.withColumns(
        {
            "best": F.when(is_best_circuit, next_best_position).otherwise(
                F.min(best_position).over(driver_window)
            ),
            "latest": F.flatten(F.collect_list("latest").over(driver_window)),
        }
    ).withColumn("recent", _last_positions(other_circuit_entries, recent_entries))


def pair_histories(
    entries: DataFrame,
    by_driver: Grouping,
    rules: FeatureThresholds = FeatureThresholds(),
) -> DataFrame:
    """Compute circuit history and leave-one-circuit-out general history per driver and circuit.

    A driver's entries for unknown races are grouped into a null-circuit row, whose general history
    covers all entries. `outperformance_rate` is the fraction of entries in which the driver beat
    their own mean position at the circuit.
    """

    def aggregate_histories(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        circuit_stats = _aggregate_driver_circuits(df, strategy, rules.recent_entries)
        return _leave_one_circuit_out(circuit_stats, rules.recent_entries)

    has_circuit = F.isnotnull("circuit_id")
    circuit_cols = [
        F.when(has_circuit, F.col(name)).alias(name)
        for name in (*CIRCUIT_HISTORY, "outperformance_rate")
    ]
    general_cols = _general_features(rules.min_general_entries, rules.recent_entries)
    return by_driver.apply(entries, aggregate_histories).select(
        *DRIVER_CIRCUIT_KEYS, *circuit_cols, *general_cols
    )


def with_prior_season_stats(entries: DataFrame, by_driver: Grouping) -> DataFrame:
    """Add the driver's mean and minimum `best_time` at the entry's circuit in earlier years."""
    aggregations = {
        "driver_track_avg_time": (F.sum, F.col("best_time")),
        "driver_track_best_time": (F.min, F.col("best_time")),
        "driver_track_appearances": (F.sum, F.lit(1)),
    }
    mean_time = F.col("driver_track_avg_time") / F.col("driver_track_appearances")
    return (
        by_driver.apply(
            entries,
            lambda df, strategy: strategy.earlier(
                df, DRIVER_CIRCUIT_KEYS, "year", aggregations
            ),
        )
        .withColumn("driver_track_avg_time", mean_time)
        .fillna(0, ["driver_track_appearances"])
    )
