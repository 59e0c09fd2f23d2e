"""Point-in-time driver form features for the position model, as known before each race."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import flag, row_variance, sum_columns
from gridcast.functions.text import lap_seconds, to_number
from gridcast.operators.grouping import Grouping, GroupStrategy
from gridcast.operators.joins import lookup, union_all
from gridcast.operators.summaries import fill_nulls, means
from gridcast.plans.entries import RACE_COLUMNS
from gridcast.plans.history import DRIVER_CIRCUIT_KEYS
from gridcast.settings import CHRONOLOGY, FIRST_MODELLED_YEAR, RECENT_ENTRIES, STAGES
from gridcast.workspace import materialise

FORM_INPUTS = (
    "qualify_id",
    "race_id",
    "driver_id",
    "constructor_id",
    "circuit_id",
    "date",
    "position",
    "is_raining",
)
FORM_FEATURES = (
    "driver_avg_position",
    "driver_circuit_avg",
    "driver_wet_avg",
    "driver_dry_avg",
    "driver_recent_avg",
)
FORM_COLUMNS = (*FORM_INPUTS, *FORM_FEATURES)
ADVANCED_FEATURES = (
    "driver_performance_trend",
    "driver_constructor_interaction",
    "weighted_recent_performance",
    "wet_dry_performance_ratio",
    "qualifying_time_variance",
)

# Weights for the mean of the previous five positions and the rolling mean of the last three,
# which includes the current entry.
RECENT_WEIGHT, ROLLING_WEIGHT = 0.6, 0.4


def build_position_dataset(
    qualifying: DataFrame,
    races: DataFrame,
    race_weather: DataFrame,
    first_year: int = FIRST_MODELLED_YEAR,
) -> DataFrame:
    """Inner join entries to the races from `first_year` onwards that have a weather report."""
    precipitation_cols = ("race_prcp", "quali_prcp")
    reports = race_weather.select(
        "race_id",
        "report_id",
        *(to_number(F.col(name)).alias(name) for name in precipitation_cols),
    )
    modelled_races = races.filter(F.col("year") >= first_year).select(
        "race_id", *RACE_COLUMNS
    )
    # A single aggregation picks the first report and merges it with its race. Spark also estimates
    # its size reasonably, whereas it would estimate a join of the two as larger than the entries.
    races_with_weather = (
        union_all([modelled_races, reports])
        .groupBy("race_id")
        .agg(
            *(F.max(name).alias(name) for name in (*RACE_COLUMNS, "report_id")),
            *(F.min_by(name, "report_id").alias(name) for name in precipitation_cols),
        )
        .filter(F.isnotnull("year") & F.isnotnull("report_id"))
        .withColumn("is_raining", flag(F.col("race_prcp") > 0))
        .drop("report_id")
    )
    return lookup(qualifying, races_with_weather, ["race_id"], "inner")


def _with_expanding_means(
    df: DataFrame, strategy: GroupStrategy, keys: list[str], values: dict[str, Column]
) -> DataFrame:
    sums = {name: (F.sum, value) for name, value in values.items()}
    counts = {
        f"_{name}": (F.sum, flag(value.isNotNull())) for name, value in values.items()
    }
    expanding_means = {name: F.try_divide(name, f"_{name}") for name in values}
    return (
        strategy.earlier(df, keys, "day", sums | counts)
        .withColumns(expanding_means)
        .drop(*counts)
    )


def with_form(
    entries: DataFrame, by_driver: Grouping, previous: Sequence[str] = ()
) -> DataFrame:
    """Add the driver's mean positions over strictly earlier days.

    `previous` names optional output columns for lagged positions, starting at lag 1.
    """
    position = F.col("position")
    is_wet = F.col("is_raining") == 1
    driver_keys = ["driver_id"]
    order_cols = ["day", *CHRONOLOGY[1:]]
    driver_mean_inputs = {
        "driver_avg_position": position,
        "driver_wet_avg": F.when(is_wet, position),
        "driver_dry_avg": F.when(~is_wet, position),
    }

    def add_form_features(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        if previous:
            df = strategy.previous(df, driver_keys, order_cols, "position", previous)
        df = strategy.recent_mean(
            df, driver_keys, order_cols, "position", RECENT_ENTRIES, "driver_recent_avg"
        )
        df = _with_expanding_means(df, strategy, driver_keys, driver_mean_inputs)
        return _with_expanding_means(
            df, strategy, DRIVER_CIRCUIT_KEYS, {"driver_circuit_avg": position}
        )

    form = by_driver.apply(
        entries.withColumn("day", F.unix_date("date")), add_form_features
    )
    return form.select(*entries.columns, *FORM_FEATURES, *previous)


def with_time_variance(entries: DataFrame) -> DataFrame:
    """Replace the stage time strings with their variance, ignoring unparseable values."""
    parsed = entries.withColumns({stage: lap_seconds(F.col(stage)) for stage in STAGES})
    variance = row_variance([F.col(stage) for stage in STAGES])
    return parsed.withColumn("qualifying_time_variance", variance).drop(*STAGES)


def with_advanced_form(entries: DataFrame, by_driver: Grouping) -> DataFrame:
    """Add mean-imputed form, trend, constructor interaction, weighted form and wet/dry ratio.

    Unlike the base form features, the trend and weighted form use the entry's own position.
    """
    position = F.col("position")
    driver_avg = F.col("driver_avg_position")
    lag_cols = ["_previous", "_before_previous"]
    form = materialise(with_form(entries, by_driver, lag_cols))
    team_means = materialise(
        form.groupBy("constructor_id").agg(F.avg(position).alias("team_mean"))
    )
    df = lookup(form, team_means, ["constructor_id"]).withColumn(
        "driver_constructor_interaction",
        driver_avg * F.coalesce("team_mean", driver_avg),
    )
    fill_values = means(
        df, [*FORM_FEATURES, "driver_constructor_interaction", "position"]
    )
    global_mean_position = fill_values.pop("position")

    last_three = [F.col(name).cast("double") for name in ("position", *lag_cols)]
    rolling_mean = F.try_divide(
        sum_columns([F.coalesce(value, F.lit(0.0)) for value in last_three]),
        sum_columns([flag(value.isNotNull()) for value in last_three]),
    )
    features = {
        "driver_performance_trend": F.coalesce(
            last_three[0] - last_three[1], F.lit(0.0)
        ),
        "weighted_recent_performance": RECENT_WEIGHT * F.col("driver_recent_avg")
        + ROLLING_WEIGHT * F.coalesce(rolling_mean, F.lit(global_mean_position)),
        "wet_dry_performance_ratio": F.try_divide(
            "driver_wet_avg", F.col("driver_dry_avg") + 1
        ),
    }
    return (
        fill_nulls(df, fill_values).withColumns(features).drop("team_mean", *lag_cols)
    )
