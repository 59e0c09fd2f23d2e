"""Exact and sketch-based coverage metrics for qualifying entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.text import lap_seconds
from gridcast.operators.summaries import unpivot_columns, pearson
from gridcast.plans.entries import season_split_label
from gridcast.settings import STAGES
from gridcast.workspace import materialise

SCOPES = ["all", "timed", "train", "predict"]

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def scope_coverage(entries_df: DataFrame, prediction_year: int) -> DataFrame:
    """Return the year range, distinct id counts and time-position correlation for each scope:
    all, timed, training and prediction entries."""
    is_timed = F.isnotnull("best_time")
    split_label = season_split_label(prediction_year)
    scopes = F.array(
        F.lit("all"), F.when(is_timed, "timed"), F.when(is_timed, split_label)
    )
    entities = ("race", "circuit", "driver")
    id_columns = {entity: F.col(f"{entity}_id") for entity in entities}
    scoped_df = materialise(
        entries_df.select(
            scopes.alias("scopes"),
            *id_columns.values(),
            "year",
            "best_time",
            "position",
        )
    )
    scope = F.explode("scopes").alias("scope")
    # Deduplicate before exploding the scopes, since each id has only a few scope combinations.
    id_map = F.create_map(
        *(item for entity in entities for item in (F.lit(entity), id_columns[entity]))
    )
    count_exprs = {
        f"n_{entity}s": F.count(F.when(F.col("kind") == entity, F.col("id")))
        for entity in entities
    }
    distinct_counts_df = (
        scoped_df.select("scopes", F.explode(id_map).alias("kind", "id"))
        .distinct()
        .select(scope, "kind", "id")
        .distinct()
        .groupBy("scope")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    metrics_df = (
        scoped_df.select(scope, "*")
        .groupBy("scope")
        .agg(
            F.count("*").alias("entries"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            pearson(F.col("best_time"), F.col("position")).alias("time_position_corr"),
        )
        .join(distinct_counts_df, "scope")
        .select(
            "scope",
            "entries",
            "first_year",
            "last_year",
            *count_exprs,
            "time_position_corr",
        )
    )
    all_scopes_df = entries_df.sparkSession.range(1).select(
        F.explode(F.lit(SCOPES)).alias("scope")
    )
    return all_scopes_df.join(metrics_df, "scope", "left").fillna(
        0, ["entries", *count_exprs]
    )


def season_coverage_estimates(entries_df: DataFrame) -> DataFrame:
    """Estimate distinct ids per season with HyperLogLog, merging the sketches for an `all` row."""
    entities = ("driver", "constructor", "race", "circuit")
    seasons_df = entries_df.groupBy(F.col("year").cast("string").alias("season")).agg(
        F.count("*").alias("entries"),
        *(
            F.hll_sketch_agg(f"{entity}_id", SKETCH_BITS).alias(entity)
            for entity in entities
        ),
    )
    overall_df = seasons_df.agg(
        F.lit("all").alias("season"),
        F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"),
        *(F.hll_union_agg(entity).alias(entity) for entity in entities),
    )
    estimates = [
        F.hll_sketch_estimate(entity).alias(f"n_{entity}s") for entity in entities
    ]
    return seasons_df.unionByName(overall_df).select("season", "entries", *estimates)


def stage_quartile_estimates(entries_df: DataFrame) -> DataFrame:
    """Return the exact count, min and max, and approximate quartiles per circuit and stage."""
    parsed_df = entries_df.withColumns(
        {stage: lap_seconds(F.col(stage)) for stage in STAGES}
    )
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        unpivot_columns(parsed_df, STAGES, keep=["circuit_id"])
        .filter(F.isnotnull("value"))
        .groupBy("circuit_id", F.col("column_name").alias("stage"))
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_time"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("p25", "p50", "p75"))
            ),
            F.max("value").alias("max_time"),
        )
    )


def entry_checks(entries_df: DataFrame) -> DataFrame:
    """Return distinct driver, circuit and race counts and Q1 metrics; empty without drivers."""
    checks_df = entries_df.withColumn("q1", lap_seconds(F.col("q1"))).agg(
        *(
            F.count_distinct(f"{entity}_id").alias(f"unique_{entity}s")
            for entity in ("driver", "circuit", "race")
        ),
        F.count_if(F.isnull("q1")).alias("q1_missing"),
        F.avg("q1").alias("avg_q1_time"),
    )
    return checks_df.filter(F.col("unique_drivers") > 0)


def driver_experience(entries_df: DataFrame, prediction_year: int) -> DataFrame:
    """Label prediction-season drivers `experienced` if they have earlier entries, else `new`."""
    split_label = season_split_label(prediction_year)
    status = F.when(F.col("training_entries") > 0, "experienced").otherwise("new")
    return (
        entries_df.groupBy("driver_id")
        .agg(
            F.count_if(split_label == "train").alias("training_entries"),
            F.count_if(split_label == "predict").alias("prediction_entries"),
        )
        .filter(F.col("prediction_entries") > 0)
        .withColumn("status", status)
    )
