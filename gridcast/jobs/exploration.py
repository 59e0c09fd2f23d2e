"""Jobs that profile the input tables and features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.jobs.form import asof_driver_form
from gridcast.jobs.loading import CORE_TABLES, PREVIEW_ROWS
from gridcast.operators import profiling, summaries
from gridcast.operators.histograms import histogram
from gridcast.operators.joins import lookup, union_all
from gridcast.plans import coverage
from gridcast.plans.entries import best_time_entries, with_best_time, with_race
from gridcast.plans.form import FORM_FEATURES
from gridcast.settings import PREDICTION_YEAR
from gridcast.sources.output import JobOutput
from gridcast.sources.tables import TableLoader
from gridcast.workspace import run_concurrently, materialise

EXPLORED_TABLES = ("qualifying", "races", "race_weather", "drivers", "constructors")
PROFILED_FEATURES = (*FORM_FEATURES, "position")


def _with_table_name(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), "*")


def data_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each input table's size and missing values, plus key counts and checks for entries."""
    tables = TableLoader(spark, source)
    completeness_dfs = [
        _with_table_name(name, profiling.summarise_completeness(tables[name]))
        for name in CORE_TABLES
    ]
    checks_df = coverage.entry_checks(with_race(tables["qualifying"], tables["races"]))
    metrics_df = union_all(
        [*completeness_dfs, _with_table_name("qualifying", checks_df)]
    )
    return metrics_df.groupBy("table_name").agg(
        *(F.max(name).alias(name) for name in metrics_df.columns[1:])
    )


def column_null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the position, type, nulls and missing-value markers of the explored tables' columns."""
    tables = TableLoader(spark, source)
    return union_all(
        _with_table_name(name, profiling.profile_columns(tables[name]))
        for name in EXPLORED_TABLES
    )


def preview_tables(
    spark: SparkSession, source: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of each explored table, ordered by key and serialised as JSON."""
    tables = TableLoader(spark, source)

    def head(df: DataFrame) -> DataFrame:
        key = F.col(df.columns[0])
        row_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        return (
            df.orderBy(key)
            .limit(rows)
            .select(key.alias("key"), row_json.alias("content"))
        )

    return union_all(
        _with_table_name(name, head(tables[name])) for name in EXPLORED_TABLES
    )


def audit_entry_links(spark: SparkSession, source: str) -> DataFrame:
    """Find orphaned foreign keys and count the entries affected by each.

    These entries get nulls in a left join and are silently dropped by an inner join.
    """
    tables = TableLoader(spark, source)
    entries = tables["qualifying"]
    race_entry_counts = materialise(
        entries.groupBy("race_id").agg(F.count("*").alias("entries"))
    )
    foreign_keys = [
        ("races", "race_id", race_entry_counts),
        ("race_weather", "race_id", race_entry_counts),
        (
            "circuits",
            "circuit_id",
            lookup(race_entry_counts, tables["races"], ["race_id"], "inner"),
        ),
        ("drivers", "driver_id", entries.withColumn("entries", F.lit(1))),
        ("constructors", "constructor_id", entries.withColumn("entries", F.lit(1))),
    ]
    return union_all(
        referencing_df.groupBy(join_key)
        .agg(F.sum("entries").alias("entries"))
        .join(tables[name].select(join_key).distinct(), join_key, "left_anti")
        .select(
            F.lit(name).alias("table_name"),
            F.col(join_key).alias("missing_id"),
            "entries",
        )
        for name, join_key, referencing_df in foreign_keys
    )


def qualifying_coverage(
    spark: SparkSession, source: str, prediction_year: int = PREDICTION_YEAR
) -> DataFrame:
    """Summarise entry coverage and the correlation between best time and position."""
    tables = TableLoader(spark, source)
    entries = with_race(with_best_time(tables["qualifying"]), tables["races"])
    return coverage.scope_coverage(entries, prediction_year)


def new_and_experienced_drivers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    prediction_year: int = PREDICTION_YEAR,
) -> DataFrame:
    """Classify the prediction season's drivers as new or experienced by their training history."""
    tables = TableLoader(spark, source)
    job_output = JobOutput(spark, output)
    entries = with_race(
        best_time_entries(tables["qualifying"]), tables["races"], how="inner"
    )
    drivers = job_output.table(
        "driver_experience",
        coverage.driver_experience(entries, prediction_year)
        .join(tables["drivers"], "driver_id", "left")
        .select(
            "driver_id",
            "forename",
            "surname",
            "status",
            "training_entries",
            "prediction_entries",
        ),
    )
    counts = [
        F.count_if(F.col("status") == status).alias(status)
        for status in ("new", "experienced")
    ]
    job_output.report("driver_experience", **drivers.agg(*counts).first().asDict())
    return drivers


def approx_season_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct driver, team, race and circuit counts per season in a single pass."""
    tables = TableLoader(spark, source)
    entries = with_race(tables["qualifying"], tables["races"], how="inner")
    return coverage.season_coverage_estimates(entries)


def approx_stage_time_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles of each stage time per circuit in a single pass."""
    tables = TableLoader(spark, source)
    entries = with_race(tables["qualifying"], tables["races"], how="inner")
    return coverage.stage_quartile_estimates(entries)


def _load_form_features(spark: SparkSession, source: str) -> DataFrame:
    return asof_driver_form(spark, source).select(*PROFILED_FEATURES)


def _compute_correlations(features: DataFrame) -> DataFrame:
    correlations_df = summaries.correlations(features, PROFILED_FEATURES)
    return correlations_df.withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )


def _compute_histograms(features: DataFrame) -> DataFrame:
    unpivoted_df = summaries.unpivot_columns(features, PROFILED_FEATURES)
    return histogram(unpivoted_df, ["column_name"], "value").withColumnRenamed(
        "column_name", "feature"
    )


def form_feature_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlate the form features with each other and with position."""
    return _compute_correlations(_load_form_features(spark, source))


def form_feature_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute histograms of each form feature and of position, using 30 equal-width bins."""
    return _compute_histograms(materialise(_load_form_features(spark, source)))


def profile_form_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarise each form feature and the target, and write their correlations and histograms."""
    job_output = JobOutput(spark, output)
    features = materialise(_load_form_features(spark, source))
    summary_df, *_ = run_concurrently(
        spark,
        lambda: summaries.describe(features, PROFILED_FEATURES),
        lambda: job_output.table(
            "feature_correlations", _compute_correlations(features)
        ),
        lambda: job_output.table("feature_histograms", _compute_histograms(features)),
    )
    return summary_df.withColumnRenamed("column_name", "feature")
