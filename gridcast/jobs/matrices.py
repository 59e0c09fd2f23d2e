"""Jobs that build, split, encode and validate the training matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.jobs.form import asof_driver_form, by_driver, get_entries_with_weather
from gridcast.operators.encoding import fit_codes, refit_codes
from gridcast.operators.splits import split_at_random, split_in_order
from gridcast.plans import features, matrices
from gridcast.plans.entries import timed_entries, with_race
from gridcast.plans.features import LAP_TIME_FEATURES, TARGET, Record
from gridcast.plans.matrices import ID_CODE_COLUMNS, POSITION_FEATURES
from gridcast.settings import CHRONOLOGY, PREDICTION_YEAR, SEED, FeatureThresholds
from gridcast.sources.output import JobOutput
from gridcast.sources.tables import TableLoader
from gridcast.workspace import run_concurrently, materialise, tidy


def require_entries(record: Record) -> Record:
    if record.entries.isEmpty():
        raise ValueError("There are no qualifying entries with a readable time")
    return record


def build_modelling_record(
    tables: TableLoader, rules: FeatureThresholds = FeatureThresholds()
) -> Record:
    """Build the cleaned entries used for feature engineering, raising ValueError if there are none.

    Falls back to `qualifying_enhanced`, if present, when the source has no `races` table.
    """
    if "races" not in tables and "qualifying_enhanced" in tables:
        return require_entries(Record.build(tables["qualifying_enhanced"], None, rules))
    return require_entries(Record.build(tables["qualifying"], tables["races"], rules))


def feature_matrix(
    tables: TableLoader, record: Record, pairs: DataFrame | None = None
) -> DataFrame:
    """Build the lap-time training matrix, using defaults if a weather or circuit table is missing."""
    return features.build_training_matrix(
        record,
        features.driver_circuit_features(record) if pairs is None else pairs,
        tables.or_empty("race_weather"),
        tables.or_empty("circuits"),
    )


@tidy
def stored_feature_matrix(tables: TableLoader) -> DataFrame:
    """Materialise the labelled rows of the training matrix for reuse in later passes."""
    return materialise(
        matrices.filter_labelled_rows(
            feature_matrix(tables, build_modelling_record(tables))
        )
    )


def build_driver_features(
    spark: SparkSession, source: str, newcomer_defaults: bool = True
) -> DataFrame:
    """Build each entry's history and comparison features, with optional cold-start defaults."""
    record = build_modelling_record(TableLoader(spark, source))
    features_df = features.driver_features(record)
    if newcomer_defaults:
        return features.with_cold_start_time(
            features.with_cold_start_defaults(features_df), record
        )
    return features_df


def build_feature_matrix(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: FeatureThresholds = FeatureThresholds(),
) -> DataFrame:
    """Build the lap-time training matrix of time, rain, history, comparison and circuit features."""
    tables = TableLoader(spark, source)
    job_output = JobOutput(spark, output)
    record = build_modelling_record(tables, rules)
    matrix = feature_matrix(tables, record)
    job_output.report(
        "feature_matrix", rows=record.entries.count(), columns=len(matrix.columns)
    )
    return matrix


@tidy
def prepare_lap_time_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Drop id columns, impute missing values, encode categoricals and standardise the features.

    Saves the fitted preprocessor to `preparation` for use in scoring.
    """
    matrix = stored_feature_matrix(TableLoader(spark, source))
    preprocessor = matrices.fit_lap_time_preprocessing(matrix)
    preprocessor.save(JobOutput(spark, output).path("preparation"))
    preprocessed_df = matrices.preprocess_lap_times(matrix, preprocessor)
    return preprocessed_df.select("qualify_id", *LAP_TIME_FEATURES, TARGET)


@tidy
def matrix_diagnostics(spark: SparkSession, source: str) -> DataFrame:
    """Check the training matrix for constant and high-variance features, and summarise the target."""
    tables = TableLoader(spark, source)
    record = Record.build(tables["qualifying"], tables["races"])
    matrix = materialise(matrices.filter_labelled_rows(feature_matrix(tables, record)))
    return matrices.feature_diagnostics(matrix, matrices.fit_type_codes(matrix))


@tidy
def prepare_position_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the position model's nine features: encoded ids, rain and imputed form.

    Saves the fitted preprocessor to `preparation`.
    """
    matrix, preprocessor = matrices.build_position_matrix(
        asof_driver_form(spark, source)
    )
    preprocessor.save(JobOutput(spark, output).path("preparation"))
    return matrix.select("qualify_id", *POSITION_FEATURES, "position")


def random_holdout_split(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Split entries with a seeded random split into a one-fifth holdout and five training folds."""
    entries = timed_entries(TableLoader(spark, source)["qualifying"])
    return split_at_random(
        entries.select("qualify_id", "race_id", "driver_id"), "qualify_id", seed
    )


def chronological_split(spark: SparkSession, source: str) -> DataFrame:
    """Split entries by time into five consecutive training folds and a test set (the last fifth)."""
    split_df = split_in_order(
        get_entries_with_weather(TableLoader(spark, source)).select(*CHRONOLOGY),
        CHRONOLOGY,
    )
    return split_df.select("qualify_id", "date", "seq", "is_test", "fold")


@tidy
def encode_ids_unseen_fallback(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Label-encode ids using only the training period, with a fallback for unseen ids.

    Saves the fitted mapping to `id_codes`.
    """
    entries = get_entries_with_weather(TableLoader(spark, source)).select(
        *CHRONOLOGY, *ID_CODE_COLUMNS
    )
    split_df = split_in_order(entries, CHRONOLOGY)
    codes = JobOutput(spark, output).table(
        "id_codes", matrices.fit_fallback_codes(split_df)
    )
    encoded_df = matrices.encode_with_fallback(split_df, codes)
    return encoded_df.select(
        "qualify_id", "is_test", *ID_CODE_COLUMNS.values(), "unseen_ids"
    )


@tidy
def prepare_chronological_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the stacked model's 14 features, standardised using training-period statistics.

    Saves the fitted preprocessor to `preparation`.
    """
    tables = TableLoader(spark, source)
    matrix, preprocessor = matrices.build_chronological_matrix(
        get_entries_with_weather(tables), by_driver(tables)
    )
    preprocessor.save(JobOutput(spark, output).path("preparation"))
    return matrix.drop("fold")


def refit_label_codes(
    spark: SparkSession, source: str, prediction_year: int = PREDICTION_YEAR
) -> DataFrame:
    """Refit label encoders for which the new season has unseen ids, and report how codes change."""
    tables = TableLoader(spark, source)
    entries = with_race(tables["qualifying"], tables["races"], how="inner")
    training_codes, prediction_codes = run_concurrently(
        spark,
        lambda: fit_codes(
            entries.filter(F.col("year") < prediction_year), list(ID_CODE_COLUMNS)
        ),
        lambda: fit_codes(
            entries.filter(F.col("year") == prediction_year), list(ID_CODE_COLUMNS)
        ),
    )
    return refit_codes(training_codes, prediction_codes).withColumnRenamed(
        "value", "id_value"
    )
