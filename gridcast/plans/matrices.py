"""Preprocess feature tables into numeric matrices for model training."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numbers import flag, sum_columns
from gridcast.operators.encoding import encode, fit_codes
from gridcast.operators.grouping import Grouping
from gridcast.operators.scaling import Scaler
from gridcast.operators.splits import split_in_order
from gridcast.operators.summaries import describe_median_filled, fill_nulls, medians
from gridcast.plans.features import LAP_TIME_FEATURES, TARGET
from gridcast.plans.form import (
    ADVANCED_FEATURES,
    FORM_FEATURES,
    FORM_INPUTS,
    with_advanced_form,
    with_time_variance,
)
from gridcast.settings import CHRONOLOGY
from gridcast.sources import filesystem
from gridcast.sources.schemas import UNKNOWN_TYPE, require_columns
from gridcast.workspace import run_concurrently, materialise

ID_CODE_COLUMNS = {
    f"{entity}_id": f"{entity}_code" for entity in ("driver", "constructor", "circuit")
}
POSITION_FEATURES = (*ID_CODE_COLUMNS.values(), "is_raining", *FORM_FEATURES)
STACK_FEATURES = (*POSITION_FEATURES, *ADVANCED_FEATURES)

# Sentinel for beats_teammate when there is no teammate (0 is a loss and 1 is a win).
NO_TEAMMATE_FILL = 2.0

# Features with a population standard deviation above this are flagged as `is_wide`.
HIGH_STDDEV_THRESHOLD = 10


@dataclass(frozen=True)
class Preparation:
    """Preprocessing fitted on training rows: feature order, encoding, imputation and scaling."""

    codes: DataFrame
    scaler: Scaler

    def save(self, folder: str) -> None:
        spark = self.codes.sparkSession
        self.codes.write.mode("overwrite").parquet(f"{folder}/codes")
        filesystem.write_json(spark, f"{folder}/scaling.json", asdict(self.scaler))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preparation":
        scaler = Scaler(**filesystem.read_json(spark, f"{folder}/scaling.json"))
        return cls(spark.read.parquet(f"{folder}/codes"), scaler)


def filter_labelled_rows(matrix: DataFrame) -> DataFrame:
    """Validate the required lap-time columns and return the rows with a non-null target."""
    require_columns(matrix, [TARGET, *LAP_TIME_FEATURES], "The feature matrix")
    return matrix.filter(F.isnotnull(TARGET))


def fit_type_codes(matrix: DataFrame) -> DataFrame:
    return fit_codes(matrix.fillna({"circuit_type": UNKNOWN_TYPE}), ["circuit_type"])


def encode_lap_time_features(matrix: DataFrame, codes: DataFrame) -> DataFrame:
    """Encode the lap-time features as numeric columns.

    Unseen circuit types get the `UNKNOWN_TYPE` code, or stay null for imputation if there is none.
    """
    beats_teammate = F.coalesce(
        F.col("beats_teammate").cast("double"), F.lit(NO_TEAMMATE_FILL)
    )
    unknown_row = codes.filter(F.col("value") == UNKNOWN_TYPE).select("code").first()
    encoded = encode(matrix, codes, {"circuit_type": "circuit_type"})
    return fill_nulls(
        encoded, {"circuit_type": unknown_row and unknown_row.code}
    ).withColumn("beats_teammate", beats_teammate)


def fit_lap_time_preprocessing(matrix: DataFrame) -> Preparation:
    codes = fit_type_codes(matrix)
    return Preparation(
        codes, Scaler.fit(encode_lap_time_features(matrix, codes), LAP_TIME_FEATURES)
    )


def preprocess_lap_times(matrix: DataFrame, preprocessing: Preparation) -> DataFrame:
    """Encode, impute and standardise the lap-time features, replacing the original columns."""
    return preprocessing.scaler.transform(
        encode_lap_time_features(matrix, preprocessing.codes)
    )


def feature_diagnostics(matrix: DataFrame, codes: DataFrame) -> DataFrame:
    """Summarise each feature and the target after encoding and imputation, but before scaling."""
    summary = describe_median_filled(
        encode_lap_time_features(matrix, codes), [*LAP_TIME_FEATURES, TARGET]
    )
    return summary.select(
        "column_name",
        (F.col("column_name") == TARGET).alias("is_target"),
        *summary.columns[1:],
        (F.col("min_value") == F.col("max_value")).alias("is_constant"),
        (F.col("std_value") > HIGH_STDDEV_THRESHOLD).alias("is_wide"),
    )


def build_position_matrix(form: DataFrame) -> tuple[DataFrame, Preparation]:
    """Build the position model's nine features, imputed but unscaled, for labelled entries."""
    labelled = materialise(form.filter(F.isnotnull("position")))
    codes, fill_values = run_concurrently(
        form.sparkSession,
        lambda: fit_codes(labelled, list(ID_CODE_COLUMNS)),
        lambda: medians(labelled, FORM_FEATURES),
    )
    n_features = len(fill_values)
    imputer = Scaler(
        list(fill_values),
        [value or 0.0 for value in fill_values.values()],
        [0] * n_features,
        [1] * n_features,
    )
    return encode(imputer.transform(labelled), codes, ID_CODE_COLUMNS), Preparation(
        codes, imputer
    )


def fit_fallback_codes(split: DataFrame) -> DataFrame:
    """Fit id codes on the training rows of an ordered split.

    `is_fallback` flags the ids of the first row, whose codes are used for unseen ids.
    """
    train_df = split.filter(~F.col("is_test"))
    first_rows = train_df.filter(F.col("seq") == 1).select(*ID_CODE_COLUMNS).collect()
    is_fallback = F.lit(False)
    for name, value in first_rows[0].asDict().items() if first_rows else ():
        is_fallback |= (F.col("column_name") == name) & (F.col("value") == value)
    return fit_codes(train_df, list(ID_CODE_COLUMNS)).withColumn(
        "is_fallback", is_fallback
    )


def encode_with_fallback(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Encode ids with codes from `fit_fallback_codes`; `unseen_ids` counts each row's fallbacks."""
    fallbacks = dict(
        codes.filter("is_fallback").select("column_name", "code").collect()
    )
    unseen_count = sum_columns(
        [flag(F.isnull(code_col)) for code_col in ID_CODE_COLUMNS.values()]
    )
    encoded = encode(df, codes, ID_CODE_COLUMNS).withColumn("unseen_ids", unseen_count)
    return fill_nulls(
        encoded,
        {
            code_col: fallbacks.get(id_col)
            for id_col, code_col in ID_CODE_COLUMNS.items()
        },
    )


def build_chronological_matrix(
    entries: DataFrame, by_driver: Grouping
) -> tuple[DataFrame, Preparation]:
    """Build the stacking ensemble's 14 features with a chronological train/test split.

    Encoding and scaling are fitted on the training rows only.
    """
    inputs = with_time_variance(entries).select(
        *FORM_INPUTS, "qualifying_time_variance"
    )
    split = split_in_order(materialise(inputs), CHRONOLOGY)
    codes, features = run_concurrently(
        entries.sparkSession,
        lambda: fit_fallback_codes(split),
        lambda: with_advanced_form(split, by_driver),
    )
    encoded = materialise(
        encode_with_fallback(features, codes).select(
            "qualify_id", "is_test", "fold", *STACK_FEATURES, "position"
        )
    )
    scaler = Scaler.fit(encoded.filter(~F.col("is_test")), STACK_FEATURES)
    return scaler.transform(encoded), Preparation(codes, scaler)
