"""Profile a table's missing values in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import flag, sum_columns
from gridcast.functions.text import is_missing_marker


def _is_missing_placeholder(name: str, dtype: str) -> Column:
    """Check for a non-null missing-value placeholder: NaN, or text such as `\\N` or `none`."""
    if dtype == "string":
        return is_missing_marker(F.col(name))
    return F.isnan(name) if dtype in ("float", "double") else F.lit(False)


def _sum_over_cells(exprs: list[Column]) -> Column:
    return F.coalesce(F.sum(sum_columns([F.lit(0).cast("bigint"), *exprs])), F.lit(0))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal, type, and row, null and placeholder counts."""
    column_profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(_is_missing_placeholder(name, dtype)).alias("marker_count"),
        )
        for ordinal, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def summarise_completeness(df: DataFrame) -> DataFrame:
    """Return one row with the table's dimensions and missing cell count (null or placeholder)."""
    missing_flags = [
        flag(F.isnull(name) | _is_missing_placeholder(name, dtype))
        for name, dtype in df.dtypes
    ]
    row_count = F.col("row_count")
    missing_cells = F.col("missing_cells")
    column_count = len(df.columns)
    counts_df = df.agg(
        F.count("*").alias("row_count"),
        _sum_over_cells(missing_flags).alias("missing_cells"),
    )
    return counts_df.select(
        F.when(row_count > 0, "ok").otherwise("empty").alias("status"),
        row_count,
        F.when(row_count > 0, column_count).otherwise(0).alias("column_count"),
        F.when(row_count > 0, missing_cells).alias("missing_cells"),
        F.try_divide(100.0 * missing_cells, row_count * column_count).alias(
            "missing_pct"
        ),
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Return one row of control totals: row count, null cell count and total string length."""
    null_flags = [flag(F.isnull(name)) for name in df.columns]
    lengths = [
        F.coalesce(F.length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return df.agg(
        F.count("*").alias("row_count"),
        _sum_over_cells(null_flags).alias("null_cells"),
        _sum_over_cells(lengths).alias("text_chars"),
    )
