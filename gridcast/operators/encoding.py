"""Ordinal encoding of IDs and categories, stored in a DataFrame to support high cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.joins import lookup
from gridcast.operators.ordering import number_rows
from gridcast.workspace import materialise


def fit_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign consecutive codes from 0 to each column's distinct values, in ascending order.

    Returns `column_name`, `value` and `code`. All input columns must have the same type.
    """
    values_df = (
        df.unpivot([], list(columns), "column_name", "value").dropna().distinct()
    )
    numbered_df = number_rows(values_df, ["column_name", "value"], "code").rows
    if len(columns) == 1:
        return numbered_df.withColumn("code", F.col("code") - 1)
    offsets = dict(numbered_df.groupBy("column_name").agg(F.min("code")).collect())
    name_col = F.col("column_name")
    offset = F.coalesce(
        *(F.when(name_col == column, offsets.get(column, 0)) for column in columns)
    )
    return numbered_df.withColumn("code", F.col("code") - offset)


def encode(
    df: DataFrame, codes_df: DataFrame, output_cols: dict[str, str]
) -> DataFrame:
    """Encode each input column into its output column. Unknown values become null."""
    for input_col, output_col in output_cols.items():
        mapping_df = codes_df.filter(F.col("column_name") == input_col)
        mapping_df = mapping_df.select(
            F.col("value").alias(input_col), F.col("code").alias("_code")
        )
        df = (
            lookup(df, mapping_df, [input_col])
            .withColumn(output_col, F.col("_code"))
            .drop("_code")
        )
    return df


def refit_codes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Reconcile two code tables, keeping the old codes for columns with no unseen values.

    Other columns are flagged `refitted` and use only the new codes, so values that appear only in
    `old_df` get a null `new_code`.
    """
    joined_df = old_df.withColumnRenamed("code", "old_code").join(
        new_df, ["column_name", "value"], "full"
    )
    refit_flags_df = joined_df.groupBy("column_name").agg(
        F.bool_or(F.isnull("old_code")).alias("refitted")
    )
    new_code = F.when(F.col("refitted"), F.col("code")).otherwise(F.col("old_code"))
    return lookup(joined_df, materialise(refit_flags_df), ["column_name"]).select(
        "column_name", "value", "old_code", new_code.alias("new_code"), "refitted"
    )
