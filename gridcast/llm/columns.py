"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column in `df`."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add each of its fields as a column."""
    (temp_col,) = get_unused_column_names(df, "record")
    df = df.withColumn(temp_col, struct)
    fields = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark otherwise re-evaluates an expression inside a higher-order function for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
