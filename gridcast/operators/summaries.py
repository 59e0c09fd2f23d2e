"""Summary statistics for multiple numeric columns, with one result row per column or pair."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.selection import column_quantiles


def _as_double(name: str) -> Column:
    return F.col(name).cast("double")


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to (`column_name`, `value`) rows so that one aggregation covers all columns."""
    numeric_df = df.select(*keep, *map(_as_double, columns))
    return numeric_df.unpivot(list(keep), list(columns), "column_name", "value")


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, or None if it has no finite values."""
    return {
        name: quantiles and quantiles[1]
        for name, quantiles in column_quantiles(df, columns, 2).items()
    }


def means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's mean, or None if it has no non-null values."""
    return df.agg(*(F.avg(name).alias(name) for name in columns)).first().asDict()


def fill_nulls(df: DataFrame, fill_values: dict[str, float | None]) -> DataFrame:
    """Replace nulls in each given column with its fill value, unless that value is None."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def _compute_moments(
    df: DataFrame, columns: Sequence[str], extra_stats: dict[str, list]
) -> DataFrame:
    """Compute per-column moments in one scan and attach the precomputed `extra_stats`."""
    literal_arrays = {
        name: F.lit(values).cast("array<double>")
        for name, values in extra_stats.items()
    }
    literal_arrays["column_name"] = F.lit(list(columns))
    stats_df = (
        df.select(
            F.posexplode(F.array(*map(_as_double, columns))).alias("index", "value")
        )
        .groupBy("index")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.avg("value").alias("mean_value"),
            (F.var_pop("value") * F.count("value")).alias("scatter"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    index = F.col("id").cast("int")
    return (
        df.sparkSession.range(len(columns), numPartitions=1)
        .withColumns(
            {"index": index}
            | {name: F.get(array, index) for name, array in literal_arrays.items()}
        )
        .join(stats_df, "index", "left")
        .fillna(0, ["n_rows", "n_values"])
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts, mean, sample standard deviation, min, max and exact quartiles per column.

    `df` should be materialised.
    """
    quantile_lists = column_quantiles(df, columns, 4).values()
    quartiles = {
        f"p{25 * i}": [quantiles and quantiles[i] for quantiles in quantile_lists]
        for i in (1, 2, 3)
    }
    return _compute_moments(df, columns, quartiles).select(
        "column_name",
        "n_values",
        (F.col("n_rows") - F.col("n_values")).alias("n_nulls"),
        "mean_value",
        F.sqrt(F.try_divide("scatter", F.col("n_values") - 1)).alias("std_value"),
        "min_value",
        *quartiles,
        "max_value",
    )


def describe_median_filled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return per-column statistics after median imputation, using 0 if there is no median.

    Imputation leaves the median, min and max unchanged, and the mean and population standard
    deviation are derived from the pre-imputation statistics. `df` should be materialised.
    """
    n_rows = F.col("n_rows")
    n_values = F.col("n_values")
    mean = F.col("mean_value")
    median = F.col("median_value")
    null_fraction = F.try_divide(n_rows - n_values, n_rows)
    sum_of_squares = (
        F.col("scatter") + F.pow(median - mean, 2) * n_values * null_fraction
    )
    statistics = {
        "min_value": F.col("min_value"),
        "max_value": F.col("max_value"),
        "mean_value": mean + (median - mean) * null_fraction,
        "median_value": median,
        "std_value": F.sqrt(F.try_divide(sum_of_squares, n_rows)),
    }
    raw_stats_df = _compute_moments(
        df, columns, {"median_value": list(medians(df, columns).values())}
    )
    return raw_stats_df.fillna(0.0).select(
        "column_name",
        n_rows,
        *(F.when(n_rows > 0, value).alias(name) for name, value in statistics.items()),
    )


def pearson(left: Column, right: Column) -> Column:
    """Aggregate the Pearson correlation over non-null pairs; null if either column is constant."""
    x = F.when(right.isNotNull(), left)
    y = F.when(left.isNotNull(), right)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_variance & corr.isNotNull(),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of every ordered column pair, over rows where both are non-null."""
    pairs = list(combinations_with_replacement(columns, 2))
    numeric_df = df.select(*map(_as_double, columns))
    points = F.array(
        *(F.struct(F.col(a).alias("x"), F.col(b).alias("y")) for a, b in pairs)
    )
    x, y = F.col("point.x"), F.col("point.y")
    correlations_df = (
        numeric_df.select(F.posexplode(points).alias("pair", "point"))
        .filter(x.isNotNull() & y.isNotNull())
        .groupBy("pair")
        .agg(F.count("*").alias("n_pairs"), pearson(x, y).alias("correlation"))
    )
    ordered_pairs = [
        F.struct(
            F.lit(index).alias("pair"),
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
        )
        for index, pair in enumerate(pairs)
        for a, b in dict.fromkeys([pair, pair[::-1]])
    ]
    labels_df = df.sparkSession.range(1).select(F.inline(F.array(*ordered_pairs)))
    return (
        labels_df.join(correlations_df, "pair", "left")
        .fillna(0, ["n_pairs"])
        .drop("pair")
    )
