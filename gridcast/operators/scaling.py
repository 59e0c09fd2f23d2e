"""Median imputation and standardisation, fitted on one DataFrame and applied to others."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.summaries import describe_median_filled


@dataclass(frozen=True)
class Scaler:
    """Per-column fill value, with the mean and population standard deviation after imputation.

    MLlib's Imputer and StandardScaler would use an approximate median and the sample standard
    deviation.
    """

    columns: list[str]
    fills: list[float]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit the scaler. Constant columns are only centred, and all-null columns become 0."""
        summary_df = describe_median_filled(df, columns).fillna(0.0)
        stats_by_column = {row.column_name: row for row in summary_df.collect()}
        stats = [stats_by_column[name] for name in columns]
        has_variance = [
            row.min_value < row.max_value and row.std_value > 0 for row in stats
        ]
        return cls(
            list(columns),
            [row.median_value for row in stats],
            [
                row.mean_value if varies else row.min_value
                for row, varies in zip(stats, has_variance)
            ],
            [
                row.std_value if varies else 1.0
                for row, varies in zip(stats, has_variance)
            ],
        )

    def expressions(self) -> dict[str, Column]:
        return {
            name: (F.coalesce(F.col(name).cast("double"), F.lit(fill_value)) - mean)
            / stddev
            for name, fill_value, mean, stddev in zip(
                self.columns, self.fills, self.means, self.deviations
            )
        }

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())


def align_columns(
    df: DataFrame, columns: Sequence[str], defaults: dict[str, str]
) -> list[Column]:
    """Return expressions for `columns` in order, filling in nulls and missing columns.

    Columns in `defaults` are cast to string and filled with their default. All others are cast to
    double and filled with 0.
    """
    existing_columns = set(df.columns)

    def align_column(name: str) -> Column:
        value = F.col(name) if name in existing_columns else F.lit(None)
        dtype = "string" if name in defaults else "double"
        return F.coalesce(value.cast(dtype), F.lit(defaults.get(name, 0.0))).alias(name)

    return [align_column(name) for name in columns]
