"""Compute exact column quantiles without sorting or shuffling the values.

The first scan builds a coarse histogram of each column to locate the bucket containing each target
rank. Later scans refine only those buckets until each holds a single distinct value. Two scans are
enough for millions of rows, and each additional scan handles about 4,000 times as many.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import finite

# The value range is unknown on the first scan, so it uses log-scale buckets. This gives a few
# hundred buckets for typical columns, and under 200,000 for the full range of doubles.
_BUCKETS_PER_LOG_UNIT = 128
_BUCKETS_PER_RANGE = 4096


class _ValueRange(NamedTuple):
    """A range of `size` column values from `low` to `high`, beginning at 0-based rank `start`."""

    column: str
    start: int = 0
    size: int = 0
    low: float = -math.inf
    high: float = math.inf

    def holds(self, rank: int) -> bool:
        return self.start <= rank < self.start + self.size


def _divide(
    df: DataFrame, ranges: list[_ValueRange], values: list[Column], bucket: Column
) -> list[_ValueRange]:
    """Split each range into its non-empty buckets, collecting only one row per bucket."""
    buckets_df = (
        df.select(F.posexplode(F.array(*values)).alias("span", "value"))
        .filter(F.isnotnull("value"))
        .groupBy("span", bucket.alias("cell"))
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .drop("cell")
    )
    subranges, offsets = [], defaultdict(int)
    for index, low, high, size in sorted(
        zip(*buckets_df.toArrow().to_pydict().values())
    ):
        parent = ranges[index]
        subranges.append(
            _ValueRange(parent.column, parent.start + offsets[index], size, low, high)
        )
        offsets[index] += size
    return subranges


def _bucket_columns(df: DataFrame) -> list[_ValueRange]:
    bucket = F.floor(
        F.signum("value") * F.log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT
    )
    return _divide(
        df,
        [_ValueRange(name) for name in df.columns],
        list(map(F.col, df.columns)),
        bucket,
    )


def _refine_ranges(df: DataFrame, ranges: list[_ValueRange]) -> list[_ValueRange]:
    """Split each range into equal-width buckets, or one per distinct value if it is small."""
    values = [
        F.when(
            F.col(value_range.column).between(value_range.low, value_range.high),
            F.col(value_range.column),
        )
        for value_range in ranges
    ]

    def lookup_by_range(literals: list) -> Column:
        return F.get(F.lit(literals), F.col("span"))

    width = lookup_by_range(
        [value_range.high - value_range.low for value_range in ranges]
    )
    fraction = (
        F.col("value") - lookup_by_range([value_range.low for value_range in ranges])
    ) / width
    is_small = lookup_by_range(
        [value_range.size <= 4 * _BUCKETS_PER_RANGE for value_range in ranges]
    )
    bucket = F.when(is_small, F.col("value")).otherwise(
        F.floor(fraction * _BUCKETS_PER_RANGE)
    )
    return _divide(df, ranges, values, bucket)


def column_quantiles(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float] | None]:
    """Return the quantiles that split each column's finite values into equal-frequency bins.

    Each column maps to `num_bins + 1` linearly interpolated quantiles from minimum to maximum, or
    to None if it has no finite values. `df` is scanned more than once, so it should be materialised.
    """
    numeric_df = df.select(
        *(finite(F.col(name).cast("double")).alias(name) for name in columns)
    )
    ranges = _bucket_columns(numeric_df)
    first_ranges = {value_range.column: value_range for value_range in reversed(ranges)}
    last_ranges = {value_range.column: value_range for value_range in ranges}
    ranks_by_column = {
        name: [
            (value_range.start + value_range.size - 1) * i / num_bins
            for i in range(1, num_bins)
        ]
        for name, value_range in last_ranges.items()
    }

    values_by_rank = {}
    while ranges:
        unresolved_ranges = []
        for value_range in ranges:
            target_ranks = ranks_by_column[value_range.column]
            adjacent_ranks = [
                *map(math.floor, target_ranks),
                *map(math.ceil, target_ranks),
            ]
            ranks_in_range = [
                rank for rank in adjacent_ranks if value_range.holds(rank)
            ]
            if ranks_in_range and value_range.low < value_range.high:
                unresolved_ranges.append(value_range)
            else:
                values_by_rank.update(
                    {
                        (value_range.column, rank): value_range.low
                        for rank in ranks_in_range
                    }
                )
        ranges = (
            _refine_ranges(numeric_df, unresolved_ranges) if unresolved_ranges else []
        )

    def interpolate(name: str, rank: float) -> float:
        lower = values_by_rank[name, math.floor(rank)]
        upper = values_by_rank[name, math.ceil(rank)]
        return lower + (upper - lower) * (rank % 1)

    return dict.fromkeys(columns) | {
        name: [
            first_ranges[name].low,
            *(interpolate(name, rank) for rank in ranks),
            last_ranges[name].high,
        ]
        for name, ranks in ranks_by_column.items()
    }
