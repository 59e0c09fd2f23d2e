"""Row-wise numeric expressions."""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    # Modulo infinity keeps finite values and makes the others NaN, evaluating `value` only once.
    return F.nanvl(value % math.inf, F.lit(None).cast("double"))


def sum_columns(terms: Sequence[Column]) -> Column:
    return reduce(operator.add, terms)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def row_variance(values: Sequence[Column]) -> Column:
    """Return the sample variance of a row's non-null values, or 0 if there are fewer than two."""
    count = sum_columns([flag(value.isNotNull()) for value in values])
    squared_diffs = [
        F.coalesce((value - other) * (value - other), F.lit(0.0))
        for index, value in enumerate(values)
        for other in values[:index]
    ]
    return F.when(
        count > 1, sum_columns(squared_diffs) / (count * (count - 1))
    ).otherwise(0.0)


def array_sum(values: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum `term_fn(element, index)` over an array, ignoring null terms."""
    return F.aggregate(
        F.transform(values, term_fn),
        F.lit(0.0),
        lambda acc, x: acc + F.coalesce(x, F.lit(0)),
    )


def array_mean(values: Column) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    return F.try_divide(
        array_sum(values, lambda value, _: value), F.size(F.array_compact(values))
    )


def array_slope(values: Column) -> Column:
    """Return the least-squares slope of the elements against their index.

    Null elements are excluded from the fit without shifting the other indices. Returns 0 if there
    are fewer than two non-null values.
    """
    count = F.size(F.array_compact(values))
    sum_x = array_sum(values, lambda value, index: F.when(value.isNotNull(), index))
    sum_xx = array_sum(
        values, lambda value, index: F.when(value.isNotNull(), index * index)
    )
    sum_y = array_sum(values, lambda value, _: value)
    sum_xy = array_sum(values, lambda value, index: value.cast("double") * index)
    slope = F.try_divide(
        count * sum_xy - sum_x * sum_y, count * sum_xx - F.pow(sum_x, 2)
    )
    return F.coalesce(slope, F.lit(0.0))


def row_mean(values: Sequence[Column]) -> Column:
    """Like `array_mean`, for a fixed set of columns. Unlike array lambdas, this supports codegen."""
    count = sum_columns([flag(value.isNotNull()) for value in values])
    return F.try_divide(
        sum_columns([F.zeroifnull(value.cast("double")) for value in values]), count
    )


def row_slope(values: Sequence[Column]) -> Column:
    """Like `array_slope`, for a fixed set of columns."""
    non_null_flags = [flag(value.isNotNull()).cast("double") for value in values]
    y_values = [F.zeroifnull(value.cast("double")) for value in values]

    def moment(terms: list[Column], power: int) -> Column:
        return sum_columns([term * index**power for index, term in enumerate(terms)])

    count, sum_x, sum_xx = (moment(non_null_flags, power) for power in range(3))
    sum_y = moment(y_values, 0)
    sum_xy = moment(y_values, 1)
    slope = F.try_divide(count * sum_xy - sum_x * sum_y, count * sum_xx - sum_x * sum_x)
    return F.coalesce(slope, F.lit(0.0))


def bin_by_edges(value: Column, edges: Column, num_bins: int) -> Column:
    """Return the zero-based bin index given `num_bins + 1` ascending edges. Bins are left-closed."""
    return sum_columns(
        [F.lit(0), *(flag(edges[index] <= value) for index in range(1, num_bins))]
    )
