"""Order-dependent operations that avoid a window over an entire table or group.

A window sends all rows for a key to one task. These operators instead range-partition by both key
and sort order, which spreads a skewed key across partitions, and then combine small per-partition
aggregates. For deterministic results, `order_by` must be unique within a key and stable across
task retries, so materialise floating-point sums before sorting by them.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.joins import lookup
from gridcast.workspace import materialise

Order = Sequence[str | Column]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_COUNTER_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows of each group.

    Spark also applies the limit before the shuffle, so each task emits at most `limit` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the last `limit` rows of each group, treating nulls as the lowest values."""
    return first_per_group(
        df, keys, [F.desc_nulls_last(name) for name in order_by], limit
    )


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort, adding the partition id `_slice` and 0-based row index `_place`."""
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id().bitwiseAND(_ROW_COUNTER_MASK),
            }
        )
    )


def number_rows(df: DataFrame, order_by: Order, output_column: str) -> NumberedRows:
    """Assign global 1-based row numbers in one shuffle, collecting only a count per partition."""
    sorted_df = materialise(_range_partition_and_sort(df, order_by))
    partition_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = F.expr(
        f"array({', '.join(f'{offset}L' for offset in accumulate(ordered_sizes, initial=1))})"
    )
    row_number = F.get(offsets, F.col("_slice")) + F.col("_place")
    return NumberedRows(
        sorted_df.withColumn(output_column, row_number).drop("_slice", "_place"),
        sum(partition_sizes.values()),
    )


def number_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_column: str,
    group_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assign 1-based row numbers within each group and add the `group_aggs` to every row."""
    numbered_df = number_rows(df, [*keys, *order_by], output_column).rows
    agg_exprs = [expr.alias(name) for name, expr in (group_aggs or {}).items()]
    groups_df = numbered_df.groupBy(*keys).agg(
        F.min(output_column).alias("_first"), *agg_exprs
    )
    return (
        lookup(numbered_df, materialise(groups_df), keys, null_safe=True)
        .withColumn(output_column, F.col(output_column) - F.col("_first") + 1)
        .drop("_first")
    )


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_column: str,
    lag_columns: Sequence[str],
    block_size: int = 4096,
) -> DataFrame:
    """Add per-group lags of `value_column`: lag 1 as `lag_columns[0]`, lag 2 as the next, etc.

    Rows are numbered and split into blocks. The trailing rows of each block are replicated into
    the next so that lags work across block boundaries.
    """
    if len(lag_columns) > block_size:
        raise ValueError("A block must be at least as long as the look back")
    numbered_df = number_rows(df, [*keys, *order_by], "_number").rows
    source_block = F.expr(f"_number div {block_size}")
    last_target_block = F.expr(f"(_number + {len(lag_columns)}) div {block_size}")
    block_window = Window.partitionBy("_block", *keys).orderBy("_number")
    lags = {
        name: F.lag(value_column, offset).over(block_window)
        for offset, name in enumerate(lag_columns, 1)
    }
    return (
        numbered_df.withColumn(
            "_block", F.explode(F.sequence(source_block, last_target_block))
        )
        .withColumns(lags)
        .filter(F.col("_block") == source_block)
        .drop("_block", "_number")
    )
