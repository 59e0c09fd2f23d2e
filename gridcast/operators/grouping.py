"""Per-group calculations that need one shuffle for regular keys and avoid skew on hot keys.

A window function is the cheapest way to add group-level values to each row, but it sends the whole
group to one task. A transformation is therefore written once against `GroupStrategy`, and
`Grouping.apply` runs it twice: with windows for regular keys, and with aggregations, range
partitioning and joins for the few keys that are too large for a single task.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators import ordering
from gridcast.operators.joins import lookup
from gridcast.operators.ordering import Order
from gridcast.workspace import materialise

# A key with fewer rows than this setting is never treated as hot, regardless of its share of rows.
HOT_KEY_MIN_ROWS = "spark.gridcast.hotKeyMinRows"
_DEFAULT_MIN_ROWS = 20_000

# Salts can hash to the same partition, so each holds only a fraction of an average partition.
_SALTS_PER_SHARE = 8

Keys = Sequence[str]

# Output name -> (aggregate function, input column). The function must be able to re-aggregate its
# own partial results, like sum.
AggregateSpecs = Mapping[str, tuple[Callable[[Column], Column], Column]]


class GroupStrategy(ABC):
    """Interface for adding columns computed from the other rows in each row's group."""

    @abstractmethod
    def attach(
        self, df: DataFrame, keys: Keys, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add group-level aggregates to each row."""

    @abstractmethod
    def number(
        self,
        df: DataFrame,
        keys: Keys,
        order_by: Order,
        output_col: str,
        aggregates: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add a 1-based row number within each group, plus any group-level aggregates."""

    @abstractmethod
    def previous(
        self,
        df: DataFrame,
        keys: Keys,
        order_by: Order,
        value_col: str,
        output_cols: Sequence[str],
    ) -> DataFrame:
        """Add lags of `value_col`: lag 1 as `output_cols[0]`, lag 2 as `output_cols[1]`, etc."""

    @abstractmethod
    def earlier(
        self, df: DataFrame, keys: Keys, time_col: str, agg_specs: AggregateSpecs
    ) -> DataFrame:
        """Add cumulative aggregates over rows with a strictly smaller integer `time_col`."""

    @abstractmethod
    def recent_mean(
        self,
        df: DataFrame,
        keys: Keys,
        order_by: Sequence[str],
        value_col: str,
        window_size: int,
        output_col: str,
    ) -> DataFrame:
        """Add the mean of the last `window_size` rows with a strictly smaller `order_by[0]`."""


class WindowStrategy(GroupStrategy):
    """Window-based strategy for groups that each fit in a single task."""

    def attach(self, df, keys, aggregates):
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def number(self, df, keys, order_by, output_col, aggregates=None):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return self.attach(
            df.withColumn(output_col, row_number.cast("bigint")), keys, aggregates or {}
        )

    def previous(self, df, keys, order_by, value_col, output_cols):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        lags = {
            name: F.lag(value_col, offset).over(window)
            for offset, name in enumerate(output_cols, 1)
        }
        return df.withColumns(lags)

    def earlier(self, df, keys, time_col, agg_specs):
        window = (
            Window.partitionBy(*keys)
            .orderBy(time_col)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        # Exclude null times, which would otherwise count as preceding all rows, even each other.
        has_time = F.isnotnull(time_col)
        return df.withColumns(
            {
                name: agg_fn(F.when(has_time, expr)).over(window)
                for name, (agg_fn, expr) in agg_specs.items()
            }
        )

    def recent_mean(self, df, keys, order_by, value_col, window_size, output_col):
        # Compute the mean at the first row of each time step, then forward-fill it to tied rows.
        window = Window.partitionBy(*keys).orderBy(*order_by)
        is_new_time = ~F.lag(order_by[0]).over(window).eqNullSafe(F.col(order_by[0]))
        trailing_mean = (
            F.avg(value_col).over(window.rowsBetween(-window_size, -1)).alias("mean")
        )
        fill_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(
            output_col, F.when(is_new_time, F.struct(trailing_mean))
        ).withColumn(
            output_col, F.last(output_col, ignorenulls=True).over(fill_window)["mean"]
        )


class SkewSafeStrategy(GroupStrategy):
    """Strategy for groups of any size. Its windows process only a few rows per time step.

    `earlier` and `recent_mean` aggregate `source`, the materialised input of the transformation,
    so they can only reference its columns.
    """

    def __init__(self, source: DataFrame):
        self.source = source

    def attach(self, df, keys, aggregates):
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        if df is not self.source:
            df = materialise(df)
        return lookup(
            df, materialise(df.groupBy(*keys).agg(*agg_exprs)), keys, null_safe=True
        )

    def number(self, df, keys, order_by, output_col, aggregates=None):
        return ordering.number_within_groups(df, keys, order_by, output_col, aggregates)

    def previous(self, df, keys, order_by, value_col, output_cols):
        return ordering.with_lag_columns(df, keys, order_by, value_col, output_cols)

    def earlier(self, df, keys, time_col, agg_specs):
        partial_aggs_df = self.source.groupBy(*keys, time_col).agg(
            *(agg_fn(expr).alias(name) for name, (agg_fn, expr) in agg_specs.items())
        )
        merge_specs = {
            name: (agg_fn, F.col(name)) for name, (agg_fn, _) in agg_specs.items()
        }
        cumulative_df = WindowStrategy().earlier(
            partial_aggs_df, keys, time_col, merge_specs
        )
        return lookup(df, materialise(cumulative_df), [*keys, time_col], null_safe=True)

    def recent_mean(self, df, keys, order_by, value_col, window_size, output_col):
        time_keys = [*keys, order_by[0]]
        last_rows_df = ordering.last_per_group(
            self.source, time_keys, order_by[1:], window_size
        )
        means_df = WindowStrategy().recent_mean(
            last_rows_df, keys, order_by, value_col, window_size, output_col
        )
        mean_by_time_df = materialise(
            means_df.select(*time_keys, output_col).distinct()
        )
        return lookup(df, mean_by_time_df, time_keys, null_safe=True)


@dataclass(frozen=True)
class Grouping:
    """A grouping key and its hot values, which have too many rows for a single task.

    The choice of hot values affects performance, never results. They can therefore be detected on
    a raw table and reused for anything derived from it. `hot` maps each value to the number of
    salts to spread it across.
    """

    key: str
    hot: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Grouping":
        """Detect values of a non-null key that have more rows than an average shuffle partition.

        There cannot be more hot values than partitions, which bounds what the driver collects.
        """
        conf = df.sparkSession.conf
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        min_rows = int(conf.get(HOT_KEY_MIN_ROWS, str(_DEFAULT_MIN_ROWS)))
        key_counts_df = df.groupBy(key).count().filter(F.col("count") >= min_rows)
        top_keys = key_counts_df.orderBy(F.desc("count")).take(num_partitions)
        rows_per_partition = df.count() / num_partitions if top_keys else 0
        hot_keys = [
            (value, size) for value, size in top_keys if size > rows_per_partition
        ]
        salt_counts = {
            value: math.ceil(_SALTS_PER_SHARE * size / rows_per_partition)
            for value, size in hot_keys
        }
        return cls(key, salt_counts)

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, on: Keys, unique_col: str
    ) -> DataFrame:
        """Run a null-safe left join, salting hot values. `on` must include the grouping key.

        `unique_col` distinguishes the rows of a hot value and is hashed to choose their salt.
        """
        if not self.hot:
            return lookup(df, lookup_df, on, null_safe=True)
        salt_counts = F.map_from_arrays(
            F.lit(list(self.hot)), F.lit(list(self.hot.values()))
        )
        num_salts = F.coalesce(F.try_element_at(salt_counts, F.col(self.key)), F.lit(1))
        salted_df = df.withColumn("_salt", F.pmod(F.hash(unique_col), num_salts))
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return lookup(salted_df, replicated_df, [*on, "_salt"], null_safe=True).drop(
            "_salt"
        )

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame, GroupStrategy], DataFrame]
    ) -> DataFrame:
        """Apply `transform`, which must only combine rows that share the same key."""
        if not self.hot:
            return transform(df.repartition(self.key), WindowStrategy())
        is_hot = F.col(self.key).isin(*self.hot)
        regular_result_df = transform(
            df.filter(~is_hot).repartition(self.key), WindowStrategy()
        )
        hot_df = materialise(df.filter(is_hot))
        return regular_result_df.unionByName(
            transform(hot_df, SkewSafeStrategy(hot_df))
        )
