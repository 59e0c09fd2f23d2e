"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast uses about 100 bytes of driver memory per row, even for narrow rows.
MAX_BROADCAST_ROWS = 200_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join `lookup_df`, which has few rows per key, to `df`, which may have many.

    No broadcast is forced: Spark broadcasts `lookup_df` if it is small enough, and otherwise
    adaptive query execution (AQE) splits skewed partitions. AQE only does so for a join with its
    own shuffles, but a join shares them with any adjacent aggregation or window on the same key.
    Adding the key's hash to the join condition prevents that sharing.

    Materialise `lookup_df` if it is expected to be small. Otherwise Spark only learns its size
    after it has started to shuffle `df`.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched_keys := [key for key in on if left_types[key] != right_types[key]]:
        raise TypeError(f"Join keys differ in type: {', '.join(mismatched_keys)}")
    key_aliases = {key: f"_their_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in key_aliases.items()
    ]
    conditions.append(F.hash(*key_aliases) == F.hash(*key_aliases.values()))
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def disable_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a stored table if it has too many rows to broadcast.

    Spark estimates table size from compressed files, so millions of rows can appear small.
    """
    return df.hint("merge") if df.count() > MAX_BROADCAST_ROWS else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
