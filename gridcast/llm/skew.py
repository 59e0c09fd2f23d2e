"""Lookup joins on heavily skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.columns import get_unused_column_names

MAX_HOT_KEYS = 10_000


def skew_aware_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_col: str,
    salt_source: Column,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left join `value` from `lookup_df` onto `df` as `output_col`; unmatched rows get null.

    `lookup_df` must be materialised and unique on `key`, with each key's row count in `weight`.
    Hot keys, those with more than `1 / max_hot_keys` of the total weight, are broadcast; there are
    always fewer than `max_hot_keys` of them. Rows with a hot or null key are salted by
    `salt_source` to spread them across partitions in the shuffle join for the remaining keys.
    """
    total_weight = lookup_df.agg(F.sum("weight")).first()[0] or 0
    is_hot = F.col("weight") > max(1, total_weight // max_hot_keys)
    temp_cols = get_unused_column_names(
        df, "hot_key", "hot_value", "key", "value", "salt"
    )
    hot_key, hot_value, cold_key, cold_value, cold_salt = map(F.col, temp_cols)
    hot_df = lookup_df.filter(is_hot).select("key", "value").toDF(*temp_cols[:2])
    # A literal zero would be constant-folded, dropping the salt from the shuffle partitioning key.
    zero_salt = F.least("weight", F.lit(0)).cast("long")
    cold_df = (
        lookup_df.filter(~is_hot).select("key", "value", zero_salt).toDF(*temp_cols[2:])
    )
    salt = F.when(
        hot_key.isNotNull() | key.isNull(), F.xxhash64(salt_source)
    ).otherwise(0)
    return (
        df.join(F.broadcast(hot_df), key == hot_key, "left")
        .join(cold_df, (key == cold_key) & (salt == cold_salt), "left")
        .withColumn(output_col, F.coalesce(hot_value, cold_value))
        .drop(*temp_cols)
    )
