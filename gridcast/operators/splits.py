"""Train/test splits. Both add `is_test` and a `fold` column that is null for test rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import flag, sum_columns
from gridcast.operators.ordering import number_rows
from gridcast.settings import FOLDS, SEED, TEST_PERCENT


def split_at_random(
    df: DataFrame,
    key: str,
    seed: int = SEED,
    test_percent: int = TEST_PERCENT,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Split by a hash of each row's key, so the result is stable across partitioning and retries."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(100 * num_folds))
    is_test = bucket < test_percent * num_folds
    return df.withColumns(
        {"is_test": is_test, "fold": F.when(~is_test, bucket % num_folds).cast("int")}
    )


def split_in_order(
    df: DataFrame,
    order_by: Sequence[str],
    test_percent: int = TEST_PERCENT,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Add row number `seq`, hold out the last rows, and split the rest into contiguous folds."""
    numbered_df, row_count = number_rows(df, order_by, "seq")
    train_count = row_count * (100 - test_percent) // 100
    fold_size, remainder = divmod(train_count, num_folds)
    fold_ends = [
        fold_size * fold + min(fold, remainder) for fold in range(1, num_folds + 1)
    ]
    seq = F.col("seq")
    fold = F.when(
        seq <= train_count, sum_columns([flag(seq > end) for end in fold_ends])
    )
    return numbered_df.withColumns({"is_test": seq > train_count, "fold": fold})
