"""Executor-side helpers for working with Arrow batches and NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def feature_matrix(batch: pa.Table | pa.RecordBatch, dtype=np.float64) -> np.ndarray:
    """Return the `features` column of a non-empty batch as a (rows, features) matrix."""
    values = pc.list_flatten(batch["features"]).to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(batch.num_rows, -1)


def column(batch: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Run `take` on indices known to be in bounds, using wrap mode because it is 3x faster."""
    return values.take(indices, axis, mode="wrap")


def fold_error_row(setting_index: int, fold: int, errors: np.ndarray) -> dict:
    """Build a row with the absolute and squared error sums for one setting and fold."""
    return {
        "setting": setting_index,
        "fold": fold,
        "absolute": float(np.sum(np.abs(errors))),
        "squared": float(np.sum(errors**2)),
    }
