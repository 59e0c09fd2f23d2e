"""Test bin edges against a NumPy reference across slice sizes."""

import numpy as np
import pytest

from gridcast.ml import edges
from gridcast.ml.kinds import BINS
from gridcast.workspace import materialise
from tests.support import make_df


def defined_cuts(values: np.ndarray) -> list[float]:
    non_nan_values = values[~np.isnan(values)]
    distinct_values = np.unique(non_nan_values)
    cut_points = (distinct_values[1:] + distinct_values[:-1]) / 2
    if len(cut_points) >= BINS:
        indices = cut_points.searchsorted(
            np.quantile(non_nan_values, np.arange(1, BINS) / BINS)
        )
        cut_points = np.unique(cut_points[np.minimum(indices, len(cut_points) - 1)])
    return cut_points.tolist()


@pytest.mark.parametrize("slice_rows", [100, 1500, 10**6])
def test_bin_edges_use_all_rows_regardless_of_slice_size(
    spark, monkeypatch, slice_rows
):
    rng, num_rows = np.random.default_rng(5), 6401
    columns = [
        rng.standard_cauchy(num_rows),
        1e9 + rng.random(num_rows) * 1e-3,
        np.where(rng.random(num_rows) < 0.7, 87.5, rng.normal(87.5, 1, num_rows)),
        np.minimum(rng.normal(size=num_rows), 0.1),
        np.where(rng.random(num_rows) < 0.3, np.nan, rng.random(num_rows)),
        *(
            rng.integers(0, cardinality, num_rows)
            for cardinality in (1, 2, BINS, BINS + 1, 300)
        ),
        np.full(num_rows, np.nan),
    ]
    features_df = materialise(
        make_df(spark, features=list(np.column_stack(columns))).repartition(3)
    )
    monkeypatch.setattr(edges, "SLICE_ROWS", slice_rows)
    assert edges.compute_bin_edges(features_df, num_rows) == list(
        map(defined_cuts, columns)
    )
