"""Tests for the per-block overhead of a training pass and for histogram fast paths."""

import pickle

import numpy as np
import pytest

from gridcast.ml import blocks, passes
from gridcast.ml.blocks import NO_FOLD, Block, Progress, Run
from gridcast.ml.histograms import find_best_splits
from gridcast.ml.kinds import BINS, Boosting
from gridcast.ml.levelwise import LevelwiseTrainer
from tests.test_models import make_nonlinear_data, make_training_df


def test_cached_state_excludes_pickled_code(spark, monkeypatch):
    next_level = passes._Growth.next_level
    pickled_sizes = []

    def next_level_spy(growth_state, *args):
        pickled_sizes.extend(map(len, map(pickle.dumps, growth_state._state.collect())))
        return next_level(growth_state, *args)

    monkeypatch.setattr(passes, "MAX_REPLAYED_ROWS", 1)
    monkeypatch.setattr(passes._Growth, "next_level", next_level_spy)
    LevelwiseTrainer(make_training_df(spark, *make_nonlinear_data(40, seed=1))).fit(
        Boosting(trees=1, max_depth=2)
    )
    assert len(pickled_sizes) > 2 and max(pickled_sizes) < 5000


@pytest.mark.parametrize("without_fold", [NO_FOLD, 3])
def test_root_histogram_sums_targets_without_recounting_rows(monkeypatch, without_fold):
    features, labels = make_nonlinear_data(5000, seed=8)
    binned = (8 * features.T + 15).astype(np.uint8)
    keys = np.arange(5000, dtype=np.uint64)
    setting = Boosting(trees=2, max_depth=1)
    folds = np.arange(5000) % 5
    step = 2.0**-30
    run = Run(setting, without_fold, range(2), base=90.0, step=step, scored={})
    state = Progress(run, Block(0, binned, labels, folds, keys))
    train_mask = folds != without_fold
    monkeypatch.setattr(blocks._Sapling, "histogram", None)
    for tree_index in range(2):
        expected = np.zeros((len(binned), BINS), complex)
        for feature_histogram, bins in zip(expected, binned):
            np.add.at(
                feature_histogram,
                bins[train_mask],
                np.rint(state._residuals[train_mask] / step) * step + 1j,
            )
        root_histogram = dict(state.histograms())[tree_index]
        assert np.array_equal(root_histogram.cells, np.flatnonzero(expected.imag))
        assert np.array_equal(
            root_histogram.tallies, expected.ravel()[root_histogram.cells]
        )
        state.advance(
            {
                tree_index: find_best_splits(
                    root_histogram, len(binned), setting
                ).packed()
            }
        )
