"""Test the optimisations that keep tree training efficient on large datasets."""

import numpy as np
import pytest

from gridcast.ml import blocks, passes
from gridcast.ml.kinds import BINS, Boosting
from gridcast.ml.levelwise import LevelwiseTrainer
from gridcast.ml.mllib import MLlibTrainer
from gridcast.ml.search import select_trainer
from tests.support import _iter_plan_nodes, configured, recorded_writes
from tests.test_models import make_nonlinear_data, make_training_df


@pytest.fixture(scope="module")
def train(spark):
    return make_training_df(spark, *make_nonlinear_data(3000, seed=1))


def test_features_are_binned_before_shuffle(train):
    with recorded_writes() as written_dfs:
        LevelwiseTrainer(train)
    shuffle_outputs = [
        node.output().toString()
        for node, _ in _iter_plan_nodes(written_dfs[-1])
        if node.getClass().getSimpleName() == "ShuffleExchangeExec"
    ]
    assert shuffle_outputs and not any(
        "features" in columns for columns in shuffle_outputs
    )


@pytest.mark.parametrize(
    "rows, nodes", [(70_000, 1), (70_000, 4), (3000, 2), (90_000, 1100)]
)
def test_grouped_features_keep_separate_histograms(rows, nodes):
    rng = np.random.default_rng(2)
    bins_per_feature = [BINS, 2, 1, BINS, 2, 3, 20, BINS, 2]
    bins = np.array(
        [rng.integers(0, num_bins, rows) for num_bins in bins_per_feature], np.uint8
    )
    node_ids = rng.integers(0, nodes, rows)
    row_stats = rng.integers(-99, 99, rows) / 8 + 1j
    expected = np.zeros((len(bins_per_feature), nodes, BINS), complex)
    for feature_histogram, feature_bins in zip(expected, bins):
        np.add.at(feature_histogram, (node_ids, feature_bins), row_stats)
    assert np.array_equal(
        blocks._build_histogram(bins, node_ids, nodes, row_stats), expected
    )
    assert len(blocks._group_features(bins_per_feature, BINS * BINS)) == 3


def test_tasks_per_pass_do_not_grow_with_block_count(spark, train, monkeypatch):
    params = Boosting(trees=1)
    original_next_level = passes._Growth.next_level
    task_counts = []
    expected = LevelwiseTrainer(train).fit(params).trees.collect()
    num_cores = spark.sparkContext.defaultParallelism

    def record_task_count(growth_state, *args):
        task_counts.append(growth_state._state.getNumPartitions())
        return original_next_level(growth_state, *args)

    monkeypatch.setattr(passes._Growth, "next_level", record_task_count)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        trainer = LevelwiseTrainer(train, block_rows=3000 // (5 * num_cores))
        assert trainer.fit(params).trees.collect() == expected
    assert max(task_counts) <= 2 * num_cores


def test_levelwise_row_threshold_scales_inversely_with_tree_count(train, monkeypatch):
    monkeypatch.setattr("gridcast.ml.search.LONG_BOOSTING_ROWS", 1000)
    assert isinstance(select_trainer(Boosting(trees=22), train), MLlibTrainer)
    assert isinstance(select_trainer(Boosting(trees=23), train), LevelwiseTrainer)
