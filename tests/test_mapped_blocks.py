"""Tests that tasks memory-map training blocks from shared storage instead of receiving them per pass."""

from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle

from gridcast.ml import levelwise, passes
from gridcast.ml.blocks import NO_FOLD
from gridcast.ml.kinds import Boosting, Forest
from gridcast.ml.levelwise import LevelwiseTrainer
from gridcast.workspace import new_mounted_folder, scratch_scope
from tests.test_models import make_nonlinear_data, make_training_df


def test_serialized_pass_state_excludes_features(spark):
    def get_state_size_bytes(num_rows: int) -> int:
        features = np.random.default_rng(3).random((num_rows, 38))
        trainer = LevelwiseTrainer(make_training_df(spark, features, features[:, 0]))
        state_rdd = passes._build_initial_state(
            trainer._blocks, trainer._runs(Boosting(), NO_FOLD, {}), groups=1
        )
        return state_rdd.map(lambda states: len(cloudpickle.dumps(states))).sum()

    assert (get_state_size_bytes(6000) - get_state_size_bytes(2000)) / 4000 < 12


@pytest.mark.parametrize(
    "setting", [Boosting(trees=2, subsample=0.8), Forest(2, max_depth=3)]
)
def test_trees_match_with_and_without_mounted_folder(spark, monkeypatch, setting):
    train_df = make_training_df(spark, *make_nonlinear_data(3000, seed=1))
    mmap_trainer = LevelwiseTrainer(train_df)
    monkeypatch.setattr(levelwise, "new_mounted_folder", lambda _: None)
    in_memory_trainer = LevelwiseTrainer(train_df)
    assert (
        mmap_trainer._blocks.first().path
        and in_memory_trainer._blocks.first().path is None
    )
    trees = [
        sorted(trainer.fit(setting, 2).trees.collect())
        for trainer in (mmap_trainer, in_memory_trainer)
    ]
    assert trees[0] == trees[1]


def test_block_files_are_deleted_on_scratch_scope_exit(spark):
    with scratch_scope():
        trainer = LevelwiseTrainer(
            make_training_df(spark, *make_nonlinear_data(100, seed=1))
        )
        block_path = Path(trainer._blocks.first().path)
        assert block_path.is_file()
    assert not block_path.parent.exists()


def test_new_mounted_folder_returns_none_for_hadoop_only_path(
    spark, tmp_path, monkeypatch
):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.unmounted.link./shared", tmp_path.as_uri())
    monkeypatch.setattr(
        "gridcast.workspace.shared_folder", lambda _: "viewfs://unmounted/shared"
    )
    assert new_mounted_folder(spark) is None
