"""Test that least-squares cross-validation scans the training data only once."""

from gridcast.ml.base import Trainer
from gridcast.ml.kinds import Linear
from gridcast.ml.linear import LinearTrainer
from gridcast.workspace import materialise
from tests.support import get_file_scans
from tests.test_models import make_nonlinear_data, make_training_df


def test_out_of_fold_predictions_match_per_fold_models_in_single_scan(spark):
    trainer = LinearTrainer(
        materialise(make_training_df(spark, *make_nonlinear_data(500, seed=1)))
    )
    predictions_df = trainer.out_of_fold(Linear())
    assert sorted(predictions_df.collect()) == sorted(
        Trainer.out_of_fold(trainer, Linear()).collect()
    )
    assert len(get_file_scans(predictions_df)) == 1
