"""Tests for the trainers against brute-force references, against each other and on held-out data."""

import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from gridcast.ml import levelwise, network, passes
from gridcast.ml.base import Trainer
from gridcast.ml.blocks import NO_FOLD, Block, Progress, Run
from gridcast.ml.histograms import NODE_TYPES, Tree, find_best_splits
from gridcast.ml.kinds import BINS, Boosting, Forest, Kernel, Linear, Network
from gridcast.ml.levelwise import LevelwiseTrainer
from gridcast.ml.mllib import MLlibModel, MLlibTrainer
from gridcast.ml.search import (
    fit,
    expand_param_grid,
    sample_param_grid,
    search,
    select_trainer,
)
from gridcast.ml.store import AverageModel, load_model, save_model
from gridcast.workspace import materialise
from tests.support import configured, make_df, r2_score, values


def make_training_df(spark, features, labels):
    ids = np.arange(len(labels))
    return materialise(
        make_df(spark, id=ids, fold=ids % 5, features=list(features), label=labels)
    )


def collect_predictions(model, df):
    return np.array(values(model.predict(df), "predicted"))


def make_nonlinear_data(num_rows, seed):
    """Generate low-cardinality features and labels that depend on them nonlinearly."""
    rng = np.random.default_rng(seed)
    features = rng.integers(-15, 16, (num_rows, 4)) / 8
    labels = (
        2 * features[:, 0] + 2 * features[:, 1] ** 2 + features[:, 0] * features[:, 2]
    )
    return features, 90 + labels + rng.normal(0, 0.3, num_rows)


@pytest.fixture(scope="module")
def train(spark):
    return make_training_df(spark, *make_nonlinear_data(3000, seed=1))


@pytest.fixture(scope="module")
def held_out(spark):
    return make_training_df(spark, *make_nonlinear_data(500, seed=2))


def fit_reference_tree(
    features, targets, weights, depth, min_split=2, min_leaf=1, penalty=0.0
):
    """Fit a regression tree by exhaustive split search and return its fitted values."""

    def score_node(mask):
        return (weights[mask] @ targets[mask]) ** 2 / (weights[mask].sum() + penalty)

    fitted = np.full(len(targets), weights @ targets / (weights.sum() + penalty))
    split_masks = [
        mask
        for column in features.T
        for mask in (column <= threshold for threshold in np.unique(column))
        if min(weights[mask].sum(), weights[~mask].sum()) >= min_leaf
    ]
    if depth and split_masks and weights.sum() >= min_split:
        best_mask = max(
            split_masks, key=lambda mask: score_node(mask) + score_node(~mask)
        )
        if score_node(best_mask) + score_node(~best_mask) > score_node(
            best_mask | ~best_mask
        ):
            for mask in (best_mask, ~best_mask):
                child_data = features[mask], targets[mask], weights[mask]
                fitted[mask] = fit_reference_tree(
                    *child_data, depth - 1, min_split, min_leaf, penalty
                )
    return fitted


def fit_reference_boosting(features, labels, weights, setting, depth):
    fitted = np.full(len(labels), np.average(labels, weights=weights))
    tree_params = setting.min_split, setting.min_leaf, setting.leaf_penalty
    for _ in range(setting.trees):
        tree_predictions = fit_reference_tree(
            features, labels - fitted, weights, depth, *tree_params
        )
        fitted += setting.learning_rate * tree_predictions
    return fitted


@pytest.fixture(scope="module")
def two_blocks(train):
    return LevelwiseTrainer(train)


@pytest.fixture(scope="module")
def three_blocks(train):
    return LevelwiseTrainer(materialise(train.repartition(5)), block_rows=1000)


@pytest.mark.parametrize(
    "limits",
    [{}, {"min_split": 900}, {"min_leaf": 300}, {"leaf_penalty": 25.0}],
    ids=str,
)
def test_boosted_trees_match_brute_force(train, two_blocks, limits):
    setting = Boosting(trees=4, learning_rate=0.3, max_depth=4, **limits)
    expected = fit_reference_boosting(
        *make_nonlinear_data(3000, seed=1), np.ones(3000), setting, depth=4
    )
    assert collect_predictions(two_blocks.fit(setting), train) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "max_depth, min_split, min_leaf",
    [(4, 2, 1), (None, 2, 1), (None, 25, 1), (9, 2, 6)],
)
def test_forest_trees_match_brute_force_on_bootstrap_sample(
    max_depth, min_split, min_leaf
):
    features, labels = make_nonlinear_data(400, seed=4)
    binned = (8 * features.T + 15).astype(np.uint8)
    keys = np.arange(400, dtype=np.uint64)
    setting = Forest(1, max_depth, min_split, min_leaf, max_features="all")
    run = Run(setting, NO_FOLD, range(1), base=90.0, step=2.0**-30, scored={})
    state = Progress(run, Block(0, binned, labels, np.zeros(400), keys))
    in_bag = np.flatnonzero(state._saplings[0].copies)
    weights = state._saplings[0].copies[in_bag].astype(float)
    while histograms := dict(state.histograms()):
        state.advance(
            {0: find_best_splits(histograms[0], len(binned), setting).packed()}
        )
    tree = Tree(*map(np.frombuffer, state.trees[0][1:], NODE_TYPES))
    expected = fit_reference_tree(
        features[in_bag], labels[in_bag], weights, setting.depth, min_split, min_leaf
    )
    assert weights.sum() == pytest.approx(400, abs=60) and weights.max() > 2
    assert 90 + tree.predict(binned)[in_bag] == pytest.approx(expected)


@pytest.mark.parametrize(
    "sampling", [{}, {"subsample": 0.7, "max_features": "sqrt"}], ids=str
)
def test_boosting_respects_depth_and_learning_rate(train, three_blocks, sampling):
    single_tree = Boosting(trees=1, **sampling)
    low_rate = Boosting(1, learning_rate=1e-9, **sampling)
    label_mean = make_nonlinear_data(3000, seed=1)[1].mean()
    for fit_fn in (lambda setting: fit(setting, train), three_blocks.fit):
        assert (
            4
            < len(set(collect_predictions(fit_fn(single_tree), train)))
            <= 2**single_tree.depth
        )
        assert collect_predictions(fit_fn(low_rate), train) == pytest.approx(
            np.full(3000, label_mean)
        )


@pytest.mark.parametrize(
    "setting",
    [
        Forest(trees=12, max_depth=5),
        Boosting(trees=2, subsample=0.8, max_features="sqrt"),
    ],
    ids=["forest", "boosting"],
)
def test_trees_are_independent_of_block_layout_and_execution_strategy(
    two_blocks, three_blocks, monkeypatch, setting
):
    baseline = two_blocks.fit(setting)
    monkeypatch.setattr(passes, "CACHES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(passes, "MAX_REPLAYED_ROWS", 1)
    monkeypatch.setattr(passes, "MAX_UNSHUFFLED_CELLS", 0)
    model = three_blocks.fit(setting)
    expected_trees = sorted(baseline.trees.collect())
    assert (baseline.base, baseline.edges, len(expected_trees)) == (
        model.base,
        model.edges,
        setting.trees,
    )
    assert sorted(model.trees.collect()) == expected_trees


def test_histogram_subtraction_reconstructs_full_level():
    features, labels = make_nonlinear_data(5000, seed=8)
    binned = (8 * features.T + 15).astype(np.uint8)
    keys = np.arange(5000, dtype=np.uint64)
    setting = Boosting(trees=1, max_depth=6, min_split=500, subsample=0.8)
    run = Run(setting, NO_FOLD, range(1), base=90.0, step=2.0**-30, scored={})
    state = Progress(run, Block(0, binned, labels, np.zeros(5000), keys))
    parent_level, num_levels = None, 0
    while histograms := dict(state.histograms()):
        if parent_level:
            smaller_children = dict(state.histograms(halved=True))[0]
            assert (
                smaller_children.tallies.imag.sum()
                <= histograms[0].tallies.imag.sum() / 2
            )
            assert all(
                map(
                    np.array_equal,
                    smaller_children.with_siblings(*parent_level, len(binned)),
                    histograms[0],
                )
            )
        parent_level = (
            histograms[0],
            find_best_splits(histograms[0], len(binned), setting),
        )
        num_levels = num_levels + 1
        state.advance({0: parent_level[1].packed()})
    assert num_levels > 3


def test_long_boosting_on_large_input_uses_levelwise_trainer(train, monkeypatch):
    setting = Boosting(trees=3, learning_rate=0.3)
    monkeypatch.setattr("gridcast.ml.search.LONG_BOOSTING_LEVELS", 9)
    assert isinstance(select_trainer(setting, train), MLlibTrainer)
    monkeypatch.setattr("gridcast.ml.search.LONG_BOOSTING_ROWS", 3000)
    assert isinstance(select_trainer(replace(setting, trees=2), train), MLlibTrainer)
    model = fit(setting, train)
    features, labels = make_nonlinear_data(3000, seed=1)
    staged_predictions = [
        fit_reference_boosting(
            features, labels, np.ones(3000), replace(setting, trees=num_trees), depth=3
        )
        for num_trees in range(4)
    ]
    assert not isinstance(model, MLlibModel)
    assert collect_predictions(model, train) == pytest.approx(staged_predictions[-1])
    assert model.staged_errors(train) == pytest.approx(
        ((staged_predictions - labels) ** 2).mean(axis=1)
    )


def test_executor_code_unpickles_without_gridcast_installed(tmp_path):
    payload = cloudpickle.dumps(
        (Progress, passes._histograms, passes._added, passes._chosen)
    )
    script = "import pickle, sys; sys.modules['gridcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_small_table_is_split_across_partitions(two_blocks):
    runs = two_blocks._runs(Boosting(trees=1), NO_FOLD, {})
    state_rdd = passes._build_initial_state(two_blocks._blocks, runs, groups=1)
    row_counts = state_rdd.mapPartitions(
        lambda partition: [sum(len(states[0].block.labels) for states in partition)]
    )
    assert row_counts.sum() == 3000 and row_counts.max() < 1700


def test_training_recovers_from_cache_eviction(two_blocks, monkeypatch):
    setting = Boosting(trees=3)
    next_level = passes._Growth.next_level
    expected_trees = sorted(two_blocks.fit(setting).trees.collect())

    def next_level_after_eviction(growth_state, *args):
        growth_state._state.unpersist(blocking=True)
        return next_level(growth_state, *args)

    monkeypatch.setattr(passes, "MAX_REPLAYED_ROWS", 3000)
    monkeypatch.setattr(passes, "CACHES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(passes._Growth, "next_level", next_level_after_eviction)
    assert sorted(two_blocks.fit(setting).trees.collect()) == expected_trees


@pytest.mark.parametrize("label", [1.0, 2.0, 3.0])
def test_fits_single_row_regardless_of_block_assignment(spark, label):
    df = make_training_df(spark, np.ones((1, 2)), np.array([label]))
    assert collect_predictions(
        LevelwiseTrainer(df).fit(Boosting(trees=1)), df
    ) == pytest.approx([label])


def test_runs_share_stored_blocks_without_shuffle(three_blocks):
    runs = [
        run
        for fold in range(5)
        for run in three_blocks._runs(Forest(trees=40), fold, {})
    ]
    state_rdd = passes._build_initial_state(three_blocks._blocks, runs, groups=3)
    run_block_pairs = state_rdd.flatMap(
        lambda states: [(index, state.block.number) for index, state in states.items()]
    )
    assert sorted(run_block_pairs.collect()) == [
        (index, block) for index in range(20) for block in range(3)
    ]
    assert b"Shuffled" not in state_rdd.toDebugString()


def test_bin_edges_use_all_rows_so_rare_flags_can_be_split(spark):
    def compute_quantile_edges(column):
        distinct = np.unique(column)
        midpoints = (distinct[1:] + distinct[:-1]) / 2
        indices = np.searchsorted(
            midpoints, np.quantile(column, np.arange(1, BINS) / BINS)
        )
        return np.unique(midpoints.take(indices, mode="clip")).tolist()

    continuous = np.random.default_rng(7).normal(size=30_001)
    high_cardinality = [continuous, np.minimum(continuous, 1).round(2)]
    flags = np.eye(len(continuous), 4)
    codes = np.minimum(np.arange(len(continuous)), BINS - 1)
    df = make_training_df(
        spark, np.column_stack([flags, codes, *high_cardinality]), 100 * flags[:, 0]
    )
    model = LevelwiseTrainer(df).fit(Boosting(trees=1, learning_rate=1.0, max_depth=1))
    assert model.edges[:5] == [[0.5]] * 4 + [[code + 0.5 for code in range(BINS - 1)]]
    assert model.edges[5:] == list(map(compute_quantile_edges, high_cardinality))
    assert collect_predictions(model, df.where("id < 3")) == pytest.approx(
        [100, 0, 0], abs=1e-5
    )


def test_mllib_boosting_starts_from_the_mean_and_shrinks_every_tree(spark):
    features, labels = make_nonlinear_data(1000, seed=5)
    df = make_training_df(spark, features, labels)
    setting = Boosting(trees=3, learning_rate=0.1)
    model = fit(setting, df)
    expected = fit_reference_boosting(features, labels, np.ones(1000), setting, depth=3)
    assert collect_predictions(model, df) == pytest.approx(expected, abs=0.02)
    assert model.staged_errors(df)[0] == pytest.approx(labels.var())
    assert len(model.importances()) == 4 and sum(model.importances()) == pytest.approx(
        1
    )


def test_least_squares_handles_constant_and_duplicate_features(spark):
    features, labels = make_nonlinear_data(400, seed=6)
    features = np.column_stack(
        [features, features[:, 0], np.full(400, 0.1), 2000 + features[:, 1] ** 2]
    )
    df = make_training_df(spark, features, labels)
    model = fit(Linear(), df)
    centred = features - features.mean(axis=0)
    expected = np.linalg.lstsq(centred, labels - labels.mean(), 1e-9)[0]
    assert model.coefficients == pytest.approx(expected, abs=1e-6)
    assert collect_predictions(model, df) == pytest.approx(
        labels.mean() + centred @ expected
    )


@pytest.mark.parametrize(
    "setting, least_r2",
    [
        (Linear(), 0.3),
        (Forest(trees=10, max_depth=8, max_features="all"), 0.9),
        (Forest(trees=20), 0.95),
        (Boosting(trees=5, max_depth=5, learning_rate=0.5, subsample=0.8), 0.9),
        (Boosting(max_depth=5, subsample=0.8, max_features="sqrt"), 0.97),
        (Network("30,20"), 0.97),
        (Kernel(passes=6), 0.97),
    ],
    ids=[
        "linear",
        "forest",
        "deep forest",
        "boosting",
        "long boosting",
        "network",
        "kernel",
    ],
)
def test_models_generalise_and_round_trip_through_storage(
    spark, train, held_out, tmp_path, setting, least_r2
):
    model = fit(setting, train)
    predictions = collect_predictions(model, held_out)
    assert r2_score(np.array(values(held_out, "label")), predictions) > least_r2
    save_model(spark, str(tmp_path), model)
    loaded_model = load_model(spark, str(tmp_path))
    assert collect_predictions(loaded_model, held_out) == pytest.approx(
        predictions, 1e-12
    )


def test_average_model_is_saved_with_its_members(spark, train, held_out, tmp_path):
    members = [fit(Linear(), train), fit(Boosting(trees=5), train)]
    save_model(spark, str(tmp_path), AverageModel(members))
    expected = np.mean(
        [collect_predictions(member, held_out) for member in members], axis=0
    )
    assert collect_predictions(
        load_model(spark, str(tmp_path)), held_out
    ) == pytest.approx(expected)


def test_fold_errors_from_shared_passes_match_separate_fits(two_blocks, three_blocks):
    def collect_error_totals(errors_df):
        totals_df = errors_df.groupBy("setting", "fold").agg(
            F.sum("absolute"), F.sum("squared")
        )
        return np.array(sorted(totals_df.collect()))

    forest = Forest(trees=14, max_depth=6, min_split=30)
    boosting = Boosting(trees=3, max_depth=2, subsample=0.7)
    settings = [
        replace(forest, trees=12, max_depth=4, min_split=400),
        replace(boosting, trees=2),
    ]
    shared_totals = collect_error_totals(
        three_blocks.fold_errors([*settings, forest, boosting]).where("setting < 2")
    )
    assert shared_totals == pytest.approx(
        collect_error_totals(Trainer.fold_errors(two_blocks, settings))
    )


def test_search_predicts_mean_with_constant_features_and_empty_folds(spark):
    df = make_training_df(spark, np.ones((3, 2)), np.array([1.0, 2.0, 6.0]))
    result = search([Boosting()], df, "mae")
    assert collect_predictions(result.model, df) == pytest.approx([3.0] * 3)
    assert values(result.fold_scores, "mae", "fold") == pytest.approx([3.0, 1.5, 4.5])


def test_mllib_is_used_only_for_supported_settings(train):
    assert isinstance(fit(Forest(trees=1, max_depth=1), train), MLlibModel)
    for overrides in (
        {"min_split": 5},
        {"leaf_penalty": 1.0},
        {"subsample": 0.9},
        {"max_depth": 9},
    ):
        assert not MLlibTrainer.supports(Boosting(**overrides))


def test_node_limit_does_not_change_predictions(two_blocks, held_out, monkeypatch):
    setting = Forest(trees=5, max_depth=7)
    expected = collect_predictions(two_blocks.fit(setting), held_out)
    monkeypatch.setattr(levelwise, "MAX_NODES", 1000)
    multipart_model = two_blocks.fit(setting)
    assert multipart_model.parts == 2 and collect_predictions(
        multipart_model, held_out
    ) == pytest.approx(expected)
    with pytest.raises(ValueError, match="lower max_depth"):
        two_blocks.fit(Forest(trees=10))


def test_network_is_independent_of_partition_count(spark, train, held_out):
    def fit_and_predict(num_partitions):
        with configured(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            setting = Network("10", max_passes=4, replicas=2, steps=5)
            return collect_predictions(
                fit(setting, materialise(train.repartition(num_partitions))), held_out
            )

    assert fit_and_predict(2) == pytest.approx(fit_and_predict(7), abs=1e-3)


def test_two_stage_weight_averaging_matches_single_stage(train, monkeypatch):
    setting = Network("10", max_passes=3)
    single_stage_model = fit(setting, train)
    monkeypatch.setattr(network, "MAX_FAN_IN", 1)
    assert fit(setting, train).weights == pytest.approx(
        single_stage_model.weights, abs=1e-5
    )


@pytest.mark.parametrize(
    "base, grid, metric",
    [
        (Boosting(), {"trees": (2, 60), "max_depth": (2, 5)}, "mae"),
        (Network("20", max_passes=100), {"alpha": (500.0, 0.001)}, "r2"),
    ],
    ids=["boosting", "network"],
)
def test_search_selects_best_setting(train, base, grid, metric):
    settings = expand_param_grid(base, grid)
    result = search(settings, train, metric)
    scores = result.fold_scores.toPandas()
    best_scores = scores[scores.setting == len(settings)][metric]
    assert (result.best, len(scores)) == (settings[-1], 5 * len(settings))
    assert (result.cv_mean, result.cv_std) == pytest.approx(
        (best_scores.mean(), best_scores.std(ddof=0))
    )


@pytest.mark.parametrize(
    "setting",
    [Boosting(trees=3), Forest(trees=3, max_depth=3), Boosting(trees=3, min_leaf=5)],
    ids=["boosting", "forest", "beyond MLlib"],
)
def test_search_model_matches_direct_fit(spark, setting):
    features = np.random.default_rng(3).normal(size=(600, 3))
    df = make_training_df(spark, features, features[:, 0] + features[:, 1] ** 2)
    best_model = search([setting], df).model
    assert collect_predictions(best_model, df) == pytest.approx(
        collect_predictions(fit(setting, df), df)
    )


def test_sampled_settings_are_distinct_and_deterministic():
    grid = {"trees": (1, 2, 3), "max_depth": (3, 4), "subsample": (0.5, 1.0)}
    sampled = sample_param_grid(Boosting(), grid, 7)
    assert len(set(sampled)) == 7 and sampled == sample_param_grid(Boosting(), grid, 7)
    assert set(sample_param_grid(Boosting(), grid, 99)) == set(
        expand_param_grid(Boosting(), grid)
    )
