"""Train all tree ensembles of a hyperparameter search together, level by level.

MLlib makes one pass over the data per level of every tree of every fit, which adds up to hundreds
of thousands of passes for a search. Here the rows stay partitioned in blocks, each pass aggregates
histograms for the frontier nodes of all settings and folds at once, and the chosen splits are sent
back to the blocks. Every split uses all training rows, so trees do not depend on the partitioning.

Settings that differ only in their number of trees, or for a forest in depth and `min_split`, are
evaluated by truncating or pruning one shared ensemble.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.ml.arrays import column, fold_error_row
from gridcast.ml.base import FOLD_ERRORS_SCHEMA, Trainer
from gridcast.ml.blocks import NO_FOLD, Block, MappedBlock, Progress, Run
from gridcast.ml.edges import compute_bin_edges
from gridcast.ml.ensemble import TreeEnsemble, binned
from gridcast.ml.kinds import Forest, Trees
from gridcast.ml.passes import grown
from gridcast.operators.joins import union_all
from gridcast.settings import FOLDS
from gridcast.workspace import materialise, new_mounted_folder

BLOCK_ROWS = 100_000
MIN_BLOCKS = 2

# Trees are trained, and broadcast for scoring, in groups of at most this many nodes. A setting
# that allows a single tree to exceed the limit is rejected.
MAX_NODES = 20_000_000

# Limit on concurrently trained trees, because each keeps a few values of state per row.
MAX_GROWING_TREES = 512

_FOREST_TREES_PER_RUN = 10

_TREE_SCHEMA = (
    "fold bigint, number bigint, gains array<double>, "
    "inputs binary, bins binary, children binary, values binary"
)
_BLOCK_SCHEMA = "number int, rows bigint, path string, arrays binary"
_PARTIAL_ERRORS_SCHEMA = "setting bigint, fold bigint, block bigint, errors binary"


def max_concurrent_trees(setting: Trees, rows: int) -> int:
    """Return how many trees can be trained at once; raise if one tree could exceed `MAX_NODES`."""
    nodes_per_tree = 2 * min(
        2**setting.depth, math.ceil(max(1, rows) / setting.min_leaf)
    )
    if nodes_per_tree > MAX_NODES:
        raise ValueError(
            f"A tree of {setting} could pass {MAX_NODES:,} nodes on {rows:,} rows; "
            "lower max_depth or raise min_leaf"
        )
    return min(MAX_GROWING_TREES, MAX_NODES // nodes_per_tree)


def _group_by_ensemble(settings: Sequence[Trees]) -> list[dict[int, Trees]]:
    """Group settings that can share one trained ensemble. Each group maps index to setting."""
    groups = defaultdict(dict)
    for index, setting in enumerate(settings):
        prunable_params = (
            {"max_depth": None, "min_split": 2} if isinstance(setting, Forest) else {}
        )
        groups[replace(setting, trees=1, **prunable_params)][index] = setting
    return list(groups.values())


def _covering_params(*settings: Trees) -> Trees:
    return replace(
        settings[0],
        trees=max(setting.trees for setting in settings),
        max_depth=max(setting.depth for setting in settings),
        min_split=min(setting.min_split for setting in settings),
    )


def _tree_rows(progress: Progress) -> Iterator[tuple]:
    for tree_idx, (gains, *arrays) in progress.trees.items():
        yield progress.run.without_fold, tree_idx, np.frombuffer(
            gains
        ).tolist(), *arrays


def _partial_errors(progress: Progress) -> Iterator[tuple]:
    """Yield partial residuals. A forest's runs are summed, so only the first includes labels."""
    run, block = progress.run, progress.block
    labels = (block.labels[progress.left_out] - run.base) * (run.numbers.start == 0)
    for setting_idx, predictions in progress.held_out.items():
        yield setting_idx, run.without_fold, block.number, (
            labels - predictions
        ).tobytes()


def _sum_partial_errors(partial: pa.Table) -> pa.Table:
    errors = sum(map(np.frombuffer, partial["errors"].to_pylist()))
    setting_idx, fold = (partial[name][0].as_py() for name in ("setting", "fold"))
    return pa.Table.from_pylist([fold_error_row(setting_idx, fold, errors)])


def _build_blocks(keyed_df: DataFrame, count: int, edges: Sequence) -> DataFrame:
    """Hash-partition rows into `count` blocks, binning first to shuffle one byte per feature.

    A block is written to `path` if tasks can memory-map files in the shared folder. Otherwise it
    is pickled into the `arrays` column.
    """
    folder = new_mounted_folder(keyed_df.sparkSession)

    @F.arrow_udf("binary")
    def encode_bins(features: pa.Array) -> pa.Array:
        row_major = pa.py_buffer(
            binned(pa.table({"features": features}), edges).T.tobytes()
        )
        fixed_width = pa.Array.from_buffers(
            pa.binary(len(edges)), len(features), [None, row_major]
        )
        return fixed_width.cast(pa.binary())

    def build_block(rows: pa.Table) -> pa.Table:
        row_major = np.frombuffer(b"".join(rows["bins"].to_pylist()), np.uint8)
        keys = column(rows, "key").view(np.uint64)
        folds = column(rows, "fold").astype(np.int8)
        arrays = (
            row_major.reshape(len(rows), -1).T.copy(),
            column(rows, "label"),
            folds,
            keys,
        )
        block_id = rows["block"][:1]
        path = folder and MappedBlock.write(Block(block_id[0].as_py(), *arrays), folder)
        arrays_col = pa.array([None if path else pickle.dumps(arrays)], pa.binary())
        path_col = pa.array([path], pa.string())
        return pa.table(
            {
                "number": block_id,
                "rows": [len(rows)],
                "path": path_col,
                "arrays": arrays_col,
            }
        )

    # Offset block IDs by an existing row's bucket: block 0 collects the trees, so it must exist.
    shifted_bucket = (
        F.pmod("key", F.lit(count)) - keyed_df.select("key").first().key % count
    )
    block_col = F.pmod(shifted_bucket, F.lit(count)).cast("int").alias("block")
    binned_df = keyed_df.select(
        encode_bins("features").alias("bins"), "label", "fold", "key", block_col
    )
    grouped = binned_df.repartitionById(count, "block").groupBy("block")
    return materialise(grouped.applyInArrow(build_block, _BLOCK_SCHEMA))


class LevelwiseTrainer(Trainer):
    """Train random forests and boosted trees, applying every hyperparameter exactly as specified.

    Rows are partitioned and sampled by a hash of all columns, so give duplicate rows a unique ID.
    """

    def __init__(self, rows: DataFrame, block_rows: int = BLOCK_ROWS):
        super().__init__(rows)
        label = F.col("label")
        fold_stats_df = rows.groupBy("fold").agg(
            F.count("*"), F.sum(label), F.min(label), F.max(label)
        )
        self._folds = {fold: stats for fold, *stats in fold_stats_df.collect()}
        if not self._folds:
            raise ValueError("There are no training rows to fit")
        counts, _, min_labels, max_labels = zip(*self._folds.values())
        self._count = sum(counts)

        keyed_df = rows.select(
            "features", "label", "fold", F.xxhash64(*rows.columns).alias("key")
        )
        self._edges = compute_bin_edges(rows, self._count)
        self._block_count = max(MIN_BLOCKS, math.ceil(self._count / block_rows))
        self._blocks = _build_blocks(keyed_df, self._block_count, self._edges)
        # Quantisation step: the smallest power of two that keeps every sum of targets exact.
        max_sum = (
            4
            * self._count
            * len(self._edges)
            * (max(max_labels) - min(min_labels) or 1)
        )
        self._step = 2.0 ** (math.ceil(math.log2(max_sum)) - 52)

    def _mean_label(self, without_fold: int) -> float:
        train_stats = [
            stats for fold, stats in self._folds.items() if fold != without_fold
        ]
        counts, sums, *_ = zip(*(train_stats or self._folds.values()))
        # Round so that the result does not depend on Spark's summation order.
        return float(f"{sum(sums) / sum(counts):.11g}")

    def _runs(
        self, setting: Trees, without_fold: int, scored: dict[int, Trees]
    ) -> list[Run]:
        tree_indices, run_size = range(setting.trees), setting.trees
        if isinstance(setting, Forest):
            run_size = min(
                _FOREST_TREES_PER_RUN, max_concurrent_trees(setting, self._count)
            )
        base = self._mean_label(without_fold)
        return [
            Run(
                setting,
                without_fold,
                tree_indices[start : start + run_size],
                base,
                self._step,
                scored,
            )
            for start in tree_indices[::run_size]
        ]

    def _grow(self, runs: list[Run], to_rows: Callable, schema: str) -> DataFrame:
        """Train the runs in as few batches as the limits allow; materialise `to_rows` output."""
        batch_size = min(
            max_concurrent_trees(run.setting, self._count) // run.side_by_side
            for run in runs
        )
        result_dfs = []
        shape = (self._block_count, self._count, len(self._edges))
        for start in range(0, len(runs), batch_size):
            with grown(
                self._blocks, *shape, runs[start : start + batch_size]
            ) as states_rdd:
                result_dfs.append(
                    materialise(states_rdd.flatMap(to_rows).toDF(schema), self.spark)
                )
        return union_all(result_dfs)

    def _fit_each(self, setting: Trees, folds: Sequence[int]) -> list[TreeEnsemble]:
        runs = [run for fold in folds for run in self._runs(setting, fold, {})]
        part_size = max_concurrent_trees(setting, self._count)
        trees_df = self._grow(runs, _tree_rows, _TREE_SCHEMA).selectExpr(
            "*", f"number div {part_size} AS part"
        )
        num_parts = math.ceil(setting.trees / part_size)

        def build_ensemble(fold: int) -> TreeEnsemble:
            fold_trees_df = trees_df.filter(f"fold = {fold}")
            return TreeEnsemble(
                setting.name,
                self._mean_label(fold),
                self._edges,
                num_parts,
                fold_trees_df,
            )

        return list(map(build_ensemble, folds))

    def fit(self, setting: Trees, without_fold: int | None = None) -> TreeEnsemble:
        return self._fit_each(
            setting, [NO_FOLD if without_fold is None else without_fold]
        )[0]

    def fit_folds(self, setting: Trees) -> list[TreeEnsemble]:
        return self._fit_each(setting, range(FOLDS))

    def fold_errors(self, settings: Sequence[Trees]) -> DataFrame:
        runs = [
            run
            for group in _group_by_ensemble(settings)
            for fold in range(FOLDS)
            for run in self._runs(_covering_params(*group.values()), fold, group)
        ]
        runs.sort(key=lambda run: -len(run.numbers) * run.setting.depth)
        partials_df = self._grow(runs, _partial_errors, _PARTIAL_ERRORS_SCHEMA)
        return partials_df.groupBy("setting", "fold", "block").applyInArrow(
            _sum_partial_errors, FOLD_ERRORS_SCHEMA
        )
