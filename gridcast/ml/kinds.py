"""Model types and their hyperparameters."""

import math
from dataclasses import dataclass

from gridcast.settings import SEED

MAX_TREE_DEPTH = 30

# Maximum number of bins per feature. The bin edges are the candidate split thresholds.
BINS = 64


@dataclass(frozen=True)
class Linear:
    """Ordinary least squares with an intercept."""


@dataclass(frozen=True)
class Trees:
    """Hyperparameters shared by random forests and gradient boosting.

    `min_split` is the minimum number of rows required to split a node, and `min_leaf` the minimum
    per child. `max_features` sets how many features are considered at each node: `all`,
    `onethird`, `sqrt` or `log2`. A split must reduce its node's variance by more than `min_gain`.
    `leaf_penalty` is an L2 penalty: it halves the value of a leaf with that many rows.
    """

    trees: int = 100
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    max_features: str = "all"
    min_gain: float = 0.0
    leaf_penalty: float = 0.0
    seed: int = SEED

    @property
    def depth(self) -> int:
        return MAX_TREE_DEPTH if self.max_depth is None else self.max_depth

    def inputs_per_node(self, num_features: int) -> int:
        subset_sizes = {
            "all": num_features,
            "onethird": math.ceil(num_features / 3),
            "sqrt": math.sqrt(num_features),
            "log2": math.log2(num_features),
        }
        return max(1, int(subset_sizes[self.max_features]))


@dataclass(frozen=True)
class Forest(Trees):
    """A random forest: the average of regression trees, each trained on a bootstrap sample."""

    max_features: str = "onethird"

    name = "random_forest"

    @property
    def tree_weight(self) -> float:
        return 1 / self.trees


@dataclass(frozen=True)
class Boosting(Trees):
    """Gradient-boosted regression trees with squared error loss, initialised at the mean label.

    `subsample` is the fraction of rows used to train each tree.
    """

    max_depth: int | None = 3
    learning_rate: float = 0.1
    subsample: float = 1.0

    name = "gradient_boosting"

    @property
    def tree_weight(self) -> float:
        return self.learning_rate


@dataclass(frozen=True)
class Network:
    """A fully connected network with ReLU hidden units; `alpha` is the L2 penalty on the weights.

    It is trained by `replicas` tasks, whose weights are averaged after every `steps` minibatches.
    Neither scales with cluster or data size, so increase `replicas` to use more executors.
    """

    hidden_layers: str = "100"
    alpha: float = 0.0001
    max_passes: int = 1000
    replicas: int = 8
    steps: int = 60
    seed: int = SEED

    def layer_sizes(self, num_features: int) -> list[int]:
        return [num_features, *map(int, self.hidden_layers.split(",")), 1]


@dataclass(frozen=True)
class Kernel:
    """Support-vector regression with the RBF kernel `exp(-gamma * squared distance)`.

    `gamma` defaults to one over the number of input features. Errors up to `epsilon` incur no
    loss, and `cost` is the inverse regularisation strength. `features` is the number of random
    Fourier features used to approximate the kernel.
    """

    gamma: float | None = None
    cost: float = 1.0
    epsilon: float = 0.1
    features: int = 400
    passes: int = 15
    seed: int = SEED


ModelParams = Linear | Forest | Boosting | Network | Kernel
