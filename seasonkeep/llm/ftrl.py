"""Sparse logistic regression using follow-the-regularised-leader with an elastic-net penalty.

The update is FTRL-Proximal, from McMahan et al., "Ad Click Prediction" (2013). Training runs on
shards of the examples in parallel, and their states are averaged after every pass.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from seasonkeep.functions.sampling import sampling_hash
from seasonkeep.llm.arrays import SparseRows
from seasonkeep.llm.tasks import Batches, sum_over_partitions, iter_text_blocks
from seasonkeep.sources.scratch import materialize

Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal hyperparameters and update rule.

    The per-coordinate learning rate is ``rate / (smoothing + sqrt(sum of squared gradients))``.
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 3
    shard_rows: int = 2500

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulators. A weight is exactly 0 where ``abs(z) <= l1``."""
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def update(
        self,
        state: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        target: np.ndarray,
    ) -> None:
        """Update ``state`` in place with one training example.

        ``state`` holds the paper's accumulators: ``z`` (linear term) and ``n`` (squared gradients).
        """
        z, n = state[0, columns], state[1, columns]
        weights = self.weights(z, n)
        gradient = np.outer(values, margins_to_probabilities(values @ weights) - target)
        new_n = n + gradient**2
        z += gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.rate * weights
        state[0, columns], state[1, columns] = z, new_n


def margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Apply sigmoid to a single margin, or softmax to several, along the last axis."""
    if margins.shape[-1] == 1:
        return 0.5 + 0.5 * np.tanh(margins / 2)
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)


def fit(
    examples: DataFrame, featurize: Featurizer, shape: tuple[int, int], ftrl: Ftrl
) -> np.ndarray:
    """Fit a (features, outputs) weight matrix on a materialised table; return zeros if it is empty.

    Each example has ``doc``, ``text`` and ``target``, an array with a probability per output.
    Sharding and order derive from the document keys, so input partitioning does not affect the result.
    """
    n_shards = max(1, math.ceil(examples.count() / ftrl.shard_rows))
    shard_id = pmod(sampling_hash("doc", "shard"), lit(n_shards)).cast("int")
    ordered = examples.repartitionById(n_shards, shard_id).sortWithinPartitions(
        sampling_hash("doc", "order"), "target"
    )
    sharded = materialize(ordered.select("text", "target"))
    state = np.zeros((2, *shape))
    for _ in range(ftrl.passes):
        delta = sum_over_partitions(
            sharded, partial(_learn, ftrl, featurize, state), state.size
        )
        state = state + delta.reshape(state.shape) / n_shards
    return ftrl.weights(*state)


def _learn(
    ftrl: Ftrl, featurize: Featurizer, start: np.ndarray, batches: Batches
) -> np.ndarray:
    """Run one training pass over a shard and return the state delta."""
    state = start.copy()
    for block in iter_text_blocks(batches):
        targets = block["target"].flatten().to_numpy().reshape(block.num_rows, -1)
        for (columns, values), target in zip(featurize(block["text"]), targets):
            ftrl.update(state, columns, values, target)
    return state - start
