"""The serialisation format for churn models, and batch inference inside a Spark task.

A model is a JSON object with a ``fill`` value for every input, a ``base`` margin and ``trees``.
A tree is a list of nodes with the root first. A node is either ``{"leaf"}`` or a split
``{"feature", "left", "right"}`` that goes left when the input is at most ``cut`` or exactly
``equals``. The format is portable across processes and small enough to store in a registry row.
"""

import copy
import json
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seasonkeep.session import register_module_by_value

register_module_by_value(__name__)


class SplitTests:
    """Evaluates split conditions on a batch, caching the results because trees repeat splits."""

    def __init__(self, batch: pa.RecordBatch, fill: dict):
        self.rows = batch.num_rows
        self._inputs = {
            name: batch[name].fill_null(value) for name, value in fill.items()
        }
        self._results: dict[tuple, np.ndarray] = {}
        self._fixed: dict[str, float] = {}

    def with_input(self, name: str, value: float) -> "SplitTests":
        """Return a copy with one numeric input fixed to ``value`` for all rows."""
        clone = copy.copy(self)
        clone._fixed = {name: value}
        return clone

    def goes_left(self, node: dict) -> np.ndarray:
        """Return a mask of the rows that go left, or a scalar boolean if the input is fixed."""
        if node["feature"] in self._fixed:
            return np.bool_(self._fixed[node["feature"]] <= node["cut"])
        cache_key = (node["feature"], node.get("cut"), node.get("equals"))
        if cache_key not in self._results:
            values = self._inputs[node["feature"]]
            if "cut" in node:
                self._results[cache_key] = (
                    values.to_numpy(zero_copy_only=False) <= node["cut"]
                )
            else:
                matches = pc.equal(values, node["equals"]).fill_null(False)
                self._results[cache_key] = matches.to_numpy(zero_copy_only=False)
        return self._results[cache_key]


@dataclass(frozen=True)
class TreeEnsemble:
    """Boosted trees and their imputation values. The margin is the log-odds of renewal."""

    fill: dict[str, float | str | None]
    base: float
    trees: list[list[dict]]

    @classmethod
    def from_blob(cls, blob: bytes) -> "TreeEnsemble":
        """Deserialise a model from a registry row's ``model_blob``."""
        payload = json.loads(blob)
        return cls(payload["fill"], payload["base"], payload["trees"])

    def to_blob(self) -> bytes:
        """Serialise the model as UTF-8 JSON."""
        payload = {"fill": self.fill, "base": self.base, "trees": self.trees}
        return json.dumps(payload, separators=(",", ":")).encode()

    def input_types(self) -> dict[str, str]:
        """Return the expected Spark type of each input."""
        return {
            name: "double" if isinstance(value, (int, float)) else "string"
            for name, value in self.fill.items()
        }

    def staged_margins(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the rows' base margins, then their cumulative margins after each tree."""
        split_tests = SplitTests(batch, self.fill)
        margin = np.full(batch.num_rows, float(self.base))
        yield margin
        for tree in self.trees:
            margin = margin + leaf_values(tree, split_tests)
            yield margin

    def renewal_probability(self, batch: pa.RecordBatch) -> np.ndarray:
        """Predict each row's renewal probability using the full ensemble."""
        [final_margin] = deque(self.staged_margins(batch), maxlen=1)
        return logistic(final_margin)


def logistic(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def leaf_values(tree: list[dict], split_tests: SplitTests) -> np.ndarray:
    """Return one tree's contribution to each row's margin."""
    return np.array([node.get("leaf", 0.0) for node in tree]).take(
        _find_leaf_positions(tree, 0, split_tests)
    )


def _find_leaf_positions(
    tree: list[dict], position: int, split_tests: SplitTests
) -> np.ndarray:
    """Return the position of the leaf each row reaches from the node at ``position``."""
    node = tree[position]
    if "leaf" in node:
        return np.min_scalar_type(len(tree)).type(position)
    left = _find_leaf_positions(tree, node["left"], split_tests)
    right = _find_leaf_positions(tree, node["right"], split_tests)
    # Branchless select: equivalent to np.where, but many times faster on byte arrays.
    return right ^ (split_tests.goes_left(node).view(np.uint8) * (left ^ right))
