"""Sparse multinomial logistic regression by follow-the-regularized-leader (McMahan et al., 2013).

In each pass, every shard is trained in a separate task starting from the broadcast state, and the
updates are averaged (iterative parameter mixing; McDonald et al., 2010). The input fixes the
sharding and example order, so the model is deterministic across clusters and task retries.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.llm.batches import get_offsets
from spendgrid.runtime.scratch import ship_package

# Updates are summed in fixed point because integer addition is order-independent.
_FIXED_POINT_UNIT = 2.0**-32
_UPDATE_SCHEMA = "cell bigint, z bigint, n bigint"

_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class Ftrl:
    """Elastic-net FTRL optimizer with per-coordinate learning rate ``alpha / (beta + sqrt(n))``."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    n_passes: int = 3

    def fit(self, examples: DataFrame, n_features: int, n_classes: int) -> np.ndarray:
        """Train on the staged ``examples`` and return the weight matrix, one row per feature.

        Each example has a ``shard``, an ``order`` within that shard, a class ``label``, and sparse
        ``features`` with their ``values``.
        """
        sc = examples.sparkSession.sparkContext
        ship_package(examples.sparkSession)
        n_shards = max(examples.select("shard").distinct().count(), 1)
        state = np.zeros((2, n_features, n_classes), np.float32)
        for _ in range(self.n_passes):
            broadcast_state = sc.broadcast(state)
            updates = (
                examples.groupBy("shard")
                .applyInArrow(
                    lambda shard: self._pass(broadcast_state.value, shard),
                    _UPDATE_SCHEMA,
                )
                .groupBy("cell")
                .agg(F.sum("z"), F.sum("n"))
                .toArrow()
            )
            broadcast_state.destroy()
            flat_indices, *sums = (column.to_numpy() for column in updates.columns)
            state.reshape(2, -1)[:, flat_indices] += np.array(sums) * (
                _FIXED_POINT_UNIT / n_shards
            )
        return self.weights(*state)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Solve for weights minimizing the cumulative regularized loss; 0 where ``|z| <= l1``."""
        denominator = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator

    def _pass(self, initial_state: np.ndarray, shard: pa.Table) -> pa.Table:
        """Run one training pass over a shard and return the state deltas in fixed point.

        Works on a copy of the state restricted to the features present in the shard.
        """
        shard = shard.sort_by("order")
        features, values = (
            shard[name].combine_chunks() for name in ("features", "values")
        )
        spans = (slice(*span) for span in pairwise(get_offsets(features)))
        active_features, features = np.unique(
            features.flatten().to_numpy(), return_inverse=True
        )
        state = initial_state.take(active_features, axis=1)
        values = values.flatten().to_numpy()
        for label, span in zip(shard["label"].to_numpy(), spans, strict=True):
            z, n = state.take(features[span], axis=1)
            weights = self.weights(z, n)
            errors = softmax(values[span] @ weights)
            errors[label] -= 1
            gradient = np.outer(values[span], errors)
            new_n = n + gradient**2
            new_z = z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
            state[:, features[span]] = new_z, new_n
        z, n = (
            (state - initial_state[:, active_features]).reshape(2, -1)
            / _FIXED_POINT_UNIT
        ).astype(np.int64)
        flat_indices = np.ravel_multi_index(
            np.ix_(active_features, range(initial_state.shape[2])),
            initial_state.shape[1:],
        )
        return pa.table({"cell": flat_indices.ravel(), "z": z, "n": n})


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes log loss on held-out ``logits``, or 1 if there are none.

    Targets are smoothed following Platt (1999) to avoid overconfidence on an error-free holdout.
    """
    if not len(labels):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = (n_examples * np.eye(n_classes)[labels] + 1) / (n_examples + n_classes)

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.sum(
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        )

    return float(min(_TEMPERATURES, key=log_loss))
