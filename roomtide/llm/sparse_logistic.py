"""Sparse logistic regression, fitted in one pass by averaging per-shard models."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.session import task_count
from roomtide.sources.scratch import materialize

EXAMPLES = "columns ARRAY<INT>, values ARRAY<DOUBLE>, target DOUBLE, weight DOUBLE"

# Target number of matrix entries per shard, counting one extra for each row.
SHARD_ENTRIES = 1_000_000

_SOLVED_BELOW = 1e-9


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def plus(self, other: "SparseRows", factor: float = 1) -> "SparseRows":
        """Return ``self + factor * other``, dropping entries that sum to zero."""
        coords = np.append(self.rows, other.rows) << 32 | np.append(
            self.columns, other.columns
        )
        coords, inverse = np.unique(coords, return_inverse=True)
        sums = np.bincount(inverse, np.append(self.values, factor * other.values))
        return SparseRows(
            self.height, *np.divmod(coords[sums != 0], 1 << 32), sums[sums != 0]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def as_lists(self) -> list[pa.Array]:
        """Return the ``columns`` and ``values`` list arrays of the ``EXAMPLES`` schema."""
        offsets = np.searchsorted(self.rows, np.arange(self.height + 1))
        return [
            pa.ListArray.from_arrays(offsets, part)
            for part in (self.columns, self.values)
        ]


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _truncated_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Run conjugate gradient until the residual norm falls to a tenth of its initial value."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 0.01 * (rhs @ rhs):
        product = matvec(direction)
        step = residual_norm_sq / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution


def _fit_newton(
    matrix: SparseRows,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    num_features: int,
    l2: float,
) -> np.ndarray:
    """Return the weights that minimize L2-regularized log loss, using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        logits = matrix.times(weights)
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + l2 * weights @ weights / 2
        )

    def transpose_matvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            matrix.columns, matrix.values * vector[matrix.rows], num_features
        )

    def hessian_matvec(direction: np.ndarray) -> np.ndarray:
        weighted_variance = sample_weights * probs * (1 - probs)
        return (
            transpose_matvec(weighted_variance * matrix.times(direction))
            + l2 * direction
        )

    weights, improvement = np.zeros(num_features), math.inf
    while improvement > _SOLVED_BELOW:
        probs = logistic(matrix.times(weights))
        gradient = transpose_matvec(sample_weights * (probs - targets)) + l2 * weights
        step = _truncated_conjugate_gradient(hessian_matvec, gradient)
        while (improvement := loss(weights) - loss(weights - step)) < 0:
            step /= 2
        weights = weights - step
    return weights


def fit_logistic(
    examples: DataFrame, num_features: int, regularization: float
) -> np.ndarray:
    """Fit ``num_features`` weights on a non-empty DataFrame with the ``EXAMPLES`` schema.

    ``target`` is a probability. Examples are randomly partitioned into bounded-size shards, each
    is fitted to convergence in a task, and the weights are averaged (Mann et al., NIPS 2009).
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        columns, values = (
            shard[name].combine_chunks() for name in ("columns", "values")
        )
        entries = columns.value_parent_indices(), columns.flatten(), values.flatten()
        matrix = SparseRows(len(shard), *(part.to_numpy() for part in entries))
        sample_weights = shard["weight"].to_numpy() / len(shard)
        weights = _fit_newton(
            matrix,
            shard["target"].to_numpy(),
            sample_weights,
            num_features,
            regularization,
        )
        return pa.table({"place": np.arange(num_features), "weight": weights})

    materialized = materialize(
        examples.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
    )
    num_shards = math.ceil(
        materialized.agg(F.sum(F.size("columns") + 1)).first()[0] / SHARD_ENTRIES
    )
    avg_weights = (
        materialized.withColumn("shard", F.pmod("lot", F.lit(num_shards)))
        .repartition(task_count(examples.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "place BIGINT, weight DOUBLE")
        .groupBy("place")
        .agg(F.avg("weight").alias("weight"))
    )
    return avg_weights.toArrow().sort_by("place")["weight"].to_numpy()
