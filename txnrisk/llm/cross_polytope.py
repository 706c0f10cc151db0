"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

A vector is pseudo-randomly rotated and hashed to the index and sign of its largest-magnitude component. Each table's
code concatenates several such hashes. Besides its primary bucket, a vector probes the next-closest buckets.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from txnrisk.llm.arrays import mix64

ROTATION_ROUNDS = 3
# Below this dimension, there are too few sign flips and Hadamard transforms to approximate a random rotation.
MIN_DIMENSION = 32
# Each table has about 2 ** SPARE_BITS buckets per vector, so unrelated vectors rarely collide.
SPARE_BITS = 8

_TRIAL_PAIRS = 512
_TRIAL_TABLES = 8


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column. Column length must be a power of two."""
    width, num_columns = columns.shape
    for stride in (1 << level for level in range(width.bit_length() - 1)):
        halves = columns.reshape(-1, 2, stride * num_columns)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, num_columns) / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """A family of `tables` hash functions of about `bits` bits each. The vector length `width` is a power of two."""

    width: int
    bits: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def sized(
        cls,
        num_vectors: int,
        dimensions: int,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopeHash":
        """Choose the code length for `num_vectors` and the table count needed to reach `recall` at `threshold`.

        A pair's per-table collision probability depends only on its angle, so it is estimated from synthetic pairs.
        """
        width = max(1 << (dimensions - 1).bit_length(), MIN_DIMENSION)
        trial_hasher = cls(
            width, num_vectors.bit_length() + SPARE_BITS, _TRIAL_TABLES, probes, seed
        )
        bases = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(_TRIAL_PAIRS, width, 2))
        )[0]
        left_codes = trial_hasher.codes(bases[:, :, 0])
        right_codes = trial_hasher.codes(
            bases @ [threshold, math.sqrt(1 - threshold**2)]
        )
        collisions = (
            (left_codes == right_codes[:, :, :1])
            | (right_codes == left_codes[:, :, :1])
        ).any(axis=2)
        collision_prob = (collisions.sum() + 1) / (collisions.size + 2)
        return replace(
            trial_hasher,
            tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
            probes=left_codes.shape[2],
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the distinct buckets probed per vector and table, primary bucket first. Tables share no buckets."""
        columns = np.ascontiguousarray(vectors.T, np.float32)
        return np.stack(
            [
                self._table_codes(columns, table_index)
                for table_index in range(self.tables)
            ],
            axis=1,
        )

    def _table_codes(self, columns: np.ndarray, table_index: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table_index])
        row_indices = np.arange(columns.shape[1])
        primary_codes = np.full(columns.shape[1], rng.integers(1 << 62), np.int64)
        deltas, margins = [], []
        for shift in range(0, self.bits, self.width.bit_length()):
            rotated = columns
            for signs in rng.choice(
                np.float32([-1, 1]), (ROTATION_ROUNDS, self.width, 1)
            ):
                rotated = hadamard(rotated * signs)
            # The last hash uses fewer components if fewer bits remain.
            rotated = rotated[: 1 << (self.bits - shift - 1)].T
            vertex_scores = np.hstack([rotated, -rotated])
            nearest = vertex_scores.argmax(axis=1)
            best_score, vertex_scores[row_indices, nearest] = (
                vertex_scores[row_indices, nearest],
                -np.inf,
            )
            primary_codes += nearest << shift
            for _ in range(min(self.probes, vertex_scores.shape[1]) - 1):
                next_nearest = vertex_scores.argmax(axis=1)
                deltas.append((next_nearest - nearest) << shift)
                margins.append(best_score - vertex_scores[row_indices, next_nearest])
                vertex_scores[row_indices, next_nearest] = -np.inf
        deltas = [np.zeros_like(primary_codes), *deltas]
        margins = [np.full(len(primary_codes), -np.inf), *margins]
        probe_order = np.argsort(np.column_stack(margins), axis=1, kind="stable")[
            :, : self.probes
        ]
        codes = primary_codes[:, None] + np.take_along_axis(
            np.column_stack(deltas), probe_order, axis=1
        )
        return mix64(codes.view(np.uint64)).view(np.int64)
