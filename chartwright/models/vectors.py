"""Arithmetic on one batch of vectors inside a task."""

import numpy as np
import pyarrow as pa

_QUERIES_PER_BATCH = 256


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def find_k_nearest(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Per query, the indexes of its ``k`` nearest targets, nearest first, and their distances."""
    k = min(k, len(targets))
    best = np.empty((len(queries), k), np.int64)
    norms = np.einsum("ij,ij->i", targets, targets)
    for start in range(0, len(queries) if k else 0, _QUERIES_PER_BATCH):
        part = slice(start, start + _QUERIES_PER_BATCH)
        best[part] = np.argpartition(
            norms - 2 * queries[part] @ targets.T, k - 1, axis=1
        )[:, :k]
    distances = np.linalg.norm(queries[:, None] - targets[best], axis=2)
    order = np.argsort(distances, axis=1)
    return np.take_along_axis(best, order, 1), np.take_along_axis(distances, order, 1)
