"""A ball tree for maximum inner product search over one shard of integer vectors.

No vector in a ball scores more than ``query . centre + |query| * radius`` (Ram and Gray, 2012), so
a ball is pruned once that upper bound cannot beat a query's k-th best score.
"""

import io
from dataclasses import dataclass

import numpy as np

# Sentinel that ranks below every real (score, id).
NO_SCORE = int(np.iinfo(np.int64).min)
NO_ID = int(np.iinfo(np.int64).max)
# Safety margin, well above the relative rounding error of a bound.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallTree:
    """A complete binary tree in which node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    lowest_ids: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> "BallTree":
        """Bisect along the direction of widest spread until leaves have about ``leaf_rows``."""
        points = vectors.astype(float)
        order = np.arange(len(ids))
        n_nodes = 2 ** max(1, len(ids) // leaf_rows).bit_length() - 1
        spans = [(0, len(ids))]
        centres = []
        radii = []
        lowest_ids = []
        for node in range(n_nodes):
            start, end = spans[node]
            members = order[start:end]
            ball = points[members]
            centres.append(ball.mean(axis=0))
            distances = np.linalg.norm(ball - centres[-1], axis=1)
            radii.append(
                distances.max() * (1 + _BOUND_TOLERANCE)
                + np.linalg.norm(centres[-1]) * _BOUND_TOLERANCE
            )
            lowest_ids.append(ids[members].min())
            if len(spans) < n_nodes:
                pivot_a = ball[distances.argmax()]
                pivot_b = ball[np.linalg.norm(ball - pivot_a, axis=1).argmax()]
                order[start:end] = members[
                    np.argsort(ball @ (pivot_a - pivot_b), kind="stable")
                ]
                middle = (start + end) // 2
                spans += [(start, middle), (middle, end)]
        return cls(
            ids[order],
            vectors[order],
            *map(np.array, (spans, centres, radii, lowest_ids))
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "BallTree":
        return cls(**np.load(io.BytesIO(data)))


class BlockSearch:
    """Branch-and-bound search for a batch of queries that traverse the tree together.

    Each query starts with a threshold: its k-th best (score, id) from other shards.
    """

    def __init__(
        self,
        tree: BallTree,
        queries: np.ndarray,
        exclude_ids: np.ndarray | None,
        threshold_scores: np.ndarray,
        threshold_ids: np.ndarray,
        k: int,
    ):
        self._tree = tree
        self._queries = queries
        self._own_ids = exclude_ids
        self._k = k
        self._points = queries.astype(float)
        self._norms = np.linalg.norm(self._points, axis=1)
        self._floor = threshold_scores[:, None], threshold_ids[:, None]
        self._scores, self._ids = (
            np.repeat(threshold, k, axis=1) for threshold in self._floor
        )
        norm_bound = np.linalg.norm(tree.centres[0]) + tree.radii[0]
        self._doubles_are_exact = self._norms.max() * norm_bound < 2**52

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row, id and score of each query's top k vectors above its threshold."""
        rows = np.arange(len(self._queries))
        self._visit(0, rows, self._bounds(0, rows))
        found = _outranks(self._scores, self._ids, *self._floor)
        return np.nonzero(found)[0], self._ids[found], self._scores[found]

    def _bounds(self, node: int, rows: np.ndarray) -> np.ndarray:
        tree = self._tree
        return (
            self._points[rows] @ tree.centres[node]
            + self._norms[rows] * tree.radii[node]
        )

    def _visit(self, node: int, rows: np.ndarray, bounds: np.ndarray) -> None:
        kth_best = self._scores[rows, -1], self._ids[rows, -1]
        rows = rows[_outranks(np.floor(bounds), self._tree.lowest_ids[node], *kth_best)]
        if not len(rows):
            return
        left, right = 2 * node + 1, 2 * node + 2
        if left >= len(self._tree.spans):
            self._scan(slice(*self._tree.spans[node]), rows)
            return
        # Each query visits the child with the higher bound first.
        left_bounds = self._bounds(left, rows)
        right_bounds = self._bounds(right, rows)
        left_first = left_bounds >= right_bounds
        self._visit(left, rows[left_first], left_bounds[left_first])
        self._visit(right, rows, right_bounds)
        self._visit(left, rows[~left_first], left_bounds[~left_first])

    def _scan(self, leaf: slice, rows: np.ndarray) -> None:
        ids = self._tree.ids[leaf]
        scores = self._products(rows, self._tree.vectors[leaf])
        is_candidate = _outranks(
            scores, ids, self._scores[rows, -1:], self._ids[rows, -1:]
        )
        if self._own_ids is not None:
            is_candidate &= ids != self._own_ids[rows, None]
        row_idx, col_idx = np.nonzero(is_candidate)
        updated_rows = rows[is_candidate.any(axis=1)]
        query_rows = np.concatenate([np.repeat(updated_rows, self._k), rows[row_idx]])
        scores = np.concatenate(
            [self._scores[updated_rows].ravel(), scores[row_idx, col_idx]]
        )
        ids = np.concatenate([self._ids[updated_rows].ravel(), ids[col_idx]])
        order = np.lexsort((ids, ~scores, query_rows))
        top_k = order[
            np.searchsorted(query_rows[order], updated_rows)[:, None]
            + np.arange(self._k)
        ]
        self._scores[updated_rows], self._ids[updated_rows] = scores[top_k], ids[top_k]

    def _products(self, rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        float_products = self._points[rows] @ vectors.T.astype(float)
        if self._doubles_are_exact:
            return float_products.astype(np.int64)
        if np.abs(float_products).max() >= 2.0**63:
            raise OverflowError(
                "An inner product does not fit 64 bits; scale the vectors down."
            )
        return self._queries[rows] @ vectors.T


def _outranks(scores, ids, other_scores, other_ids) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))
