"""Top-k inner product search over one shard of vectors, bucketed by norm.

Each query has a minimum score, which rises as matches are found. Within a bucket, this implies a
cosine similarity of at least ``min_score / (query_norm * max_bucket_norm)``. If that exceeds 1, the
bucket is skipped. A high cosine bound limits each coordinate to a narrow range, so a sorted index
can retrieve the few candidates. Otherwise, vectors are pruned by norm only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coldledger.llm.words import ranges

# Relative tolerance on pruning bounds, so that rounding errors can't drop a true match.
TOLERANCE = 1e-9

_BUCKET_ROWS = 1024
_PREFIX_STEP = 128
_FOCUS_COORDINATES = 3
_MIN_COSINE_FOR_COORDINATE_INDEX = 0.7
# Approximate cost of a standalone inner product relative to one in a matrix multiplication.
_SINGLE_PRODUCT_COST = 8
_QUERY_BATCH_SIZE = 512
# Angles stay below this, so one sorted array of ``axis * _AXIS_SPAN + angle`` indexes all axes.
_AXIS_SPAN = 4


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors stored as matrix rows, with their ids and norms."""

    ids: np.ndarray
    matrix: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> Vectors:
        """Build a batch from the id, vector and norm columns, zero-padding vectors to ``dim``."""
        vectors = table["vector"].combine_chunks()
        values = vectors.flatten().to_numpy()
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(vectors), dim), values.dtype)
        matrix[np.arange(dim) < lengths[:, None]] = values
        return cls(table["id"].to_numpy(), matrix, table["norm"].to_numpy())

    def __getitem__(self, rows: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.matrix[rows], self.norms[rows])

    def products(self, other: Vectors) -> np.ndarray:
        """Return pairwise inner products. Integers use float64 only when the result is exact."""
        if self.norms.max(initial=0) * other.norms.max(initial=0) >= 2**52:
            return self.matrix @ other.matrix.T
        float_products = self.matrix.astype(float) @ other.matrix.astype(float).T
        return float_products.astype(self.matrix.dtype, copy=False)

    @property
    def directions(self) -> np.ndarray:
        """The vectors normalised to unit length; zero vectors stay zero."""
        return self.matrix / np.where(self.norms > 0, self.norms, 1)[:, None]


def search_top_k(
    queries: Vectors, min_scores: np.ndarray, items: Vectors, k: int, skip_own_id: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query rows, item ids, scores) of each query's top ``k`` meeting its minimum score."""
    items = items[np.lexsort((items.ids, -items.norms))]
    min_scores = min_scores.copy()
    top_k = (np.zeros(0, np.int64), items.ids[:0], np.zeros(0, items.matrix.dtype))
    for start in range(0, len(items.ids), _BUCKET_ROWS):
        bucket = items[start : start + _BUCKET_ROWS]
        matches = [top_k, *search_bucket(queries, min_scores, bucket)]
        rows, ids, scores = (
            np.concatenate(part) for part in zip(*matches, strict=True)
        )
        order = np.lexsort((ids, -scores, rows))
        if skip_own_id:
            order = order[ids[order] != queries.ids[rows[order]]]
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        selected = order[ranks < k]
        kth = order[ranks == k - 1]
        top_k = (rows[selected], ids[selected], scores[selected])
        min_scores[rows[kth]] = (
            scores[kth] - TOLERANCE * queries.norms[rows[kth]] * items.norms[0]
        )
    return top_k


def search_bucket(
    queries: Vectors, min_scores: np.ndarray, bucket: Vectors
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield matches meeting each query's minimum score from a bucket sorted by descending norm."""
    max_scores = queries.norms * bucket.norms[0] * (1 + TOLERANCE)
    min_cos = np.divide(
        min_scores, max_scores, out=np.zeros(len(min_scores)), where=max_scores > 0
    )
    pending = min_scores <= max_scores
    selective_rows = np.flatnonzero(
        pending & (min_cos >= _MIN_COSINE_FOR_COORDINATE_INDEX)
    )
    if len(selective_rows):
        index = CoordinateIndex(bucket)
        for batch in np.array_split(
            selective_rows, -(-len(selective_rows) // _QUERY_BATCH_SIZE)
        ):
            use_index, rows, item_rows = index.candidates(
                queries[batch], min_cos[batch]
            )
            pending[batch[use_index]] = False
            rows = batch[rows]
            scores = np.einsum(
                "ij,ij->i", queries.matrix[rows], bucket.matrix[item_rows]
            )
            is_match = scores >= min_scores[rows]
            yield rows[is_match], bucket.ids[item_rows[is_match]], scores[is_match]

    scan_rows = np.flatnonzero(pending)
    cutoffs = np.searchsorted(
        -bucket.norms, -min_cos[scan_rows] * bucket.norms[0], side="right"
    )
    prefix_sizes = -(-cutoffs // _PREFIX_STEP) * _PREFIX_STEP
    for prefix_size in np.unique(prefix_sizes):
        batch = scan_rows[prefix_sizes == prefix_size]
        scores = queries[batch].products(bucket[:prefix_size])
        rows, item_rows = np.nonzero(scores >= min_scores[batch, None])
        yield batch[rows], bucket.ids[item_rows], scores[rows, item_rows]


class CoordinateIndex:
    """An index of a bucket's vectors, sorted by their angle to each axis.

    If a vector is within some angle of a query, their angles to any axis differ by at most as much.
    """

    def __init__(self, bucket: Vectors) -> None:
        self._angles = _angles(bucket.directions)
        keys = (self._angles + _AXIS_SPAN * np.arange(self._angles.shape[1])).ravel()
        order = np.argsort(keys)
        self._keys, self._members = keys[order], order // self._angles.shape[1]

    def candidates(
        self, queries: Vectors, min_cos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of queries cheaper to look up than scan, and their (query, item) rows."""
        directions = queries.directions
        top_axes = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
        query_angles = _angles(np.take_along_axis(directions, top_axes, axis=1))
        max_angles = _angles(min_cos)[:, None] + 1e-6
        starts, stops = (
            np.searchsorted(
                self._keys, _AXIS_SPAN * top_axes + np.clip(bound, 0, np.pi + 1e-6)
            )
            for bound in (query_angles - max_angles, query_angles + max_angles)
        )

        query_rows = np.arange(len(top_axes))
        narrowest = (stops - starts).argmin(axis=1)
        counts = (stops - starts)[query_rows, narrowest]
        use_index = counts * _SINGLE_PRODUCT_COST <= len(self._angles)
        counts = counts * use_index
        rows = np.repeat(query_rows, counts)
        item_rows = self._members[ranges(starts[query_rows, narrowest], counts)]
        angle_diffs = np.abs(
            self._angles[item_rows[:, None], top_axes[rows]] - query_angles[rows]
        )
        in_range = (angle_diffs <= max_angles[rows]).all(axis=1)
        return use_index, rows[in_range], item_rows[in_range]


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
