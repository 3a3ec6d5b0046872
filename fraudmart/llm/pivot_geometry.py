"""Distance calculations and single-page search for the pivot-distance index.

Inner products do not satisfy the triangle inequality, so vectors are mapped onto the unit sphere, where a larger
inner product means a smaller distance. Indexed vectors are divided by the maximum norm and augmented with one
component that brings them to unit length; queries are divided by their own norm (Bachrach et al.; Neyshabur and
Srebro). Distances are used only for pruning. Scores are computed exactly from the integer vectors.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fraudmart.llm.arrays import (
    from_lists,
    parent_indices,
    concat_ranges,
    find_run_starts,
)

NO_SCORE_THRESHOLD = np.iinfo(np.int64).min

# Added to every search radius; far larger than any rounding error in a distance.
_TOLERANCE = 1e-6

_ANNULUS_VECTORS = 256


@dataclass(frozen=True)
class Geometry:
    dimensions: int
    greatest_norm: float
    pivots: np.ndarray | None = None

    def with_pivots(
        self, sample: np.ndarray, num_pivots: int, iterations: int = 10
    ) -> Geometry:
        """Fit up to ``num_pivots`` pivots with k-means. ``sample`` must be in random order."""
        points = self.indexed_points(
            sample if len(sample) else np.zeros((1, self.dimensions))
        )
        pivots = np.unique(points[:num_pivots], axis=0)
        for _ in range(iterations):
            nearest = distances(points, pivots).argmin(axis=1)
            pivots = np.array(
                [points[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
            )
        return replace(self, pivots=pivots)

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to zero-padded matrix rows, truncating extra dimensions since they cannot affect scores."""
        values, bounds = from_lists(vectors)
        col_indices = concat_ranges(0, np.diff(bounds))
        in_range = col_indices < self.dimensions
        matrix = np.zeros((len(vectors), self.dimensions), np.int64)
        matrix[parent_indices(bounds)[in_range], col_indices[in_range]] = values[
            in_range
        ]
        return matrix

    def indexed_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.greatest_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def query_points(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [vectors / _norms(vectors)[:, None], np.zeros(len(vectors))]
        )

    def radii(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a search radius per query that covers every vector scoring at or above its threshold."""
        cosines = np.where(
            thresholds == NO_SCORE_THRESHOLD,
            -1,
            thresholds / (self.greatest_norm * _norms(queries)),
        )
        return np.sqrt(np.maximum(2 - 2 * cosines, 0)) + _TOLERANCE

    def scores(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute exact inner products. Prefers float64, which is faster and exact while no sum exceeds 2 ** 53."""
        score_bound = self.greatest_norm * _norms(queries).max()
        if score_bound >= 2**62:
            raise OverflowError("inner products of these vectors may not fit 64 bits")
        dtype = np.float64 if score_bound < 2**52 else np.int64
        return (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)


class Page(NamedTuple):
    """Vectors with the same nearest pivot, sorted by ascending distance from it."""

    pivot: int
    ids: np.ndarray
    distances: np.ndarray
    vectors: np.ndarray


class QueryBatch(NamedTuple):
    """Queries and their score thresholds (``floors``). A score below the threshold cannot be in the top k."""

    ids: np.ndarray
    floors: np.ndarray
    vectors: np.ndarray


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def search_page(
    geometry: Geometry, page: Page, queries: QueryBatch, k: int
) -> tuple[np.ndarray, int]:
    """Return each query's top ``k`` in a page as (query id, vector id, score) rows, and the number of scores computed.

    The page is scanned in annuli, starting with those nearest to the queries. A query at distance d from the pivot
    is at least ``|d - r|`` away from a vector at distance r, so annuli beyond its search radius are pruned. The
    radius shrinks as better matches are found. Vectors with the query's own id are excluded.
    """
    pivot_distances = distances(
        geometry.query_points(queries.vectors), geometry.pivots[[page.pivot]]
    )
    annulus_starts = np.arange(0, len(page.ids), _ANNULUS_VECTORS)
    inner = page.distances[annulus_starts]
    outer = np.maximum.reduceat(page.distances, annulus_starts)
    lower_bounds = np.maximum(
        np.maximum(inner - pivot_distances, pivot_distances - outer), 0
    )

    thresholds = queries.floors.copy()
    hits = np.empty((0, 3), np.int64)
    num_scored = 0
    for annulus in np.lexsort([lower_bounds.mean(axis=0), lower_bounds.min(axis=0)]):
        radii = geometry.radii(queries.vectors, thresholds)
        if lower_bounds[:, annulus].min() > radii.max():
            break
        active = np.flatnonzero(lower_bounds[:, annulus] <= radii)
        if not len(active):
            continue
        annulus_slice = slice(
            annulus_starts[annulus], annulus_starts[annulus] + _ANNULUS_VECTORS
        )
        ids = page.ids[annulus_slice]
        scores = geometry.scores(queries.vectors[active], page.vectors[annulus_slice])
        num_scored += scores.size
        rows, columns = np.nonzero(
            (scores >= thresholds[active, None]) & (ids != queries.ids[active, None])
        )
        hits, ranks = _best(
            np.vstack(
                [
                    hits,
                    np.column_stack(
                        [active[rows], ids[columns], scores[rows, columns]]
                    ),
                ]
            ),
            k,
        )
        thresholds[hits[ranks == k, 0]] = hits[ranks == k, 2]
    hits[:, 0] = queries.ids[hits[:, 0]]
    return hits, num_scored


def _best(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    hits = hits[np.lexsort([hits[:, 1], -hits[:, 2], hits[:, 0]])]
    ranks = concat_ranges(1, np.diff(find_run_starts(hits[:, 0]), append=len(hits)))
    return hits[ranks <= k], ranks[ranks <= k]


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Return L2 norms clamped to at least 1. This affects only the zero vector, which is equidistant from all points."""
    return np.maximum(np.linalg.norm(vectors, axis=1), 1)
