"""Task-local k-means kernels for a bounded block of pages and a small number of mostly dense centroids.

A centroid is a dense array over the block's terms, with NaN for missing terms. Centroids are produced
and consumed one at a time, so memory usage is independent of the number of clusters.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from pagesift.functions.ordering import DISTANCE_DECIMALS, round_half_up
from pagesift.operators.sparse import SparseRows

UNASSIGNED = -1

Centres = Iterable[tuple[int, np.ndarray]]


def distances_to_centroid(
    rows: SparseRows, centroid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of terms each row shares with `centroid` and the squared distance over those terms."""
    squared_diffs = np.square(rows.values - centroid[rows.columns])
    return rows.sizes - rows.row_sums(np.isnan(squared_diffs)), rows.row_sums(
        np.fmax(squared_diffs, 0.0)
    )


def nearest(rows: SparseRows, centroids: Centres) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centroid index (or `UNASSIGNED`) and distance. Ties go to the earlier centroid."""
    assignments = np.full(len(rows.row_ids), UNASSIGNED)
    min_distances = np.full(len(rows.row_ids), np.inf)
    for cluster_idx, centroid in centroids:
        shared_terms, distances = distances_to_centroid(rows, centroid)
        is_closer = (shared_terms > 0) & (
            round_half_up(distances, DISTANCE_DECIMALS)
            < round_half_up(min_distances, DISTANCE_DECIMALS)
        )
        assignments[is_closer], min_distances[is_closer] = (
            cluster_idx,
            distances[is_closer],
        )
    return assignments, min_distances


def sum_terms_by_cluster(
    rows: SparseRows, assignments: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each cluster's index, per-term weight sums and per-term member counts, in ascending cluster order."""
    cell_assignments = rows.per_cell(assignments)
    for cluster_idx in np.unique(assignments[assignments != UNASSIGNED]):
        cell_indices = np.flatnonzero(cell_assignments == cluster_idx)
        member_counts = np.bincount(
            rows.columns[cell_indices], minlength=len(rows.terms)
        )
        totals = np.bincount(
            rows.columns[cell_indices], rows.values[cell_indices], len(rows.terms)
        )
        yield cluster_idx, np.where(member_counts > 0, totals, np.nan), member_counts
