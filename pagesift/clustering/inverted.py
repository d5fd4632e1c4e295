"""Task-local k-means kernels for a bounded block of pages, implemented as a sparse matrix product.

Centroids are stored in an inverted index, so each cell of a page is compared only with the centroids that
contain its term. Cost scales with the number of shared terms, not with the number of cells times centroids.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pagesift.functions.ordering import DISTANCE_DECIMALS, round_half_up
from pagesift.operators.sparse import SparseRows

# Pages are processed in batches of about this many page-centroid term matches, so the arrays fit in CPU cache.
PRODUCTS_AT_ONCE = 1 << 16


class Centres(NamedTuple):
    """Inverted index of centroids over a block's terms: one posting per term and centroid, sorted by column."""

    ids: np.ndarray
    """The ascending cluster ids."""
    columns: np.ndarray
    numbers: np.ndarray
    """Each entry's place in `ids`."""
    weights: np.ndarray

    @classmethod
    def of(
        cls, columns: np.ndarray, cluster_ids: np.ndarray, weights: np.ndarray
    ) -> "Centres":
        """Build the inverted index from unsorted entries."""
        order = np.argsort(columns, kind="stable")
        ids, cluster_indices = np.unique(cluster_ids, return_inverse=True)
        return cls(ids, columns[order], cluster_indices[order], weights[order])

    def on_terms(self, kept: np.ndarray) -> "Centres":
        """Restrict the centroids to the terms selected by the boolean column mask `kept`."""
        mask = kept[self.columns]
        return Centres(
            self.ids, self.columns[mask], self.numbers[mask], self.weights[mask]
        )


class Pairs(NamedTuple):
    """Page-centroid pairs with their shared term counts and distances. Pages are identified by row index."""

    pages: np.ndarray
    cluster_ids: np.ndarray
    shared_terms: np.ndarray
    distances: np.ndarray

    def take(self, indexer: np.ndarray) -> "Pairs":
        """Select pairs by index array or boolean mask."""
        return Pairs(*(column[indexer] for column in self))


def iter_shared_term_distances(rows: SparseRows, centres: Centres) -> Iterator[Pairs]:
    """Yield all pairs that share a term, sorted by page and cluster id, in batches that never split a page."""
    posting_lengths = np.bincount(centres.columns, minlength=len(rows.terms))
    posting_starts = (np.cumsum(posting_lengths) - posting_lengths)[rows.columns]
    fan_out = posting_lengths[rows.columns]
    match_counts = rows.row_sums(fan_out)
    cell_bounds = np.append(rows.starts, len(fan_out))
    k = len(centres.ids)
    batch_bounds = (
        np.flatnonzero(np.diff(np.cumsum(match_counts) // PRODUCTS_AT_ONCE)) + 1
    )
    for start, end in pairwise([0, *batch_bounds, len(match_counts)]):
        cell_slice = slice(cell_bounds[start], cell_bounds[end])
        repeats = fan_out[cell_slice]
        end_offsets = np.cumsum(repeats)
        if not end_offsets[-1]:
            continue
        posting_indices = np.arange(end_offsets[-1]) + np.repeat(
            posting_starts[cell_slice] - end_offsets + repeats, repeats
        )
        squared_diffs = np.square(
            np.repeat(rows.values[cell_slice], repeats)
            - centres.weights[posting_indices]
        )
        pair_keys = (
            np.repeat(np.arange(end - start) * k, match_counts[start:end])
            + centres.numbers[posting_indices]
        )
        pair_keys, shared_terms, distances = _sum_by_key(
            pair_keys, squared_diffs, (end - start) * k
        )
        yield Pairs(
            start + pair_keys // k, centres.ids[pair_keys % k], shared_terms, distances
        )


def find_nearest_centroids(rows: SparseRows, lanes: Iterable[Centres]) -> Pairs:
    """Return the nearest centroid for each page that shares a term with one.

    Lanes (batches of centroids) are processed one at a time. Ties go to the lowest cluster id.
    """
    num_rows = len(rows.row_ids)
    best = Pairs(
        np.arange(num_rows),
        np.zeros(num_rows, np.int64),
        np.zeros(num_rows, np.int64),
        np.zeros(num_rows),
    )
    for centroids in lanes:
        for pairs in iter_shared_term_distances(rows, centroids):
            candidates = pairs.take(
                argmin_by_group(
                    pairs.pages, round_half_up(pairs.distances, DISTANCE_DECIMALS)
                )
            )
            current = best.take(candidates.pages)
            new_dist = round_half_up(candidates.distances, DISTANCE_DECIMALS)
            old_dist = round_half_up(current.distances, DISTANCE_DECIMALS)
            is_better = (
                (current.shared_terms == 0)
                | (new_dist < old_dist)
                | (
                    (new_dist == old_dist)
                    & (candidates.cluster_ids < current.cluster_ids)
                )
            )
            for column, values in zip(best, candidates.take(is_better)):
                column[candidates.pages[is_better]] = values
    return best.take(best.shared_terms > 0)


def sum_member_weights(
    rows: SparseRows, pages: np.ndarray, cluster_ids: np.ndarray
) -> tuple[Centres, np.ndarray]:
    """Return weight sums and member counts per cluster and term, with `pages` assigned to `cluster_ids`."""
    ids, cluster_indices = np.unique(cluster_ids, return_inverse=True)
    assignments = np.full(len(rows.row_ids), -1)
    assignments[pages] = cluster_indices
    assignments = rows.per_cell(assignments)
    k = max(len(ids), 1)
    cell_indices = np.flatnonzero(assignments >= 0)
    keys = rows.columns[cell_indices] * k + assignments[cell_indices]
    keys, member_counts, totals = _sum_by_key(
        keys, rows.values[cell_indices], len(rows.terms) * k
    )
    return Centres(ids, keys // k, keys % k, totals), member_counts


def compute_local_centroids(
    rows: SparseRows, pages: np.ndarray, cluster_ids: np.ndarray
) -> Centres:
    """Compute the centroids of clusters whose members are all in `rows`."""
    totals, member_counts = sum_member_weights(rows, pages, cluster_ids)
    return totals._replace(weights=totals.weights / member_counts)


def argmin_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum in `values` for each contiguous run of equal, non-negative `groups`."""
    is_group_start = np.diff(groups, prepend=-1) != 0
    starts = np.flatnonzero(is_group_start)
    min_indices = np.flatnonzero(
        values == np.minimum.reduceat(values, starts)[np.cumsum(is_group_start) - 1]
    )
    return min_indices[np.searchsorted(min_indices, starts)]


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray, key_space_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys with their counts and sums. Sparse key spaces use sort-based aggregation."""
    if key_space_size > 8 * len(keys):
        unique_keys, inverse, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        return unique_keys, counts, np.bincount(inverse, values).astype(np.float64)
    counts = np.bincount(keys)
    unique_keys = np.flatnonzero(counts)
    return unique_keys, counts[unique_keys], np.bincount(keys, values)[unique_keys]
