"""Cluster the whole corpus by topic using spherical k-means (Dhillon and Modha, 2001).

Unlike the shared-terms distance in `pagesift.clustering`, cosine similarity here is computed over all terms.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    concat,
    count,
    count_if,
    lit,
    posexplode,
)

from pagesift.clustering.steps import seeded_sort_key
from pagesift.functions.ordering import TOTAL_DECIMALS, highest
from pagesift.functions.text import is_meaningful
from pagesift.operators import dense
from pagesift.operators.blocks import BlockMatrix, Columns
from pagesift.operators.indexing import Index
from pagesift.operators.joins import prepare_lookup_side
from pagesift.operators.ranks import first_per_group
from pagesift.operators.sparse import SparseRows
from pagesift.sources.scratch import materialize, release, scratch_step

MAX_ITERATIONS = 200
# Leave-one-out assignment finds better clusters but can oscillate forever, so it is limited to this many iterations.
LEAVE_OUT_ITERATIONS = 12
# Convergence is checked only once an iteration improves the mean similarity by less than this fraction.
MIN_RELATIVE_GAIN = 0.03
_EPSILON = 1e-9


class TopicClusters(NamedTuple):
    """Clustering result: `pages` as `(doc_id, cluster_id, similarity)`, `centres`, and `labels` with `member_count`."""

    pages: DataFrame
    centres: DataFrame
    labels: DataFrame


class CentreSums(NamedTuple):
    """The sum of each cluster's L2-normalized page vectors, stored by term, and the L2 norm of each sum."""

    by_term: DataFrame
    lengths: np.ndarray

    @classmethod
    def of(cls, partial_sums: DataFrame, k: int) -> "CentreSums":
        """Aggregate the partial sums by term and compute each cluster's norm."""
        by_term = materialize(dense.sum_by_term(partial_sums, k))
        return cls(by_term, np.sqrt(dense.column_totals(by_term, k, squared=True)))


def init_centre_sums(matrix: BlockMatrix, k: int, seed: int) -> CentreSums:
    """Initialize the centres from `k` pseudo-random pages, after deduplicating pages with the same terms."""

    def fingerprint(rows: SparseRows) -> Columns:
        hashes = pd.util.hash_array(rows.terms.to_numpy(zero_copy_only=False)).view(
            np.int64
        )
        return {"doc_id": rows.row_ids, "content": rows.row_sums(hashes[rows.columns])}

    fingerprints = matrix.each(fingerprint, "doc_id bigint, content bigint")
    unique_pages = fingerprints.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    seed_ids = [
        row.doc_id for row in unique_pages.orderBy(seeded_sort_key(seed)).take(k)
    ]

    def extract_seed_vectors(rows: SparseRows) -> Columns:
        membership = np.zeros((len(rows.row_ids), k))
        membership[:, : len(seed_ids)] = rows.row_ids[:, None] == np.array(seed_ids)
        sums = rows.at_unit_length().transposed_times(membership)
        is_nonzero = sums.any(axis=1)
        return {
            "term": rows.terms.filter(is_nonzero),
            "vector": dense.to_vectors(sums[is_nonzero]),
        }

    return CentreSums.of(matrix.each(extract_seed_vectors, dense.TERM_VECTOR_SCHEMA), k)


def run_kmeans_iteration(
    matrix: BlockMatrix, sums: CentreSums, leave_out: bool = True
) -> CentreSums:
    """Assign each page to its nearest centre and recompute the centre sums."""
    norms, k = sums.lengths, len(sums.lengths)

    def assign_and_sum(rows: SparseRows, entries: pa.Table) -> np.ndarray:
        unit = rows.at_unit_length()
        return _sum_by_cluster(
            unit,
            _assign_clusters(
                unit, dense.term_matrix(rows, entries, k), norms, leave_out
            ),
            k,
        )

    return CentreSums.of(matrix.partial_sums(sums.by_term, assign_and_sum, k), k)


def _sum_by_cluster(rows: SparseRows, cluster_ids: np.ndarray, k: int) -> np.ndarray:
    return np.bincount(
        rows.columns * k + rows.per_cell(cluster_ids), rows.values, len(rows.terms) * k
    ).reshape(-1, k)


def fit_topic_clusters(
    index: Index, k: int = 24, settled_share: float = 0.94, seed: int = 42
) -> TopicClusters:
    """Cluster pages with a positive weight, iterating until `settled_share` of them are in their nearest cluster."""
    matrix = BlockMatrix.of_index(index)
    sums, members, totals = _run_until_converged(
        matrix, init_centre_sums(matrix, k, seed), settled_share
    )
    labels = materialize(_label_clusters(members, totals, index, k))
    centres = (
        sums.by_term.select("term", posexplode("vector").alias("cluster_id", "total"))
        .where("total > 0")
        .join(prepare_lookup_side(labels), "cluster_id")
        .selectExpr("cluster_id", "term", "total / member_count AS weight")
    )
    return TopicClusters(members.drop("settled"), centres, labels)


def _run_until_converged(
    matrix: BlockMatrix, sums: CentreSums, settled_share: float
) -> tuple[CentreSums, DataFrame, DataFrame]:
    """Run k-means to convergence and return the centre sums, cluster members and per-cluster term weight totals."""
    for iteration in range(MAX_ITERATIONS):
        leave_out = iteration < LEAVE_OUT_ITERATIONS
        previous = sums
        sums = run_kmeans_iteration(matrix, sums, leave_out)
        if sums.lengths.sum() <= previous.lengths.sum() * (1 + MIN_RELATIVE_GAIN):
            with scratch_step(sums.by_term.sparkSession) as persist:
                members = persist(_cluster_members(matrix, previous, sums, leave_out))
            stable_count, page_count = members.agg(
                count_if("settled"), count("*")
            ).first()
            if stable_count >= settled_share * page_count:
                return sums, members, _cluster_term_totals(matrix, previous, leave_out)
            release(members)
        release(previous.by_term)
    raise RuntimeError(
        f"Under {settled_share:.0%} of the pages had settled after {MAX_ITERATIONS} iterations."
    )


def _assign_clusters(
    unit: SparseRows, sums: np.ndarray, norms: np.ndarray, leave_out: bool
) -> np.ndarray:
    """Assign each page to the centre with the highest cosine similarity.

    With `leave_out`, a page is first subtracted from the centre that contains it. Otherwise its rare terms
    would bias it towards its initial cluster. A centre is taken to contain a page if its sum is at least
    the page's weight for every term. A page in a singleton cluster is not reassigned.
    """
    dots = unit.times(sums)
    is_member = np.column_stack(
        [
            unit.row_sums(centre[unit.columns] < unit.values - _EPSILON) == 0
            for centre in sums.T.copy()
        ]
    )
    is_member &= leave_out
    sq_norms = np.square(norms) - is_member * (2 * dots - 1)
    return np.where(
        sq_norms > _EPSILON,
        (dots - is_member) / np.sqrt(np.maximum(sq_norms, _EPSILON)),
        is_member,
    ).argmax(axis=1)


def _cluster_members(
    matrix: BlockMatrix, previous: CentreSums, sums: CentreSums, leave_out: bool
) -> DataFrame:
    """Recompute the assignments that produced `sums` from `previous`, with each page's similarity to its centre."""
    k = len(sums.lengths)
    prev_norms = previous.lengths
    norms = np.where(sums.lengths > 0, sums.lengths, np.inf)

    def assign_and_score(rows: SparseRows, entries: pa.Table) -> Columns:
        unit = rows.at_unit_length()
        prev_sums, current_sums = np.hsplit(dense.term_matrix(rows, entries, 2 * k), 2)
        cluster_ids = _assign_clusters(unit, prev_sums, prev_norms, leave_out)
        cosines = unit.times(current_sums) / norms
        assigned_cosines = cosines[np.arange(len(cluster_ids)), cluster_ids]
        return {
            "doc_id": rows.row_ids,
            "cluster_id": cluster_ids.astype(np.int32),
            "similarity": np.minimum(assigned_cosines, 1.0),
            "settled": assigned_cosines >= cosines.max(axis=1),
        }

    combined = sums.by_term.join(
        previous.by_term.withColumnRenamed("vector", "before"), "term", "left"
    ).select(
        "term",
        concat(coalesce("before", array_repeat(lit(0.0), k)), "vector").alias("vector"),
    )
    return matrix.apply(
        combined,
        assign_and_score,
        "doc_id bigint, cluster_id int, similarity double, settled boolean",
    )


def _cluster_term_totals(
    matrix: BlockMatrix, previous: CentreSums, leave_out: bool
) -> DataFrame:
    """Sum unnormalized weights by term and cluster, assigning pages with `previous`. Cells are not shuffled."""
    norms, k = previous.lengths, len(previous.lengths)

    def sum_weights(rows: SparseRows, entries: pa.Table) -> np.ndarray:
        cluster_ids = _assign_clusters(
            rows.at_unit_length(), dense.term_matrix(rows, entries, k), norms, leave_out
        )
        return _sum_by_cluster(rows, cluster_ids, k)

    return dense.sum_by_term(matrix.partial_sums(previous.by_term, sum_weights, k), k)


def _label_clusters(
    members: DataFrame, term_totals: DataFrame, index: Index, k: int
) -> DataFrame:
    weighted = term_totals.select(
        "term", posexplode("vector").alias("cluster_id", "total")
    ).where("total > 0")
    # Terms that occur in every page have zero weight and are not in the matrix, but can serve as fallback labels.
    zero_totals = posexplode(array_repeat(lit(0.0), k))
    fallback_terms = index.vocabulary.terms.where("idf = 0").select("term", zero_totals)
    totals = (
        weighted.union(fallback_terms)
        .where(is_meaningful("term"))
        .withColumnRenamed("term", "label")
    )
    top_terms = first_per_group(
        totals, ["cluster_id"], highest("total", "label", TOTAL_DECIMALS)
    ).drop("total")
    return (
        members.groupBy("cluster_id")
        .agg(count("*").alias("member_count"))
        .join(top_terms, "cluster_id", "left")
    )
