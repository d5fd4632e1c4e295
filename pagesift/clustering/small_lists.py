"""K-means for small hit lists: shuffle once by query, then run all of a query's iterations in one task."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagesift.clustering.inverted import (
    Centres,
    argmin_by_group,
    compute_local_centroids,
    find_nearest_centroids,
    iter_shared_term_distances,
    sum_member_weights,
)
from pagesift.clustering.options import KMeansOptions
from pagesift.clustering.steps import seeded_sort_key
from pagesift.functions.ordering import SCORE_DECIMALS, round_half_up
from pagesift.operators.coded_pages import decode
from pagesift.operators.sparse import SparseRows

_RESULT_SCHEMA = (
    "query_id bigint, doc_id bigint, cluster_id bigint, label string, label_weight double, "
    "iterations_run int, converged boolean"
)


def cluster_small_lists(pages: DataFrame, options: KMeansOptions) -> DataFrame:
    """Cluster packed pages with `query_id` and `k` columns. The caller must ensure each query fits in one task."""

    def cluster_group(hits: pa.Table) -> pa.Table:
        return _cluster_hit_list(hits, options)

    return (
        pages.withColumn("draw", seeded_sort_key(options.seed))
        .groupBy("query_id")
        .applyInArrow(cluster_group, _RESULT_SCHEMA)
    )


def _cluster_hit_list(hits: pa.Table, options: KMeansOptions) -> pa.Table:
    rows = SparseRows.from_pages(hits)
    shuffled_doc_ids = pc.unique(hits["doc_id"].take(pc.sort_indices(hits["draw"])))

    # Initialize each cluster with its seed page as the only member.
    page_indices = np.flatnonzero(
        np.isin(rows.row_ids, shuffled_doc_ids[: hits["k"][0].as_py()])
    )
    cluster_ids = rows.row_ids[page_indices]
    iteration = 0
    converged = False
    while iteration < options.iterations and not converged:
        previous_assignment = (page_indices, cluster_ids)
        page_indices, cluster_ids, _, _ = find_nearest_centroids(
            rows, [compute_local_centroids(rows, *previous_assignment)]
        )
        iteration += 1
        converged = iteration > 1 and np.array_equal(
            previous_assignment, (page_indices, cluster_ids)
        )
    page_indices, cluster_ids, _, _ = find_nearest_centroids(
        rows,
        [
            compute_local_centroids(rows, page_indices, cluster_ids).on_terms(
                rows.meaningful
            )
        ],
    )

    totals, _ = sum_member_weights(rows, page_indices, cluster_ids)
    labels = _top_term_per_cluster(
        totals.on_terms(rows.meaningful) if options.clean_labels else totals
    )
    page_count = len(rows.row_ids)
    label_indices = np.full(page_count, -1)
    label_indices[page_indices] = np.searchsorted(labels.ids, cluster_ids)
    nullable_indices = pa.array(label_indices, mask=label_indices < 0)
    return pa.table(
        {
            "query_id": pa.repeat(hits["query_id"][0], page_count),
            "doc_id": rows.row_ids,
            "cluster_id": pc.take(labels.ids, nullable_indices),
            "label": rows.terms.take(pc.take(labels.columns, nullable_indices)),
            "label_weight": pc.take(labels.weights, nullable_indices),
            "iterations_run": np.full(page_count, iteration, np.int32),
            "converged": np.full(page_count, converged),
        }
    )


class SmallLists(NamedTuple):
    """K-means steps over encoded `pages` and the given `centres`, cogrouped by `query_id`.

    Each query's pages and centroids must fit in one task. Every method shuffles once, into `tasks` partitions.
    """

    pages: DataFrame
    centres: DataFrame
    book: Broadcast
    tasks: int

    def distances(self) -> DataFrame:
        """Return `shared_terms` and `distance` for every page-centroid pair that shares a term."""
        return self._meet(
            _distance_columns,
            "doc_id bigint, cluster_id bigint, shared_terms bigint, distance double",
        )

    def assignment(self) -> DataFrame:
        """Return the nearest `cluster_id` and its `distance` for every hit that shares a term with a centroid."""
        return self._meet(
            _assignment_columns, "doc_id bigint, cluster_id bigint, distance double"
        )

    def members(self) -> DataFrame:
        """Return the term vectors of the assigned hits with their `cluster_id`."""
        return self._meet(
            _member_columns,
            "doc_id bigint, cluster_id bigint, term string, weight double",
        )

    def totals(self) -> DataFrame:
        """Aggregate `members_with_term` and `total_weight` by cluster and term."""
        return self._meet(
            _term_total_columns,
            "cluster_id bigint, term string, members_with_term bigint, total_weight double",
        )

    def labelled(self) -> DataFrame:
        """Return each assigned hit with its cluster's highest-weighted term as `label`, plus its `label_weight`."""
        return self._meet(
            _label_columns,
            "doc_id bigint, cluster_id bigint, label string, label_weight double",
        )

    def moves(self) -> DataFrame:
        """Return each updated centroid `weight` with its previous value as `earlier_weight`, null for new terms."""
        return self._meet(
            _moves,
            "cluster_id bigint, term string, weight double, earlier_weight double",
        )

    def _meet(
        self, compute_columns: Callable[[SparseRows, Centres], list], columns_ddl: str
    ) -> DataFrame:
        schema = StructType.fromDDL(f"query_id bigint, {columns_ddl}")
        arrow_schema = to_arrow_schema(schema)
        codebook = self.book

        def process_cogroup(hits: pa.Table, centroid_entries: pa.Table) -> pa.Table:
            if not (hits.num_rows and centroid_entries.num_rows):
                return arrow_schema.empty_table()
            rows = decode(hits, codebook.value)
            term_indices = pc.index_in(centroid_entries["term"], rows.terms).cast(
                pa.int64()
            )
            matched_entries = centroid_entries.append_column(
                "column", term_indices
            ).filter(term_indices.is_valid())
            if not matched_entries.num_rows:
                return arrow_schema.empty_table()
            result_columns = compute_columns(
                rows,
                Centres.of(
                    *(
                        matched_entries[name].to_numpy()
                        for name in ("column", "cluster_id", "weight")
                    )
                ),
            )
            return pa.table(
                [
                    pa.repeat(hits["query_id"][0], len(result_columns[0])),
                    *result_columns,
                ],
                schema=arrow_schema,
            )

        input_dfs = (
            df.withColumn("query_id", col("query_id").cast("long"))
            for df in (self.pages, self.centres)
        )
        grouped_pages, grouped_centroids = (
            df.repartition(self.tasks, "query_id").groupBy("query_id")
            for df in input_dfs
        )
        return grouped_pages.cogroup(grouped_centroids).applyInArrow(
            process_cogroup, schema
        )


def _distance_columns(rows: SparseRows, centres: Centres) -> list:
    page_indices, *other_columns = map(
        np.concatenate, zip(*iter_shared_term_distances(rows, centres))
    )
    return [rows.row_ids[page_indices], *other_columns]


def _assignment_columns(rows: SparseRows, centres: Centres) -> list:
    page_indices, cluster_ids, _, distances = find_nearest_centroids(rows, [centres])
    return [rows.row_ids[page_indices], cluster_ids, distances]


def _member_columns(rows: SparseRows, centres: Centres) -> list:
    page_indices, cluster_ids, _, _ = find_nearest_centroids(rows, [centres])
    assigned_mask = rows.per_cell(
        np.bincount(page_indices, minlength=len(rows.row_ids)) > 0
    )
    id_columns = (
        np.repeat(ids, rows.sizes[page_indices])
        for ids in (rows.row_ids[page_indices], cluster_ids)
    )
    return [
        *id_columns,
        rows.terms.take(rows.columns[assigned_mask]),
        rows.values[assigned_mask],
    ]


def _term_total_columns(rows: SparseRows, centres: Centres) -> list:
    totals, member_counts = sum_member_weights(
        rows, *find_nearest_centroids(rows, [centres])[:2]
    )
    return [
        totals.ids[totals.numbers],
        rows.terms.take(totals.columns),
        member_counts,
        totals.weights,
    ]


def _label_columns(rows: SparseRows, centres: Centres) -> list:
    page_indices, cluster_ids, _, _ = find_nearest_centroids(rows, [centres])
    labels = _top_term_per_cluster(
        sum_member_weights(rows, page_indices, cluster_ids)[0]
    )
    label_indices = np.searchsorted(labels.ids, cluster_ids)
    return [
        rows.row_ids[page_indices],
        cluster_ids,
        rows.terms.take(labels.columns[label_indices]),
        labels.weights[label_indices],
    ]


def _moves(rows: SparseRows, centres: Centres) -> list:
    def to_table(centroids: Centres, weight_col: str) -> pa.Table:
        return pa.table(
            {
                "cluster_id": centroids.ids[centroids.numbers],
                "column": centroids.columns,
                weight_col: centroids.weights,
            }
        )

    updated_centroids = compute_local_centroids(
        rows, *find_nearest_centroids(rows, [centres])[:2]
    )
    joined = to_table(updated_centroids, "now").join(
        to_table(centres, "before"), ["cluster_id", "column"], use_threads=False
    )
    return [
        joined["cluster_id"],
        rows.terms.take(joined["column"]),
        joined["now"],
        joined["before"],
    ]


def _top_term_per_cluster(totals: Centres) -> Centres:
    """Return each cluster's highest-weighted term, ordered by cluster id. Ties go to the term that sorts first."""
    order = np.argsort(totals.numbers, kind="stable")
    top_indices = order[
        argmin_by_group(
            totals.numbers[order], -round_half_up(totals.weights[order], SCORE_DECIMALS)
        )
    ]
    return Centres(
        totals.ids,
        totals.columns[top_indices],
        totals.numbers[top_indices],
        totals.weights[top_indices],
    )
