"""Cluster and label the search hits for a batch of queries."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, min_by

from pagesift.clustering import steps
from pagesift.clustering.large_lists import (
    CENTRES_PER_LANE,
    HitBlocks,
    IterationOutput,
    cluster_large_lists,
    compute_list_sizes,
)
from pagesift.clustering.options import DEFAULT_OPTIONS, KMeansOptions
from pagesift.clustering.small_lists import SmallLists, cluster_small_lists
from pagesift.clustering.steps import CLUSTER_KEY, HIT_KEY
from pagesift.operators.blocks import choose_block_count
from pagesift.operators.coded_pages import CELLS_PER_ROW, EncodedPages, Weights
from pagesift.operators.indexing import Index
from pagesift.operators.joins import semi_join, balanced_join, prefilter_by_keys
from pagesift.operators.queries import apply_to_distinct_queries, query_vectors
from pagesift.operators.retrieval import find_hits_in_cells
from pagesift.operators.scoring import rank_hits, score_hits
from pagesift.operators.sparse import pack_pages, unpack_pages
from pagesift.settings import rows_per_task
from pagesift.sources.scratch import is_broadcastable, materialize


def cluster_hit_lists(
    hits: DataFrame, weights: DataFrame, options: KMeansOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Cluster `(query_id, doc_id)` hits and return `(query_id, doc_id, cluster_id, label, label_weight)`.

    After the last iteration, noise terms are removed from the centroids and every hit is reassigned.
    Hit lists are routed by size: those that fit in one task need a single shuffle, and larger ones
    are partitioned across tasks. Both paths produce the same clusters.
    """
    hits = materialize(hits)
    return _cluster_packed(hits, get_packed_hit_vectors(hits, weights), options)


def get_packed_hit_vectors(hits: DataFrame, weights: DataFrame) -> DataFrame:
    """Materialize packed vectors for a superset of the pages in `hits`, without shuffling individual cells."""
    return materialize(pack_pages(prefilter_by_keys(weights, hits, "doc_id")))


def _cluster_packed(
    hits: DataFrame, pages: DataFrame, options: KMeansOptions
) -> DataFrame:
    sizes = compute_list_sizes(hits, pages, options)
    is_small = col("blocks") == 1
    sized_hits = balanced_join(hits.select(*HIT_KEY), sizes, "query_id")

    small_hits = sized_hits.filter(is_small).select(*HIT_KEY, "k")
    clustered = cluster_small_lists(balanced_join(pages, small_hits, "doc_id"), options)
    if not options.report_convergence:
        clustered = clustered.drop("iterations_run", "converged")

    large_queries = sizes.filter(~is_small)
    if not large_queries.isEmpty():
        large_hits = materialize(sized_hits.filter(~is_small).select(*HIT_KEY))
        blocks = HitBlocks(large_hits, pages, large_queries)
        seeds = balanced_join(pages, steps.sample_seeds(large_hits, options), "doc_id")
        centroids = unpack_pages(seeds, "query_id").withColumnRenamed(
            "doc_id", "cluster_id"
        )
        clustered = clustered.unionByName(
            cluster_large_lists(large_hits, blocks, centroids, options)
        )
    return (
        clustered
        if options.keep_unassigned
        else clustered.filter("cluster_id IS NOT NULL")
    )


def cluster_from_seeds(
    hits: DataFrame,
    weights: DataFrame,
    seeds: DataFrame,
    options: KMeansOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Like `cluster_hit_lists`, but initialize the centroids from the hits in `seeds` instead of sampling."""
    hits = materialize(hits.select(*HIT_KEY))
    centroids = materialize(steps.init_centroids(seeds, weights))
    clustered = cluster_large_lists(
        hits, build_hit_blocks(hits, weights, centroids), centroids, options
    )
    return (
        clustered
        if options.keep_unassigned
        else clustered.filter("cluster_id IS NOT NULL")
    )


def cluster_queries(
    index: Index, queries: DataFrame, options: KMeansOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Retrieve and cluster all hits for each query. Queries with the same terms are clustered only once."""

    def retrieve_and_cluster(distinct_queries: DataFrame) -> DataFrame:
        return cluster_hit_lists(
            find_hits_in_cells(index.cells, distinct_queries), index.weights, options
        )

    return apply_to_distinct_queries(queries, retrieve_and_cluster)


def rank_and_cluster(
    scores: DataFrame,
    pages: DataFrame,
    options: KMeansOptions = DEFAULT_OPTIONS,
    rank_type: str = "int",
) -> DataFrame:
    """Add `rank` and the cluster columns to scored hits, given their packed `pages`.

    Ranks are computed over all hits, so dropping unassigned hits leaves gaps.
    """
    scores = materialize(scores)
    return rank_hits(scores, rank_type).join(
        _cluster_packed(scores, pages, options), HIT_KEY
    )


def rank_and_cluster_queries(weights: DataFrame, queries: DataFrame) -> DataFrame:
    """Score, rank and cluster the hits for each query. Queries with the same terms are processed only once."""

    def score_and_cluster(distinct_queries: DataFrame) -> DataFrame:
        scores = materialize(score_hits(weights, query_vectors(distinct_queries)))
        return rank_and_cluster(scores, get_packed_hit_vectors(scores, weights))

    return apply_to_distinct_queries(queries, score_and_cluster)


class Iteration:
    """A single k-means iteration from the given centroids, for hit lists of any size.

    A list that fits in one task is co-located with its centroids, so its cells are neither materialized
    nor aggregated across tasks. Only larger lists are partitioned into blocks.
    """

    def __init__(self, hits: DataFrame, weights: Weights, centres: DataFrame):
        spark = hits.sparkSession
        hits = materialize(hits)
        centres = materialize(centres)
        encoded = (
            weights
            if isinstance(weights, EncodedPages)
            else EncodedPages(prefilter_by_keys(weights, hits, "doc_id"))
        )
        centroids_fit_task = (count_distinct("cluster_id") <= CENTRES_PER_LANE) & (
            count("*") <= rows_per_task(spark)
        )
        centroid_stats = centres.groupBy("query_id").agg(
            centroids_fit_task.alias("few"), count("*").alias("entries")
        )
        sizes = compute_list_sizes(hits, encoded.pages, DEFAULT_OPTIONS).join(
            centroid_stats, "query_id", "full"
        )
        sizes = materialize(
            sizes.fillna({"cells": 0, "entries": 0, "blocks": 1, "few": True})
        )
        is_small = expr("few AND blocks = 1")
        estimated_rows = (
            sizes.filter(is_small)
            .agg(F.sum(col("cells") / CELLS_PER_ROW + col("entries")))
            .first()[0]
        )

        # Oversized queries are rare, so anti-joining on them selects the small lists without shuffling the centroids.
        oversized = materialize(sizes.filter(~is_small))
        inputs = (hits.select(*HIT_KEY), centres)
        small_hits, small_centroids = (
            balanced_join(
                df.filter("query_id IS NOT NULL"), oversized, "query_id", "left_anti"
            )
            for df in inputs
        )
        pages = balanced_join(encoded.pages, small_hits, "doc_id")
        self._small = SmallLists(
            pages,
            small_centroids,
            encoded.book,
            choose_block_count(spark, int(estimated_rows or 0)),
        )
        large_queries = oversized.filter("cells > 0 AND entries > 0")
        self._all_small = large_queries.isEmpty()
        if not self._all_small:
            large_queries = materialize(large_queries.select("query_id"))
            self._large_hits, self._large_centres = (
                materialize(semi_join(df, large_queries, "query_id")) for df in inputs
            )
            self._weights = encoded.vectors(
                self._large_hits.select("doc_id").distinct()
            )
            self._blocks = build_hit_blocks(
                self._large_hits, self._weights, self._large_centres
            )

    def distances(self) -> DataFrame:
        """Return `shared_terms` and `distance` for every hit-centroid pair that shares a term."""
        return self._both(
            self._small.distances(), lambda: self._blocks.distances(self._large_centres)
        )

    def assignment(self) -> DataFrame:
        """Return `cluster_id` and `distance` for every hit that shares a term with a centroid."""
        return self._both(self._small.assignment(), lambda: self._step.assignment())

    def members(self) -> DataFrame:
        """Return the vectors of the assigned hits with their `cluster_id`."""

        def compute_large_members() -> DataFrame:
            vectors = steps.join_hit_vectors(self._large_hits, self._weights)
            return steps.join_member_vectors(vectors, self._step.assignment())

        return self._both(self._small.members(), compute_large_members)

    def totals(self) -> DataFrame:
        """Return `members_with_term` and `total_weight` per cluster and term."""
        return self._both(self._small.totals(), lambda: self._step.totals())

    def centres(self) -> DataFrame:
        """Return the updated centroids."""
        return steps.centroids_from_totals(self.totals())

    def labelled(self) -> DataFrame:
        """Return each assigned hit with its cluster's top-weighted term as `label`, and that term's `label_weight`."""

        def compute_large_labels() -> DataFrame:
            return steps.label_clusters(self._step.assignment(), self._step.totals())

        return self._both(self._small.labelled(), compute_large_labels)

    def moves(self) -> DataFrame:
        """Return each updated centroid `weight` with the term's `earlier_weight`, which is null for new terms."""

        def compute_large_updates() -> DataFrame:
            join_keys = [*CLUSTER_KEY, "term"]
            previous_centroids = self._large_centres.selectExpr(
                *join_keys, "weight AS earlier_weight"
            )
            return (
                self._step.centres()
                .select(*join_keys, "weight")
                .join(previous_centroids, join_keys, "left")
            )

        return self._both(self._small.moves(), compute_large_updates)

    @cached_property
    def _step(self) -> IterationOutput:
        return self._blocks.step(self._large_centres)

    def _both(
        self, small_df: DataFrame, compute_large: Callable[[], DataFrame]
    ) -> DataFrame:
        return small_df if self._all_small else small_df.unionByName(compute_large())


def distances_to_centroids(
    hits: DataFrame, weights: Weights, centres: DataFrame
) -> DataFrame:
    """Return `shared_terms` and `distance` for every hit-centroid pair within a query that shares a term."""
    centres = materialize(centres)
    if _can_broadcast_centroids(centres):
        return steps.compute_centroid_distances(
            steps.join_hit_vectors(hits, weights), centres
        )
    return Iteration(hits, weights, centres).distances()


def run_kmeans_iteration(
    hits: DataFrame, weights: Weights, centres: DataFrame
) -> Iteration:
    """Run one iteration: assign each hit to the nearest centroid it shares a term with, and update the centroids."""
    return Iteration(hits, weights, centres)


def _can_broadcast_centroids(centres: DataFrame) -> bool:
    """Check that the centroids are broadcastable and the join fan-out per cell is at most `CENTRES_PER_LANE`."""
    cluster_counts = centres.groupBy("query_id").agg(
        count_distinct("cluster_id").alias("k")
    )
    return (
        is_broadcastable(centres)
        and cluster_counts.filter(col("k") > CENTRES_PER_LANE).isEmpty()
    )


def build_hit_blocks(
    hits: DataFrame, weights: DataFrame, centres: DataFrame
) -> HitBlocks:
    """Partition hit lists of any size into blocks that can be reused for `centres` and all later iterations."""
    hits = materialize(hits)
    pages = get_packed_hit_vectors(hits, weights)
    cluster_counts = centres.groupBy("query_id").agg(
        count_distinct("cluster_id").alias("k")
    )
    return HitBlocks(
        hits,
        pages,
        compute_list_sizes(hits, pages, DEFAULT_OPTIONS)
        .drop("k")
        .join(cluster_counts, "query_id"),
    )


def summarize_clusters(ranked_members: DataFrame) -> DataFrame:
    """Aggregate ranked hits into one row per cluster with its label, `member_count`, `best_doc_id` and `best_rank`."""
    return ranked_members.groupBy(*CLUSTER_KEY, "label").agg(
        F.max("label_weight").alias("label_weight"),
        count("*").alias("member_count"),
        min_by("doc_id", "rank").alias("best_doc_id"),
        F.min("rank").alias("best_rank"),
    )


def describe_clusters(
    assignment: DataFrame, weights: DataFrame, terms: int = 5
) -> DataFrame:
    """Return each cluster's top-weighted non-noise terms, with their `rank` and the cluster's `member_count`."""
    assignment = materialize(assignment.select(*HIT_KEY, "cluster_id"))
    totals = steps.sum_term_weights(steps.join_hit_vectors(assignment, weights))
    sizes = assignment.groupBy(*CLUSTER_KEY).agg(count("*").alias("member_count"))
    return steps.select_top_terms(totals, terms, meaningful_only=True).join(
        sizes, CLUSTER_KEY
    )
