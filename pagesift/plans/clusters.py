"""K-means clustering of search hits in `web_pages`, and of the full corpus."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.clustering.corpus import fit_corpus_clusters
from pagesift.clustering.hits import (
    cluster_hit_lists,
    cluster_queries,
    describe_clusters,
    rank_and_cluster_queries,
    summarize_clusters,
)
from pagesift.clustering.options import KMeansOptions
from pagesift.clustering.steps import HIT_KEY
from pagesift.operators.indexing import index_pages
from pagesift.operators.queries import query_vectors
from pagesift.operators.top_hits import top_hits
from pagesift.sources.scratch import new_scratch_path
from pagesift.sources.tables import (
    select_with_search_id,
    read_pages,
    read_queries,
    read_saved_searches,
)

MAX_CLUSTERED_HITS = 200

_LABELLED_COLUMNS = (*HIT_KEY, "cluster_id", "label")


def cluster_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster and label of each query's hits after three iterations."""
    return _run_clustering(spark, data_dir, KMeansOptions()).select(*_LABELLED_COLUMNS)


def cluster_finalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hits with a single iteration, followed by the noise-filtered assignment and labelling."""
    return _run_clustering(spark, data_dir, KMeansOptions(iterations=1)).select(
        *_LABELLED_COLUMNS
    )


def cluster_finalize_keep_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `cluster_finalize`, but use only meaningful terms as labels and keep unassigned hits."""
    options = KMeansOptions(iterations=1, clean_labels=True, keep_unassigned=True)
    return _run_clustering(spark, data_dir, options).select(*_LABELLED_COLUMNS)


def cluster_hits_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each query's hits until the assignments converge, for at most ten iterations."""
    clustered = _run_clustering(
        spark, data_dir, KMeansOptions(iterations=10, report_convergence=True)
    )
    return clustered.selectExpr(
        *_LABELLED_COLUMNS, "iterations_run AS rounds_run", "converged"
    )


def cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result cluster's label, size and top hit, for display in a sidebar."""
    weights = index_pages(read_pages(spark, data_dir)).weights
    return summarize_clusters(
        rank_and_cluster_queries(weights, read_queries(spark, data_dir))
    )


def cluster_top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the top 200 hits of each saved search and return the top five terms per cluster."""
    weights = index_pages(read_pages(spark, data_dir)).weights
    hits = top_hits(
        weights, query_vectors(read_saved_searches(spark, data_dir)), MAX_CLUSTERED_HITS
    )
    top_terms = describe_clusters(cluster_hit_lists(hits, weights), weights)
    return select_with_search_id(
        top_terms, "cluster_id", "term", "total_weight", "rank", "member_count"
    )


def cluster_corpus(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group all pages into ten labelled clusters. Pass the same `work_dir` to resume an interrupted run."""
    return fit_corpus_clusters(
        index_pages(read_pages(spark, data_dir)),
        work_dir or new_scratch_path(spark, "clusters"),
    )


def _run_clustering(
    spark: SparkSession, data_dir: str, options: KMeansOptions
) -> DataFrame:
    return cluster_queries(
        index_pages(read_pages(spark, data_dir)), read_queries(spark, data_dir), options
    )
