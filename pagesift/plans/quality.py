"""Ranking and clustering quality metrics for `search_queries`."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.clustering.hits import cluster_queries
from pagesift.operators.indexing import index_pages
from pagesift.operators.queries import apply_to_distinct_queries, query_vectors
from pagesift.operators.retrieval import weighted_matches
from pagesift.operators.scoring import ADDITIVE, COSINE, SCORERS
from pagesift.operators.top_hits import top_hits
from pagesift.reports.quality import (
    PAGE_SIZE,
    compute_cluster_purity,
    compare_scorers,
    evaluate_rankings,
    compute_relevance_gains,
)
from pagesift.sources.tables import read_pages, read_queries, read_table


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rank agreement between the default (cosine) and additive scorers for each query."""

    def compute_agreement(queries: DataFrame) -> DataFrame:
        return compare_scorers(
            weighted_matches(read_pages(spark, data_dir), query_vectors(queries)),
            COSINE,
            ADDITIVE,
        )

    return apply_to_distinct_queries(read_queries(spark, data_dir), compute_agreement)


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, reciprocal rank and nDCG for both scorers against the relevance judgments."""
    pages = read_pages(spark, data_dir)
    queries = read_queries(spark, data_dir)
    vectors = query_vectors(queries)
    weights = index_pages(pages, only=vectors).weights
    top_hits_by_scorer = {
        name: top_hits(weights, vectors, PAGE_SIZE, scorer)
        for name, scorer in SCORERS.items()
    }
    return evaluate_rankings(
        top_hits_by_scorer,
        compute_relevance_gains(
            read_table(spark, data_dir, "relevance_grades"), queries, pages
        ),
    )


def cluster_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purity of each query's result clusters against the editorial categories."""
    pages = read_pages(spark, data_dir)
    return compute_cluster_purity(
        cluster_queries(index_pages(pages), read_queries(spark, data_dir)), pages
    )
