"""Approximate computations that trade a documented error for much lower cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from pagesift.operators.indexing import index_pages
from pagesift.operators.queries import query_vectors
from pagesift.operators.related_pages import find_related_pages
from pagesift.operators.retrieval import score_pages
from pagesift.operators.top_hits import champion_top_hits, build_champion_lists
from pagesift.reports import estimates
from pagesift.reports.query_log import aggregate_query_log
from pagesift.sources.journal import publish_table
from pagesift.sources.reporting import report
from pagesift.sources.scratch import new_scratch_path
from pagesift.sources.tables import (
    select_with_search_id,
    read_pages,
    read_saved_searches,
    read_table,
)

CHAMPIONS_PER_TERM = 30


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per category and overall, for sizing index shards."""
    return estimates.estimate_vocabulary(read_pages(spark, data_dir))


def approx_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hit count ('About N results') of each logged query without enumerating its hits."""
    queries = aggregate_query_log(read_table(spark, data_dir, "query_log"))
    return estimates.estimate_hit_counts(read_pages(spark, data_dir), queries)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms that account for at least 0.1% of all tokens."""
    return estimates.estimate_frequent_terms(read_pages(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per saved search, for choosing thresholds without sorting the hits."""
    scores = score_pages(
        read_pages(spark, data_dir), read_saved_searches(spark, data_dir)
    )
    return select_with_search_id(
        estimates.estimate_score_quantiles(scores),
        "hit_count",
        "max_score",
        "p50",
        "p90",
        "p99",
    )


def approx_top_k(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the approximate top 10 hits per logged query, using champion lists of each term's top 30 pages.

    Under `work_dir`, writes the champion lists to `pruned_index` and a size comparison with the full index
    to `size_report`.
    """
    work_dir = work_dir or new_scratch_path(spark, "pruned")
    index = index_pages(read_pages(spark, data_dir))
    weights = index.weights.select("term", "doc_id", "weight", "norm_sq")
    champion_lists = publish_table(
        build_champion_lists(weights, CHAMPIONS_PER_TERM), f"{work_dir}/pruned_index"
    )
    full_count = F.sum("df")
    pruned_count = F.sum(least("df", lit(CHAMPIONS_PER_TERM)))
    size_report = index.vocabulary.terms.agg(
        full_count.alias("full_postings"),
        pruned_count.alias("pruned_postings"),
        (pruned_count / full_count).alias("kept_share"),
    )
    report(size_report, f"{work_dir}/size_report")
    queries = aggregate_query_log(read_table(spark, data_dir, "query_log"))
    top_k_hits = champion_top_hits(champion_lists, weights, query_vectors(queries))
    return top_k_hits.join(queries, "query_id").select(
        "query_text", "doc_id", "score", "rank"
    )


def approx_related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five related pages per page, for a 'see also' list."""
    return find_related_pages(index_pages(read_pages(spark, data_dir)).weights)
