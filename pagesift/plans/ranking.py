"""Plans for scoring and ranking `web_pages` against `search_queries` and `saved_searches`."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.operators import feedback, retrieval
from pagesift.operators.indexing import index_pages
from pagesift.operators.queries import query_norm_sq, query_tokens, query_vectors
from pagesift.operators.scoring import ADDITIVE, COSINE
from pagesift.sources.tables import (
    select_with_search_id,
    read_pages,
    read_queries,
    read_saved_searches,
    read_table,
)

SAMPLE_QUERY = "rely pour sich"

_RANKED_COLUMNS = ("doc_id", "score", "rank")


def query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each query into one row per token, with weight 1 and the query's squared norm."""
    return query_tokens(read_queries(spark, data_dir))


def query_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's squared norm, which equals its token count (0 for a blank query)."""
    return read_queries(spark, data_dir).select("query_id", query_norm_sq())


def query_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each hit's default score into the contribution of each matching query term."""
    matches = retrieval.weighted_matches(
        read_pages(spark, data_dir), query_vectors(read_queries(spark, data_dir))
    )
    contribution = COSINE.contribution().alias("contribution")
    return matches.select(
        "query_id", "doc_id", "term", "times_asked", "weight", "norm_sq", contribution
    )


def score_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default (cosine) score of each hit, for consumers that do not need ranks."""
    return retrieval.score_pages(
        read_pages(spark, data_dir), read_queries(spark, data_dir), COSINE
    )


def score_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the additive score of each hit: the sum of its matching term weights divided by its squared norm."""
    return retrieval.score_pages(
        read_pages(spark, data_dir), read_queries(spark, data_dir), ADDITIVE
    )


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hits of each query by the default score."""
    return retrieval.rank_pages(
        read_pages(spark, data_dir), read_queries(spark, data_dir)
    )


def search_one_query(
    spark: SparkSession, data_dir: str, query: str = SAMPLE_QUERY
) -> DataFrame:
    """Rank the `documents` table against a single query string."""
    return retrieval.rank_for_text(
        read_table(spark, data_dir, "documents").withColumnRenamed("text", "body"),
        query,
    )


def search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages per saved search by additive score."""
    top_k_hits = retrieval.search_top_pages(
        read_pages(spark, data_dir),
        read_saved_searches(spark, data_dir),
        scorer=ADDITIVE,
    )
    return select_with_search_id(top_k_hits, *_RANKED_COLUMNS)


def search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages per query by BM25."""
    return retrieval.top_hits_by_bm25(
        read_pages(spark, data_dir), read_queries(spark, data_dir)
    )


def search_true_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages per query by cosine similarity of the query and page TF-IDF vectors."""
    return retrieval.top_hits_by_true_cosine(
        read_pages(spark, data_dir), read_queries(spark, data_dir)
    )


def search_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pages that contain every term of a saved search (AND semantics)."""
    hits = retrieval.rank_with_all_words(
        read_pages(spark, data_dir), read_saved_searches(spark, data_dir)
    )
    return select_with_search_id(hits, *_RANKED_COLUMNS)


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pages that contain a saved search as an exact phrase, by match count."""
    hits = retrieval.rank_phrases(
        read_pages(spark, data_dir), read_saved_searches(spark, data_dir)
    )
    return select_with_search_id(
        hits, "doc_id", "match_count", "first_position", "rank"
    )


def search_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved search's hits after applying its category and date range filters."""
    hits = retrieval.rank_filtered(
        read_pages(spark, data_dir), read_saved_searches(spark, data_dir)
    )
    return select_with_search_id(hits, "doc_id", "page_date", "score", "rank")


def query_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each saved search with three terms from its top 10 hits, and return the new top 10."""
    hits = feedback.search_expanded(
        index_pages(read_pages(spark, data_dir)), read_saved_searches(spark, data_dir)
    )
    return select_with_search_id(hits, "doc_id", "added_terms", "score", "rank")


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 pages most similar to each saved search's top hit."""
    similar_pages = feedback.find_similar_to_top_hits(
        index_pages(read_pages(spark, data_dir)), read_saved_searches(spark, data_dir)
    )
    return select_with_search_id(
        similar_pages, "doc_id", "source_doc_id", "similarity", "rank"
    )
