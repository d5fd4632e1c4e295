"""Pseudo-relevance feedback: query expansion and similar-page search based on the top hits of an initial search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat_ws,
    sort_array,
    struct,
)

from pagesift.functions.fields import null_to_empty
from pagesift.functions.ordering import highest
from pagesift.functions.text import is_meaningful
from pagesift.operators.indexing import Index
from pagesift.operators.joins import balanced_join, look_up, prefilter_by_keys
from pagesift.operators.queries import query_vectors
from pagesift.operators.ranks import top_n_per_group
from pagesift.operators.scoring import DOT_PRODUCT
from pagesift.operators.top_hits import select_top_hits, top_hits
from pagesift.sources.scratch import materialize


def expand_queries(
    index: Index, queries: DataFrame, feedback_hits: int = 10, new_terms: int = 3
) -> DataFrame:
    """Expand each query with the highest-weighted meaningful terms from its top hits.

    Returns `(query_id, added_terms, query_text)`.
    """
    vectors = query_vectors(queries)
    feedback_docs = top_hits(index.weights, vectors, feedback_hits).select(
        "query_id", "doc_id"
    )
    candidates = (
        balanced_join(index.weights, feedback_docs, "doc_id")
        .groupBy("query_id", "term")
        .agg(F.sum("weight").alias("total"))
        .filter(is_meaningful("term"))
        .join(vectors, ["query_id", "term"], "left_anti")
    )
    top_terms = top_n_per_group(
        candidates, ["query_id"], highest("total", then="term"), new_terms
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    added_terms = top_terms.groupBy("query_id").agg(
        array_join(sorted_terms, " ").alias("added_terms")
    )
    return queries.join(added_terms, "query_id", "left").select(
        "query_id",
        null_to_empty("added_terms").alias("added_terms"),
        concat_ws(" ", "query_text", "added_terms").alias("query_text"),
    )


def search_expanded(index: Index, queries: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top hits for each expanded query, along with its `added_terms`."""
    expanded = materialize(expand_queries(index, queries))
    return top_hits(index.weights, query_vectors(expanded), limit).join(
        expanded.drop("query_text"), "query_id"
    )


def find_similar_pages(index: Index, sources: DataFrame, limit: int = 10) -> DataFrame:
    """Find the exact nearest neighbours of each `source_doc_id` by cosine similarity.

    Returns `(source_doc_id, doc_id, similarity, rank)`.
    """
    weights = index.weights.filter("idf > 0")
    source_weights = index.at_unit_length(
        look_up(weights, sources.selectExpr("source_doc_id AS doc_id"), "doc_id")
    )
    query_weights = materialize(
        source_weights.selectExpr(
            "doc_id AS query_id", "term", "weight AS query_weight"
        )
    )
    postings = materialize(
        index.at_unit_length(prefilter_by_keys(weights, query_weights, "term"))
    )
    candidates = top_hits(postings, query_weights, limit + 1, DOT_PRODUCT)
    neighbours = select_top_hits(
        candidates.filter("doc_id != query_id").drop("rank"), limit
    )
    return neighbours.selectExpr(
        "query_id AS source_doc_id", "doc_id", "score AS similarity", "rank"
    )


def find_similar_to_top_hits(
    index: Index, queries: DataFrame, limit: int = 10
) -> DataFrame:
    """Find the pages most similar to each query's top hit. A top hit shared by several queries is scored once."""
    first_hits = top_hits(index.weights, query_vectors(queries), 1)
    sources = materialize(first_hits.selectExpr("query_id", "doc_id AS source_doc_id"))
    return balanced_join(
        sources, find_similar_pages(index, sources, limit), "source_doc_id"
    )
