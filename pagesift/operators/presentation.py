"""Format search results for display: records, dates, snippets, highlight positions and facets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pagesift.functions.fields import parse_date_parts, null_to_empty, site
from pagesift.functions.snippets import (
    DEFAULT_STYLE,
    SnippetStyle,
    context_radius,
    context_window,
    excerpt,
)
from pagesift.functions.text import distinct_words, words
from pagesift.operators.indexing import tokens
from pagesift.operators.joins import balanced_join, selective_join
from pagesift.operators.partitioning import spread
from pagesift.operators.queries import query_vectors
from pagesift.operators.retrieval import find_hits
from pagesift.operators.scoring import match_terms
from pagesift.sources.scratch import select_materialized


def fetch_pages(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Join the page columns to each hit. A small `hits` table is broadcast; otherwise `pages` is prefiltered."""
    return selective_join(pages, hits, "doc_id")


def with_keywords(hits: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the distinct words of each hit's query as `keywords`."""
    hits_with_query = balanced_join(
        hits,
        select_materialized(queries, "query_id", keywords="query_text"),
        "query_id",
    )
    return hits_with_query.withColumn("keywords", distinct_words("keywords"))


def format_hits(
    hits: DataFrame,
    pages: DataFrame,
    queries: DataFrame,
    style: SnippetStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Add the page's columns, its `year`, `month` and `day`, a `snippet` and the `positions` shown in the snippet."""
    return format_hits_with_keywords(with_keywords(hits, queries), pages, style)


def format_hits_with_keywords(
    hits: DataFrame, pages: DataFrame, style: SnippetStyle = DEFAULT_STYLE
) -> DataFrame:
    """Like `format_hits`, for hits that already have a `keywords` column."""
    records = fetch_pages(hits, spread(pages))
    return (
        records.withColumns(
            {
                "excerpt": excerpt(words("body"), col("keywords"), style),
                **parse_date_parts("pub_date"),
            }
        )
        .withColumns(
            {"snippet": col("excerpt.text"), "positions": col("excerpt.positions")}
        )
        .drop("excerpt", "keywords")
    )


def locate_keywords(
    pages: DataFrame, queries: DataFrame, style: SnippetStyle = DEFAULT_STYLE
) -> DataFrame:
    """Return the first position of each query word in each hit, with the context window around it."""
    first_positions = (
        match_terms(tokens(pages), query_vectors(queries))
        .groupBy("query_id", "doc_id", "term", "word_count")
        .agg(F.min("position").alias("position"))
    )
    matched_term_count = count("*").over(Window.partitionBy("query_id", "doc_id"))
    start, end = context_window(col("position"), col("radius"), col("word_count"))
    return (
        first_positions.withColumn("radius", context_radius(matched_term_count, style))
        .withColumns({"window_start": start, "window_end": end})
        .drop("word_count")
    )


def count_facets(pages: DataFrame, queries: DataFrame) -> DataFrame:
    """Count each query's hits by category, year and site: `(query_id, facet, facet_value, hit_count)`."""
    facets = {
        "category": null_to_empty("category"),
        "year": null_to_empty(parse_date_parts("pub_date")["year"].cast("string")),
        "site": site("url"),
    }
    return (
        find_hits(pages.withColumns(facets), queries, *facets)
        .unpivot("query_id", list(facets), "facet", "facet_value")
        .groupBy("query_id", "facet", "facet_value")
        .agg(count("*").alias("hit_count"))
    )
