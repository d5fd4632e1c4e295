"""Search operators over a pages table. Each scans the page bodies once and keeps only what its queries need."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    sequence,
    size,
    sqrt,
    try_divide,
)

from pagesift.functions.arrays import let
from pagesift.functions.fields import parse_date, site
from pagesift.functions.ordering import hit_sort_order
from pagesift.functions.text import words
from pagesift.operators.indexing import index_pages, page_terms
from pagesift.operators.joins import balanced_join, prefilter_by_keys
from pagesift.operators.partitioning import spread
from pagesift.operators.queries import query_vectors, single_query
from pagesift.operators.ranks import first_per_group, rank_rows
from pagesift.operators.scoring import (
    COSINE,
    DOT_PRODUCT,
    Scorer,
    bm25,
    match_terms,
    rank_hits,
    sum_scores,
)
from pagesift.operators.top_hits import select_top_hits, top_hits
from pagesift.sources.scratch import materialize

FILTER_COLUMNS = ("category", "from_date", "to_date")
PAGE_FILTER_COLUMNS = ("page_category", "page_date")


def find_hits_in_cells(
    postings: DataFrame, queries: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return `(query_id, doc_id, *extra_cols)` for every hit in the `(doc_id, term)` postings, without scoring."""
    return (
        match_terms(postings, query_vectors(queries))
        .select("query_id", "doc_id", *extra_cols)
        .distinct()
    )


def find_hits(pages: DataFrame, queries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `(query_id, doc_id, *extra_cols)` for every page that contains at least one term of a query."""
    return find_hits_in_cells(page_terms(pages, *extra_cols), queries, *extra_cols)


def weighted_matches(
    pages: DataFrame, vectors: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join query vectors to the pages' term weights, passing through the page columns in `extra_cols`."""
    return match_terms(index_pages(pages, *extra_cols, only=vectors).weights, vectors)


def score_pages(
    pages: DataFrame, queries: DataFrame, scorer: Scorer = COSINE
) -> DataFrame:
    """Return `(query_id, doc_id, score)` for every hit."""
    return sum_scores(weighted_matches(pages, query_vectors(queries)), scorer)


def rank_pages(
    pages: DataFrame, queries: DataFrame, scorer: Scorer = COSINE
) -> DataFrame:
    """Return `(query_id, doc_id, score, rank)` for every hit."""
    return rank_hits(score_pages(pages, queries, scorer))


def rank_for_text(
    pages: DataFrame, query_text: str, scorer: Scorer = COSINE
) -> DataFrame:
    """Return `(doc_id, score, rank)` for every hit of a single query string."""
    return rank_pages(pages, single_query(pages.sparkSession, query_text), scorer).drop(
        "query_id"
    )


def search_top_pages(
    pages: DataFrame, queries: DataFrame, limit: int = 10, scorer: Scorer = COSINE
) -> DataFrame:
    """Return the top `limit` hits for each query."""
    vectors = query_vectors(queries)
    return top_hits(index_pages(pages, only=vectors).weights, vectors, limit, scorer)


def build_bm25_scorer(pages: DataFrame) -> Scorer:
    """Build a BM25 scorer from the page count and average page length of `pages`."""
    page_count, word_count = (
        spread(pages).agg(count("*"), F.sum(size(words("body")))).first()
    )
    return bm25(page_count, word_count / page_count if word_count else 1.0)


def top_hits_by_bm25(
    pages: DataFrame, queries: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top hits by BM25, which avoids the default scorer's bias towards very short pages."""
    return search_top_pages(pages, queries, limit, build_bm25_scorer(pages))


def top_hits_by_true_cosine(
    pages: DataFrame, queries: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top hits by cosine similarity between the query and page TF-IDF vectors."""
    index = index_pages(pages)
    vectors = unit_query_vectors(index.vocabulary.attach(query_vectors(queries)))
    return top_hits(
        index.at_unit_length(prefilter_by_keys(index.weights, vectors, "term")),
        vectors,
        limit,
        DOT_PRODUCT,
    )


def unit_query_vectors(terms_with_idf: DataFrame) -> DataFrame:
    """Return L2-normalized `(query_id, term, query_weight)` vectors from query terms with an `idf` column."""
    weight = col("times_asked") * col("idf")
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("query_id")))
    normalized_weight = coalesce(try_divide(weight, l2_norm), lit(0.0))
    return materialize(
        terms_with_idf.select(
            "query_id", "term", normalized_weight.alias("query_weight")
        )
    )


def rank_with_all_words(pages: DataFrame, queries: DataFrame) -> DataFrame:
    """Rank only the pages that contain every query term (AND semantics)."""
    scores = (
        weighted_matches(pages, query_vectors(queries))
        .groupBy("query_id", "doc_id", "distinct_words")
        .agg(F.sum(COSINE.contribution()).alias("score"), count("*").alias("found"))
    )
    return rank_hits(
        scores.filter("found = distinct_words").select("query_id", "doc_id", "score")
    )


def rank_phrases(pages: DataFrame, queries: DataFrame) -> DataFrame:
    """Rank exact phrase matches, returning `(query_id, doc_id, match_count, first_position, rank)`.

    Only pages that contain every query term are scanned for the phrase, and each scan runs within a single row.
    """
    candidates = (
        match_terms(page_terms(pages), query_vectors(queries))
        .groupBy("query_id", "doc_id", "distinct_words")
        .agg(count("*").alias("found"))
        .filter("found = distinct_words")
    )
    phrases = balanced_join(
        candidates,
        queries.select("query_id", words("query_text").alias("phrase")),
        "query_id",
    )
    phrase = col("phrase")

    def find_phrase_positions(tokens: Column) -> Column:
        def matches_at(start: Column) -> Column:
            return (get(tokens, start) == phrase[0]) & (
                F.slice(tokens, start + 1, size(phrase)) == phrase
            )

        return F.filter(sequence(lit(0), size(tokens)), matches_at)

    phrase_matches = (
        balanced_join(
            spread(pages.select("doc_id", "body")),
            phrases.select("query_id", "doc_id", phrase),
            "doc_id",
        )
        .select(
            "query_id",
            "doc_id",
            explode(let(words("body"), find_phrase_positions)).alias("start"),
        )
        .groupBy("query_id", "doc_id")
        .agg(count("*").alias("match_count"), F.min("start").alias("first_position"))
    )
    return rank_rows(phrase_matches, ["query_id"], [desc("match_count"), asc("doc_id")])


def with_filter_fields(pages: DataFrame) -> DataFrame:
    """Add the `page_category` and `page_date` columns used by `passes_filters`."""
    return pages.withColumns(
        {"page_category": col("category"), "page_date": parse_date("pub_date")}
    )


def passes_filters() -> Column:
    """Return the search filter predicate. Null filters are ignored; a page with a null date fails any date bound."""
    return expr("""(category IS NULL OR page_category = category)
        AND (from_date IS NULL OR page_date >= from_date)
        AND (to_date IS NULL OR page_date <= to_date)""")


def rank_filtered(pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Rank the hits matching each search's `category`, `from_date` and `to_date`. Filters do not affect scores."""
    vectors = query_vectors(searches, *FILTER_COLUMNS)
    matches = weighted_matches(with_filter_fields(pages), vectors, *PAGE_FILTER_COLUMNS)
    return rank_hits(sum_scores(matches.filter(passes_filters()), COSINE, "page_date"))


def top_hits_collapsed_by_site(
    pages: DataFrame, queries: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top hits, at most one per site, as `(query_id, site, doc_id, score, rank, site_hits)`."""
    matches = weighted_matches(
        pages.withColumn("site", site("url")), query_vectors(queries), "site"
    )
    scores = materialize(sum_scores(matches, COSINE, "site"))
    top_hit_per_site = first_per_group(scores, ["query_id", "site"], hit_sort_order())
    site_hit_counts = scores.groupBy("query_id", "site").agg(
        count("*").alias("site_hits")
    )
    return select_top_hits(top_hit_per_site, limit).join(
        site_hit_counts, ["query_id", "site"]
    )
