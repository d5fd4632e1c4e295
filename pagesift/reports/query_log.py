"""Query log reports. A logged query is the text of a request with its whitespace normalized."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    least,
    length,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
)

from pagesift.functions.text import distinct_words, normalize_whitespace
from pagesift.operators.components import connected_components
from pagesift.operators.indexing import page_terms
from pagesift.operators.joins import balanced_join
from pagesift.operators.presentation import format_hits
from pagesift.operators.ranks import top_n_per_group
from pagesift.operators.retrieval import search_top_pages
from pagesift.sources.scratch import materialize


def request_count() -> Column:
    """Count the distinct requests in a group, ignoring duplicate deliveries."""
    return count_distinct("request_id").alias("request_count")


def visitor_count() -> Column:
    """Count the distinct non-null visitor IDs in a group."""
    return count_distinct("visitor_id").alias("visitor_count")


def aggregate_query_log(log: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Materialize one row per distinct query with the given aggregates. `query_id` is its lowest request ID."""
    requests = log.withColumn("query_text", normalize_whitespace("query_text")).filter(
        "query_text != ''"
    )
    return materialize(
        requests.groupBy("query_text").agg(
            F.min("request_id").alias("query_id"), *agg_exprs
        )
    )


def _get_query_ids_with_hits(queries: DataFrame, pages: DataFrame) -> DataFrame:
    terms = queries.select(
        "query_id", explode(distinct_words("query_text")).alias("term")
    )
    return balanced_join(
        terms, page_terms(pages).select("term").distinct(), "term", "left_semi"
    ).select("query_id")


def find_zero_result_queries(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Return queries whose terms match no page, with their request and visitor counts and latest request time."""
    query_stats = aggregate_query_log(
        log, request_count(), visitor_count(), F.max("asked_at").alias("last_asked_at")
    )
    return query_stats.join(
        _get_query_ids_with_hits(query_stats, pages), "query_id", "left_anti"
    ).drop("query_id")


def completions(
    log: DataFrame,
    pages: DataFrame,
    limit: int = 5,
    min_visitors: int = 2,
    max_prefix_length: int = 20,
) -> DataFrame:
    """Return autocomplete suggestions for each prefix: the top queries with hits, ranked by visitor count."""
    popular_queries = aggregate_query_log(log, visitor_count()).filter(
        col("visitor_count") >= min_visitors
    )
    prefix_lengths = sequence(
        lit(1), least(length("query_text"), lit(max_prefix_length))
    )
    candidates = (
        popular_queries.join(
            _get_query_ids_with_hits(popular_queries, pages), "query_id", "left_semi"
        )
        .withColumn("typed", explode(prefix_lengths))
        .selectExpr(
            "left(query_text, typed) AS prefix",
            "query_text AS completion",
            "visitor_count",
        )
    )
    return top_n_per_group(
        candidates, ["prefix"], [desc("visitor_count"), asc("completion")], limit
    )


def build_first_result_pages(
    log: DataFrame, pages: DataFrame, min_requests: int = 5, limit: int = 10
) -> DataFrame:
    """Return the top hits for each frequent query, formatted for display."""
    top_queries = materialize(
        aggregate_query_log(log, request_count()).filter(
            col("request_count") >= min_requests
        )
    )
    hits = search_top_pages(pages, top_queries, limit).join(top_queries, "query_id")
    formatted_hits = format_hits(hits, pages, top_queries)
    return formatted_hits.select(
        "query_text",
        "doc_id",
        "request_count",
        "rank",
        "score",
        "title",
        "url",
        "snippet",
    )


def group_queries_by_results(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Group queries with hits into connected components, linking those that share two of their top three pages.

    Each pair of pages is a blocking key. A query is linked only to the lowest query ID for each of its
    (up to three) keys, which yields the same components as linking all pairs of queries.
    """
    queries = aggregate_query_log(log, request_count())
    top_doc_ids = sort_array(collect_list("doc_id")).alias("best")
    top_results = materialize(
        search_top_pages(pages, queries, 3).groupBy("query_id").agg(top_doc_ids)
    )
    pairs = top_results.selectExpr(
        "query_id AS node",
        "stack(3, get(best, 0), get(best, 1), get(best, 0), get(best, 2), get(best, 1), get(best, 2)) AS (low, high)",
    ).filter("high IS NOT NULL")
    min_nodes = pairs.groupBy("low", "high").agg(F.min("node").alias("other"))
    roots = connected_components(
        balanced_join(pairs, min_nodes, ["low", "high"])
    ).withColumnRenamed("node", "query_id")
    members = materialize(
        queries.join(top_results, "query_id", "left_semi")
        .join(roots, "query_id", "left")
        .select(
            "query_text", "request_count", coalesce("root", "query_id").alias("root")
        )
    )
    group_stats = members.groupBy("root").agg(
        min_by("query_text", struct(-col("request_count"), "query_text")).alias(
            "group_query"
        ),
        count("*").alias("group_size"),
        F.sum("request_count").alias("group_requests"),
    )
    return balanced_join(members, group_stats, "root").drop("root")
