"""Query reformulations, used for 'also searched for' suggestions and as fallbacks for zero-result searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, asc, col, desc, explode, lead, lit, unix_micros

from pagesift.functions.text import distinct_words, normalize_whitespace
from pagesift.operators.indexing import page_terms
from pagesift.operators.joins import balanced_join
from pagesift.operators.ranks import first_per_group, top_n_per_group
from pagesift.reports.query_log import visitor_count
from pagesift.reports.sessions import SESSION_GAP_MICROS, half_hour_bucket
from pagesift.sources.scratch import select_materialized, materialize


def find_top_reformulations(
    log: DataFrame, pages: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each query's top follow-up queries that have hits, ranked by visitor count.

    The output columns are `(query_text, next_query, visitor_count, rank, had_hits)`.
    """
    transitions = materialize(
        _moves(log).groupBy("query_text", "next_query").agg(visitor_count())
    )
    queries = transitions.select(
        explode(array("query_text", "next_query")).alias("query_text")
    ).distinct()
    query_terms = queries.withColumn("term", explode(distinct_words("query_text")))
    matched_terms = balanced_join(
        query_terms, page_terms(pages).select("term").distinct(), "term", "left_semi"
    )
    queries_with_hits = materialize(
        matched_terms.select("query_text", lit(True).alias("had_hits")).distinct()
    )
    candidates = balanced_join(
        transitions,
        select_materialized(queries_with_hits, next_query="query_text"),
        "next_query",
        "left_semi",
    )
    ranked = top_n_per_group(
        candidates, ["query_text"], [desc("visitor_count"), asc("next_query")], limit
    )
    return ranked.join(queries_with_hits, "query_text", "left").fillna(
        {"had_hits": False}
    )


def _moves(log: DataFrame) -> DataFrame:
    """Return query transitions: a visitor's consecutive, different queries at most 30 minutes apart.

    The window is partitioned by visitor and half-hour bucket to avoid sorting all of a bot's requests in one
    partition. The last request of each bucket is copied into the next to capture transitions across buckets.
    Duplicate deliveries sort next to each other and produce no extra transitions.
    """
    requests = (
        log.dropna(subset=["visitor_id", "asked_at"])
        .select(
            "visitor_id",
            "request_id",
            "asked_at",
            normalize_whitespace("query_text").alias("query_text"),
        )
        .filter("query_text != ''")
        .withColumns(
            {"moment": unix_micros("asked_at"), "slot": half_hour_bucket("asked_at")}
        )
    )
    last_per_bucket = first_per_group(
        requests, ["visitor_id", "slot"], [desc("moment"), desc("request_id")]
    )
    window = Window.partitionBy("visitor_id", "slot").orderBy("moment", "request_id")
    return (
        requests.union(
            last_per_bucket.withColumn("slot", col("slot") + SESSION_GAP_MICROS)
        )
        .withColumns(
            {
                "next_query": lead("query_text").over(window),
                "later": lead("moment").over(window),
            }
        )
        .filter(f"next_query != query_text AND later - moment <= {SESSION_GAP_MICROS}")
    )
