"""DuckDB statements for `pagesift.plans.clusters`."""

from pagesift.plans import shared_sql as shared
from pagesift.plans.shared_sql import (
    ALL_HITS,
    BATCH_RANKING,
    IS_MEANINGFUL_TERM,
    build_kmeans_ctes,
    labelled,
    rank,
    build_statement,
)

_SELECT_LABELLED = "SELECT query_id, doc_id, cluster_id, label FROM clustered"

_ASSIGNMENTS = " UNION ALL ".join(
    f"""SELECT query_id, {iteration} AS iteration, list((doc_id, cluster_id) ORDER BY doc_id) AS places
    FROM assigned_{iteration} GROUP BY query_id"""
    for iteration in range(1, 11)
)

CORPUS_KMEANS = ",".join(
    [
        shared.WEB_INDEX,
        "hits AS (SELECT 0 AS query_id, doc_id FROM norms)",
        build_kmeans_ctes(10, k="10"),
    ]
)

CLUSTER_HITS = build_statement(
    BATCH_RANKING, ALL_HITS, build_kmeans_ctes(3), select=_SELECT_LABELLED
)

CLUSTER_FINALIZE = build_statement(
    BATCH_RANKING, ALL_HITS, build_kmeans_ctes(1), select=_SELECT_LABELLED
)

CLUSTER_FINALIZE_KEEP_ALL = build_statement(
    BATCH_RANKING,
    ALL_HITS,
    build_kmeans_ctes(1),
    select=f"""
    SELECT query_id, doc_id, cluster_id, label
    FROM hits LEFT JOIN ({labelled("final", IS_MEANINGFUL_TERM)}) USING (query_id, doc_id)""",
)

CLUSTER_HITS_CONVERGED = build_statement(
    BATCH_RANKING,
    ALL_HITS,
    build_kmeans_ctes(10),
    f"""repeats AS (
        SELECT query_id, iteration, places = lag(places) OVER (PARTITION BY query_id ORDER BY iteration) AS same
        FROM ({_ASSIGNMENTS}))""",
    """stops AS (
        SELECT query_id, coalesce(min(iteration) FILTER (same), 10) AS rounds_run, bool_or(same) AS converged
        FROM repeats GROUP BY query_id)""",
    select="""
    SELECT query_id, doc_id, cluster_id, label, rounds_run, converged FROM clustered JOIN stops USING (query_id)""",
)

CLUSTER_LABELS = build_statement(
    BATCH_RANKING,
    ALL_HITS,
    build_kmeans_ctes(3),
    select="""
    SELECT query_id, cluster_id, label, label_weight, count(*) AS member_count,
        arg_min(doc_id, rank) AS best_doc_id, min(rank) AS best_rank
    FROM clustered JOIN ranked USING (query_id, doc_id) GROUP BY ALL""",
)

CLUSTER_TOP_HITS = build_statement(
    shared.SAVED_RANKING,
    "hits AS (SELECT query_id, doc_id FROM ranked WHERE rank <= 200)",
    build_kmeans_ctes(3),
    "sizes AS (SELECT query_id, cluster_id, count(*) AS member_count FROM assigned_final GROUP BY ALL)",
    select=f"""
    SELECT query_id AS search_id, cluster_id, term, total_weight,
        {rank("query_id, cluster_id", "round(total_weight, 12) DESC, term")} AS rank, member_count
    FROM centres_final JOIN sizes USING (query_id, cluster_id) WHERE {IS_MEANINGFUL_TERM} QUALIFY rank <= 5""",
)

CLUSTER_CORPUS = build_statement(
    CORPUS_KMEANS, select="SELECT doc_id, cluster_id, label FROM clustered"
)
