"""DuckDB reference queries for `pagesift.plans.streams`. Each is the batch equivalent of a streaming job."""

from pagesift.plans import shared_sql as shared
from pagesift.plans.clusters_sql import CORPUS_KMEANS
from pagesift.plans.crawls_sql import BUILD_INDEX
from pagesift.plans.shared_sql import rank, build_statement, words

_PUTS = "puts AS (SELECT DISTINCT * FROM page_changes WHERE change_kind = 'put')"

STREAM_CORPUS_INGEST = BUILD_INDEX

STREAM_INDEX_UPDATE = build_statement(
    shared.UPSERTED_PAGES, shared.INDEX, select="SELECT * FROM vocabulary"
)

STREAM_SAVED_SEARCH_ALERTS = build_statement(
    _PUTS,
    "corpus AS (SELECT change_id AS doc_id, doc_id AS page_id, changed_at, category, pub_date, body FROM puts)",
    shared.INDEX,
    shared.SAVED_SEARCHES,
    shared.QUERY_WORDS,
    shared.SNIPPETS,
    select=f"""
    SELECT query_id AS search_id, doc_id AS change_id, page_id AS doc_id, changed_at, snippet
    FROM snippets JOIN queries USING (query_id) JOIN corpus USING (doc_id)
    WHERE list_has_all({words("body")}, {words("query_text")}) AND {shared.PASSES_FILTERS}""",
)

STREAM_CLUSTER_ASSIGNMENT = build_statement(
    CORPUS_KMEANS,
    _PUTS,
    f"""arrived AS (
        SELECT change_id, term, count(*) / word_count * idf AS arrived_weight
        FROM (SELECT change_id, unnest({words("body")}) AS term, len({words("body")}) AS word_count FROM puts)
            JOIN vocabulary USING (term)
        GROUP BY change_id, term, word_count, idf)""",
    f"""placed AS (
        SELECT change_id, cluster_id, sum((arrived_weight - weight) * (arrived_weight - weight)) AS distance
        FROM arrived JOIN filtered_centres USING (term) GROUP BY change_id, cluster_id
        QUALIFY {rank("change_id", "round(distance, 15), cluster_id")} = 1)""",
    select=f"""
    SELECT change_id, doc_id, cluster_id, {shared.REPORTED_DISTANCE} FROM puts LEFT JOIN placed USING (change_id)""",
)

STREAM_SEARCH_REQUESTS = build_statement(
    shared.LOGGED_RANKING,
    """answers AS (
        SELECT query_id AS query_text, count(*) AS hits, list(doc_id ORDER BY rank) FILTER (rank <= 10) AS best,
            arg_min(score, rank) AS top_score
        FROM ranked GROUP BY query_id)""",
    select="""
    SELECT request_id, coalesce(hits, 0) AS hit_count, coalesce(best, []) AS top_doc_ids, top_score
    FROM requests LEFT JOIN answers USING (query_text)""",
)

STREAM_QUERY_TRENDS = build_statement(
    f"""uses AS (
        SELECT request_id, to_timestamp(floor(epoch_us(asked_at) / 3600000000) * 3600) AS window_start,
            unnest({words("query_text")}) AS term
        FROM query_log WHERE epoch_us(received_at) - epoch_us(asked_at) <= 3600000000)""",
    "hourly AS (SELECT window_start, term, count(DISTINCT request_id) AS request_count FROM uses GROUP BY ALL)",
    select=f"SELECT *, {rank('window_start', 'request_count DESC, term')} AS rank FROM hourly QUALIFY rank <= 10",
)

STREAM_SEARCH_SESSIONS = build_statement(
    shared.LOGGED_QUERIES,
    """paused AS (
        SELECT *, epoch_us(asked_at) - lag(epoch_us(asked_at)) OVER (PARTITION BY visitor_id ORDER BY asked_at) AS pause
        FROM requests WHERE visitor_id IS NOT NULL AND asked_at IS NOT NULL)""",
    """numbered AS (
        SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY visitor_id ORDER BY asked_at) AS session
        FROM paused)""",
    select="""
    SELECT visitor_id, min(asked_at) AS started_at, max(asked_at) AS ended_at, count(*) AS request_count,
        count(DISTINCT nullif(query_text, '')) AS distinct_queries
    FROM numbered GROUP BY visitor_id, session""",
)
