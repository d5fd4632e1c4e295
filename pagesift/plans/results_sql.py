"""DuckDB statements for `pagesift.plans.results`."""

from pagesift.plans import shared_sql as shared
from pagesift.plans.shared_sql import (
    BATCH_RANKING,
    SAVED_RANKING,
    SITE,
    SNIPPETS,
    rank,
    build_statement,
)

_CRAWL_RANKING = ",".join(
    [shared.CRAWL_PAGES, shared.INDEX, shared.BATCH_QUERIES, shared.RANKING]
)

RESULTS = f"""{SNIPPETS}, {shared.ALL_HITS}, {shared.build_kmeans_ctes(3)},
results AS (
    SELECT query_id, doc_id, rank, score, title, url, {shared.DATE_PARTS}, cluster_id, label,
        CASE WHEN body IS NOT NULL THEN coalesce(snippet, '') END AS snippet
    FROM clustered JOIN ranked USING (query_id, doc_id) LEFT JOIN snippets USING (query_id, doc_id)
        LEFT JOIN corpus USING (doc_id))"""

_RESULT_LINES_SELECT = r"""
SELECT query_id, doc_id, rank,
    array_to_string(list_transform(
        [doc_id::VARCHAR, title, url, concat('(', year, ',', month, ',', day, ')'), label, snippet],
        lambda field: regexp_replace(coalesce(field, ''), '[|\r\n]', ' ', 'g')), '|') || '||' AS result_line
FROM results"""

SEARCH = build_statement(_CRAWL_RANKING, RESULTS, select="SELECT * FROM results")

_CURRENT_SNIPPETS = build_statement(
    shared.UPSERTED_PAGES,
    shared.INDEX,
    shared.BATCH_QUERIES,
    shared.QUERY_WORDS,
    SNIPPETS,
    select="FROM snippets",
)

SEARCH_CHANGED_CORPUS = f"""
SELECT query_id, doc_id, rank::BIGINT AS rank, score, page.doc_id IS NOT NULL AS in_corpus, page.title, page.url,
    {shared.DATE_PARTS}, cluster_id, label, CASE WHEN in_corpus THEN coalesce(shown.snippet, '') END AS snippet
FROM ({build_statement(BATCH_RANKING, RESULTS, select="FROM results")}) AS hit
    LEFT JOIN ({build_statement(shared.UPSERTED_PAGES, select="FROM corpus")}) AS page USING (doc_id)
    LEFT JOIN ({_CURRENT_SNIPPETS}) AS shown USING (query_id, doc_id)"""

RESULTS_WRITE = build_statement(_CRAWL_RANKING, RESULTS, select=_RESULT_LINES_SELECT)

RESULTS_EXPORT = build_statement(BATCH_RANKING, RESULTS, select=_RESULT_LINES_SELECT)

DATE_PARTS = f"SELECT doc_id, {shared.DATE_PARTS} FROM web_pages"

FETCH_DOCUMENTS = build_statement(
    BATCH_RANKING,
    select="SELECT query_id, doc_id, title, url, pub_date, body FROM scores JOIN corpus USING (doc_id)",
)

KEYWORD_POSITIONS = build_statement(
    BATCH_RANKING,
    SNIPPETS,
    select="""
    SELECT keywords.*, greatest(0, position - radius) AS window_start,
        least(word_count - 1, position + radius)::INTEGER AS window_end
    FROM keywords JOIN norms USING (doc_id)""",
)

SNIPPET_WINDOWS = build_statement(
    BATCH_RANKING, SNIPPETS, select="SELECT query_id, doc_id, positions FROM snippets"
)

SNIPPET_TEXT = build_statement(
    BATCH_RANKING,
    SNIPPETS,
    select="SELECT query_id, doc_id, len(positions)::INTEGER AS kept_words, snippet FROM snippets",
)

SEARCH_FACETS = build_statement(
    SAVED_RANKING,
    f"""facets AS (
        SELECT doc_id, 'category' AS facet, category AS value FROM corpus
        UNION ALL SELECT doc_id, 'year', ({shared.YEAR})::VARCHAR FROM corpus
        UNION ALL SELECT doc_id, 'site', {SITE} FROM corpus)""",
    select="""
    SELECT query_id AS search_id, facet, coalesce(value, '') AS facet_value, count(*) AS hit_count
    FROM scores JOIN facets USING (doc_id) GROUP BY ALL""",
)

SEARCH_BY_SITE = build_statement(
    SAVED_RANKING,
    SNIPPETS,
    f"sited AS (SELECT query_id, doc_id, score, {SITE} AS site, title, url FROM scores JOIN corpus USING (doc_id))",
    f"""leaders AS (
        SELECT *, count(*) OVER (PARTITION BY query_id, site) AS site_hits
        FROM sited QUALIFY {rank("query_id, site")} = 1)""",
    select=f"""
    SELECT query_id AS search_id, doc_id, {rank("query_id")} AS rank, score, site, site_hits, title, url, snippet
    FROM leaders JOIN snippets USING (query_id, doc_id) QUALIFY rank <= 10""",
)
