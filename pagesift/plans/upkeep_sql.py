"""DuckDB reference queries for `pagesift.plans.upkeep`. Each fully recomputes an incrementally updated result."""

from pagesift.plans import shared_sql as shared
from pagesift.plans.crawls_sql import CORPUS_LOAD
from pagesift.plans.ranking_sql import SEARCH_RANKED
from pagesift.plans.shared_sql import UPSERTED_PAGES, INDEX, build_statement

_RANKED_AFTER_CHANGES = build_statement(
    UPSERTED_PAGES,
    INDEX,
    shared.BATCH_QUERIES,
    shared.RANKING,
    select="SELECT * FROM ranked",
)

CORPUS_UPSERT = build_statement(UPSERTED_PAGES, select="SELECT * FROM corpus")

INDEX_UPDATE = build_statement(UPSERTED_PAGES, INDEX, select="SELECT * FROM weights")

INDEX_MERGE = build_statement(
    f"crawled AS ({CORPUS_LOAD})",
    """corpus AS (
        SELECT doc_id, body, 'web_pages' AS origin FROM web_pages ANTI JOIN crawled USING (doc_id)
        UNION ALL SELECT doc_id, body, 'corpus_lines' FROM crawled)""",
    INDEX,
    select="SELECT term, doc_id, weight, origin FROM weights JOIN corpus USING (doc_id)",
)

RANKING_DRIFT = f"""
SELECT query_id, doc_id, earlier.rank AS old_rank, later.rank AS new_rank
FROM ({SEARCH_RANKED}) AS earlier FULL JOIN ({_RANKED_AFTER_CHANGES}) AS later USING (query_id, doc_id)
WHERE earlier.rank <= 10 OR later.rank <= 10"""
