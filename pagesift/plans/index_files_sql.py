"""DuckDB statements for `pagesift.plans.index_files`."""

from pagesift.plans.shared_sql import (
    RANKING,
    SAVED_SEARCHES,
    WEB_INDEX,
    build_statement,
)

_ID_AND_NUMBER_PATTERN = r"([+-]?[0-9]+),([0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)$"

ARCHIVE_LINES = f"""
weight_lines AS (
    SELECT part.term, try_cast(part.id AS BIGINT) AS doc_id, try_cast(part.number AS DOUBLE) AS weight
    FROM (SELECT regexp_extract(raw_line, '^(.+),{_ID_AND_NUMBER_PATTERN}', ['term', 'id', 'number']) AS part
        FROM archive_weights)
    WHERE doc_id IS NOT NULL AND isfinite(weight)),
norm_lines AS (
    SELECT try_cast(part.id AS BIGINT) AS doc_id, try_cast(part.number AS DOUBLE) AS norm_sq
    FROM (SELECT regexp_extract(raw_line, '^{_ID_AND_NUMBER_PATTERN}', ['id', 'number']) AS part FROM archive_norms)
    WHERE doc_id IS NOT NULL AND isfinite(norm_sq) AND norm_sq > 0),
valid_weights AS (SELECT term, doc_id, max(weight) AS weight FROM weight_lines GROUP BY ALL),
valid_norms AS (SELECT doc_id, max(norm_sq) AS norm_sq FROM norm_lines GROUP BY ALL)"""

POSTINGS_WRITE = build_statement(
    WEB_INDEX,
    select=r"""
    SELECT CASE WHEN regexp_matches(term, '[,"\x00-\x1F\x{FEFF}]') THEN '"' || replace(term, '"', '""') || '"'
        ELSE term END || ',' || string_agg(doc_id, ',' ORDER BY doc_id) AS raw_line
    FROM counts GROUP BY term, doc_id >> 20""",
)

POSTINGS_READ = build_statement(WEB_INDEX, select="SELECT term, doc_id FROM counts")

POSTINGS_EXPORT = build_statement(
    WEB_INDEX,
    select="SELECT term, list(doc_id ORDER BY doc_id) AS doc_ids, count(*) AS doc_count FROM counts GROUP BY term",
)

WEIGHTS_READ = build_statement(ARCHIVE_LINES, select="SELECT * FROM valid_weights")

NORMS_READ = build_statement(ARCHIVE_LINES, select="SELECT * FROM valid_norms")

ARCHIVE_INDEX_IMPORT = build_statement(
    ARCHIVE_LINES,
    select="SELECT * FROM valid_weights LEFT JOIN valid_norms USING (doc_id)",
)

ARCHIVE_INDEX_AUDIT = build_statement(
    ARCHIVE_LINES,
    """in_weights AS (
        SELECT doc_id, count(*) AS lines, count(DISTINCT term) AS terms, count(DISTINCT (term, weight)) AS values
        FROM weight_lines GROUP BY doc_id)""",
    "in_norms AS (SELECT doc_id, count(*) AS lines, count(DISTINCT norm_sq) AS values FROM norm_lines GROUP BY doc_id)",
    select="""
    SELECT doc_id, coalesce(w.lines, 0) AS weight_lines, coalesce(n.lines, 0) AS norm_lines,
        coalesce(terms, 0) AS term_count,
        CASE WHEN n.lines IS NULL THEN 'no_norm' WHEN w.lines IS NULL THEN 'no_weights'
            WHEN w.values > terms OR n.values > 1 THEN 'conflict'
            WHEN w.lines > terms OR n.lines > 1 THEN 'repeated' ELSE 'ok' END AS status
    FROM in_weights AS w FULL JOIN in_norms AS n USING (doc_id)""",
)

_ARCHIVE_RANKING = ",".join(
    [
        ARCHIVE_LINES,
        "weights AS (SELECT * FROM valid_weights JOIN valid_norms USING (doc_id))",
        SAVED_SEARCHES,
        RANKING,
    ]
)

SEARCH_INDEX_FILES = build_statement(
    _ARCHIVE_RANKING,
    select="SELECT query_id AS search_id, doc_id, score, rank FROM ranked",
)

TOP_K_FROM_INDEX_FILES = build_statement(
    _ARCHIVE_RANKING,
    select="""
    SELECT query_id AS search_id, doc_id, additive AS score, additive_rank AS rank
    FROM ranked WHERE additive_rank <= 10""",
)
