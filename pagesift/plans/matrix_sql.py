"""DuckDB statements for `pagesift.plans.matrix`."""

from pagesift.plans.shared_sql import SAVED_RANKING, WEB_INDEX, build_statement

CORPUS_SIZE = build_statement(
    WEB_INDEX,
    select="""
    SELECT (SELECT count(*) FROM corpus) AS page_count, (SELECT count(*) FROM norms) AS indexed_pages,
        (SELECT count(*) FROM tokens) AS word_count, (SELECT count(*) FROM vocabulary) AS term_count,
        (SELECT count(*) FROM counts) AS cell_count""",
)

TOKENIZE = build_statement(WEB_INDEX, select="SELECT * FROM tokens")

TERM_COUNTS = build_statement(WEB_INDEX, select="SELECT * FROM counts")

DOC_LENGTHS = build_statement(
    WEB_INDEX, select="SELECT doc_id, len(words) AS word_count FROM page_words"
)

DOC_NORMS = build_statement(WEB_INDEX, select="SELECT * FROM norms")

DOC_FREQUENCY = build_statement(WEB_INDEX, select="SELECT * FROM vocabulary")

TFIDF_WEIGHTS = build_statement(
    WEB_INDEX, select="SELECT term, doc_id, weight FROM weights"
)

INVERTED_INDEX = build_statement(
    WEB_INDEX,
    select="SELECT term, doc_id >> 20 AS segment, list(doc_id ORDER BY doc_id) AS doc_ids FROM counts GROUP BY ALL",
)

NOISE_TERM_FILTER = build_statement(
    WEB_INDEX,
    r"""reasons AS (
        SELECT term, CASE WHEN regexp_full_match(term, '\p{Nd}+') THEN 'digits' WHEN contains(term, '.') THEN 'dot'
            WHEN length(term) = 1 THEN 'single' END AS reason
        FROM vocabulary)""",
    select="SELECT term, reason IS NOT NULL AS is_noise, reason FROM reasons",
)

TERM_LOOKUP = build_statement(
    SAVED_RANKING,
    select="SELECT term, doc_id, weight FROM weights SEMI JOIN query_words USING (term)",
)
