"""DuckDB statements for `pagesift.plans.ranking`."""

from pagesift.plans import shared_sql as shared
from pagesift.plans.shared_sql import (
    BATCH_RANKING,
    SAVED_RANKING,
    rank,
    build_statement,
    words,
)

_RANK = f"{rank('query_id')} AS rank"

QUERY_TERMS = build_statement(
    shared.BATCH_QUERIES,
    shared.QUERY_WORDS,
    select="""
    SELECT query_id, place AS position, term, 1::DOUBLE AS weight, query_length::DOUBLE AS query_norm_sq
    FROM query_words""",
)

QUERY_NORM = f"SELECT query_id, len({words('query_text')})::DOUBLE AS query_norm_sq FROM search_queries"

QUERY_MATCHES = build_statement(
    BATCH_RANKING,
    select="""
    SELECT query_id, doc_id, term, count(*)::INTEGER AS times_asked, weight, norm_sq,
        count(*) * weight / sqrt(query_length * norm_sq) AS contribution
    FROM query_words JOIN weights USING (term) GROUP BY query_id, doc_id, term, weight, norm_sq, query_length""",
)

SCORE_COSINE = build_statement(
    BATCH_RANKING, select="SELECT query_id, doc_id, score FROM scores"
)

SCORE_ADDITIVE = build_statement(
    BATCH_RANKING, select="SELECT query_id, doc_id, additive AS score FROM scores"
)

SEARCH_RANKED = build_statement(
    BATCH_RANKING, select="SELECT query_id, doc_id, score, rank FROM ranked"
)

SEARCH_ONE_QUERY = build_statement(
    "corpus AS (SELECT doc_id, text AS body FROM documents)",
    shared.INDEX,
    "queries AS (SELECT 0 AS query_id, 'rely pour sich' AS query_text)",
    shared.RANKING,
    select="SELECT doc_id, score, rank FROM ranked",
)

SEARCH_TOP_K = build_statement(
    SAVED_RANKING,
    select="""
    SELECT query_id AS search_id, doc_id, additive AS score, additive_rank AS rank
    FROM ranked WHERE additive_rank <= 10""",
)

SEARCH_BM25 = build_statement(
    BATCH_RANKING,
    "totals AS (SELECT count(*) AS page_count, avg(len(words)) AS mean_words FROM page_words)",
    """okapi AS (
        SELECT query_id, doc_id, sum(ln(1 + (page_count - df + 0.5) / (df + 0.5))
            * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * word_count / mean_words))) AS score
        FROM query_words JOIN counts USING (term) JOIN vocabulary USING (term) JOIN norms USING (doc_id), totals
        GROUP BY ALL)""",
    select=f"SELECT *, {_RANK} FROM okapi QUALIFY rank <= 10",
)

SEARCH_TRUE_COSINE = build_statement(
    BATCH_RANKING,
    shared.NORMALIZED_WEIGHTS,
    """query_vectors AS (
        SELECT query_id, term, sum(idf) AS asked, sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY query_id)) AS length
        FROM query_words JOIN vocabulary USING (term) GROUP BY query_id, term)""",
    """cosines AS (
        SELECT query_id, doc_id, coalesce(sum(asked * weight) / nullif(max(length), 0), 0) AS score
        FROM query_vectors JOIN unit_weights USING (term) GROUP BY ALL)""",
    select=f"SELECT *, {_RANK} FROM cosines QUALIFY rank <= 10",
)

SEARCH_ALL_WORDS = build_statement(
    SAVED_RANKING,
    select=f"""
    SELECT query_id AS search_id, doc_id, score, {_RANK}
    FROM scores JOIN queries USING (query_id) JOIN page_words USING (doc_id)
    WHERE list_has_all(words, {words("query_text")})""",
)

SEARCH_PHRASE = build_statement(
    SAVED_RANKING,
    f"""found AS (
        SELECT query_id AS search_id, doc_id, count(*) AS match_count, min(position) AS first_position
        FROM query_words JOIN tokens USING (term) JOIN page_words USING (doc_id) JOIN queries USING (query_id)
        WHERE place = 0 AND words[position + 1:position + query_length] = {words("query_text")}
        GROUP BY ALL)""",
    select=f"SELECT *, {rank('search_id', 'match_count DESC, doc_id')} AS rank FROM found",
)

SEARCH_FILTERED = build_statement(
    SAVED_RANKING,
    select=f"""
    SELECT query_id AS search_id, doc_id, {shared.PAGE_DATE} AS page_date, score, {_RANK}
    FROM scores JOIN queries USING (query_id) JOIN corpus USING (doc_id) WHERE {shared.PASSES_FILTERS}""",
)

QUERY_EXPANSION = build_statement(
    SAVED_RANKING,
    f"""added AS (
        SELECT query_id, term, {rank("query_id", "round(sum(weight), 12) DESC, term")} AS place
        FROM ranked JOIN weights USING (doc_id) ANTI JOIN query_words USING (query_id, term)
        WHERE rank <= 10 AND {shared.IS_MEANINGFUL_TERM} GROUP BY query_id, term QUALIFY place <= 3)""",
    """widened AS (
        SELECT *, count(*) OVER (PARTITION BY query_id) AS query_length
        FROM (SELECT query_id, term FROM query_words UNION ALL SELECT query_id, term FROM added))""",
    """rescored AS (
        SELECT query_id, doc_id, sum(weight) / sqrt(query_length * norm_sq) AS score
        FROM widened JOIN weights USING (term) GROUP BY query_id, doc_id, query_length, norm_sq)""",
    "listed AS (SELECT query_id, string_agg(term, ' ' ORDER BY place) AS terms FROM added GROUP BY query_id)",
    select=f"""
    SELECT query_id AS search_id, doc_id, coalesce(terms, '') AS added_terms, score, {_RANK}
    FROM rescored LEFT JOIN listed USING (query_id) QUALIFY rank <= 10""",
)

MORE_LIKE_THIS = build_statement(
    SAVED_RANKING,
    shared.NORMALIZED_WEIGHTS,
    """compared AS (
        SELECT query_id AS search_id, other.doc_id, source.doc_id AS source_doc_id,
            sum(source.weight * other.weight) AS similarity
        FROM ranked JOIN unit_weights AS source USING (doc_id) JOIN unit_weights AS other USING (term)
        WHERE rank = 1 AND other.doc_id <> source.doc_id AND source.weight > 0 GROUP BY ALL)""",
    select=f"""
    SELECT *, {rank("search_id", "round(similarity, 12) DESC, doc_id")} AS rank FROM compared QUALIFY rank <= 10""",
)
