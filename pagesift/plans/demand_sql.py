"""DuckDB statements for `pagesift.plans.demand`."""

from pagesift.plans.shared_sql import LOGGED_RANKING, SNIPPETS, rank, build_statement

ZERO_HIT_QUERIES = build_statement(
    LOGGED_RANKING,
    select="""
    SELECT query_text, request_count, visitor_count, last_asked_at FROM queries ANTI JOIN scores USING (query_id)""",
)

_UNKNOWN_WORDS = """
unknown_words AS (
    SELECT term AS word, sum(request_count)::BIGINT AS request_count
    FROM (SELECT DISTINCT query_id, term FROM query_words) JOIN queries USING (query_id)
        ANTI JOIN vocabulary USING (term)
    GROUP BY term)"""

QUERY_SEGMENTATION = build_statement(
    LOGGED_RANKING,
    _UNKNOWN_WORDS,
    """splits AS (
        SELECT word, word AS rest, []::VARCHAR[] AS terms, 0::BIGINT AS df_sum FROM unknown_words
        UNION ALL SELECT word, rest[length(term) + 1:], list_append(terms, term), df_sum + df
        FROM splits JOIN vocabulary ON left(rest, 1) = left(term, 1) AND starts_with(rest, term))""",
    f"""best AS (
        SELECT word, terms, df_sum FROM splits WHERE rest = ''
        QUALIFY {rank("word", "len(terms), df_sum DESC, list_transform(terms, lambda own: length(own)) DESC")} = 1)""",
    select="SELECT * FROM unknown_words LEFT JOIN best USING (word)",
)

QUERY_REFORMULATIONS = build_statement(
    LOGGED_RANKING,
    """steps AS (
        SELECT visitor_id, query_text, lead(query_text) OVER in_order AS next_query,
            epoch_us(lead(asked_at) OVER in_order) - epoch_us(asked_at) AS pause
        FROM requests WHERE query_text <> '' AND visitor_id IS NOT NULL AND asked_at IS NOT NULL
        WINDOW in_order AS (PARTITION BY visitor_id ORDER BY asked_at, request_id))""",
    """moves AS (
        SELECT query_text, next_query, count(DISTINCT visitor_id) AS visitor_count FROM steps
        WHERE pause <= 1800000000 AND next_query <> query_text AND next_query IN (SELECT query_id FROM scores)
        GROUP BY ALL)""",
    select=f"""
    SELECT *, {rank("query_text", "visitor_count DESC, next_query")} AS rank,
        query_text IN (SELECT query_id FROM scores) AS had_hits
    FROM moves QUALIFY rank <= 5""",
)

SPELLING_SUGGESTIONS = build_statement(
    LOGGED_RANKING,
    _UNKNOWN_WORDS,
    """cut_words AS (
        SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
        FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM unknown_words))""",
    """cut_terms AS (
        SELECT term, place, term[:place - 1] || term[place + 1:] AS rest
        FROM (SELECT term, unnest(generate_series(1, length(term))) AS place FROM vocabulary))""",
    """one_edit AS (
        SELECT word, term FROM cut_words JOIN cut_terms USING (place, rest)
        UNION SELECT word, rest FROM cut_words UNION SELECT rest, term FROM cut_terms)""",
    f"""best AS (
        SELECT word, term AS suggestion, df AS suggestion_pages FROM one_edit JOIN vocabulary USING (term)
        QUALIFY {rank("word", "df DESC, term")} = 1)""",
    select="SELECT * FROM unknown_words LEFT JOIN best USING (word)",
)

QUERY_GROUPS = build_statement(
    LOGGED_RANKING,
    "best AS (SELECT query_id, doc_id FROM ranked WHERE rank <= 3)",
    """links AS (
        SELECT one.query_id AS reached, other.query_id AS next
        FROM best AS one JOIN best AS other USING (doc_id) GROUP BY ALL HAVING count(*) >= 2)""",
    """chains AS (
        SELECT DISTINCT query_id, query_id AS reached FROM best
        UNION SELECT query_id, next FROM chains JOIN links USING (reached))""",
    select="""
    SELECT own.query_text, own.request_count,
        first(member.query_text ORDER BY member.request_count DESC, member.query_text) AS group_query,
        count(*) AS group_size, sum(member.request_count)::BIGINT AS group_requests
    FROM chains JOIN queries AS own USING (query_id) JOIN queries AS member ON member.query_id = reached
    GROUP BY ALL""",
)

QUERY_COMPLETIONS = build_statement(
    LOGGED_RANKING,
    """offers AS (
        SELECT left(query_text, unnest(generate_series(1, least(20, length(query_text))))) AS prefix,
            query_text AS completion, visitor_count
        FROM queries SEMI JOIN scores USING (query_id) WHERE visitor_count >= 2)""",
    select=f"SELECT *, {rank('prefix', 'visitor_count DESC, completion')} AS rank FROM offers QUALIFY rank <= 5",
)

RESULT_CACHE_BUILD = build_statement(
    LOGGED_RANKING,
    SNIPPETS,
    select="""
    SELECT query_text, doc_id, request_count, rank, score, title, url, snippet
    FROM ranked JOIN queries USING (query_id) JOIN corpus USING (doc_id) JOIN snippets USING (query_id, doc_id)
    WHERE request_count >= 5 AND rank <= 10""",
)
