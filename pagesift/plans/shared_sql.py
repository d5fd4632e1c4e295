"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They implement each rule as directly as possible and are not optimized for scale.
"""


def build_statement(*ctes: str, select: str) -> str:
    """Build a complete SQL statement from its CTEs and final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def words(expr: str) -> str:
    """Return SQL that tokenizes a text expression on whitespace."""
    return rf"regexp_extract_all(coalesce({expr}, ''), '[^ \t\r\n]+')"


def integer(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that strictly parses a string as an integer, yielding null for invalid input."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def rank(partition_by: str, order_by: str = "round(score, 12) DESC, doc_id") -> str:
    """Return SQL for the row number within a window partition."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INTEGER"


IS_MEANINGFUL_TERM = r"NOT (regexp_full_match(term, '\p{Nd}*') OR contains(term, '.') OR length(term) = 1)"

SITE = """translate(
    regexp_extract(
        CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE coalesce(url, '') END, '^[^/:?#]*'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

YEAR, MONTH, DAY = (
    integer(f"string_split(pub_date, '-')[{index}]", "INTEGER") for index in (1, 2, 3)
)
DATE_PARTS = f"{YEAR} AS year, {MONTH} AS month, {DAY} AS day"
PAGE_DATE = f"CASE WHEN {YEAR} BETWEEN 1 AND 9999 THEN try(make_date({YEAR}, {MONTH}, {DAY})) END"
PASSES_FILTERS = f"""(queries.category IS NULL OR queries.category = corpus.category)
    AND (from_date IS NULL OR {PAGE_DATE} >= from_date) AND (to_date IS NULL OR {PAGE_DATE} <= to_date)"""

# Alternative definitions of the `corpus` CTE, which holds the pages to index.
WEB_PAGES = "corpus AS (SELECT * FROM web_pages)"
CRAWL_PAGES = f"""
split_lines AS (SELECT *, string_split(rtrim(raw_line, '|'), '|') AS fields FROM corpus_lines),
records AS (
    SELECT file_name, raw_line, len(fields) >= 6 AS complete,
        CASE WHEN len(fields) >= 6 THEN {integer("fields[1]")} END AS doc_id,
        fields[2] AS title, fields[3] AS category, fields[4] AS url, fields[5] AS pub_date, fields[6] AS body
    FROM split_lines),
judged_lines AS (
    SELECT *, CASE WHEN NOT complete THEN 'too_few_fields' WHEN doc_id IS NULL THEN 'bad_id'
        WHEN count(*) OVER (PARTITION BY doc_id) > 1 THEN 'duplicate_id' END AS reject_reason
    FROM records),
corpus AS (SELECT doc_id, title, category, url, pub_date, body FROM judged_lines WHERE reject_reason IS NULL)"""
UPSERTED_PAGES = """
last_changes AS (
    SELECT * FROM page_changes WHERE change_kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1),
corpus AS (
    SELECT * FROM web_pages ANTI JOIN last_changes USING (doc_id)
    UNION ALL SELECT doc_id, title, category, url, pub_date, body FROM last_changes WHERE change_kind = 'put')"""

# Alternative definitions of the `queries` CTE.
BATCH_QUERIES = "queries AS (SELECT * FROM search_queries)"
SAVED_SEARCHES = "queries AS (SELECT search_id AS query_id, * EXCLUDE (search_id) FROM saved_searches)"
LOGGED_QUERIES = f"""
requests AS (SELECT DISTINCT * REPLACE (array_to_string({words("query_text")}, ' ') AS query_text) FROM query_log),
queries AS (
    SELECT query_text AS query_id, query_text, count(*) AS request_count,
        count(DISTINCT visitor_id) AS visitor_count, max(asked_at) AS last_asked_at
    FROM requests WHERE query_text <> '' GROUP BY query_text)"""

INDEX = f"""
page_words AS (SELECT doc_id, {words("body")} AS words FROM corpus),
tokens AS (
    SELECT doc_id, (generate_subscripts(words, 1) - 1)::INTEGER AS position, unnest(words) AS term FROM page_words),
counts AS (SELECT doc_id, term, count(*) AS tf FROM tokens GROUP BY ALL),
norms AS (
    SELECT doc_id, sum(tf)::BIGINT AS word_count, count(*) AS term_count, sum(tf * tf)::DOUBLE AS norm_sq
    FROM counts GROUP BY doc_id),
vocabulary AS (
    SELECT term, count(*) AS df, sum(tf)::BIGINT AS occurrences,
        log10((SELECT count(*) FROM corpus) / count(*)) AS idf
    FROM counts GROUP BY term),
weights AS (
    SELECT term, doc_id, tf / word_count * idf AS weight, norm_sq
    FROM counts JOIN norms USING (doc_id) JOIN vocabulary USING (term))"""

NORMALIZED_WEIGHTS = """
unit_weights AS (
    SELECT term, doc_id,
        coalesce(weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)), 0), 0) AS weight
    FROM weights)"""

QUERY_WORDS = f"""
query_words AS (
    SELECT query_id, (generate_subscripts(words, 1) - 1)::INTEGER AS place, unnest(words) AS term,
        len(words) AS query_length
    FROM (SELECT query_id, {words("query_text")} AS words FROM queries))"""

RANKING = f"""{QUERY_WORDS},
scores AS (
    SELECT query_id, doc_id, sum(weight) / sqrt(query_length * norm_sq) AS score, sum(weight) / norm_sq AS additive
    FROM query_words JOIN weights USING (term) GROUP BY query_id, doc_id, query_length, norm_sq),
ranked AS (
    SELECT *, {rank("query_id")} AS rank, {rank("query_id", "round(additive, 12) DESC, doc_id")} AS additive_rank
    FROM scores)"""

SNIPPETS = """
keywords AS (
    SELECT query_id, doc_id, term, min(position) AS position,
        (75 // count(*) OVER (PARTITION BY query_id, doc_id))::INTEGER AS radius
    FROM query_words JOIN tokens USING (term) GROUP BY query_id, doc_id, term),
in_reach AS (
    SELECT DISTINCT query_id, doc_id, unnest(generate_series(position - radius, position + radius)) AS position
    FROM keywords),
shown AS (
    SELECT query_id, doc_id, position, term, position - lag(position) OVER in_page AS step
    FROM in_reach JOIN tokens USING (doc_id, position)
    WINDOW in_page AS (PARTITION BY query_id, doc_id ORDER BY position) QUALIFY row_number() OVER in_page <= 140),
snippets AS (
    SELECT query_id, doc_id, list(position::INTEGER ORDER BY position) AS positions,
        string_agg(CASE WHEN step > 2 THEN '...' ELSE '' END || term, '' ORDER BY position) AS snippet
    FROM shown GROUP BY ALL)"""

ALL_HITS = "hits AS (SELECT query_id, doc_id FROM scores)"


def build_kmeans_ctes(
    iterations: int, k: str = "greatest(4, count(*) OVER (PARTITION BY query_id) // 25)"
) -> str:
    """Build unrolled k-means CTEs over `hits`: `distances_N`, `assigned_N`, `centres_N` and finally `clustered`."""
    ctes = [
        "vectors AS (SELECT query_id, doc_id, term, weight FROM hits JOIN weights USING (doc_id))",
        f"""seeds AS (
            SELECT query_id, doc_id, {rank("query_id", "md5('42:' || doc_id), doc_id")} AS seed_order
            FROM hits QUALIFY seed_order <= {k})""",
        """centres_0 AS (
            SELECT query_id, doc_id AS cluster_id, term, weight FROM vectors JOIN seeds USING (query_id, doc_id))""",
        *(_build_iteration_ctes(str(i + 1), f"centres_{i}") for i in range(iterations)),
        f"filtered_centres AS (SELECT * FROM centres_{iterations} WHERE {IS_MEANINGFUL_TERM})",
        _build_iteration_ctes("final", "filtered_centres"),
        f"clustered AS ({labelled('final')})",
    ]
    return ",\n".join(ctes)


def labelled(step: str, term_filter: str = "true") -> str:
    """Return SQL for the cluster assignments of one k-means step.

    Each cluster is labelled with its highest-weighted term that satisfies `term_filter`.
    """
    return f"""
    SELECT query_id, doc_id, cluster_id, label, label_weight
    FROM assigned_{step} JOIN (
        SELECT query_id, cluster_id, term AS label, total_weight AS label_weight
        FROM centres_{step} WHERE {term_filter}
        QUALIFY {rank("query_id, cluster_id", "round(total_weight, 12) DESC, term")} = 1
    ) USING (query_id, cluster_id)"""


def _build_iteration_ctes(step: str, centroids_cte: str) -> str:
    return f"""
    distances_{step} AS (
        SELECT query_id, doc_id, cluster_id, count(*) AS shared_terms,
            sum((page.weight - centre.weight) * (page.weight - centre.weight)) AS distance
        FROM vectors AS page JOIN {centroids_cte} AS centre USING (query_id, term) GROUP BY ALL),
    assigned_{step} AS MATERIALIZED (
        SELECT * FROM distances_{step} QUALIFY {rank("query_id, doc_id", "round(distance, 15), cluster_id")} = 1),
    centres_{step} AS MATERIALIZED (
        SELECT query_id, cluster_id, term, count(*) AS members_with_term, avg(weight) AS weight,
            sum(weight) AS total_weight
        FROM vectors JOIN assigned_{step} USING (query_id, doc_id) GROUP BY ALL)"""


REPORTED_DISTANCE = "CASE WHEN distance < 1e-15 THEN 0 ELSE distance END AS distance"

WEB_INDEX = f"{WEB_PAGES},{INDEX}"
BATCH_RANKING = f"{WEB_INDEX},\n{BATCH_QUERIES},{RANKING}"
SAVED_RANKING = f"{WEB_INDEX},\n{SAVED_SEARCHES},{RANKING}"
LOGGED_RANKING = f"{WEB_INDEX},{LOGGED_QUERIES},{RANKING}"
