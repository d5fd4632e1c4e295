"""DuckDB reference queries for `pagesift.plans.vocabulary`."""

from pagesift.plans.shared_sql import (
    DATE_PARTS,
    INDEX,
    IS_MEANINGFUL_TERM,
    WEB_INDEX,
    rank,
    build_statement,
)

PAGE_KEYWORDS = build_statement(
    WEB_INDEX,
    select=f"""
    SELECT doc_id, term, weight, {rank("doc_id", "round(weight, 12) DESC, term")} AS rank
    FROM weights WHERE {IS_MEANINGFUL_TERM} QUALIFY rank <= 5""",
)

CATEGORY_LABELS = build_statement(
    WEB_INDEX,
    f"""totals AS (
        SELECT coalesce(category, '') AS category, term, sum(weight) AS total_weight, count(*) AS page_count
        FROM weights JOIN corpus USING (doc_id) WHERE {IS_MEANINGFUL_TERM} GROUP BY ALL)""",
    select=f"SELECT *, {rank('category', 'round(total_weight, 9) DESC, term')} AS rank FROM totals QUALIFY rank <= 10",
)

TERM_TRENDS = build_statement(
    f"corpus AS (SELECT *, {DATE_PARTS} FROM web_pages WHERE year IS NOT NULL AND month BETWEEN 1 AND 12)",
    INDEX,
    "months AS (SELECT year, month, count(*) AS month_pages FROM corpus GROUP BY ALL)",
    f"""lifts AS (
        SELECT year, month, term, count(*) AS page_count,
            (count(*) / month_pages) / (df / (SELECT count(*) FROM corpus)) AS lift
        FROM counts JOIN corpus USING (doc_id) JOIN months USING (year, month) JOIN vocabulary USING (term)
        WHERE {IS_MEANINGFUL_TERM} GROUP BY year, month, term, month_pages, df)""",
    "trends AS (SELECT *, page_count * log10(lift) AS trend FROM lifts WHERE lift > 1)",
    select=f"SELECT *, {rank('year, month', 'round(trend, 9) DESC, term')} AS rank FROM trends QUALIFY rank <= 20",
)

RELATED_TERMS = build_statement(
    WEB_INDEX,
    f"meaningful AS (SELECT * FROM tokens WHERE {IS_MEANINGFUL_TERM})",
    "reach AS (SELECT doc_id, position + unnest([-3, -2, -1, 1, 2, 3]) AS position, term FROM meaningful)",
    """pairs AS (
        SELECT reach.term, meaningful.term AS related_term, count(*) AS pair_count
        FROM reach JOIN meaningful USING (doc_id, position) WHERE reach.term <> meaningful.term GROUP BY ALL)""",
    """associated AS (
        SELECT *, log10(pair_count * sum(pair_count) OVER ()
            / (sum(pair_count) OVER (PARTITION BY term) * sum(pair_count) OVER (PARTITION BY related_term))) AS pmi
        FROM pairs)""",
    select=f"""
    SELECT *, {rank("term", "round(pmi, 9) DESC, related_term")} AS rank
    FROM associated WHERE pair_count >= 5 AND pmi > 0 QUALIFY rank <= 5""",
)
