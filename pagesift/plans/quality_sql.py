"""DuckDB statements for `pagesift.plans.quality`."""

from pagesift.plans.shared_sql import (
    ALL_HITS,
    BATCH_RANKING,
    build_kmeans_ctes,
    rank,
    build_statement,
)

GAINS = """
gains AS (
    SELECT query_id, doc_id, avg(grade) AS gain
    FROM relevance_grades SEMI JOIN search_queries USING (query_id) SEMI JOIN web_pages USING (doc_id)
    WHERE grade BETWEEN 0 AND 3 GROUP BY ALL)"""

SCORER_AGREEMENT = build_statement(
    BATCH_RANKING,
    """compared AS (
        SELECT query_id, count(*) AS hit_count, bool_or(rank = 1 AND additive_rank = 1) AS same_best,
            (count(*) FILTER (rank <= 10 AND additive_rank <= 10))::INTEGER AS top10_overlap,
            sum((rank - additive_rank)::BIGINT * (rank - additive_rank))::DECIMAL(38, 0) AS rank_shift
        FROM ranked GROUP BY query_id)""",
    select="""
    SELECT *, 1 - 6 * rank_shift / nullif(hit_count * (hit_count * hit_count - 1), 0) AS spearman FROM compared""",
)

RANKING_QUALITY = build_statement(
    BATCH_RANKING,
    GAINS,
    f"""ideals AS (
        SELECT query_id, unnest(['cosine', 'additive']) AS scorer, sum(gain / log2(place + 1)) AS ideal
        FROM (SELECT *, {rank("query_id", "gain DESC")} AS place FROM gains) WHERE place <= 10 GROUP BY query_id)""",
    """first_pages AS (
        SELECT query_id, 'cosine' AS scorer, doc_id, rank FROM ranked WHERE rank <= 10
        UNION ALL SELECT query_id, 'additive', doc_id, additive_rank FROM ranked WHERE additive_rank <= 10)""",
    select="""
    SELECT query_id, scorer, count(*) FILTER (gain >= 2) / 10 AS precision_at_10,
        coalesce(1 / min(rank) FILTER (gain >= 2), 0) AS reciprocal_rank,
        coalesce(sum(gain / log2(rank + 1)), 0) / nullif(ideal, 0) AS ndcg_at_10
    FROM ideals LEFT JOIN first_pages USING (query_id, scorer) LEFT JOIN gains USING (query_id, doc_id)
    GROUP BY query_id, scorer, ideal""",
)

CLUSTER_PURITY = build_statement(
    BATCH_RANKING,
    ALL_HITS,
    build_kmeans_ctes(3),
    """judged AS (
        SELECT query_id, cluster_id, count(*) OVER (PARTITION BY query_id, cluster_id, category) AS in_cluster,
            count(*) OVER (PARTITION BY query_id, category) AS in_query
        FROM clustered JOIN corpus USING (doc_id) WHERE category <> '')""",
    """per_cluster AS (
        SELECT query_id, count(*) AS size, max(in_cluster) AS agreeing, max(in_query) AS commonest
        FROM judged GROUP BY query_id, cluster_id)""",
    select="""
    SELECT query_id, sum(size)::BIGINT AS judged_hits, count(*) AS cluster_count,
        sum(agreeing) / sum(size) AS purity, max(commonest) / sum(size) AS baseline
    FROM per_cluster GROUP BY query_id""",
)
