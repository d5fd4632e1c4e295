"""DuckDB statements for `pagesift.plans.cluster_steps`."""

from pagesift.plans.shared_sql import (
    ALL_HITS,
    BATCH_RANKING,
    REPORTED_DISTANCE,
    build_kmeans_ctes,
    labelled,
    build_statement,
)

_FIRST_ITERATION = ",".join([BATCH_RANKING, ALL_HITS, build_kmeans_ctes(1)])

CLUSTER_COUNT = build_statement(
    BATCH_RANKING,
    select="""
    SELECT query_id, count(doc_id) AS hit_count, greatest(4, count(doc_id) // 25) AS k
    FROM queries LEFT JOIN scores USING (query_id) GROUP BY query_id""",
)

SEED_SAMPLE = build_statement(_FIRST_ITERATION, select="SELECT * FROM seeds")

HIT_VECTORS = build_statement(_FIRST_ITERATION, select="SELECT * FROM vectors")

SEED_CENTRES = build_statement(_FIRST_ITERATION, select="SELECT * FROM centres_0")

CENTRE_DISTANCES = build_statement(
    _FIRST_ITERATION,
    "nearest AS (SELECT query_id, doc_id, cluster_id AS nearest_id FROM assigned_1)",
    select=f"""
    SELECT query_id, doc_id, cluster_id, shared_terms, {REPORTED_DISTANCE}, cluster_id = nearest_id AS is_nearest
    FROM distances_1 JOIN nearest USING (query_id, doc_id)""",
)

NEAREST_CENTRE = build_statement(
    _FIRST_ITERATION,
    select=f"SELECT query_id, doc_id, cluster_id, {REPORTED_DISTANCE} FROM assigned_1",
)

MEMBER_VECTORS = build_statement(
    _FIRST_ITERATION,
    select="SELECT query_id, doc_id, cluster_id, term, weight FROM vectors JOIN assigned_1 USING (query_id, doc_id)",
)

CLUSTER_TERM_WEIGHTS = build_statement(
    _FIRST_ITERATION,
    select="SELECT query_id, cluster_id, term, total_weight FROM centres_1",
)

DOCUMENT_LABELS = build_statement(_FIRST_ITERATION, select=labelled("1"))

CENTRE_UPDATE = build_statement(
    _FIRST_ITERATION,
    select="""
    SELECT query_id, cluster_id, term, centres_1.weight, centres_0.weight AS seed_weight
    FROM centres_1 LEFT JOIN centres_0 USING (query_id, cluster_id, term)""",
)

KMEANS_STEP = build_statement(
    _FIRST_ITERATION,
    select="SELECT query_id, cluster_id, term, members_with_term, weight FROM centres_1",
)
