"""Sparse k-means steps implemented as joins and aggregations, each keyed by `query_id`.

vectors      (query_id, doc_id, term, weight)
centroids    (query_id, cluster_id, term, weight); `cluster_id` is the seed page's `doc_id`
assignment   (query_id, doc_id, cluster_id, ...)
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, concat_ws, count, lit, md5, when

from pagesift.clustering.options import DEFAULT_OPTIONS, KMeansOptions
from pagesift.functions.ordering import highest, centroid_sort_order
from pagesift.functions.text import is_meaningful
from pagesift.operators.coded_pages import EncodedPages, Weights
from pagesift.operators.joins import balanced_join, prepare_lookup_side, selective_join
from pagesift.operators.ranks import rank_rows, top_n_per_group
from pagesift.sources.scratch import materialize

HIT_KEY = ["query_id", "doc_id"]
CLUSTER_KEY = ["query_id", "cluster_id"]


def join_hit_vectors(hits: DataFrame, weights: Weights) -> DataFrame:
    """Join each hit to its page's full term vector, including terms that are not in the query."""
    if isinstance(weights, EncodedPages):
        return weights.vectors(hits)
    return selective_join(weights.select("doc_id", "term", "weight"), hits, "doc_id")


def compute_cluster_counts(
    hits: DataFrame, options: KMeansOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return `(query_id, hit_count, k)` for every query that has hits."""
    hit_counts = hits.groupBy("query_id").agg(count("*").alias("hit_count"))
    return hit_counts.withColumn("k", options.cluster_count(col("hit_count")))


def seeded_sort_key(seed: int) -> Column:
    """Return a deterministic pseudo-random sort key derived from `seed` and `doc_id`."""
    return md5(concat_ws(":", lit(seed), "doc_id"))


def sample_seeds(
    hits: DataFrame, options: KMeansOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Sample up to `k` hits per query without replacement, as `(query_id, doc_id, seed_order)`."""
    sort_order = [seeded_sort_key(options.seed).asc(), asc("doc_id")]
    if options.k is not None:
        sampled_hits = top_n_per_group(hits, ["query_id"], sort_order, options.k)
    else:
        hits = materialize(hits)
        ranked_hits = rank_rows(hits, ["query_id"], sort_order).select(*HIT_KEY, "rank")
        sampled_hits = balanced_join(
            ranked_hits, compute_cluster_counts(hits, options), "query_id"
        ).filter("rank <= k")
    return sampled_hits.select(*HIT_KEY, col("rank").alias("seed_order"))


def init_centroids(seeds: DataFrame, weights: Weights) -> DataFrame:
    """Initialize centroids from the seed pages' vectors. `seeds` can be any table with `(query_id, doc_id)`."""
    vectors = join_hit_vectors(seeds.select(*HIT_KEY), weights)
    return vectors.select(
        "query_id", col("doc_id").alias("cluster_id"), "term", "weight"
    )


def compute_centroid_distances(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute `shared_terms` and the squared distance over them for each page-centroid pair that shares a term."""
    pairs = balanced_join(
        vectors.withColumnRenamed("weight", "page_weight"),
        centroids,
        ["query_id", "term"],
    )
    return pairs.groupBy(*HIT_KEY, "cluster_id").agg(
        count("*").alias("shared_terms"), squared_distance_agg("page_weight", "weight")
    )


def squared_distance_agg(page_weight_col: str, centroid_weight_col: str) -> Column:
    """Sum squared weight differences as `distance`. Expects one row per term shared by the page and centroid."""
    diff = col(page_weight_col) - col(centroid_weight_col)
    return F.sum(diff * diff).alias("distance")


def denoised_distance() -> Column:
    """Return `distance`, replacing values small enough to be floating-point error with 0."""
    return (
        when(col("distance") < 1e-15, 0.0).otherwise(col("distance")).alias("distance")
    )


def flag_nearest_centroid(distances: DataFrame) -> DataFrame:
    """Add an `is_nearest` column that is true for exactly one centroid per hit."""
    ranked = rank_rows(distances, HIT_KEY, centroid_sort_order())
    return ranked.withColumn("is_nearest", col("rank") == 1).drop("rank")


def join_member_vectors(vectors: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return the term vectors of the assigned pages with their `cluster_id`."""
    return vectors.join(
        prepare_lookup_side(assignment).select(*HIT_KEY, "cluster_id"), HIT_KEY
    )


def sum_term_weights(members: DataFrame) -> DataFrame:
    """Aggregate `members_with_term` and `total_weight` by cluster and term."""
    return members.groupBy(*CLUSTER_KEY, "term").agg(
        count("*").alias("members_with_term"), F.sum("weight").alias("total_weight")
    )


def centroids_from_totals(totals: DataFrame) -> DataFrame:
    """Compute centroids from term totals, averaging each term's `weight` over the members that contain it."""
    return totals.withColumn(
        "weight", col("total_weight") / col("members_with_term")
    ).drop("total_weight")


def select_top_terms(totals: DataFrame, limit: int, meaningful_only: bool) -> DataFrame:
    """Return each cluster's top `limit` terms by `total_weight`, with their `rank`."""
    candidates = totals.filter(is_meaningful("term")) if meaningful_only else totals
    return top_n_per_group(
        candidates, CLUSTER_KEY, highest("total_weight", then="term"), limit
    )


def label_members(
    vectors: DataFrame, assignment: DataFrame, clean_labels: bool = False
) -> DataFrame:
    """Return each assigned page with its cluster's highest-weighted term as `label`, plus its `label_weight`."""
    assignment = materialize(assignment)
    return label_clusters(
        assignment,
        sum_term_weights(join_member_vectors(vectors, assignment)),
        clean_labels,
    )


def label_clusters(
    assignment: DataFrame, totals: DataFrame, clean_labels: bool = False
) -> DataFrame:
    """Like `label_members`, but using precomputed term totals."""
    top_terms = select_top_terms(totals, 1, clean_labels)
    labels = top_terms.selectExpr(
        *CLUSTER_KEY, "term AS label", "total_weight AS label_weight"
    )
    return balanced_join(assignment, labels, CLUSTER_KEY).select(
        *HIT_KEY, "cluster_id", "label", "label_weight"
    )
