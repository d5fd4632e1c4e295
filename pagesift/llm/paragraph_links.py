"""Build edges between paragraphs that share a MinHash band and pass an exact Jaccard check on their shingles.

Every pair that shares a band and meets the similarity threshold ends up in the same connected component, but
large buckets are never self-joined. Their members are compared with a single hub member instead, and the
`crowds` module finds the edges that this misses.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, count, explode, size, struct

from pagesift.llm.crowds import (
    is_oversized_bucket,
    min_required_overlap,
    find_remaining_edges,
)
from pagesift.llm.hot_keys import skew_join, with_group_aggregates
from pagesift.llm.minhash import ParagraphDedupRules
from pagesift.sources.scratch import select_materialized, materialize, scratch_step

_EDGE_COLUMNS = ("node", "other")


def find_paragraph_collisions(paragraphs: DataFrame) -> DataFrame:
    """Return materialized `(bucket, node, size)` rows for LSH buckets with more than one node.

    `paragraphs` must have one row per `node`, with its `bands`.
    """
    banded = paragraphs.select("node", explode("bands").alias("bucket"))
    return materialize(
        with_group_aggregates(banded, "bucket", size=count("*")).filter("size > 1")
    )


def find_similar_paragraphs(
    collisions: DataFrame, shingle_sets: DataFrame, rules: ParagraphDedupRules
) -> DataFrame:
    """Return materialized `(node, other)` edges that connect verified near-duplicate paragraphs.

    `collisions` is the output of `find_paragraph_collisions`, and `shingle_sets` holds the materialized
    `(node, shingles)` rows for those paragraphs.
    """
    other_sets = select_materialized(
        shingle_sets, other="node", other_shingles="shingles"
    )
    with scratch_step(shingle_sets.sparkSession) as materialize_result:
        small_buckets, large_buckets = (
            collisions.filter(f"size {op} {rules.max_bucket}") for op in ("<=", ">")
        )
        pairs = small_buckets.join(
            small_buckets.selectExpr("bucket", "node AS other"), "bucket"
        ).filter("node > other")
        candidates = (
            pairs.select(*_EDGE_COLUMNS)
            .distinct()
            .join(shingle_sets, "node")
            .join(other_sets, "other")
        )
        edges = candidates.filter(_meets_jaccard_threshold(rules)).select(
            *_EDGE_COLUMNS
        )
        if large_buckets.isEmpty():
            return materialize_result(edges)
        hub_pairs = skew_join(
            _pair_with_bucket_hub(large_buckets).join(shingle_sets, "node"),
            other_sets,
            "other",
        )
        hub_pairs = materialize(
            hub_pairs.withColumn("similar", _meets_jaccard_threshold(rules))
        )
        hub_edges = hub_pairs.filter("similar").select(*_EDGE_COLUMNS)
        return materialize_result(
            edges.union(hub_edges).union(
                find_remaining_edges(hub_pairs, shingle_sets, rules.similarity)
            )
        )


def _meets_jaccard_threshold(rules: ParagraphDedupRules) -> Column:
    overlap = size(array_intersect("shingles", "other_shingles"))
    return overlap >= min_required_overlap(
        size("shingles"), size("other_shingles"), rules.similarity
    )


def _pair_with_bucket_hub(large_buckets: DataFrame) -> DataFrame:
    """Pair each bucket member with its hub: the member with the largest total bucket size, likely the original."""
    weighted = materialize(
        large_buckets.withColumn(
            "centrality", F.sum("size").over(Window.partitionBy("node"))
        )
    )
    hub_pairs = with_group_aggregates(
        weighted, "bucket", hub=F.max(struct("centrality", "node"))
    ).filter("node != hub.node")
    return hub_pairs.select(
        "node",
        col("hub.node").alias("other"),
        is_oversized_bucket(col("size")).alias("giant"),
    ).distinct()
