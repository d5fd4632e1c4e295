"""Connect all similar sets in large buckets without materializing every candidate pair.

Members similar to their bucket's hub are already connected, so every missing edge involves an outlier (a member
not similar to the hub). Outliers are compared with the other members in tiles of bounded size, and each tile
emits at most one edge per member. In oversized buckets, sets are compared only if their prefixes share a
shingle (prefix filtering; Xiao et al., 2008). Shingles absent from the hub sort first, so an outlier's prefix
fills up with its own distinctive shingles and generates very few candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    ceil,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    when,
)

from pagesift.llm.batches import lengths_to_offsets
from pagesift.llm.hot_keys import with_group_aggregates
from pagesift.operators.partitioning import task_count
from pagesift.sources.scratch import materialize, row_count

TILE_SIDE = 2_048

# Tiles shrink to the number of members per task, but not below this, since each tile replicates its members' sets.
_MIN_TILE_SIDE = 128
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9
_SHINGLES_PER_CHUNK = 1_024


def min_required_overlap[T: (Column, np.ndarray)](
    size: T, other_size: T, threshold: float
) -> T:
    """Return the number of shingles two sets of these sizes must share to reach the Jaccard `threshold`."""
    return (size + other_size) * (threshold / (1 + threshold)) - _FLOAT_TOLERANCE


def find_remaining_edges(
    hub_pairs: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return `(node, other)` edges that, together with the hub edges, connect every similar pair in a bucket.

    `hub_pairs` has one row per `node` and hub (`other`), with both shingle sets, a `similar` flag, and a `giant`
    flag for oversized buckets. `shingle_sets` has the columns `(node, shingles)`.
    """
    tile_assignments = materialize(
        _assign_tiles(materialize(_build_candidate_groups(hub_pairs, threshold)))
    )

    def compute_edges(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by([("tile", "ascending"), ("asks", "descending")])
        nodes = bundle["node"].to_numpy()
        is_query = bundle["asks"].to_numpy()
        shingles = bundle["shingles"].combine_chunks()
        roots = nodes.copy()
        tile_offsets = lengths_to_offsets(
            np.unique(bundle["tile"].to_numpy(), return_counts=True)[1]
        )
        for start, end in zip(tile_offsets, tile_offsets[1:]):
            query_end = start + np.count_nonzero(is_query[start:end])
            adjacency = _pairwise_jaccard_mask(
                shingles[start:query_end], shingles[query_end:end], threshold
            )
            roots[start:end] = nodes[start + _bipartite_components(adjacency)]
        return pa.table({"node": nodes[nodes != roots], "other": roots[nodes != roots]})

    # Most tiles are tiny, so each task processes them in bundles.
    num_tasks = task_count(shingle_sets.sparkSession)
    num_bundles = max(num_tasks, row_count(tile_assignments) // TILE_SIDE)
    bundled_df = tile_assignments.join(shingle_sets, "node").withColumn(
        "bundle", pmod("tile", lit(num_bundles)).cast("int")
    )
    return (
        bundled_df.repartitionById(num_tasks, "bundle")
        .groupBy("bundle")
        .applyInArrow(compute_edges, "node bigint, other bigint")
    )


def is_oversized_bucket(bucket_size: Column) -> Column:
    """Return whether a bucket would need more than a few tiles."""
    return bucket_size > 2 * TILE_SIDE


def _build_candidate_groups(hub_pairs: DataFrame, threshold: float) -> DataFrame:
    """Return `(place, node, similar, strong)`, where `place` is the blocking key.

    Every similar pair shares a `place` in which at least the smaller set is flagged `strong`.
    """
    shingle_parts = (
        set_op("shingles", "other_shingles")
        for set_op in (array_except, array_intersect)
    )
    size = F.size("shingles")
    is_oversized = col("giant")
    prefix_length = (
        size
        - ceil(min_required_overlap(size, threshold * size, threshold)).cast("int")
        + 1
    )
    prefix = when(
        is_oversized, F.slice(concat(*map(sort_array, shingle_parts)), 1, prefix_length)
    )
    max_strong_rank = (size - min_required_overlap(size, size, threshold)).alias(
        "last_strong"
    )
    return (
        hub_pairs.select(
            "node", "other", "similar", max_strong_rank, prefix.alias("prefix")
        )
        .selectExpr("*", "posexplode_outer(prefix) AS (rank, shingle)")
        .selectExpr(
            "xxhash64(other, shingle) AS place",
            "node",
            "similar",
            "nvl(rank <= last_strong, true) AS strong",
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles, returning `(tile, node, asks)`, where `asks` marks the query side.

    Two members of a `place` share a tile if at least one is `strong` and at least one is an outlier. The tiles
    of a comparison group (`meeting`) get consecutive ids, which distributes them across tasks.
    """
    target_strong_flags = array_distinct(array(lit(True), ~col("strong")))
    queries = members.filter("NOT similar").withColumn(
        "strong", explode(target_strong_flags)
    )
    both_sides_df = queries.selectExpr(
        "xxhash64(place, strong) AS meeting", "node", "true AS asks"
    ).union(members.selectExpr("xxhash64(place, strong)", "node", "false"))
    tile_side = min(
        TILE_SIDE,
        max(_MIN_TILE_SIDE, row_count(members) // task_count(members.sparkSession)),
    )
    return (
        with_group_aggregates(
            both_sides_df,
            "meeting",
            askers=count_if("asks"),
            offers=count_if(~col("asks")),
        )
        .filter("askers > 0 AND offers > 0")
        .withColumns(
            {
                "rows": ceil(col("askers") / tile_side),
                "columns": ceil(col("offers") / tile_side),
            }
        )
        .withColumn("own", expr("pmod(xxhash64(node), if(asks, rows, columns))"))
        .withColumn(
            "across", expr("explode(sequence(0L, if(asks, columns, rows) - 1))")
        )
        .withColumn(
            "number", expr("if(asks, own, across) * columns + if(asks, across, own)")
        )
        .selectExpr("shiftright(meeting, 1) + number AS tile", "node", "asks")
    )


def _pairwise_jaccard_mask(
    queries: pa.Array, candidates: pa.Array, threshold: float
) -> np.ndarray:
    """Return a boolean matrix of similar pairs, accumulating exact overlaps over chunks of shared shingles."""
    sizes = [side.value_lengths().to_numpy() for side in (queries, candidates)]
    shingles = [side.flatten().to_numpy() for side in (queries, candidates)]
    shared = np.intersect1d(*shingles)
    row_indices = [
        np.repeat(np.arange(len(side_sizes)), side_sizes) for side_sizes in sizes
    ]
    col_indices = [
        np.where(np.isin(values, shared), np.searchsorted(shared, values), -1)
        for values in shingles
    ]
    overlaps = np.zeros((len(queries), len(candidates)), np.int32)
    for start in range(0, len(shared), _SHINGLES_PER_CHUNK):
        indicators = [
            np.zeros(
                (len(side_sizes), min(_SHINGLES_PER_CHUNK, len(shared) - start)),
                np.float32,
            )
            for side_sizes in sizes
        ]
        for indicator, rows, cols in zip(indicators, row_indices, col_indices):
            in_chunk = (cols >= start) & (cols < start + _SHINGLES_PER_CHUNK)
            indicator[rows[in_chunk], cols[in_chunk] - start] = 1
        overlaps += (indicators[0] @ indicators[1].T).astype(np.int32)
    return overlaps >= min_required_overlap(sizes[0][:, None], sizes[1], threshold)


def _bipartite_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node (rows first, then columns) with the smallest index in its connected component."""
    num_nodes = sum(adjacency.shape)
    labels = np.arange(num_nodes, dtype=np.min_scalar_type(num_nodes))
    row_labels, col_labels = np.split(labels, [len(adjacency)])
    while True:
        previous_labels = labels.copy()
        np.minimum(
            col_labels,
            np.where(adjacency, row_labels[:, None], num_nodes).min(
                axis=0, initial=num_nodes
            ),
            out=col_labels,
        )
        np.minimum(
            row_labels,
            np.where(adjacency, col_labels, num_nodes).min(axis=1, initial=num_nodes),
            out=row_labels,
        )
        if np.array_equal(labels, previous_labels):
            return labels
