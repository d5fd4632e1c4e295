"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, coalesce, count, greatest, least

from pagesift.operators.joins import balanced_join
from pagesift.sources.scratch import (
    is_broadcastable,
    materialize,
    release,
    scratch_step,
)

type _Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for undirected `(node, other)` edges, where `root` is the component's minimum node.

    Roots have no row of their own. The number of iterations is logarithmic in the component size rather
    than proportional to its diameter, and a node's neighbours are never collected in one place.
    """
    edges = materialize(_canonicalize_edges(raw_edges))
    while not _is_star_forest(edges):
        # Minimum neighbours never outnumber the edges, so for a small graph they can be broadcast without a size check.
        join_fn = _broadcast_join if is_broadcastable(edges) else balanced_join
        with scratch_step(edges.sparkSession) as persist:
            previous, edges = edges, persist(
                _small_star(_large_star(edges, join_fn), join_fn)
            )
        release(previous)
    return edges.withColumnRenamed("other", "root")


def _canonicalize_edges(raw_edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from the higher node to the lower, and deduplicate."""
    endpoints = [
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    ]
    return raw_edges.filter("node != other").select(endpoints).distinct()


def _broadcast_join(
    edges: DataFrame, lowest: DataFrame, on: str, how: str
) -> DataFrame:
    return edges.join(broadcast(lowest), on, how)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame, join_fn: _Join) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint."""
    lowest = _min_neighbours(edges).withColumnRenamed("node", "other")
    joined = join_fn(edges, lowest, "other", "left")
    return joined.select("node", coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame, join_fn: _Join) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    joined = join_fn(edges, _min_neighbours(edges), "node", "inner")
    return _canonicalize_edges(
        joined.selectExpr("explode(array(node, other)) AS node", "lowest AS other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("points").alias("points")
    )
    return degrees.filter("points AND degree > 1").isEmpty()
