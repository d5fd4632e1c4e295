"""Distributed k-means for hit lists of any size. Each iteration scans the page blocks once without reshuffling them.

The number of centroids grows with the hit count, so they are hash-partitioned into lanes (batches) that are
streamed to each block. A block tracks only the nearest centroid so far for each page, then computes partial
sums that are merged into the updated centroids. Page-centroid pairs and hit cells are never exploded into rows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_distinct,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from pagesift.clustering import steps
from pagesift.clustering.inverted import (
    Centres,
    find_nearest_centroids,
    iter_shared_term_distances,
    sum_member_weights,
)
from pagesift.clustering.options import KMeansOptions
from pagesift.clustering.steps import CLUSTER_KEY, HIT_KEY
from pagesift.functions.text import is_meaningful
from pagesift.operators.blocks import Columns, GroupedBlocks, LaneTask, pack_blocks
from pagesift.operators.joins import balanced_join
from pagesift.operators.sparse import SparseRows
from pagesift.settings import rows_per_task
from pagesift.sources.scratch import (
    select_materialized,
    materialize,
    release,
    scratch_step,
)

CENTRES_PER_LANE = 256


def compute_list_sizes(
    hits: DataFrame, pages: DataFrame, options: KMeansOptions
) -> DataFrame:
    """Return each query's `k`, `cells` and the number of `blocks` needed to bound block size and spread the compute."""
    hit_count = count_distinct("doc_id")
    k = least(options.cluster_count(hit_count), hit_count)
    num_blocks = ceil(
        greatest(
            F.sum("cells") / rows_per_task(hits.sparkSession), k / CENTRES_PER_LANE
        )
    )
    by_query = balanced_join(pages.select("doc_id", "cells"), hits, "doc_id").groupBy(
        "query_id"
    )
    return materialize(
        by_query.agg(
            k.alias("k"), F.sum("cells").alias("cells"), num_blocks.alias("blocks")
        )
    )


class IterationOutput(NamedTuple):
    """Materialized output of one iteration: a row per assigned hit, and a partial sum per block, cluster and term."""

    table: DataFrame

    def assignment(self) -> DataFrame:
        """Return `cluster_id` and `distance` for every hit that shares a term with a centroid."""
        return self.table.filter("doc_id IS NOT NULL").select(
            *HIT_KEY, "cluster_id", "distance"
        )

    def totals(self) -> DataFrame:
        """Return `members_with_term` and `total_weight` per cluster and term."""
        sums = (
            F.sum(name).alias(name) for name in ("members_with_term", "total_weight")
        )
        return (
            self.table.filter("term IS NOT NULL")
            .groupBy(*CLUSTER_KEY, "term")
            .agg(*sums)
        )

    def centres(self) -> DataFrame:
        """Return the updated centroids."""
        return steps.centroids_from_totals(self.totals())


class HitBlocks:
    """Blocks of packed pages for many hit lists, storing each hit once. `sizes` gives each query's `k` and `blocks`."""

    def __init__(self, hits: DataFrame, pages: DataFrame, sizes: DataFrame):
        self._sizes = materialize(sizes)
        num_blocks = self._sizes.agg(F.sum("blocks")).first()[0] or 0
        sized_hits = balanced_join(
            hits.select(*HIT_KEY),
            select_materialized(self._sizes, "query_id", "blocks"),
            "query_id",
        )
        blocks = pack_blocks(
            balanced_join(pages, sized_hits, "doc_id"), col("blocks"), ("query_id",)
        )
        self.matrix = GroupedBlocks.placed(blocks, num_blocks, ("query_id",))

    def step(self, centres: DataFrame) -> IterationOutput:
        """Assign every hit to the nearest centroid of its query, and sum the member weights per cluster."""
        with scratch_step(centres.sparkSession) as persist:
            return IterationOutput(
                persist(self._stream(centres, _assign_and_sum, _STEP_SCHEMA))
            )

    def distances(self, centres: DataFrame) -> DataFrame:
        """Return `shared_terms` and `distance` for every page-centroid pair that shares a term, for inspection."""
        return self._stream(
            centres,
            _compute_block_distances,
            "doc_id bigint, cluster_id bigint, shared_terms bigint, distance double",
        )

    def _stream(self, centres: DataFrame, task: LaneTask, schema: str) -> DataFrame:
        lane = pmod(xxhash64("cluster_id"), ceil(col("k") / CENTRES_PER_LANE)).alias(
            "lane"
        )
        by_term = balanced_join(centres, self._sizes, "query_id").groupBy(
            "query_id", "term", lane
        )
        postings = by_term.agg(
            collect_list(struct("cluster_id", "weight")).alias("centres")
        )
        return self.matrix.stream(postings, task, schema)


_STEP_SCHEMA = "doc_id bigint, cluster_id bigint, distance double, term string, members_with_term bigint, total_weight double"


def _assign_and_sum(rows: SparseRows, lanes: Iterator[pa.Table]) -> Iterator[Columns]:
    nearest = find_nearest_centroids(rows, map(_centroids_from_lane, lanes))
    yield {
        "doc_id": rows.row_ids[nearest.pages],
        "cluster_id": nearest.cluster_ids,
        "distance": nearest.distances,
    }
    totals, member_counts = sum_member_weights(rows, nearest.pages, nearest.cluster_ids)
    yield {
        "cluster_id": totals.ids[totals.numbers],
        "term": rows.terms.take(totals.columns),
        "members_with_term": member_counts,
        "total_weight": totals.weights,
    }


def _compute_block_distances(
    rows: SparseRows, lanes: Iterator[pa.Table]
) -> Iterator[Columns]:
    for lane in lanes:
        for pairs in iter_shared_term_distances(rows, _centroids_from_lane(lane)):
            yield {
                "doc_id": rows.row_ids[pairs.pages],
                "cluster_id": pairs.cluster_ids,
                "shared_terms": pairs.shared_terms,
                "distance": pairs.distances,
            }


def _centroids_from_lane(lane: pa.Table) -> Centres:
    postings = lane["centres"].combine_chunks()
    cluster_ids, weights = postings.flatten().flatten()
    columns = np.repeat(
        lane["column"].to_numpy(), pc.list_value_length(postings).to_numpy()
    )
    return Centres.of(columns, cluster_ids.to_numpy(), weights.to_numpy())


def cluster_large_lists(
    hits: DataFrame, blocks: HitBlocks, centres: DataFrame, options: KMeansOptions
) -> DataFrame:
    """Cluster hit lists across tasks, starting from the initial `centres`. Unassigned hits get a null `cluster_id`."""
    step = None
    reassignments = hits.select("query_id", lit(1).alias("iteration"))
    for iteration in range(1, options.iterations + 1):
        previous_step, step = step, blocks.step(centres)
        centres = step.centres()
        if previous_step is None:
            continue
        if options.report_convergence:
            changed_queries = materialize(
                _find_reassigned_queries(previous_step.assignment(), step.assignment())
            )
            if changed_queries.isEmpty():
                break
            reassignments = reassignments.unionByName(
                changed_queries.withColumn("iteration", lit(iteration))
            )
        release(previous_step.table)

    final_step = blocks.step(centres.filter(is_meaningful("term")))
    labelled = steps.label_clusters(
        final_step.assignment(), final_step.totals(), options.clean_labels
    )
    clustered = hits.join(labelled, HIT_KEY, "left")
    if not options.report_convergence:
        return clustered
    return balanced_join(
        clustered, _summarize_convergence(reassignments, options.iterations), "query_id"
    )


def _find_reassigned_queries(previous: DataFrame, current: DataFrame) -> DataFrame:
    joined = previous.selectExpr(*HIT_KEY, "cluster_id AS was").join(
        current, HIT_KEY, "full"
    )
    return joined.filter("NOT was <=> cluster_id").select("query_id").distinct()


def _summarize_convergence(reassignments: DataFrame, limit: int) -> DataFrame:
    """Return `iterations_run` and `converged` per query.

    A converged query never changes again, so its last reassignment determines when it could have stopped.
    """
    last_reassignment = F.max("iteration")
    return reassignments.groupBy("query_id").agg(
        least(last_reassignment + 1, lit(limit)).alias("iterations_run"),
        (last_reassignment < limit).alias("converged"),
    )
