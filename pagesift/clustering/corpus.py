"""Cluster the entire page store with resumable checkpoints, and assign new pages to the saved clusters."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnan,
    lit,
    posexplode,
    xxhash64,
)

from pagesift.clustering import steps
from pagesift.clustering.arithmetic import UNASSIGNED, nearest, sum_terms_by_cluster
from pagesift.functions.ordering import centroid_sort_order
from pagesift.functions.text import is_meaningful
from pagesift.operators import dense
from pagesift.operators.blocks import BlockMatrix, Columns
from pagesift.operators.indexing import Index, Vocabulary, page_cells
from pagesift.operators.ranks import first_per_group
from pagesift.operators.sparse import SparseRows
from pagesift.sources.journal import Journal, publish_table
from pagesift.sources.scratch import materialize, row_count


def _as_single_query(df: DataFrame) -> DataFrame:
    """Add a constant `query_id` so the per-query functions in `steps` treat the corpus as one hit list."""
    return df.withColumn("query_id", lit(0).cast("long"))


class CorpusClusters:
    """The clustering model saved at `path` by `fit_corpus_clusters`.

    It has one row per non-noise term, with the term's statistics and its weight in each final centroid,
    so a single lookup gives both the TF-IDF weights and the centroid distances of a new page.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._terms = Vocabulary(
            materialize(Journal(spark, f"{path}/model").read("centres"))
        )

    def place(self, pages: DataFrame) -> DataFrame:
        """Assign pages to their nearest centroid without updating the model.

        Returns `(doc_id, cluster_id, distance)` for the pages that share a term with a centroid.
        """
        distances = (
            self._terms.weigh(page_cells(pages))
            .select("doc_id", "weight", inline("centres"))
            .groupBy("doc_id", "cluster_id")
            .agg(steps.squared_distance_agg("weight", "centre_weight"))
        )
        nearest_centroids = first_per_group(
            distances, ["doc_id"], centroid_sort_order()
        )
        return nearest_centroids.select(
            "doc_id", "cluster_id", steps.denoised_distance()
        )


def fit_corpus_clusters(
    index: Index, path: str, k: int = 10, iterations: int = 10, seed: int = 42
) -> DataFrame:
    """Cluster all non-empty pages, save the model, and return `(doc_id, cluster_id, label)`.

    Centroids are checkpointed after every iteration and tagged with a fingerprint of the term counts
    and parameters. A rerun on the same input resumes from the latest checkpoint.
    """
    spark = index.cells.sparkSession
    checksum = bit_xor(
        xxhash64("doc_id", "term", "tf", lit([index.page_count, k, seed]))
    )
    cell_count, fingerprint = index.cells.agg(
        count("*"), F.hex(coalesce(checksum, lit(0)))
    ).first()
    matrix = BlockMatrix.of_cells(
        index.weights, cell_count, row_count(index.vocabulary.terms)
    )
    cluster_ids = sorted(
        row.doc_id
        for row in index.norms.orderBy(steps.seeded_sort_key(seed), "doc_id").take(k)
    )

    checkpoint_journal = Journal(spark, f"{path}/iterations")
    checkpoints = [
        entry for entry in checkpoint_journal.history() if entry.label == fingerprint
    ][:iterations]
    centroids = (
        spark.read.parquet(checkpoints[-1].path)
        if checkpoints
        else _init_centroids(index.weights, cluster_ids)
    )
    for _ in range(len(checkpoints), iterations):
        centroids = publish_table(
            _update_centroids(matrix, centroids, len(cluster_ids)),
            checkpoint_journal.path,
            fingerprint,
        )

    centroids = materialize(centroids.filter(is_meaningful("term")))
    id_array = lit(cluster_ids).cast("array<bigint>")
    assignment = _assign_clusters(matrix, centroids, len(cluster_ids)).withColumn(
        "cluster_id", id_array[col("cluster")]
    )
    totals = _cluster_totals(matrix, centroids, len(cluster_ids)).withColumn(
        "cluster_id", id_array[col("cluster")]
    )
    labelled = steps.label_clusters(
        _as_single_query(assignment), _as_single_query(totals)
    )
    entries = arrays_zip(
        id_array.alias("cluster_id"), col("vector").alias("centre_weight")
    )
    by_term = centroids.select(
        "term",
        F.filter(entries, lambda entry: ~isnan(entry.centre_weight)).alias("centres"),
    )
    model_journal = Journal(spark, f"{path}/model")
    model_journal.commit(
        {
            "centres": index.vocabulary.terms.join(by_term, "term"),
            "assignment": labelled.select("doc_id", "cluster_id", "label"),
        }
    )
    return model_journal.read("assignment")


def _centroid_vector_agg(weight_expr: Callable[[int], str], k: int) -> Column:
    """Build the per-term `vector` used during training: one weight per centroid, NaN where the term is missing."""
    elements_sql = ", ".join(
        f"coalesce({weight_expr(cluster)}, double('NaN'))" for cluster in range(k)
    )
    return expr(f"array({elements_sql})").cast("array<double>").alias("vector")


def _init_centroids(weights: DataFrame, seed_ids: list[int]) -> DataFrame:
    vector = _centroid_vector_agg(
        lambda cluster: f"max(weight) FILTER (WHERE doc_id = {seed_ids[cluster]})",
        len(seed_ids),
    )
    return weights.filter(col("doc_id").isin(seed_ids)).groupBy("term").agg(vector)


def _nearest_cluster_ids(
    rows: SparseRows, centroid_table: pa.Table, k: int
) -> np.ndarray:
    return nearest(
        rows,
        enumerate(dense.term_matrix(rows, centroid_table, k, missing=np.nan).T.copy()),
    )[0]


def _assign_clusters(matrix: BlockMatrix, centroids: DataFrame, k: int) -> DataFrame:
    def assign(rows: SparseRows, centroid_table: pa.Table) -> Columns:
        assignments = _nearest_cluster_ids(rows, centroid_table, k)
        return {
            "doc_id": rows.row_ids[assignments != UNASSIGNED],
            "cluster": assignments[assignments != UNASSIGNED],
        }

    return matrix.apply(centroids, assign, "doc_id bigint, cluster bigint")


def _partial_cluster_sums(
    matrix: BlockMatrix, centroids: DataFrame, k: int
) -> DataFrame:
    """Compute partial aggregates per term: `k` cluster weight sums followed by `k` member counts.

    Every block receives all centroids, so it can assign and aggregate its pages in a single pass.
    """

    def assign_and_sum(rows: SparseRows, centroid_table: pa.Table) -> np.ndarray:
        sums = np.zeros((2 * k, len(rows.terms)))
        for cluster, totals, member_counts in sum_terms_by_cluster(
            rows, _nearest_cluster_ids(rows, centroid_table, k)
        ):
            sums[cluster], sums[k + cluster] = np.nan_to_num(totals), member_counts
        return sums.T

    return matrix.partial_sums(centroids, assign_and_sum, 2 * k)


def _cluster_totals(matrix: BlockMatrix, centroids: DataFrame, k: int) -> DataFrame:
    """Return `total_weight` per `cluster` for each term in its members. Pre-aggregation avoids shuffling cells."""
    weights = posexplode(F.slice("vector", 1, k)).alias("cluster", "weight")
    partials = (
        _partial_cluster_sums(matrix, centroids, k)
        .select("*", weights)
        .filter(f"vector[{k} + cluster] > 0")
    )
    return partials.groupBy("cluster", "term").agg(
        F.sum("weight").alias("total_weight")
    )


def _update_centroids(matrix: BlockMatrix, centroids: DataFrame, k: int) -> DataFrame:
    means = _centroid_vector_agg(
        lambda cluster: f"try_divide(sum(vector[{cluster}]), sum(vector[{k + cluster}]))",
        k,
    )
    return _partial_cluster_sums(matrix, centroids, k).groupBy("term").agg(means)
