"""Block matrix iterations: term vectors are shuffled once per partition, and matrix entries are not shuffled."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pagesift.clustering import corpus
from pagesift.models.topic_clusters import (
    fit_topic_clusters,
    run_kmeans_iteration,
    init_centre_sums,
)
from pagesift.operators import blocks, dense
from pagesift.operators.indexing import index_pages
from pagesift.settings import BROADCAST_BYTES, ROWS_PER_TASK
from pagesift.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.conditions import session_settings
from tests.scans import planned_shuffles, count_shuffled_rows, stored_frames

WORD_COUNT = 20


@pytest.fixture(scope="module")
def shelves(spark):
    return spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def index(spark, shelves):
    """Index synthetic pages that each contain half of the vocabulary."""
    rng = random.Random(5)
    bodies = [
        " ".join(f"w{term_id}" for term_id in rng.sample(range(WORD_COUNT), 10))
        for _ in range(100 * shelves)
    ]
    return index_pages(
        spark.createDataFrame(pa.table({"doc_id": range(len(bodies)), "body": bodies}))
    )


@pytest.fixture(scope="module")
def matrix(spark, index):
    """Build a block matrix with ten blocks per partition."""
    with session_settings(spark, {ROWS_PER_TASK: "100"}):
        return blocks.BlockMatrix.of_index(index)


@pytest.fixture(scope="module")
def model(index):
    return materialize(
        index.vocabulary.terms.selectExpr("term", "array(idf / 10, 1 / df) AS vector")
    )


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {BROADCAST_BYTES: "-1"}):
        yield


def test_large_model_broadcasts_frequent_terms_and_shuffles_the_rest(spark):
    cells = spark.range(2_000).selectExpr(
        "id AS doc_id", "explode(array('all', 'w' || id)) AS term", "1D AS weight"
    )
    term_vectors = materialize(
        cells.groupBy("term")
        .max("doc_id")
        .selectExpr("term", "array(`max(doc_id)` + 1D) AS vector")
    )

    def scale_by_doc_frequency(block, model_entries):
        return (
            dense.term_matrix(block, model_entries, 1)
            * block.column_sums(block.values)[:, None]
        )

    with session_settings(spark, {BROADCAST_BYTES: "1k"}):
        partial_sums = blocks.BlockMatrix.of_cells(cells, 4_000).partial_sums(
            term_vectors, scale_by_doc_frequency, 1
        )
        sums = {
            term: total
            for term, (total,) in dense.sum_by_term(partial_sums, 1).collect()
        }
        assert count_shuffled_rows(partial_sums, "vector") <= 2 * 2_000
    assert sums == {"all": 2_000 * 2_000} | {
        f"w{doc_id}": doc_id + 1 for doc_id in range(2_000)
    }


def test_kmeans_iteration_shuffles_each_term_once_to_and_from_each_partition(
    matrix, shelves, no_broadcasts
):
    with stored_frames() as materialized_dfs:
        run_kmeans_iteration(matrix, init_centre_sums(matrix, 4, 42))
    assert count_shuffled_rows(materialized_dfs[-1], "vector") <= WORD_COUNT * (
        2 * shelves + 1
    )


def test_corpus_centroids_are_shuffled_once_per_partition(
    matrix, model, shelves, no_broadcasts
):
    assert count_shuffled_rows(
        corpus._update_centroids(matrix, model, 2), "vector"
    ) <= WORD_COUNT * (shelves + 1)


def assert_labelled_in_place(cluster_fn, index):
    with planned_shuffles() as shuffles:
        labelled_df = cluster_fn()
    assert not any({"doc_id", "term", "weight"} <= columns for columns in shuffles)
    weight_sums = (
        index.weights.join(labelled_df, "doc_id")
        .groupBy("cluster_id", "term")
        .sum("weight")
        .collect()
    )
    by_weight_asc = sorted(
        weight_sums, key=lambda row: (-round(row[2], 9), row.term), reverse=True
    )
    expected = {row.cluster_id: row.term for row in by_weight_asc}
    assert set(collect_sorted_rows(labelled_df, "cluster_id", "label")) == set(
        expected.items()
    )


def test_corpus_clusters_are_labelled_without_shuffling_matrix_entries(
    index, tmp_path, no_broadcasts
):
    assert_labelled_in_place(
        lambda: corpus.fit_corpus_clusters(index, str(tmp_path), k=3, iterations=1),
        index,
    )


def test_topic_clusters_are_labelled_without_shuffling_matrix_entries(
    index, no_broadcasts
):
    def fit_and_label():
        clusters = fit_topic_clusters(index, k=3, settled_share=0.5)
        return clusters.pages.join(clusters.labels, "cluster_id")

    assert_labelled_in_place(fit_and_label, index)


def test_topic_label_falls_back_to_term_in_every_page_when_others_are_noise(spark):
    pages = spark.range(4).selectExpr("id AS doc_id", "'everywhere ' || id % 2 AS body")
    assert (
        collect_sorted_rows(fit_topic_clusters(index_pages(pages), k=2).labels, "label")
        == [("everywhere",)] * 2
    )
