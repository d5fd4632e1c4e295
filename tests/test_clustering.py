"""Test sparse k-means: a worked example, both execution strategies, and resuming from a checkpoint."""

import pytest

from pagesift.clustering import corpus, steps
from pagesift.clustering.hits import (
    build_hit_blocks,
    cluster_from_seeds,
    cluster_hit_lists,
    run_kmeans_iteration,
)
from pagesift.clustering.options import KMeansOptions
from pagesift.operators.indexing import index_pages
from pagesift.operators.retrieval import find_hits_in_cells
from pagesift.settings import ROWS_PER_TASK
from pagesift.sources.journal import Journal
from pagesift.sources.tables import read_pages, read_queries, read_saved_searches
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.conditions import session_settings

PAGES = {
    1: {"aa": 0.5, "bb": 0.25},
    2: {"aa": 0.25, "bb": 0.25, "cc": 0.5},
    3: {"aa": 0.125, "dd": 0.5, "2015": 1.0},
    4: {"dd": 0.25, "ee": 0.25},
    5: {"2015": 0.5},
    6: {"zz": 1.0},
}


@pytest.fixture(scope="module")
def example(spark):
    rows = [
        (doc_id, term, weight)
        for doc_id, vector in PAGES.items()
        for term, weight in vector.items()
    ]
    weights = spark.createDataFrame(rows, "doc_id long, term string, weight double")
    hits = spark.createDataFrame(
        [(0, doc_id) for doc_id in PAGES], "query_id long, doc_id long"
    )
    return hits, weights, steps.init_centroids(hits.filter("doc_id IN (1, 3)"), weights)


def test_distance_uses_only_shared_terms(example):
    hits, weights, centroids = example
    distances = steps.compute_centroid_distances(
        steps.join_hit_vectors(hits, weights), centroids
    )
    assert collect_sorted_rows(distances, "doc_id", "cluster_id", "distance") == [
        *((1, 1, 0.0), (1, 3, 0.140625), (2, 1, 0.0625), (2, 3, 0.015625)),
        *((3, 1, 0.140625), (3, 3, 0.0), (4, 3, 0.0625), (5, 3, 0.25)),
    ]
    assert collect_sorted_rows(
        build_hit_blocks(hits, weights, centroids).distances(centroids)
    ) == collect_sorted_rows(distances)


def test_centroid_weight_averages_only_members_containing_term(example):
    hits, weights, centroids = example
    updated_centroids = run_kmeans_iteration(hits, weights, centroids).centres()
    assert collect_sorted_rows(updated_centroids, "cluster_id", "term", "weight") == [
        *((1, "aa", 0.5), (1, "bb", 0.25), (3, "2015", 0.75), (3, "aa", 0.1875)),
        *((3, "bb", 0.25), (3, "cc", 0.5), (3, "dd", 0.375), (3, "ee", 0.25)),
    ]


def test_noise_terms_are_ignored_for_assignment_but_allowed_as_labels(example):
    hits, weights, _ = example
    clustered = cluster_from_seeds(hits, weights, hits.filter("doc_id IN (1, 3)"))
    expected = [(1, 1, "aa"), (2, 3, "2015"), (3, 3, "2015"), (4, 3, "2015")]
    assert collect_sorted_rows(clustered, "doc_id", "cluster_id", "label") == expected


def test_cluster_count_scales_with_hit_count(spark):
    expected = [(1, 4), (99, 4), (100, 4), (124, 4), (125, 5), (250, 10)]
    hits = [
        (hit_count, doc_id) for hit_count, _ in expected for doc_id in range(hit_count)
    ]
    counts_df = steps.compute_cluster_counts(
        spark.createDataFrame(hits, "query_id long, doc_id long")
    )
    assert collect_sorted_rows(counts_df, "hit_count", "k") == expected


def test_options_reject_zero_k():
    with pytest.raises(ValueError):
        KMeansOptions(k=0)


def test_hit_lists_split_across_tasks_match_single_task_results(
    spark, tiny_dir, monkeypatch
):
    index = index_pages(read_pages(spark, tiny_dir))
    hits = find_hits_in_cells(index.cells, read_saved_searches(spark, tiny_dir))
    options = KMeansOptions(
        k=5, iterations=4, seed=9, report_convergence=True, keep_unassigned=True
    )
    expected = cluster_hit_lists(hits, index.weights, options).toArrow()
    assert set(expected["converged"].to_pylist()) == {True, False}

    monkeypatch.setattr("pagesift.clustering.large_lists.CENTRES_PER_LANE", 2)
    with session_settings(spark, {ROWS_PER_TASK: "2000"}):
        assert_same_rows(
            cluster_hit_lists(hits, index.weights, options).toArrow(), expected
        )


def test_single_query_clustering_matches_batch_clustering(spark, awkward_dir):
    index = index_pages(read_pages(spark, awkward_dir))
    hits = find_hits_in_cells(index.cells, read_queries(spark, awkward_dir))
    single_query_df = cluster_hit_lists(hits.filter("query_id = 1"), index.weights)
    assert_same_rows(
        single_query_df.toArrow(),
        cluster_hit_lists(hits, index.weights).filter("query_id = 1").toArrow(),
    )


def test_corpus_clustering_resumes_after_interruption(
    spark, tiny_dir, awkward_dir, tmp_path
):
    index = index_pages(read_pages(spark, tiny_dir))
    path = str(tmp_path / "resumed")
    journal = Journal(spark, f"{path}/iterations")
    corpus.fit_corpus_clusters(index, path, iterations=2)
    with pytest.raises(InterruptedError), journal.entry() as uncommitted_path:
        spark.range(1).write.parquet(uncommitted_path)
        raise InterruptedError

    resumed = collect_sorted_rows(corpus.fit_corpus_clusters(index, path, iterations=3))
    assert len(journal.history()) == 3
    assert resumed == collect_sorted_rows(
        corpus.fit_corpus_clusters(index, str(tmp_path / "unbroken"), iterations=3)
    )

    corpus.fit_corpus_clusters(
        index_pages(read_pages(spark, awkward_dir)), path, iterations=1
    )
    assert len(journal.history()) == 4, "other pages must not reuse the saved centres"
