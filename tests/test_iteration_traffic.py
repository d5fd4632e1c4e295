"""Tests for the shuffle volume of one k-means iteration when its tables are too large to broadcast."""

import random

import pyarrow as pa
import pytest

from pagesift.clustering import steps
from pagesift.clustering.hits import run_kmeans_iteration
from pagesift.operators import coded_pages
from pagesift.operators.coded_pages import EncodedPages
from pagesift.operators.indexing import index_pages
from pagesift.plans import cluster_steps, cluster_steps_sql
from pagesift.settings import BROADCAST_BYTES, ROWS_PER_TASK
from pagesift.sources.scratch import materialize
from pagesift.sources.tables import read_pages, table_path
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.conditions import session_settings
from tests.scans import (
    get_executed_plan_nodes,
    planned_shuffles,
    count_shuffled_rows,
    stored_frames,
)

PAGES, QUERIES, COMMON_WORDS = 120, 6, 60
NO_BROADCAST_CONF = {BROADCAST_BYTES: "-1"}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write synthetic pages that each contain common words plus one unique word and match exactly one query."""
    rng = random.Random(1)
    folder = str(tmp_path_factory.mktemp("traffic"))
    common_texts = [
        " ".join(f"word{word}" for word in rng.sample(range(400), COMMON_WORDS))
        for _ in range(PAGES)
    ]
    bodies = [
        f"name{doc_id % QUERIES} own{doc_id} {words}"
        for doc_id, words in enumerate(common_texts)
    ]
    tables = {
        "web_pages": {"doc_id": range(PAGES), "body": bodies},
        "search_queries": {
            "query_id": range(QUERIES),
            "query_text": [f"name{query_id}" for query_id in range(QUERIES)],
        },
    }
    for name, columns in tables.items():
        spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(
            table_path(folder, name)
        )
    return folder


def get_query_id_shuffles(df):
    shuffles = (
        node for node in get_executed_plan_nodes(df) if node.nodeName() == "Exchange"
    )
    return [
        node for node in shuffles if "query_id" in node.outputPartitioning().toString()
    ]


def test_each_hit_is_shuffled_as_one_compact_row(spark, data_dir):
    with session_settings(spark, NO_BROADCAST_CONF):
        centroids = cluster_steps.kmeans_step(spark, data_dir)
        (shuffle_metrics,) = (
            node.metrics()
            for node in get_query_id_shuffles(centroids)
            if "doc_id" in str(node.output())
        )
        assert shuffle_metrics.apply("shuffleRecordsWritten").value() == PAGES
        assert shuffle_metrics.apply("dataSize").value() < 6 * PAGES * COMMON_WORDS
        assert_matches_sql(centroids, cluster_steps_sql.KMEANS_STEP, data_dir)


def test_encoded_pages_round_trip_weights_exactly(spark, monkeypatch):
    monkeypatch.setattr(coded_pages, "CODED_TERMS", 2)
    bodies = [
        (1, "a b c"),
        (2, "a " * 255 + "b " * 256),
        (3, "é 語"),
        (3, "a a é"),
        (4, "a b"),
        (5, None),
        (-6, "b"),
    ]
    index = index_pages(spark.createDataFrame(bodies, "doc_id long, body string"))
    doc_ids = spark.range(-9, 9).selectExpr("id AS doc_id")
    decoded = EncodedPages(index.weights, index.vocabulary).vectors(doc_ids)
    assert sorted(decoded.collect()) == sorted(
        index.weights.select(decoded.columns).collect()
    )


def test_partitions_scale_with_load_and_long_list_is_excluded_from_shuffle(spark):
    weights = spark.range(600).selectExpr(
        "id div 3 AS doc_id", "string(id % 3) AS term", "0.5D AS weight"
    )
    hits = spark.range(200).selectExpr("id AS query_id", "id AS doc_id")
    hits_without_centroids = hits.selectExpr("-1L AS query_id", "doc_id")
    with session_settings(spark, {ROWS_PER_TASK: "10"}):
        iteration = run_kmeans_iteration(
            hits.union(hits_without_centroids),
            weights,
            steps.init_centroids(hits, weights),
        )
    assert (
        min(
            shuffle.numPartitions()
            for shuffle in get_query_id_shuffles(iteration.assignment())
        )
        >= 60
    )
    assert count_shuffled_rows(iteration.assignment(), "doc_id") == 200
    assert collect_sorted_rows(iteration.assignment()) == [
        (doc_id, doc_id, doc_id, 0.0) for doc_id in range(200)
    ]


def test_seed_join_does_not_shuffle_weights(spark, data_dir):
    with session_settings(spark, NO_BROADCAST_CONF):
        with planned_shuffles() as shuffles:
            totals = cluster_steps.cluster_term_weights(spark, data_dir)
        assert not [
            columns for columns in shuffles if {"doc_id", "term", "weight"} <= columns
        ]
        assert_matches_sql(totals, cluster_steps_sql.CLUSTER_TERM_WEIGHTS, data_dir)


def test_unencoded_weights_are_filtered_before_large_seed_join(spark, data_dir):
    weights = materialize(index_pages(read_pages(spark, data_dir)).weights)
    seeds = spark.range(3_000).selectExpr("id AS query_id", "id % 2 AS doc_id")
    with session_settings(spark, {BROADCAST_BYTES: "8k"}):
        assert count_shuffled_rows(
            steps.init_centroids(seeds, weights), "term"
        ) == 2 * (COMMON_WORDS + 2)


def test_postings_are_joined_to_vocabulary_once(spark, data_dir):
    with session_settings(spark, NO_BROADCAST_CONF):
        with planned_shuffles() as shuffles:
            nearest = cluster_steps.nearest_centre(spark, data_dir)
        # The postings are shuffled once to find the hits and once to compute their weights.
        assert sum({"doc_id", "term"} <= columns for columns in shuffles) == 2
        assert_matches_sql(nearest, cluster_steps_sql.NEAREST_CENTRE, data_dir)


def get_output_row_counts(df, node_prefix):
    matching_nodes = (
        node
        for node in get_executed_plan_nodes(df)
        if node.nodeName().startswith(node_prefix)
    )
    return [node.metrics().apply("numOutputRows").value() for node in matching_nodes]


def test_corpus_is_never_scanned_as_one_row_per_posting(spark, data_dir):
    with session_settings(spark, NO_BROADCAST_CONF):
        with stored_frames() as materialized_dfs:
            cluster_steps.kmeans_step(spark, data_dir)
        assert (
            max(
                row_count
                for df in materialized_dfs
                for row_count in get_output_row_counts(df, "Scan")
            )
            < PAGES * COMMON_WORDS / 2
        )


@pytest.mark.parametrize(
    "limit", ["8k", "10m"], ids=["by a Bloom filter", "by a broadcast"]
)
def test_pages_are_filtered_before_terms_are_exploded(spark, data_dir, limit):
    doc_ids = spark.range(3_000).selectExpr("1 - id AS doc_id")
    with session_settings(spark, {BROADCAST_BYTES: limit}):
        weights = index_pages(read_pages(spark, data_dir), by_page=True).weights_of(
            doc_ids
        )
        assert set(get_output_row_counts(weights, "Generate")) == {
            2 * (COMMON_WORDS + 2)
        }


@pytest.mark.parametrize("count", [0, 3, 9], ids=["no pages", "no words", "odd pages"])
def test_per_page_index_matches_per_posting_index(spark, count):
    empty_rows = [(1, None), (2, " \t"), (None, None)]
    bodies = [
        *empty_rows,
        (3, "a b a"),
        (3, "a b a"),
        (3, "b é"),
        (None, "a 語"),
        (4, "c"),
        (-5, "a"),
    ]
    pages = spark.createDataFrame(bodies[:count], "doc_id long, body string")
    by_page = index_pages(pages, "body", by_page=True)
    by_posting = index_pages(pages, "body")
    assert by_page.page_count == by_posting.page_count == count
    assert by_page.weights.schema == by_posting.weights.schema and collect_sorted_rows(
        by_page.weights
    ) == collect_sorted_rows(by_posting.weights)
    doc_ids = spark.sql("SELECT explode(array(1L, 3L, 3L, -5L, 99L, NULL)) AS doc_id")
    assert collect_sorted_rows(
        by_page.weights_of(doc_ids), *by_posting.weights.columns
    ) == collect_sorted_rows(
        by_posting.weights_of(doc_ids), *by_posting.weights.columns
    )
