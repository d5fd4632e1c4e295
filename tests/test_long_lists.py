"""Tests for k-means over hit blocks and centroid shards (lanes): correctness, storage size and shuffles."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, struct, to_json

from pagesift.clustering import inverted, large_lists, steps
from pagesift.clustering.hits import build_hit_blocks, cluster_hit_lists
from pagesift.clustering.inverted import Centres
from pagesift.clustering.options import KMeansOptions
from pagesift.operators.sparse import SparseRows
from pagesift.settings import ROWS_PER_TASK
from pagesift.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.conditions import session_settings
from tests.scans import get_executed_plan_nodes, stored_frames

# Weights are multiples of 1/8, so floating-point sums are exact and ties are common.
VECTORS = st.dictionaries(
    st.integers(0, 11), st.integers(0, 3).map(lambda eighths: eighths / 8), min_size=1
)


def make_sparse_rows(pages, term_count):
    entries = [entry for page in pages for entry in sorted(page.items())]
    columns, values = map(np.array, zip(*entries))
    row_offsets = np.cumsum([0, *map(len, pages[:-1])])
    terms = pa.array(map(str, range(term_count)))
    return SparseRows(
        np.arange(len(pages)),
        row_offsets,
        columns,
        values,
        terms,
        np.ones(term_count, bool),
    )


def make_inverted_centroids(centroids):
    entries = [
        (term, cluster_id, weight)
        for cluster_id, centroid in centroids
        for term, weight in centroid.items()
    ]
    return Centres.of(*map(np.array, zip(*entries)))


@settings(deadline=None)
@given(
    st.lists(VECTORS, min_size=1),
    st.dictionaries(st.integers(-9, 9), VECTORS, min_size=1),
    st.integers(1, 4),
)
def test_sparse_product_matches_brute_force(pages, centroids, shard_count):
    expected = [
        (
            row,
            cluster_id,
            len(shared_terms),
            sum((page[term] - centroid[term]) ** 2 for term in shared_terms),
        )
        for row, page in enumerate(pages)
        for cluster_id, centroid in sorted(centroids.items())
        if (shared_terms := page.keys() & centroid.keys())
    ]
    expected_nearest = {
        pair[0]: pair
        for pair in sorted(expected, key=lambda pair: (pair[3], pair[1]), reverse=True)
    }
    member_weights = defaultdict(list)
    for row, cluster_id, _, _ in expected_nearest.values():
        for term, weight in pages[row].items():
            member_weights[term, cluster_id].append(weight)

    rows = make_sparse_rows(pages, 12)
    shards = [list(centroids.items())[i::shard_count] for i in range(shard_count)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inverted, "PRODUCTS_AT_ONCE", 20)
        batches = inverted.iter_shared_term_distances(
            rows, make_inverted_centroids(centroids.items())
        )
        assert [pair for batch in batches for pair in zip(*batch)] == expected
        nearest = inverted.find_nearest_centroids(
            rows, (make_inverted_centroids(shard) for shard in shards if shard)
        )
    assert list(zip(*nearest)) == sorted(expected_nearest.values())
    means = inverted.compute_local_centroids(rows, nearest.pages, nearest.cluster_ids)
    expected_means = {
        key: sum(weights) / len(weights) for key, weights in member_weights.items()
    }
    assert (
        dict(zip(zip(means.columns, means.ids[means.numbers]), means.weights))
        == expected_means
    )


def test_cost_scales_with_shared_terms_not_entries_times_centroids(monkeypatch):
    count = 100_000
    sizes = []
    original_bincount = np.bincount

    def bincount_spy(keys, *args, **kwargs):
        result = original_bincount(keys, *args, **kwargs)
        sizes.append(len(keys) + len(result))
        return result

    monkeypatch.setattr(np, "bincount", bincount_spy)
    rows = make_sparse_rows([{term: 1.0} for term in range(count)], count)
    nearest = inverted.find_nearest_centroids(
        rows, [Centres.of(np.arange(count), -np.arange(count), np.ones(count))]
    )
    assert (
        np.array_equal(nearest.cluster_ids, -np.arange(count))
        and sum(sizes) < 10 * count
    )


def make_hit_list(spark, hit_count):
    """Return one query's hits, their term weights over a skewed vocabulary, and one centroid per 25 hits."""
    rng = random.Random(hit_count)
    pages = (
        sorted({f"t{int(rng.paretovariate(0.4))}" for _ in range(12)})
        for _ in range(hit_count)
    )
    rows = [
        (doc_id, term, rng.randint(0, 8) / 8)
        for doc_id, terms in enumerate(pages, -7)
        for term in terms
    ]
    weights = materialize(
        spark.createDataFrame(
            pa.table(dict(zip(("doc_id", "term", "weight"), zip(*rows))))
        )
    )
    hits = spark.range(-7, hit_count - 7).selectExpr("3L AS query_id", "id AS doc_id")
    return (
        hits,
        weights,
        materialize(steps.init_centroids(hits.filter("doc_id % 25 = 0"), weights)),
    )


@pytest.fixture
def many_blocks_and_lanes(spark, monkeypatch):
    monkeypatch.setattr(large_lists, "CENTRES_PER_LANE", 8)
    with session_settings(
        spark,
        {ROWS_PER_TASK: "1500", "spark.sql.execution.arrow.maxRecordsPerBatch": "50"},
    ):
        yield


def test_stored_bytes_scale_linearly_with_hit_count(spark, many_blocks_and_lanes):
    def measure_stored_bytes(hit_count):
        blocks = build_hit_blocks(*make_hit_list(spark, hit_count)).matrix.blocks
        page_count, size = blocks.agg(
            F.sum(length("row_ids") / 8), F.sum(length(to_json(struct("*"))))
        ).first()
        assert page_count == hit_count
        return size

    assert measure_stored_bytes(4_000) / measure_stored_bytes(1_000) == pytest.approx(
        4, rel=0.1
    )


@pytest.mark.parametrize("buckets_kept", ["true", "false"])
def test_iteration_matches_joins_without_rereading_weights_or_shuffling_bucketed_blocks(
    spark, many_blocks_and_lanes, buckets_kept
):
    hits, weights, centroids = make_hit_list(spark, 1_000)
    blocks = build_hit_blocks(hits, weights, centroids)
    with session_settings(spark, {"spark.sql.unionOutputPartitioning": buckets_kept}):
        with stored_frames() as materialized_dfs:
            iteration = blocks.step(centroids)
        distances = blocks.distances(centroids)
        shuffle_outputs = [
            str(node.output())
            for node in get_executed_plan_nodes(distances)
            if node.nodeName() == "Exchange"
        ]
        distances = distances.toArrow()
    assert any("row_ids" in columns for columns in shuffle_outputs) == (
        buckets_kept == "false"
    )
    assert not {
        file
        for df in [*materialized_dfs, iteration.centres()]
        for file in df.inputFiles()
    } & set(weights.inputFiles())

    vectors = steps.join_hit_vectors(hits, weights)
    expected_distances = steps.compute_centroid_distances(vectors, centroids)
    nearest = (
        steps.flag_nearest_centroid(expected_distances)
        .filter("is_nearest")
        .select(iteration.assignment().columns)
    )
    assert_same_rows(distances, expected_distances.toArrow())
    assert_same_rows(iteration.assignment().toArrow(), nearest.toArrow())
    assert_same_rows(
        iteration.totals().toArrow(),
        steps.sum_term_weights(steps.join_member_vectors(vectors, nearest)).toArrow(),
    )


@pytest.mark.parametrize(
    "rows_per_task", ["2", "100"], ids=["in blocks", "in one task"]
)
def test_hits_with_only_noise_terms_are_unassigned(spark, rows_per_task):
    weights = spark.range(6).selectExpr(
        "id AS doc_id", "string(id % 2) AS term", "0.5D AS weight"
    )
    hits = weights.selectExpr("1L AS query_id", "doc_id")
    options = KMeansOptions(iterations=0, keep_unassigned=True)
    with session_settings(spark, {ROWS_PER_TASK: rows_per_task}):
        assert [
            row.cluster_id
            for row in cluster_hit_lists(hits, weights, options).collect()
        ] == [None] * 6
