"""Tests that one k-means iteration matches the join-based reference and splits only long hit lists into blocks."""

import pytest

from pagesift.clustering import steps
from pagesift.clustering.hits import distances_to_centroids, run_kmeans_iteration
from pagesift.clustering.steps import CLUSTER_KEY, HIT_KEY
from pagesift.settings import BROADCAST_BYTES, ROWS_PER_TASK
from pagesift.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.conditions import session_settings
from tests.scans import get_executed_plan_nodes
from tests.test_long_lists import make_hit_list


class HitListFixture:
    """One long hit list, three short ones and one without centroids, with join-based reference results."""

    def __init__(self, spark):
        long_hits, self.weights, _ = make_hit_list(spark, 200)
        short_hits = long_hits.selectExpr("10 + pmod(doc_id, 4) AS query_id", "doc_id")
        self.hits = materialize(long_hits.union(short_hits))
        self.short_hits = materialize(short_hits)
        seeds = self.hits.filter("doc_id % 13 = 0 AND query_id < 13")
        self.centres = materialize(steps.init_centroids(seeds, self.weights))
        vectors = steps.join_hit_vectors(self.hits, self.weights)
        self.distances = materialize(
            steps.compute_centroid_distances(vectors, self.centres)
        )
        self.assignment = materialize(
            steps.flag_nearest_centroid(self.distances).filter("is_nearest")
        )
        self.members = materialize(steps.join_member_vectors(vectors, self.assignment))
        self.totals = steps.sum_term_weights(self.members)
        with session_settings(spark, {ROWS_PER_TASK: "1000"}):
            self.mixed = run_kmeans_iteration(self.hits, self.weights, self.centres)
            self.short = run_kmeans_iteration(
                self.short_hits, self.weights, self.centres
            )

    def check(self, get_output, expected):
        assert_same_rows(get_output(self.mixed).toArrow(), expected.toArrow())
        assert_final_after_one_shuffle(get_output(self.short))


def assert_final_after_one_shuffle(df):
    node_names = [node.nodeName() for node in get_executed_plan_nodes(df)]
    assert "Exchange" not in node_names[: node_names.index("FlatMapCoGroupsInArrow")]
    assert not any("/buckets-" in file for file in df.inputFiles())


@pytest.fixture(scope="module")
def lists(spark):
    return HitListFixture(spark)


def test_member_vectors(lists):
    lists.check(
        lambda iteration: iteration.members(),
        lists.members.select(*HIT_KEY, "cluster_id", "term", "weight"),
    )


def test_centroid_updates(lists):
    join_keys = [*CLUSTER_KEY, "term"]
    updated_centroids = steps.centroids_from_totals(lists.totals).select(
        *join_keys, "weight"
    )
    previous_centroids = lists.centres.withColumnRenamed("weight", "earlier_weight")
    lists.check(
        lambda iteration: iteration.moves(),
        updated_centroids.join(previous_centroids, join_keys, "left"),
    )


def test_centroids(lists):
    lists.check(
        lambda iteration: iteration.centres(), steps.centroids_from_totals(lists.totals)
    )


def test_term_weight_totals(lists):
    lists.check(lambda iteration: iteration.totals(), lists.totals)


def test_labels(lists):
    lists.check(
        lambda iteration: iteration.labelled(),
        steps.label_members(lists.members.drop("cluster_id"), lists.assignment),
    )


def test_assignment(lists):
    lists.check(
        lambda iteration: iteration.assignment(),
        lists.assignment.select(*HIT_KEY, "cluster_id", "distance"),
    )


def test_distances(spark, lists):
    assert_same_rows(lists.mixed.distances().toArrow(), lists.distances.toArrow())
    with session_settings(spark, {BROADCAST_BYTES: "-1"}):
        assert_final_after_one_shuffle(
            distances_to_centroids(lists.short_hits, lists.weights, lists.centres)
        )
