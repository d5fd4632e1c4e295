"""Tests that joins, ranking and connected components stay exact when skewed input is split across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    expr,
    row_number,
    spark_partition_id,
)

from pagesift.operators.components import connected_components
from pagesift.operators.indexing import Vocabulary
from pagesift.operators.joins import balanced_join
from pagesift.operators.ranks import rank_rows, top_n_per_group
from pagesift.settings import BROADCAST_BYTES, get_broadcast_threshold
from pagesift.sources.files import Folder
from pagesift.sources.scratch import is_broadcastable, materialize
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.conditions import FORCE_SPLIT_CONF, session_settings


@pytest.fixture(scope="module")
def skewed(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 = 0 THEN NULL ELSE id % 50 END AS key"
    )
    return spark.range(3_000).selectExpr("id", key_expr, "id % 7 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, split_everything, how):
    right_df = spark.range(400).selectExpr(
        "if(id < 300, 1, id % 20) AS key", "id AS other_id"
    )
    salted = balanced_join(skewed, right_df, "key", how)
    assert "_lane" in get_physical_plan(salted)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        skewed.join(right_df, "key", how)
    )


def test_duplicate_rows_of_hot_key_are_spread_across_partitions(
    spark, split_everything
):
    hot_key_df = spark.range(2_000_000).selectExpr("1 AS key", "rand(1) AS filler")
    joined = balanced_join(hot_key_df, spark.range(1).selectExpr("1 AS key"), "key")
    partition_counts = (
        joined.groupBy(spark_partition_id())
        .agg(count_if(col("filler") >= 0).alias("rows"))
        .collect()
    )
    assert max(partition.rows for partition in partition_counts) < 1_200_000


def test_small_join_side_is_broadcast(spark, skewed):
    assert "BroadcastHashJoin" in get_physical_plan(
        balanced_join(skewed, spark.range(5).toDF("key"), "key")
    )


def test_large_table_with_small_compressed_size_is_not_broadcast(spark):
    hits = materialize(
        spark.range(60_000_000).selectExpr(
            "id div 1000 AS key", "id % 1000 * 7919 AS doc_id"
        )
    )
    assert Folder(
        spark, hits.inputFiles()[0].rpartition("/")[0]
    ).size() < get_broadcast_threshold(spark)
    joined = balanced_join(spark.range(3).toDF("key"), hits, "key")
    assert not is_broadcastable(hits) and "BroadcastHashJoin" not in get_physical_plan(
        joined
    )
    assert joined.count() == 3_000


def test_long_arrays_count_towards_broadcast_threshold(spark):
    terms = spark.range(1, 9).selectExpr(
        "string(id) AS term", "shiftleft(1L, int(id)) AS df"
    )
    wide_terms = terms.withColumn(
        "votes", expr("array_repeat(struct(repeat('x', 1000)), if(df > 64, 1, 1000))")
    )
    with session_settings(spark, {BROADCAST_BYTES: "64k"}):
        vocabulary = Vocabulary(materialize(wide_terms.coalesce(1)))
        joined = vocabulary.attach(terms.select("term"))
        assert not is_broadcastable(
            vocabulary.terms
        ) and "GreaterThan(df,64)" in get_physical_plan(joined)
        assert joined.count() == 8


@pytest.mark.parametrize("by", [[], ["key"]])
def test_split_ranking_matches_row_number_window(skewed, split_everything, by):
    order = [desc("value"), asc("id")]
    expected = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    assert collect_sorted_rows(rank_rows(skewed, by, order)) == collect_sorted_rows(
        expected
    )


def test_small_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(
        top_n_per_group(skewed, ["key"], [asc("id")], 10)
    )


@pytest.mark.parametrize("limits", [{}, FORCE_SPLIT_CONF], ids=["broadcast", "salted"])
def test_connected_components_handles_long_chains_and_star_graphs(spark, limits):
    nodes = random.Random(5).sample(range(10_000), 400)
    chain, star = nodes[:200], nodes[200:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        (chain[1], chain[0]),
    ]
    with session_settings(spark, limits):
        roots = connected_components(
            spark.createDataFrame(edges, "node long, other long")
        )
    assert collect_sorted_rows(roots) == sorted(
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    )
