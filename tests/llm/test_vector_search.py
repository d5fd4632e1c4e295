"""Test histogram-based top-k selection against a brute-force sort of all scores."""

import math

import numpy as np
import pytest

from pagesift.llm import queries, queries_sql
from pagesift.llm.vector_search import quantize, top_k
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import table, with_conflicting_columns
from tests.scans import get_executed_plan_nodes


def make_vectors_df(spark, rows):
    return quantize(
        with_conflicting_columns(
            table(spark, rows, "vec_id bigint, embedding array<double>")
        )
    )


def brute_force_top_k(rows, k):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    for query_id, query in sorted(vectors.items()):
        scores = [
            (-math.sumprod(query[: len(vec)], vec[: len(query)]), vec_id)
            for vec_id, vec in vectors.items()
        ]
        neighbors = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(neighbors, 1)
        )


def test_nearest_vectors_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, small_dir),
        queries_sql.NEAREST_VECTORS_SQL,
        small_dir,
    )


def test_top_k_does_not_shuffle_candidate_vectors(spark):
    vectors = spark.range(200).selectExpr(
        "id AS vec_id", "array(id % 7, id % 11) AS vector"
    )
    result_df = top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=2, block_rows=16)
    shuffled = [
        str(node.output())
        for node in get_executed_plan_nodes(result_df)
        if node.nodeName() == "Exchange"
    ]
    assert any("vector" in columns for columns in shuffled)
    assert not any("vector" in columns and "vec_id" in columns for columns in shuffled)


def test_top_k_handles_multiple_tiles_ties_and_edge_case_vectors(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(1).normal(size=(40, 3)).tolist(), -10)
    )
    valid_rows += [
        *((vec_id, [0.5, -0.25, 1.0]) for vec_id in range(30, 55)),
        (60, [0.0] * 3),
        (61, []),
        (62, [1.0] * 5),
    ]
    invalid_rows = [
        (70, None),
        (71, [None, 1.0]),
        (72, [math.nan]),
        (73, [-math.inf]),
        (None, [1.0]),
    ]
    vectors = make_vectors_df(spark, valid_rows + valid_rows[:3] + invalid_rows)
    assert collect_sorted_rows(
        top_k(vectors, vectors, 4, bins=256, block_rows=20)
    ) == list(brute_force_top_k(valid_rows, 4))


def test_top_k_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(
    spark,
):
    rows = [(1, [1e6 + 0.004, 3.0]), (2, [1e6 + 0.012, -7.0]), (3, [-2e5, 0.5])]
    vectors = make_vectors_df(spark, rows)
    assert collect_sorted_rows(top_k(vectors, vectors, 5, bins=1 << 16)) == list(
        brute_force_top_k(rows, 5)
    )


def test_score_exceeding_62_bits_raises_instead_of_overflowing(spark):
    vectors = make_vectors_df(spark, [(1, [1e7]), (2, [1e7])])
    with pytest.raises(Exception, match="exceeds 62 bits"):
        top_k(vectors, vectors, 1).collect()


@pytest.mark.parametrize("rows", [[], [(1, [0.01])]], ids=["none", "one"])
def test_top_k_returns_no_rows_without_neighbors(spark, rows):
    assert (
        top_k(make_vectors_df(spark, rows), make_vectors_df(spark, rows), 5).collect()
        == []
    )
