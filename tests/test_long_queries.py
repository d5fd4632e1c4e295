"""Tests for queries with many common terms, where the matches far outnumber the postings."""

import random

import pyarrow as pa
import pytest

from pagesift.operators.scoring import DOT_PRODUCT, score_hits
from pagesift.operators.top_hits import (
    select_top_hits,
    hits_above_threshold,
    pruned_top_hits,
)
from pagesift.settings import ROWS_PER_TASK
from pagesift.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.conditions import session_settings
from tests.scans import stored_frames


def make_vectors(spark, id_col, weight_col, count):
    """Build vectors with 12 of 30 terms each. Weights are multiples of 1/8, so sums are exact and ties are common."""
    rng = random.Random(count)
    sampled_terms = [
        (vector_id, term_id)
        for vector_id in range(-3, count - 3)
        for term_id in rng.sample(range(30), 12)
    ]
    rows = [
        (vector_id, f"w{term_id}", rng.randint(0, 2) / 8)
        for vector_id, term_id in sampled_terms
    ]
    return materialize(
        spark.createDataFrame(
            pa.table(dict(zip((id_col, "term", weight_col), zip(*rows))))
        )
    )


@pytest.fixture(scope="module")
def both_sides(spark):
    return make_vectors(spark, "doc_id", "weight", 300), make_vectors(
        spark, "query_id", "query_weight", 40
    )


def test_pruned_top_hits_are_exact_and_intermediate_tables_are_bounded_by_postings(
    spark, both_sides
):
    with session_settings(
        spark, {ROWS_PER_TASK: "80"}
    ), stored_frames() as materialized_dfs:
        actual = pruned_top_hits(*both_sides, 10, DOT_PRODUCT).toArrow()
    assert_same_rows(
        actual, select_top_hits(score_hits(*both_sides, DOT_PRODUCT), 10).toArrow()
    )
    assert max(df.count() for df in materialized_dfs) <= 300 * 12


def test_positive_vector_dot_product_counts_towards_score_threshold(spark, both_sides):
    pages = spark.range(250).selectExpr(
        "id AS doc_id", "array((id % 5 - 2) / 8, 1D) AS vector"
    )
    thresholds = spark.range(30).selectExpr(
        "id AS query_id", "id / 64 AS floor", "array(0.5D, 0D) AS vector"
    )
    scores = score_hits(*both_sides, DOT_PRODUCT)
    joined = scores.join(thresholds.drop("vector"), "query_id", "left").join(
        pages, "doc_id", "left"
    )
    expected = joined.filter(
        "floor IS NULL OR score + greatest(vector[0] / 2, 0) >= floor"
    ).select(scores.columns)
    assert_same_rows(
        hits_above_threshold(*both_sides, thresholds, DOT_PRODUCT, pages).toArrow(),
        expected.toArrow(),
    )
