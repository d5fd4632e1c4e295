"""Semantic search, checked against brute-force scoring of every page for every query."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pagesift.operators.blocks import BlockMatrix
from pagesift.operators.indexing import index_pages
from pagesift.operators.queries import query_vectors
from pagesift.operators.scoring import score_hits
from pagesift.operators.top_hits import hits_above_threshold
from pagesift.sources.tables import read_pages, read_saved_searches
from tests.comparing import collect_sorted_rows

DIMENSIONS = 8


@pytest.fixture(scope="module")
def index(spark, small_dir):
    return index_pages(read_pages(spark, small_dir))


def collect_nested_dict(df, *columns: str) -> dict:
    mapping = defaultdict(dict)
    for outer_key, inner_key, value in zip(
        *df.select(*columns).toArrow().to_pydict().values()
    ):
        mapping[outer_key][inner_key] = value
    return mapping


def collect_unit_vectors(df, *columns: str) -> dict:
    return {
        key: np.array(vector) / (np.linalg.norm(vector) or 1)
        for key, vector in df.select(*columns).collect()
    }


@pytest.mark.parametrize("pruned", [False, True], ids=["all scored", "pruned"])
def test_hits_are_filtered_by_optional_per_query_threshold(
    spark, small_dir, index, monkeypatch, pruned
):
    monkeypatch.setattr(
        "pagesift.operators.top_hits.matching_multiplies", lambda *_: pruned
    )
    vectors = query_vectors(read_saved_searches(spark, small_dir))
    scores = score_hits(index.weights, vectors)
    thresholds = (
        scores.filter("query_id % 3 > 0")
        .groupBy("query_id")
        .agg((F.max("score") / np.pi).alias("floor"))
    )
    expected = scores.join(thresholds, "query_id", "left").filter(
        "floor IS NULL OR score >= floor"
    )
    actual = hits_above_threshold(index.weights, vectors, thresholds)
    assert collect_sorted_rows(actual, "query_id", "doc_id") == collect_sorted_rows(
        expected, "query_id", "doc_id"
    )
