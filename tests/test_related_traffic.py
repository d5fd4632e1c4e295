"""Shuffle behaviour of the related-pages search."""

import pytest

from pagesift.operators.related_pages import find_related_pages
from pagesift.settings import BROADCAST_BYTES
from tests.comparing import collect_sorted_rows
from tests.conditions import session_settings
from tests.scans import planned_shuffles


def test_shuffles_only_compact_form_of_stored_vectors(spark):
    terms_expr = "inline(array(('pair' || id DIV 2, 0.8D, 0.3D), ('own' || id, 0.6D, 0.7D))) AS (term, weight, idf)"
    weights = spark.range(10).selectExpr("id AS doc_id", terms_expr)
    with session_settings(
        spark, {BROADCAST_BYTES: "-1"}
    ), planned_shuffles() as shuffles:
        related_pairs = collect_sorted_rows(
            find_related_pages(weights), "doc_id", "related_doc_id", "similarity"
        )
    assert related_pairs == [
        (doc_id, doc_id ^ 1, pytest.approx(0.64)) for doc_id in range(10)
    ]
    assert not any({"terms", "weights"} & columns for columns in shuffles)
