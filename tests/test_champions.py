"""Test champion lists, which hold the highest-weighted postings for each term."""

from pyspark.sql.functions import asc, desc

from pagesift.operators.ranks import top_n_per_group
from pagesift.operators.scoring import DOT_PRODUCT
from pagesift.operators.top_hits import build_champion_lists
from tests.comparing import assert_same_rows
from tests.scans import get_executed_plan_nodes


def count_input_rows(node):
    while not node.metrics().contains("numOutputRows"):
        node = node.children().apply(0)
    return node.metrics().apply("numOutputRows").value()


def test_long_posting_lists_are_pruned_before_sorting(spark):
    term_expr = "CASE WHEN id < 3 THEN 'short' WHEN id < 50 THEN 'weightless' ELSE 'w' || id % 3 END AS term"
    weight_expr = "if(id BETWEEN 3 AND 49, 0D, 1 / (1 + id DIV 7)) AS weight"
    weights = spark.range(30_000).selectExpr("id AS doc_id", term_expr, weight_expr)
    champions = build_champion_lists(weights, 5, DOT_PRODUCT)
    expected = top_n_per_group(
        weights, ["term"], [desc("weight"), asc("doc_id")], 5
    ).drop("rank")
    assert_same_rows(champions.toArrow(), expected.toArrow())
    first_sort = [
        node for node in get_executed_plan_nodes(champions) if node.nodeName() == "Sort"
    ][-1]
    assert count_input_rows(first_sort) < 300
