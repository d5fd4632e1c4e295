"""Weights, scores and rankings, checked against worked examples and exhaustive scoring."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from pagesift.operators import top_hits
from pagesift.operators.indexing import count_words, index_pages
from pagesift.operators.queries import query_vectors
from pagesift.operators.retrieval import rank_for_text, rank_pages
from pagesift.operators.scoring import ADDITIVE, COSINE, bm25, score_hits
from pagesift.operators.top_hits import (
    select_top_hits,
    top_hits_with_counts,
    pruned_top_hits,
)
from pagesift.settings import ROWS_PER_TASK
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.conditions import session_settings

BODIES = [
    "apple banana apple news",
    "banana cherry news",
    "apple cherry cherry cherry news",
    "spark 2015 2015 v1.5 x news",
    "spark spark cluster news",
]
EXPECTED_RESULTS = {
    "apple cherry": [(3, 0.067872876), (1, 0.057437693), (2, 0.054152776)],
    "apple": [(1, 0.081229164), (3, 0.023996685)],
    "apple apple": [(1, 0.114875386), (3, 0.033936438)],
    "apple zzz": [(1, 0.057437693), (3, 0.016968219)],
    "news": [(1, 0.0), (2, 0.0), (3, 0.0), (4, 0.0), (5, 0.0)],
    "cluster": [(5, 0.071338327)],
    "Apple": [],
}


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(
        list(enumerate(BODIES, start=1)), "doc_id bigint, body string"
    )


def listed(hits):
    return [
        (hit.doc_id, round(hit.score, 9))
        for hit in sorted(hits, key=lambda hit: hit.rank)
    ]


def test_weights_and_norms(pages):
    index = index_pages(pages)
    assert collect_sorted_rows(index.norms) == [
        (1, 6.0),
        (2, 3.0),
        (3, 11.0),
        (4, 8.0),
        (5, 6.0),
    ]
    page_weights = index.weights.filter("doc_id = 1").select(
        "term", F.round("weight", 9)
    )
    assert collect_sorted_rows(page_weights) == [
        ("apple", 0.198970004),
        ("banana", 0.099485002),
        ("news", 0.0),
    ]


def test_count_words_does_not_shuffle(pages):
    assert "Exchange" not in get_physical_plan(count_words(pages))


def test_default_scores_for_query_batch(spark, pages):
    queries = spark.createDataFrame(
        list(enumerate(EXPECTED_RESULTS)), "query_id bigint, query_text string"
    )
    hits = rank_pages(pages, queries).collect()
    assert {
        text: listed(hit for hit in hits if hit.query_id == query_id)
        for query_id, text in enumerate(EXPECTED_RESULTS)
    } == EXPECTED_RESULTS


def test_single_query_ranking_matches_batch_ranking(pages):
    assert (
        listed(rank_for_text(pages, "apple cherry").collect())
        == EXPECTED_RESULTS["apple cherry"]
    )


def test_additive_scorer_reverses_example_ranking(pages):
    hits = rank_for_text(pages, "apple cherry", ADDITIVE).collect()
    assert listed(hits) == [(2, 0.044215557), (1, 0.033161667), (3, 0.028941092)]


@pytest.fixture(scope="module")
def crowded(spark):
    """Return weights and query vectors over Zipf-distributed terms, a few of which occur in most pages and queries."""
    rng = random.Random(3)

    def random_text(max_words):
        term_ids = rng.choices(
            range(400),
            [1 / (term_id + 1) for term_id in range(400)],
            k=rng.randint(1, max_words),
        )
        return " ".join(f"w{term_id}" for term_id in term_ids)

    bodies = [f"all {random_text(40)}" for _ in range(600)] + ["all w0 w1"] * 300
    query_texts = [random_text(5) for _ in range(400)] + ["all", "all w399", "unknown"]
    weights = index_pages(
        spark.createDataFrame(enumerate(bodies), "doc_id long, body string")
    ).weights
    return weights, query_vectors(
        spark.createDataFrame(
            enumerate(query_texts), "query_id long, query_text string"
        )
    )


@pytest.mark.parametrize(
    "scorer", [COSINE, ADDITIVE, bm25(900, 20.0)], ids=["cosine", "additive", "bm25"]
)
def test_pruned_top_hits_match_exhaustive_scoring(crowded, scorer):
    exhaustive = select_top_hits(score_hits(*crowded, scorer), 3)
    assert_same_rows(
        pruned_top_hits(*crowded, 3, scorer).toArrow(), exhaustive.toArrow()
    )


def test_high_fanout_queries_are_pruned_with_exact_hit_counts(spark, crowded):
    exhaustive = top_hits_with_counts(*crowded).toArrow()
    with session_settings(spark, {ROWS_PER_TASK: "1000"}), patch.object(
        top_hits, "count_listed_hits"
    ) as mock_count:
        assert_same_rows(top_hits_with_counts(*crowded).toArrow(), exhaustive)
    mock_count.assert_not_called()
