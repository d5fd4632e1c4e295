"""Test queries on four synthetic pages against hand-calculated expected results."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from math import log, log2, log10, sqrt

import pytest

from pagesift.plans.catalog import all_queries
from tests.comparing import collect_sorted_rows
from tests.made_up_tables import START_TIME, write_tables


def make_log_row(request_id, visitor_id, query_text, offset_minutes):
    return (
        request_id,
        visitor_id,
        query_text,
        START_TIME + timedelta(minutes=offset_minutes),
        START_TIME,
    )


# ant, bee and cow each appear in two of the four pages, so each has IDF L. TF-IDF weights and squared norms per page:
# 1: ant 2L/3, bee L/3, 5;  2: bee L/2, cow L/2, 2;  3: ant L/4, cow 3L/4, 10;  4: none.
L = log10(2)
TABLES = {
    "web_pages": [
        (1, "One", "farm", "http://A.example/1", "2024-1-5", "ant ant bee"),
        (2, "Two", "farm", "https://a.example:80", "2024-02-30", "bee cow"),
        (3, "Three", "zoo", "b.example", "2024-02-01", "cow cow cow ant"),
        (4, None, None, None, "2024-01-09", None),
    ],
    "search_queries": [(1, "ant"), (2, "cow unknown")],
    "saved_searches": [
        (1, "bee", "farm", date(2024, 1, 5), None),
        (2, "cow cow", None, None, None),
    ],
    "relevance_grades": [
        (1, 1, 3, 1, 3),
        (2, 1, 3, 2, 2),
        (3, 1, 1, 1, 1),
        (4, 1, 2, 1, 3),
        (5, 1, 99, 1, 3),
    ],
    "query_log": [
        *(
            make_log_row(1, 1, "antbeeant", 0),
            make_log_row(2, 1, "ant", 30),
            make_log_row(3, 1, "cow", 61),
        ),
        *(
            make_log_row(4, 2, "cot", 29),
            make_log_row(4, 2, "cot", 29),
            make_log_row(5, 2, " ", 30),
            make_log_row(6, 2, "cow", 31),
        ),
    ],
    "page_changes": [(1, 1, "delete", START_TIME, START_TIME, *[None] * 5)],
    "corpus_lines": [
        ("crawl", "3|t|c|u|d|bee"),
        ("crawl", "5|t|c|u|d|ant"),
        ("crawl", "1|cut short"),
    ],
}
# Separate page bodies in which each term co-occurs five times with exactly one other term: T = 20 and M = 5.
COOCCURRENCE_TABLES = {
    "web_pages": [
        (doc_id, *[None] * 4, ["ant 1 2 bee", "cow dog x y z bee"][doc_id % 2])
        for doc_id in range(10)
    ]
}


def bm25(tf, doc_length):
    return log(2) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * doc_length / (9 / 4)))


def expected_sample_ranks(query_id, *doc_ids):
    sorted_doc_ids = sorted(
        doc_ids, key=lambda doc_id: hashlib.md5(f"42:{doc_id}".encode()).hexdigest()
    )
    return [(query_id, doc_id, sorted_doc_ids.index(doc_id) + 1) for doc_id in doc_ids]


EXPECTED_NDCG = (1 + 2.5 / log2(3)) / (3 + 2.5 / log2(3) + 1 / 2)
EXPECTED = {
    "search_bm25": [
        (1, 1, bm25(2, 3), 1),
        (1, 3, bm25(1, 4), 2),
        (2, 2, bm25(1, 2), 2),
        (2, 3, bm25(3, 4), 1),
    ],
    "search_true_cosine": [
        *((1, 1, 2 / sqrt(5), 1), (1, 3, 1 / sqrt(10), 2)),
        *((2, 2, 1 / sqrt(2), 2), (2, 3, 3 / sqrt(10), 1)),
    ],
    "search_phrase": [(1, 1, 1, 2, 1), (1, 2, 1, 0, 2), (2, 3, 2, 0, 1)],
    "search_filtered": [
        (1, 1, date(2024, 1, 5), L / 3 / sqrt(5), 1),
        *((2, 2, None, L / 2, 1), (2, 3, date(2024, 2, 1), 1.5 * L / sqrt(20), 2)),
    ],
    "search_by_site": [
        (
            1,
            2,
            1,
            L / 2 / sqrt(2),
            "a.example",
            2,
            "Two",
            "https://a.example:80",
            "beecow",
        ),
        (2, 2, 1, L / 2, "a.example", 1, "Two", "https://a.example:80", "beecow"),
        (
            2,
            3,
            2,
            1.5 * L / sqrt(20),
            "b.example",
            1,
            "Three",
            "b.example",
            "cowcowcowant",
        ),
    ],
    "query_expansion": [
        *(
            (1, 1, "ant cow", L / sqrt(15), 2),
            (1, 2, "ant cow", L / sqrt(6), 1),
            (1, 3, "ant cow", L / sqrt(30), 3),
        ),
        *((2, 1, "bee ant", L / sqrt(20), 3), (2, 2, "bee ant", 1.5 * L / sqrt(8), 1)),
        (2, 3, "bee ant", 1.75 * L / sqrt(40), 2),
    ],
    "more_like_this": [
        *((1, 1, 2, 1 / sqrt(10), 2), (1, 3, 2, 3 / sqrt(20), 1)),
        *((2, 1, 2, 1 / sqrt(10), 2), (2, 3, 2, 3 / sqrt(20), 1)),
    ],
    "seed_sample": expected_sample_ranks(1, 1, 3) + expected_sample_ranks(2, 2, 3),
    "ranking_quality": [
        (1, "additive", 0.1, 0.5, EXPECTED_NDCG),
        (1, "cosine", 0.1, 0.5, EXPECTED_NDCG),
    ],
    "ranking_drift": [(1, 1, 1, None), (1, 3, 2, 1), (2, 2, 1, 1), (2, 3, 2, 2)],
    "scorer_agreement": [(1, 2, True, 2, 0, 1.0), (2, 2, True, 2, 0, 1.0)],
    "cluster_purity": [(1, 2, 2, 1.0, 0.5), (2, 2, 2, 1.0, 0.5)],
    "spelling_suggestions": [("antbeeant", 1, None, None), ("cot", 1, "cow", 2)],
    "query_segmentation": [
        ("antbeeant", 1, ["ant", "bee", "ant"], 6),
        ("cot", 1, None, None),
    ],
    "query_reformulations": [
        ("antbeeant", "ant", 1, 1, False),
        ("cot", "cow", 1, 1, False),
    ],
    "term_trends": [(2024, 2, "cow", 2, 2.0, 2 * L, 1)],
    "index_merge": [
        *(
            ("ant", 1, 2 / 3 * log10(5 / 2), "web_pages"),
            ("ant", 5, log10(5 / 2), "corpus_lines"),
        ),
        *(
            ("bee", 1, log10(5 / 3) / 3, "web_pages"),
            ("bee", 2, log10(5 / 3) / 2, "web_pages"),
        ),
        *(
            ("bee", 3, log10(5 / 3), "corpus_lines"),
            ("cow", 2, log10(5) / 2, "web_pages"),
        ),
    ],
    "related_terms": [
        (*pair.split(), 5, log10(4), 1)
        for pair in ("ant bee", "bee ant", "cow dog", "dog cow")
    ],
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected queries concurrently and yield a mapping of query name to a future of its sorted rows."""
    default_dir, cooccurrence_dir = (
        write_tables(tmp_path_factory.mktemp("worked"), tables)
        for tables in (TABLES, COOCCURRENCE_TABLES)
    )

    def run_query(name):
        return collect_sorted_rows(
            all_queries()[name](
                spark, cooccurrence_dir if name == "related_terms" else default_dir
            )
        )

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_query, name) for name in selected_queries}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(outcomes, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[name]
    ]
    assert outcomes[name].result() == expected
