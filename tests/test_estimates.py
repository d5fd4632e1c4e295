"""Test that approximate queries stay within their documented error bounds of the exact results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pagesift.operators import related_pages as related
from pagesift.operators.indexing import index_pages
from pagesift.plans import estimates
from pagesift.plans.shared_sql import (
    LOGGED_RANKING,
    SAVED_RANKING,
    WEB_INDEX,
    build_statement,
)
from pagesift.sources.journal import read_published_table
from pagesift.sources.tables import read_pages
from tests.comparing import collect_sorted_rows, fetch_sql_rows
from tests.dense_pages import build_dense_tfidf_matrix
from tests.made_up_tables import write_tables


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_vocabulary_sizes(spark, data_dir):
    select = """
    SELECT if(grouping(name) = 1, 'all', 'category'), coalesce(name, ''), count(DISTINCT doc_id), count(term),
        count(DISTINCT term)
    FROM (SELECT doc_id, coalesce(category, '') AS name FROM corpus) LEFT JOIN tokens USING (doc_id)
    GROUP BY ROLLUP (name)"""
    exact = sorted(fetch_sql_rows(build_statement(WEB_INDEX, select=select), data_dir))
    for actual, expected in zip(
        collect_sorted_rows(estimates.approx_vocabulary(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert actual[:-1] == expected[:-1]
        assert actual[-1] == pytest.approx(expected[-1], rel=0.05, abs=2)


def test_hit_counts(spark, data_dir):
    select = """
    SELECT query_text, count(df), coalesce(max(df), 0), coalesce(sum(df), 0),
        (SELECT count(*) FROM scores WHERE scores.query_id = query_text)
    FROM queries JOIN (SELECT DISTINCT query_id, term FROM query_words) USING (query_id)
        LEFT JOIN vocabulary USING (term)
    GROUP BY query_text"""
    exact = sorted(
        fetch_sql_rows(build_statement(LOGGED_RANKING, select=select), data_dir)
    )
    for actual, expected in zip(
        collect_sorted_rows(estimates.approx_hit_counts(spark, data_dir)),
        exact,
        strict=True,
    ):
        text, known_term_count, lower_bound, upper_bound, hit_count = expected
        assert actual[:2] == (text, known_term_count)
        assert lower_bound <= actual[2] <= upper_bound
        assert actual[2] == pytest.approx(hit_count, rel=0.1, abs=2)


def test_frequent_terms(spark, data_dir):
    exact = dict(
        fetch_sql_rows(
            build_statement(
                WEB_INDEX, select="SELECT term, occurrences FROM vocabulary"
            ),
            data_dir,
        )
    )
    total = sum(exact.values())
    actual = estimates.approx_frequent_terms(spark, data_dir).collect()
    assert {row.term for row in actual} >= {
        term for term, count in exact.items() if count >= 0.001 * total
    }
    for row in actual:
        assert row.total_words == total
        assert exact[row.term] >= 0.0005 * total
        assert abs(row.estimated_count - exact[row.term]) <= 0.0002 * total


def test_score_quantiles(spark, data_dir):
    select = "SELECT query_id, list(score ORDER BY score) FROM scores GROUP BY query_id"
    exact = dict(
        fetch_sql_rows(build_statement(SAVED_RANKING, select=select), data_dir)
    )
    actual = estimates.approx_score_quantiles(spark, data_dir).collect()
    assert {row.search_id: row.hit_count for row in actual} == {
        key: len(scores) for key, scores in exact.items()
    }
    for row in actual:
        scores = exact[row.search_id]
        assert row.max_score == pytest.approx(scores[-1])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = np.floor((quantile - 0.005) * len(scores))
            max_rank = np.ceil((quantile + 0.005) * len(scores))
            assert np.isclose(
                scores[max(int(min_rank), 1) - 1 : int(max_rank)],
                value,
                rtol=1e-9,
                atol=0,
            ).any()


def test_top_k_from_pruned_index(spark, data_dir, tmp_path):
    exact = defaultdict(dict)
    select = "SELECT query_id, doc_id, score FROM ranked ORDER BY rank"
    for text, doc_id, score in fetch_sql_rows(
        build_statement(LOGGED_RANKING, select=select), data_dir
    ):
        exact[text][doc_id] = score
    actual = estimates.approx_top_k(spark, data_dir, str(tmp_path)).collect()
    assert Counter(row.query_text for row in actual) == {
        text: min(10, len(hits)) for text, hits in exact.items()
    }
    assert all(
        row.score == pytest.approx(exact[row.query_text][row.doc_id]) for row in actual
    )
    in_top_k = np.array(
        [
            row.score >= list(exact[row.query_text].values())[:10][-1] - 1e-12
            for row in actual
        ]
    )
    assert in_top_k.mean() >= 0.95
    assert in_top_k[[len(exact[row.query_text]) > 100 for row in actual]].mean() >= 0.8
    report = read_published_table(spark, f"{tmp_path}/size_report").first()
    pruned_df = read_published_table(spark, f"{tmp_path}/pruned_index")
    assert pruned_df.count() == report.pruned_postings < report.full_postings


def assert_link_quality(links_df, data_dir):
    pages = build_dense_tfidf_matrix(data_dir)
    cosines = pages.unit @ pages.unit.T
    np.fill_diagonal(cosines, 0)
    top_cosines = -np.sort(-cosines, axis=1)[:, :5]
    links_by_doc = defaultdict(list)
    for link in sorted(
        links_df.collect(),
        key=lambda link: (-round(link.similarity, 12), link.related_doc_id),
    ):
        assert (
            0.3
            <= link.similarity
            == pytest.approx(
                cosines[pages.row[link.doc_id], pages.row[link.related_doc_id]]
            )
        )
        links_by_doc[link.doc_id].append(link)
    for links in links_by_doc.values():
        assert [link.rank for link in links] == [1, 2, 3, 4, 5][
            : len({link.related_doc_id for link in links})
        ]
    true_positives = sum(
        link.similarity >= top_cosines[pages.row[doc_id], -1] - 1e-9
        for doc_id, links in links_by_doc.items()
        for link in links
    )
    assert true_positives >= 0.9 * (top_cosines >= 0.3).sum()


def test_related_pages(spark, data_dir):
    assert_link_quality(estimates.approx_related_pages(spark, data_dir), data_dir)


def test_related_pages_when_posting_lists_exceed_tile_size(spark, data_dir):
    assert_link_quality(
        related.find_related_pages(
            index_pages(read_pages(spark, data_dir)).weights, tile_side=16
        ),
        data_dir,
    )


def test_related_pages_maintain_recall_with_near_linear_comparisons_as_topics_grow(
    spark, tmp_path, monkeypatch
):
    """Use synthetic pages from three topics. Each page has its topic's 3 keywords and 20 of its 40 other words."""
    pair_counts = Counter()
    original_best_in_tiles = related.best_in_tiles

    def counting_best_in_tiles(assignments_df, *args):
        tile_pairs_df = assignments_df.groupBy("tile").agg(
            expr("count_if(asks) * count_if(offers) AS pairs")
        )
        pair_counts[topic_size] += tile_pairs_df.agg(F.sum("pairs")).first()[0]
        return original_best_in_tiles(assignments_df, *args)

    monkeypatch.setattr(related, "best_in_tiles", counting_best_in_tiles)
    rng = random.Random(4)
    for topic_size in (500, 2_000):
        sampled_words = [
            [0, 1, 2] * 6 + rng.sample(range(3, 43), 20) for _ in range(3 * topic_size)
        ]
        bodies = [
            " ".join(f"s{i % 3}w{word}" for word in words)
            for i, words in enumerate(sampled_words)
        ]
        pages = [
            (doc_id, None, None, None, None, body) for doc_id, body in enumerate(bodies)
        ]
        data_dir = write_tables(tmp_path / str(topic_size), {"web_pages": pages})
        assert_link_quality(estimates.approx_related_pages(spark, data_dir), data_dir)
    assert (
        pair_counts[2_000] < 10 * pair_counts[500]
    ), "all pairs would be sixteen times as many"
