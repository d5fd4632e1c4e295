"""Tests for counting term co-occurrences with a task size that does not grow with the corpus."""

from collections import Counter

import pytest

from pagesift.reports.terms import compute_pmi, count_cooccurrences, find_related_terms
from pagesift.settings import ROWS_PER_TASK
from tests.comparing import collect_sorted_rows
from tests.conditions import session_settings
from tests.scans import stage_tasks, stored_frames

NO_COALESCE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.mark.parametrize("shares_per_core", [2, 6])
def test_map_and_reduce_task_counts_scale_with_corpus_size(spark, shares_per_core):
    min_tasks = shares_per_core * spark.sparkContext.defaultParallelism
    # Synthetic pages of ten words each, with no repeated words.
    body_expr = "array_join(transform(sequence(0, 9), place -> format_string('w%05d', id * 10 + place)), ' ')"
    pages = spark.range(20 * min_tasks).selectExpr(
        "id AS doc_id", f"{body_expr} AS body"
    )
    with session_settings(
        spark, {ROWS_PER_TASK: "200", **NO_COALESCE_CONF}
    ), stage_tasks(spark) as task_counts:
        counts = count_cooccurrences(pages)
    *_, map_tasks, reduce_tasks = task_counts
    assert map_tasks >= min_tasks and reduce_tasks >= min_tasks
    assert counts.count() == 20 * min_tasks * 2 * (9 + 8 + 7)


@pytest.mark.parametrize("rows_per_task", ["1", "500000"])
def test_edge_case_counts_are_independent_of_partitioning(spark, rows_per_task):
    empty_rows = [(1, None), (2, ""), (3, " \t\n"), (None, None)]
    text_rows = [
        (4, "aa bb aa"),
        (4, "aa bb aa"),
        (4, "bb cc"),
        (None, "aa 12 x a.b cc dd"),
        (5, "aa cc " * 40),
    ]
    expected = Counter()
    for _, body in text_rows:
        terms = [
            (position, word)
            for position, word in enumerate(body.split())
            if word not in ("12", "x", "a.b")
        ]
        expected.update(
            (a, b) for i, a in terms for j, b in terms if a != b and abs(i - j) <= 3
        )

    pages = spark.createDataFrame(empty_rows + text_rows, "doc_id long, body string")
    with session_settings(spark, {ROWS_PER_TASK: rows_per_task}):
        assert collect_sorted_rows(count_cooccurrences(pages)) == sorted(
            (*pair, count) for pair, count in expected.items()
        )
        assert (
            count_cooccurrences(pages.filter("body IS NULL")).isEmpty()
            and count_cooccurrences(pages.limit(0)).isEmpty()
        )


def test_rare_pairs_contribute_to_pmi_without_being_materialized(spark):
    # Synthetic pages: each has the same frequent pair plus two other words that co-occur only once.
    bodies = [(a, f"aa bb 1 2 w{a} 1 2 w{b}") for a in range(30) for b in range(a)]
    pages = spark.createDataFrame(
        [*bodies, (None, "aa aa 語é"), (1, None)], "doc_id long, body string"
    )
    with stored_frames() as materialized_dfs:
        related = find_related_terms(pages, limit=100)
    assert max(df.count() for df in materialized_dfs) < len(bodies) / 4
    assert (
        collect_sorted_rows(related.drop("rank"))
        == collect_sorted_rows(compute_pmi(count_cooccurrences(pages), 5))
        != []
    )


def test_session_conf_is_unchanged(spark):
    original_conf = spark.conf.getAll
    count_cooccurrences(
        spark.createDataFrame([(1, "aa bb")], "doc_id long, body string")
    )
    assert spark.conf.getAll == original_conf
