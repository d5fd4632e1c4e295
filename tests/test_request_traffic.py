"""Scans and shuffles for a batch of search requests whose terms exceed the broadcast limit."""

from datetime import timedelta

import pytest

from pagesift.operators.indexing import index_pages
from pagesift.operators.retrieval import rank_for_text
from pagesift.plans import streams, streams_sql
from pagesift.sources.journal import resolve_published_path
from pagesift.sources.search_index import read_search_index, write_search_index
from pagesift.sources.tables import SCHEMAS, read_pages
from pagesift.streaming.requests import RequestAnswers
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.made_up_tables import START_TIME
from tests.scans import planned_scans, planned_shuffles


@pytest.fixture(scope="module")
def pages(spark):
    """Return synthetic pages: 100 sharing a common term, two with no terms, and two with duplicate IDs."""
    regular_rows = [
        (doc_id, f"common own{doc_id} group{doc_id % 7}") for doc_id in range(100)
    ]
    edge_case_rows = [(100, None), (101, " "), regular_rows[3], (4, "own4 own4 other")]
    return spark.createDataFrame(
        regular_rows + edge_case_rows, "doc_id long, body string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def index_path(pages, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("search-index"))
    write_search_index(index_pages(pages), path)
    return path


@pytest.fixture
def many_words(split_everything, monkeypatch):
    monkeypatch.setattr("pagesift.operators.joins.MAX_PUSHED_KEYS", 0)


def requests(spark, *events):
    """Build anonymous search requests from `(request_id, text)` tuples."""
    rows = [
        (request_id, None, text, None, START_TIME + timedelta(minutes=request_id))
        for request_id, text in events
    ]
    return spark.createDataFrame(rows, SCHEMAS["query_log"]).coalesce(1)


def test_batch_scans_index_once(spark, pages, index_path, tmp_path, many_words):
    sink = RequestAnswers(spark, str(tmp_path), read_search_index(spark, index_path))
    with planned_scans() as scans:
        sink.consume(
            requests(
                spark, (1, "common own4"), (1, "common own4"), (2, None), (3, "nowhere")
            ),
            "first",
        )
    postings_path = resolve_published_path(spark, index_path)
    assert sum(scan_paths.endswith(postings_path) for scan_paths in scans) == 1
    top_ids = [
        doc_id
        for _, doc_id in collect_sorted_rows(
            rank_for_text(pages, "common own4"), "rank", "doc_id"
        )[:10]
    ]
    answers = collect_sorted_rows(
        sink.table("answers"), "request_id", "hit_count", "top_doc_ids"
    )
    assert answers == [(1, 100, top_ids), (2, 0, []), (3, 0, [])]


@pytest.mark.parametrize(
    "counted", [True, False], ids=["with stored counts", "without"]
)
def test_lookup_salts_hot_term(
    spark, pages, tmp_path, monkeypatch, many_words, counted
):
    if not counted:
        monkeypatch.setattr(
            "pagesift.sources.search_index.write_key_counts", lambda *_: None
        )
    index = index_pages(pages)
    keys_df = spark.sql(
        "SELECT explode(array('common', 'common', 'own3', NULL)) AS term"
    )
    write_search_index(index, str(tmp_path))
    result_df = read_search_index(spark, str(tmp_path)).look_up(keys_df)
    assert "_lane" in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        index.weights.filter("term IN ('common', 'own3')"), *result_df.columns
    )


def test_subsequent_batch_avoids_recomputation(spark, index_path, tmp_path, many_words):
    sink = RequestAnswers(spark, str(tmp_path), read_search_index(spark, index_path))
    sink.consume(requests(spark, (1, "own3 other"), (2, None), (3, "nowhere")), "first")
    batch_df = requests(
        spark,
        (3, "nowhere"),
        (4, " other\town3"),
        (5, " "),
        (6, "nowhere"),
        (7, "own4"),
        (7, "own4"),
    )
    with planned_scans() as scans, planned_shuffles() as shuffles:
        sink.consume(batch_df, "second")
    assert sum(scan_paths.endswith("/known_answers") for scan_paths in scans) == 1
    # The new requests are scanned twice: once to extract their queries and once to join the answers back.
    assert (
        sum(
            ".second." in scan_paths and scan_paths.endswith("/events")
            for scan_paths in scans
        )
        == 2
    )
    assert {"query_id", "doc_id"} not in shuffles

    answers = {
        request_id: answer
        for request_id, *answer in collect_sorted_rows(sink.table("answers"))
    }
    assert (
        sink.table("answers").count() == 7 and sink.table("known_answers").count() == 4
    )
    assert answers[2] == answers[3] == answers[5] == answers[6] == [0, [], None]
    assert (
        answers[4] == answers[1]
        and answers[1][:2] == [2, [3, 4]]
        and answers[7][:2] == [1, [4]]
    )


def test_hot_query_in_batch_is_salted(spark, index_path, tmp_path, many_words):
    sink = RequestAnswers(spark, str(tmp_path), read_search_index(spark, index_path))
    answers = sink.derive(
        requests(spark, *((request_id, "own5") for request_id in range(100)))
    )["answers"]
    assert "_lane" in get_physical_plan(answers)
    assert collect_sorted_rows(answers, "request_id", "top_doc_ids") == [
        (request_id, [5]) for request_id in range(100)
    ]


def test_job_reads_each_page_once(spark, awkward_dir, monkeypatch):
    pages = read_pages(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        streams, "read_pages", lambda *_: pages.mapInArrow(count_rows, pages.schema)
    )
    answers = streams.stream_search_requests(spark, awkward_dir)
    assert rows_read.value == pages.count()
    assert_matches_sql(answers, streams_sql.STREAM_SEARCH_REQUESTS, awkward_dir)
