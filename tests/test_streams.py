"""Streaming jobs under failures, duplicate deliveries and late events."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pagesift.plans.crawls_sql import BUILD_INDEX, CORPUS_VALIDATE
from pagesift.plans.streams import stream_corpus_ingest
from pagesift.sources import scratch
from pagesift.sources.tables import SCHEMAS, read_table
from pagesift.streaming.crawl_ingest import IncrementalCrawlIndex
from pagesift.streaming.requests import HourlyTrends
from pagesift.streaming.runner import replay_lines, start, read_event_stream
from pagesift.streaming.sessions import SearchSessions
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.conditions import stop_at_commit
from tests.made_up_tables import START_TIME, write_tables


def requests(spark, *events):
    """Build one visitor's requests from `(request_id, text, event minute, arrival delay in minutes)` tuples."""
    rows = [
        (
            request_id,
            1,
            text,
            START_TIME + timedelta(minutes=minute),
            START_TIME + timedelta(minutes=minute + delay),
        )
        for request_id, text, minute, delay in events
    ]
    return spark.createDataFrame(rows, SCHEMAS["query_log"])


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_failed_batch_is_counted_exactly_once_after_restart(spark, tmp_path, committed):
    input_path = str(tmp_path / "inbox")
    output_path = str(tmp_path / "trends")

    def run_stream(sink):
        start(
            read_event_stream(spark, input_path, SCHEMAS["query_log"]),
            sink.consume,
            output_path,
        ).awaitTermination()

    sink = HourlyTrends(spark, output_path)
    requests(spark, (1, "a a b", 0, 0), (2, "a", 59, 60)).write.parquet(input_path)
    run_stream(sink)
    requests(
        spark, (2, "a", 59, 60), (3, "a", 1, 61), (4, "a", 2, 0), (4, "a", 2, 0)
    ).write.parquet(input_path, "append")
    with pytest.raises(StreamingQueryException), stop_at_commit(
        sink.journal, "batch-1", committed
    ):
        run_stream(sink)

    sink = HourlyTrends(spark, output_path)
    run_stream(sink)
    assert collect_sorted_rows(sink.top_words(), "rank", "term", "request_count") == [
        (1, "a", 3),
        (2, "b", 1),
    ]
    assert collect_sorted_rows(
        sink.table("set_aside"), "request_id", "reject_reason"
    ) == [(3, "too_late")]


def test_late_request_merges_sessions_after_compaction(spark, tmp_path):
    sink = SearchSessions(spark, str(tmp_path))
    sink.consume(
        requests(spark, (1, "a b", 0, 0), (2, " a  b", 60, 0), (3, "b a", 91, 0)),
        "first",
    )
    assert (
        collect_sorted_rows(sink.table("sessions"), "request_count", "distinct_queries")
        == [(1, 1)] * 3
    )
    sink.compact()
    sink.consume(requests(spark, (4, None, 30, 100_000), (1, "a b", 0, 0)), "second")
    assert collect_sorted_rows(
        sink.table("sessions"), "request_count", "distinct_queries"
    ) == [(1, 1), (3, 1)]


def test_interrupted_ingest_resumes_and_quarantines_retracted_pages(
    spark, awkward_dir, tmp_path
):
    index = IncrementalCrawlIndex(spark, str(tmp_path))
    with pytest.raises(StreamingQueryException), stop_at_commit(
        index.journal, "batch-1"
    ):
        replay_lines(
            read_table(spark, awkward_dir, "corpus_lines"), index.consume, index.path
        )
    assert_matches_sql(
        stream_corpus_ingest(spark, awkward_dir, index.path), BUILD_INDEX, awkward_dir
    )
    assert len(index.journal.history()) == 3
    expected_sql = f"SELECT raw_line, reject_reason FROM ({CORPUS_VALIDATE})"
    assert_matches_sql(index.rejected().drop("file_name"), expected_sql, awkward_dir)


def test_ingest_rerun_processes_only_new_lines(spark, tmp_path):
    def ingest(num_lines):
        lines = [
            ("made-up.txt", f"{doc_id}|t|c|u|d|word{doc_id}")
            for doc_id in range(num_lines)
        ]
        data_dir = write_tables(tmp_path / str(num_lines), {"corpus_lines": lines})
        return collect_sorted_rows(
            stream_corpus_ingest(spark, data_dir, str(tmp_path / "index")), "doc_id"
        )

    assert [len(ingest(num_lines)) for num_lines in (6, 12, 12)] == [6, 12, 12]
    with pytest.raises(ValueError, match="no longer"):
        ingest(11)


def test_unbounded_session_materializes_constant_rows_per_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pagesift.sources.journal.FOLD_AFTER_DELTAS", 3)
    sink = SearchSessions(spark, str(tmp_path))
    rows_per_batch = []
    original_store = scratch.store

    def store_and_count(df, path):
        stored_df = original_store(df, path)
        rows_per_batch[-1] += scratch.row_count(stored_df)
        return stored_df

    monkeypatch.setattr(scratch, "store", store_and_count)
    for batch_id in range(5):
        rows_per_batch.append(0)
        minutes = range(100 * batch_id, 100 * batch_id + 100)
        sink.consume(
            requests(
                spark, *((minute, f"q{minute % 7}", minute, 0) for minute in minutes)
            ),
            f"batch-{batch_id}",
        )
    assert collect_sorted_rows(
        sink.table("sessions"), "request_count", "distinct_queries"
    ) == [(500, 7)]
    assert len(set(rows_per_batch[1:])) == 1 and sink.table("tried").count() == 7
    assert [entry.label for entry in sink.journal.current()] == ["compacted", "batch-4"]


def test_duplicate_id_permanently_retracts_page(spark, tmp_path):
    index = IncrementalCrawlIndex(spark, str(tmp_path))
    for batch_id, raw_ids in enumerate([("7", "8", "9"), ("007",), ("+7",)]):
        lines = [
            ("made-up.txt", f"{raw_id}|t|c|u|d|all only{raw_id}") for raw_id in raw_ids
        ]
        index.consume(
            spark.createDataFrame(lines, SCHEMAS["corpus_lines"]), f"batch-{batch_id}"
        )
    assert collect_sorted_rows(index.frequencies()) == [
        ("all", 2, 2),
        ("only8", 1, 1),
        ("only9", 1, 1),
    ]
    assert (
        collect_sorted_rows(index.rejected(), "reject_reason")
        == [("duplicate_id",)] * 3
    )
