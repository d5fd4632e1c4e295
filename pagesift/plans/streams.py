"""Streaming jobs, run by replaying historical data.

Each query writes its source table to an input directory in several batches and restarts the job from its
checkpoint for each batch. Rerunning with the same `work_dir` resumes an interrupted run.
"""

from pyspark.sql import DataFrame, SparkSession

from pagesift.clustering.corpus import CorpusClusters, fit_corpus_clusters
from pagesift.maintenance.index_store import IndexStore
from pagesift.operators.indexing import index_pages, with_idf
from pagesift.sources.scratch import new_scratch_path
from pagesift.sources.search_index import read_search_index, write_search_index
from pagesift.sources.tables import (
    PAGE_FIELDS,
    read_pages,
    read_saved_searches,
    read_table,
)
from pagesift.streaming.arriving_pages import ClusterAssignments, SavedSearchAlerts
from pagesift.streaming.crawl_ingest import IncrementalCrawlIndex
from pagesift.streaming.requests import HourlyTrends, RequestAnswers
from pagesift.streaming.runner import replay_events, replay_lines
from pagesift.streaming.sessions import SearchSessions


def stream_corpus_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index crawl files incrementally as they arrive, and return the final weights and norms."""
    store = IncrementalCrawlIndex(spark, work_dir or new_scratch_path(spark, "index"))
    replay_lines(read_table(spark, data_dir, "corpus_lines"), store.consume, store.path)
    return store.index().weights.select("term", "doc_id", "weight", "norm_sq")


def stream_index_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the stored pages and term statistics from the change feed, and return the vocabulary."""
    store = IndexStore(spark, work_dir or new_scratch_path(spark, "index"), PAGE_FIELDS)
    store.create(read_pages(spark, data_dir))
    replay_events(
        read_table(spark, data_dir, "page_changes"),
        "change_id",
        store.merge,
        store.path,
    )
    return with_idf(store.frequencies(), store.pages().count())


def stream_saved_search_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an alert with a snippet for each incoming page that matches a saved search."""
    sink = SavedSearchAlerts(
        spark,
        work_dir or new_scratch_path(spark, "alerts"),
        read_saved_searches(spark, data_dir),
    )
    replay_events(
        read_table(spark, data_dir, "page_changes"), sink.key, sink.consume, sink.path
    )
    return sink.table("alerts")


def stream_cluster_assignment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and persist clusters for `web_pages`, then assign each incoming page to one of them."""
    work_dir = work_dir or new_scratch_path(spark, "clusters")
    fit_corpus_clusters(index_pages(read_pages(spark, data_dir)), work_dir)
    sink = ClusterAssignments(
        spark, f"{work_dir}/arrivals", CorpusClusters(spark, work_dir)
    )
    replay_events(
        read_table(spark, data_dir, "page_changes"), sink.key, sink.consume, sink.path
    )
    return sink.table("assignments")


def stream_search_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the search index, then use it to serve each logged request exactly once."""
    work_dir = work_dir or new_scratch_path(spark, "requests")
    write_search_index(
        index_pages(read_pages(spark, data_dir), by_page=True), f"{work_dir}/index"
    )
    sink = RequestAnswers(
        spark, f"{work_dir}/answers", read_search_index(spark, f"{work_dir}/index")
    )
    replay_events(
        read_table(spark, data_dir, "query_log"), sink.key, sink.consume, sink.path
    )
    return sink.table("answers")


def stream_query_trends(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the ten most searched terms in each hourly window."""
    sink = HourlyTrends(spark, work_dir or new_scratch_path(spark, "trends"))
    replay_events(
        read_table(spark, data_dir, "query_log"), sink.key, sink.consume, sink.path
    )
    return sink.top_words()


def stream_search_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each visitor's search sessions, with the number of distinct queries per session."""
    sink = SearchSessions(spark, work_dir or new_scratch_path(spark, "sessions"))
    replay_events(
        read_table(spark, data_dir, "query_log"), sink.key, sink.consume, sink.path
    )
    return sink.table("sessions")
