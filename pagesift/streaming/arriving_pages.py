"""Streaming jobs that process every new page version in the page change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from pagesift.clustering.corpus import CorpusClusters
from pagesift.operators.indexing import page_terms
from pagesift.operators.presentation import format_hits
from pagesift.operators.queries import query_vectors
from pagesift.operators.retrieval import (
    FILTER_COLUMNS,
    PAGE_FILTER_COLUMNS,
    passes_filters,
    with_filter_fields,
)
from pagesift.operators.scoring import match_terms
from pagesift.sources.tables import PAGE_FIELDS
from pagesift.streaming.sink import DeduplicatingEventSink

_CHANGE_AND_PAGE_ID_EXPRS = ("doc_id AS change_id", "page_id AS doc_id")


def _puts_as_pages(changes_df: DataFrame) -> DataFrame:
    """Convert each put event to a page keyed by its `change_id`, since the same page can arrive many times."""
    puts_df = changes_df.filter("change_kind = 'put'")
    return puts_df.selectExpr(
        "change_id AS doc_id", "doc_id AS page_id", "changed_at", *PAGE_FIELDS
    )


class SavedSearchAlerts(DeduplicatingEventSink):
    """Appends to `alerts` whenever a page contains all terms of a saved search and passes its filters."""

    key = "change_id"

    def __init__(self, spark: SparkSession, path: str, searches_df: DataFrame):
        super().__init__(spark, path)
        self._searches = searches_df
        self._vectors = query_vectors(searches_df, *FILTER_COLUMNS)

    def derive(self, events_df: DataFrame) -> dict[str, DataFrame]:
        pages_df = _puts_as_pages(events_df)
        matches_df = (
            match_terms(
                page_terms(with_filter_fields(pages_df), *PAGE_FILTER_COLUMNS),
                self._vectors,
            )
            .filter(passes_filters())
            .groupBy("query_id", "doc_id", "distinct_words")
            .agg(count("*").alias("found"))
            .filter("found = distinct_words")
        )
        formatted_df = format_hits(matches_df, pages_df, self._searches)
        return {
            "alerts": formatted_df.selectExpr(
                "query_id AS search_id",
                *_CHANGE_AND_PAGE_ID_EXPRS,
                "changed_at",
                "snippet"
            )
        }


class ClusterAssignments(DeduplicatingEventSink):
    """Appends each incoming page's nearest stored cluster to `assignments`, or null if no cluster is near."""

    key = "change_id"

    def __init__(self, spark: SparkSession, path: str, clusters: CorpusClusters):
        super().__init__(spark, path)
        self._clusters = clusters

    def derive(self, events_df: DataFrame) -> dict[str, DataFrame]:
        pages_df = _puts_as_pages(events_df)
        assignments_df = pages_df.join(self._clusters.place(pages_df), "doc_id", "left")
        return {
            "assignments": assignments_df.selectExpr(
                *_CHANGE_AND_PAGE_ID_EXPRS, "cluster_id", "distance"
            )
        }
