"""Incremental maintenance of the page store and the index."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.maintenance.changes import apply_changes
from pagesift.maintenance.index_store import IndexStore
from pagesift.maintenance.page_store import PageStore
from pagesift.operators.retrieval import score_pages
from pagesift.reports.quality import compare_first_pages
from pagesift.sources.crawl import validate_lines
from pagesift.sources.scratch import new_scratch_path
from pagesift.sources.tables import read_pages, read_queries, read_table

FEED_BATCHES = 3


def corpus_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Persist `web_pages`, merge the change feed into it in batches, and return the merged table.

    Rerunning with the same `work_dir` resumes an interrupted run from the first uncommitted batch.
    """
    store = PageStore(spark, work_dir or new_scratch_path(spark, "pages"))
    store.create(read_pages(spark, data_dir))
    store.merge_in_batches(read_table(spark, data_dir, "page_changes"), FEED_BATCHES)
    return store.pages()


def index_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Persist an index of `web_pages`, apply the change feed to it, and return its weights and norms."""
    store = IndexStore(spark, work_dir or new_scratch_path(spark, "index"))
    store.create(read_pages(spark, data_dir))
    store.merge_in_batches(read_table(spark, data_dir, "page_changes"), batches=1)
    return store.index().weights.select("term", "doc_id", "weight", "norm_sq")


def index_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index `web_pages` and `corpus_lines` separately, then merge the two indexes.

    `corpus_lines` takes precedence when both contain the same `doc_id`.
    """
    work_dir = work_dir or new_scratch_path(spark, "indexes")
    pages_by_origin = {
        "web_pages": read_pages(spark, data_dir),
        "corpus_lines": validate_lines(
            read_table(spark, data_dir, "corpus_lines")
        ).pages,
    }
    stores_by_origin = {
        origin: IndexStore(spark, f"{work_dir}/{origin}") for origin in pages_by_origin
    }
    for origin, pages in pages_by_origin.items():
        stores_by_origin[origin].create(pages)
    merged_store = IndexStore(spark, f"{work_dir}/merged", ["origin"])
    merged_store.replace_with_union(stores_by_origin)
    return merged_store.index("origin").weights.select(
        "term", "doc_id", "weight", "origin"
    )


def ranking_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each query's top ten results before and after applying the change feed."""
    pages = read_pages(spark, data_dir)
    queries = read_queries(spark, data_dir)
    updated_pages = apply_changes(pages, read_table(spark, data_dir, "page_changes"))
    return compare_first_pages(
        score_pages(pages, queries), score_pages(updated_pages, queries)
    )
