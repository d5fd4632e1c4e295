"""Jobs that build tables and indexes from raw crawls, stored pages and legacy index files."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size

from pagesift.operators.indexing import (
    Index,
    explode_cells,
    count_words,
    term_frequencies,
)
from pagesift.operators.overlap import alongside
from pagesift.operators.partitioning import spread
from pagesift.serving.corpus import CrawlCorpus, open_corpus
from pagesift.serving.directory import write_corpus_directory
from pagesift.serving.index import (
    FullScanIndex,
    get_corpus_directory_path,
    open_index,
    writing_copies,
)
from pagesift.sources.archive import read_archive
from pagesift.sources.crawl import (
    LINE_COLUMNS,
    read_crawl,
    read_page_tree,
    split_valid_and_rejected,
    find_duplicate_ids,
    filter_valid_records,
)
from pagesift.sources.index_files import IndexFiles, write_index_files
from pagesift.sources.journal import publish_table
from pagesift.sources.ranges import KeyCounts
from pagesift.sources.reporting import quarantine
from pagesift.sources.scratch import materialize, scratch_scope


def load_corpus(
    spark: SparkSession, corpus_path: str, pages_path: str, quarantine_path: str
) -> DataFrame:
    """Write a crawl's valid lines to a typed page table and return it. Rejected lines are quarantined."""
    with scratch_scope(spark):
        crawl = read_crawl(spark, corpus_path)
        with alongside(spark, lambda: quarantine(crawl.rejected, quarantine_path)):
            return publish_table(crawl.pages, pages_path)


def index_corpus(
    spark: SparkSession,
    corpus_path: str,
    weights_path: str,
    norms_path: str,
    quarantine_path: str | None = None,
    lookup: bool = True,
) -> None:
    """Write the weights and norms files for a pipe-delimited crawl, a page table or a page store.

    A crawl's rejected lines are written to `quarantine_path`. With `lookup`, the job also writes
    partitioned copies of the index and a corpus directory, so that searches can skip irrelevant files.
    """
    corpus = open_corpus(spark, corpus_path)
    with scratch_scope(spark), ExitStack() as background_jobs:
        if isinstance(corpus, CrawlCorpus):
            # Even reading ids requires a full parse of the text, so materialize once and reuse in later steps.
            records = _materialize_word_counts(corpus.records(), "file_id")
            duplicate_ids = materialize(find_duplicate_ids(records))
            pages = filter_valid_records(records, duplicate_ids)
            if quarantine_path:
                rejected = split_valid_and_rejected(
                    corpus.lines(), duplicate_ids
                ).rejected.select(*LINE_COLUMNS, "reject_reason")
                background_jobs.enter_context(
                    alongside(spark, lambda: quarantine(rejected, quarantine_path))
                )
        else:
            records, pages = None, _materialize_word_counts(corpus.pages())
        if lookup:
            directory_path = get_corpus_directory_path(weights_path)
            background_jobs.enter_context(
                alongside(
                    spark,
                    lambda: write_corpus_directory(corpus, directory_path, records),
                )
            )
        _write_index(pages, weights_path, norms_path, lookup)


def index_folder(
    spark: SparkSession,
    folder_path: str,
    weights_path: str,
    norms_path: str,
    quarantine_path: str,
) -> None:
    """Write the weights and norms files for a folder tree with one file per page."""
    with scratch_scope(spark):
        crawl = read_page_tree(spark, folder_path)
        with alongside(spark, lambda: quarantine(crawl.rejected, quarantine_path)):
            _write_index(
                _materialize_word_counts(crawl.pages),
                weights_path,
                norms_path,
                lookup=False,
            )


def refresh_lookup(
    spark: SparkSession, corpus_path: str, weights_path: str, norms_path: str
) -> None:
    """Restore file skipping after the corpus or index files have changed. Weights are not recomputed.

    The refresh is incremental: only stale data is rebuilt, and only new or rewritten corpus files are read.
    `weights_path` must be a folder, since the partitioned copies and corpus directory are stored inside it.
    """
    corpus = open_corpus(spark, corpus_path)
    index = open_index(spark, weights_path, norms_path)
    with scratch_scope(spark), ExitStack() as background_jobs:
        if isinstance(index, FullScanIndex):
            cells = materialize(index.files.joined())
            term_key_counts = KeyCounts.of_rows(cells, "term")
            doc_key_counts = KeyCounts.of_rows(cells, "doc_id")
            background_jobs.enter_context(
                writing_copies(
                    cells, term_key_counts, doc_key_counts, weights_path, norms_path
                )
            )
        write_corpus_directory(corpus, get_corpus_directory_path(weights_path))


def import_archive(
    spark: SparkSession, weights_path: str, norms_path: str, output_path: str
) -> IndexFiles:
    """Import a legacy unquoted index as the `weights`, `norms` and `quarantine` tables under `output_path`."""
    archive = read_archive(spark, weights_path, norms_path)
    quarantine(archive.rejected(), f"{output_path}/quarantine")
    weights, norms = archive.index_files()
    return IndexFiles(
        publish_table(weights, f"{output_path}/weights"),
        publish_table(norms, f"{output_path}/norms"),
    )


def _materialize_word_counts(pages: DataFrame, *extra_columns: str) -> DataFrame:
    return materialize(
        count_words(spread(pages.select("doc_id", *extra_columns, "body"))).drop("body")
    )


def _write_index(
    page_word_counts: DataFrame, weights_path: str, norms_path: str, lookup: bool
) -> None:
    """Write the index, deriving the page count, norms and cells from the same materialized word counts."""
    cells = explode_cells(page_word_counts)
    totals = page_word_counts.agg(
        count("*"), coalesce(F.sum(size("counts.tf")), lit(0))
    )
    with alongside(page_word_counts.sparkSession, totals.first) as totals_future:
        doc_frequencies = materialize(term_frequencies(cells).select("term", "df"))
    page_count, cell_count = totals_future.result()
    index = Index.of(cells, page_count, doc_frequencies)
    with ExitStack() as background_jobs:
        if lookup:
            term_key_counts = KeyCounts(
                index.vocabulary.terms, "term", col("df"), cell_count
            )
            doc_key_counts = KeyCounts(
                page_word_counts, "doc_id", size("counts.tf"), cell_count
            )
            background_jobs.enter_context(
                writing_copies(
                    index.weights,
                    term_key_counts,
                    doc_key_counts,
                    weights_path,
                    norms_path,
                )
            )
        write_index_files(
            IndexFiles(index.weights, page_word_counts.filter("word_count > 0")),
            weights_path,
            norms_path,
        )
