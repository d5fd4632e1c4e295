"""Ingestion and indexing of the raw crawl data in `corpus_lines` and `page_files`."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.jobs.indexer import index_corpus, index_folder, load_corpus
from pagesift.sources.crawl import parse_lines, read_page_tree, validate_lines
from pagesift.sources.index_files import read_index_files
from pagesift.sources.lines import read_lines
from pagesift.sources.scratch import new_scratch_path
from pagesift.sources.tables import PAGE_FIELDS, read_table
from pagesift.sources.unpack import write_page_files, write_line_files


def corpus_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six fields of every well-formed crawl line, without checking for duplicate ids."""
    corpus_path = write_line_files(read_table(spark, data_dir, "corpus_lines"))
    return (
        parse_lines(read_lines(spark, corpus_path))
        .filter("doc_id IS NOT NULL")
        .select("doc_id", *PAGE_FIELDS)
    )


def corpus_read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and body of every valid page in the directory tree."""
    return read_page_tree(
        spark, write_page_files(read_table(spark, data_dir, "page_files"))
    ).pages


def corpus_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every crawl line that fails validation, with its rejection reason."""
    return validate_lines(read_table(spark, data_dir, "corpus_lines")).rejected


def corpus_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the crawl files into a typed pages table, quarantining invalid lines, and return that table."""
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    corpus_path = write_line_files(read_table(spark, data_dir, "corpus_lines"))
    return load_corpus(
        spark, corpus_path, f"{work_dir}/pages", f"{work_dir}/quarantine"
    )


def build_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index the crawl files into a weights file and a norms file, and return their joined contents."""
    work_dir = work_dir or new_scratch_path(spark, "index")
    index_paths = (f"{work_dir}/weights", f"{work_dir}/norms")
    corpus_path = write_line_files(read_table(spark, data_dir, "corpus_lines"))
    index_corpus(
        spark, corpus_path, *index_paths, f"{work_dir}/quarantine", lookup=False
    )
    return read_index_files(spark, *index_paths).joined()


def build_index_from_folder(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index a directory tree with one file per page, and return the written weights joined to their norms."""
    work_dir = work_dir or new_scratch_path(spark, "index")
    index_paths = (f"{work_dir}/weights", f"{work_dir}/norms")
    pages_dir = write_page_files(read_table(spark, data_dir, "page_files"))
    index_folder(spark, pages_dir, *index_paths, f"{work_dir}/quarantine")
    return read_index_files(spark, *index_paths).joined()
