"""Read the current state of a corpus stored as crawl files, a page table or a page store."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, first, struct

from pagesift.maintenance.changes import latest_versions
from pagesift.maintenance.page_store import PageStore
from pagesift.sources.crawl import parse_lines, find_duplicate_ids, filter_valid_records
from pagesift.sources.files import Folder
from pagesift.sources.fingerprints import Fingerprint, file_id, list_files
from pagesift.sources.journal import Journal, resolve_existing_path
from pagesift.sources.lines import read_lines
from pagesift.sources.tables import PAGE_FIELDS, SCHEMAS


class Corpus(ABC):
    """A file-based collection of page records, in which several records may share a `doc_id`."""

    def __init__(self, spark: SparkSession, path: str, *folders: str):
        self.spark = spark
        self.path = path
        self._folders = folders
        # List the files before reading any, so a concurrent modification is later detected as a change.
        self._listing = list_files(spark, *folders)

    @cached_property
    def fingerprint(self) -> Fingerprint:
        """The fingerprint of the files at the time the corpus was opened."""
        return Fingerprint.of(self._listing)

    @abstractmethod
    def records(self) -> DataFrame:
        """Return every record with a non-null id, with its `file_id`, `doc_id` and page fields."""

    def pages(self) -> DataFrame:
        """Return all valid pages. Only ids are shuffled to detect duplicates."""
        records = self.records()
        return filter_valid_records(records, find_duplicate_ids(records)).select(
            "doc_id", *PAGE_FIELDS
        )

    def pages_among(self, records: DataFrame) -> DataFrame:
        """Resolve `records` to pages, dropping duplicated ids. The input must hold every record for its ids."""
        page = first(struct(*PAGE_FIELDS)).alias("page")
        records_by_id = records.groupBy("doc_id").agg(count("*").alias("claims"), page)
        return records_by_id.filter("claims = 1").select("doc_id", "page.*")


class CrawlCorpus(Corpus):
    """A corpus stored as pipe-delimited text files."""

    def lines(self) -> DataFrame:
        """Return every parsed line with its `file_id`. Malformed lines have a `reject_reason` and a null `doc_id`."""
        return parse_lines(read_lines(self.spark, *self._folders)).select(
            "*", file_id("file_name")
        )

    def records(self) -> DataFrame:
        return (
            self.lines()
            .filter("doc_id IS NOT NULL")
            .select("file_id", "doc_id", *PAGE_FIELDS)
        )


class TableCorpus(Corpus):
    """A corpus stored as a Parquet table of pages."""

    def records(self) -> DataFrame:
        table = self.spark.read.schema(SCHEMAS["web_pages"]).parquet(*self._folders)
        return table.select(file_id(), "*").filter("doc_id IS NOT NULL")


class StoreCorpus(Corpus):
    """A corpus backed by a `PageStore`, which resolves each page to its latest version."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = PageStore(spark, path)
        self._entries = self._store.journal.current()
        super().__init__(
            spark, path, *(f"{entry.path}/pages" for entry in self._entries)
        )

    def records(self) -> DataFrame:
        return self._store.journal.read("pages", self._entries).select(file_id(), "*")

    def pages(self) -> DataFrame:
        return self._store.pages()

    def pages_among(self, records: DataFrame) -> DataFrame:
        return (
            latest_versions(records)
            .filter("NOT deleted")
            .select("doc_id", *PAGE_FIELDS)
        )


def open_corpus(spark: SparkSession, path: str) -> Corpus:
    """Open the corpus at `path`, detecting its format. Raises `FileNotFoundError` if it does not exist."""
    resolved_path = resolve_existing_path(spark, path, "corpus")
    if (
        Journal(spark, path).exists()
        and Folder(spark, f"{resolved_path}/pages").exists()
    ):
        return StoreCorpus(spark, path)
    root = Folder(spark, resolved_path)
    first_file = next(root.walk(hidden=False), "") if root.exists() else resolved_path
    return (TableCorpus if first_file.endswith(".parquet") else CrawlCorpus)(
        spark, path, resolved_path
    )
