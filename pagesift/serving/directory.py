"""Look up corpus records by id, skipping files that cannot contain them.

A corpus directory maps each record to its file and stores the corpus fingerprint at write time. A file is
skipped only if it is unchanged and contains none of the requested ids, so a stale directory slows lookups
down but never returns a stale record.
"""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pagesift.operators.joins import look_up, build_in_predicate
from pagesift.serving.corpus import Corpus
from pagesift.sources.files import Folder
from pagesift.sources.fingerprints import FileChanges, Fingerprint
from pagesift.sources.journal import Journal
from pagesift.sources.ranges import KeyCounts, RangeTable, write_ranges
from pagesift.sources.scratch import select_materialized, materialize

logger = logging.getLogger(__name__)

_FINGERPRINT_FILE = "_corpus.json"


class CorpusChangedError(RuntimeError):
    """The corpus does not match its stored fingerprint, or there is no fingerprint to check against."""


class Directory:
    """A committed snapshot of the `(doc_id, file_id)` mapping, range-partitioned by `doc_id`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._places = RangeTable(spark, folder)
        self._fingerprint = Fingerprint(
            json.loads(Folder(spark, folder).read(_FINGERPRINT_FILE))
        )

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> "Directory | None":
        """Load the most recent directory at `path`, or return `None` if there is none."""
        history = Journal(spark, path).history()
        return cls(spark, history[-1].path) if history else None

    def changes(self, corpus: Corpus) -> FileChanges:
        """Diff the corpus against the stored fingerprint. Raises `FileNotFoundError` if all its files are gone."""
        if self._fingerprint and not corpus.fingerprint:
            raise FileNotFoundError(f"The corpus at {corpus.path} has no files")
        return corpus.fingerprint.changes_since(self._fingerprint)

    def files_for(self, ids: DataFrame, corpus: Corpus) -> set[int]:
        """Return the files that may contain `ids`: those mapped to them, plus all added or rewritten files."""
        changes = self.changes(corpus)
        matched_files = self._places.look_up(ids).select("file_id").distinct().collect()
        return (
            {row.file_id for row in matched_files} | changes.added | changes.rewritten
        )

    def brought_up_to(self, corpus: Corpus) -> DataFrame:
        """Return the up-to-date `(doc_id, file_id)` mapping, reading only added and rewritten corpus files."""
        changes = self.changes(corpus)
        unchanged_locations = self._places.rows().filter(
            f"NOT {build_in_predicate('file_id', changes.rewritten | changes.removed)}"
        )
        changed_records = corpus.records().filter(
            build_in_predicate("file_id", changes.added | changes.rewritten)
        )
        return unchanged_locations.unionByName(
            changed_records.select(unchanged_locations.columns)
        )


def write_corpus_directory(
    corpus: Corpus, path: str, records: DataFrame | None = None
) -> None:
    """Write the corpus directory to `path`, replacing the previous one.

    Pass `records` if they are already available. Otherwise the previous directory, if any, is updated
    incrementally, and nothing is written if it is already up to date.
    """
    if records is None:
        previous = Directory.latest(corpus.spark, path)
        if previous and not previous.changes(corpus):
            return
        records = previous.brought_up_to(corpus) if previous else corpus.records()
    locations = materialize(select_materialized(records, "doc_id", "file_id"))
    with Journal(corpus.spark, path).entry() as folder:
        write_ranges(
            locations, folder, KeyCounts.of_rows(locations, "doc_id"), "file_id"
        )
        Folder(corpus.spark, folder).write(
            _FINGERPRINT_FILE, json.dumps([*corpus.fingerprint.items()])
        )


def check_corpus_unchanged(
    corpus: Corpus, directory: Directory | None, require_unchanged: bool = False
) -> None:
    """Log a warning if the corpus has changed since its directory was written.

    With `require_unchanged`, raise `CorpusChangedError` if it has changed or has no directory.
    """
    if directory is None:
        if require_unchanged:
            raise CorpusChangedError(
                f"No fingerprint of the corpus at {corpus.path} has been stored"
            )
    elif changes := directory.changes(corpus):
        message = (
            f"The corpus at {corpus.path} has changed since it was listed ({changes})"
        )
        if require_unchanged:
            raise CorpusChangedError(message)
        logger.warning(message)


def fetch_records(
    corpus: Corpus, lookup_keys: DataFrame, directory: Directory | None = None
) -> DataFrame:
    """Return one row per distinct `doc_id` in `lookup_keys`, with an `in_corpus` flag and its current fields or nulls.

    Without a directory the whole corpus is scanned. Either way, other records are filtered out before the shuffle.
    """
    ids = materialize(lookup_keys.select("doc_id").distinct())
    records = corpus.records()
    if directory:
        records = records.filter(
            build_in_predicate("file_id", directory.files_for(ids, corpus))
        )
    pages = corpus.pages_among(look_up(records, ids, "doc_id")).withColumn(
        "in_corpus", lit(True)
    )
    return ids.join(pages.hint("merge"), "doc_id", "left").fillna(False, "in_corpus")
