"""Query-time access to the weights and norms files and their range-partitioned copies.

    <weights>/_lookup/<entry>/by_term    postings with norms, partitioned by term, for retrieving hits
    <weights>/_lookup/<entry>/by_page    packed page vectors, partitioned by id, for clustering hits

The copies store the fingerprint of their source files. If a rebuild or an edit changes those files,
searches fall back to a full scan of the source files.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pagesift.clustering.hits import get_packed_hit_vectors
from pagesift.operators.joins import prefilter_by_keys
from pagesift.operators.overlap import alongside
from pagesift.operators.sparse import pack_pages
from pagesift.sources.files import Folder
from pagesift.sources.fingerprints import Fingerprint, list_files
from pagesift.sources.index_files import (
    IndexFiles,
    resolve_latest_build,
    read_index_files,
)
from pagesift.sources.journal import Journal
from pagesift.sources.ranges import KeyCounts, RangeTable, write_ranges
from pagesift.sources.scratch import materialize
from pagesift.sources.search_index import POSTING_COLUMNS

logger = logging.getLogger(__name__)

_FINGERPRINT_FILE = "_index_files.json"


class FullScanIndex(NamedTuple):
    """An index that serves lookups with a full scan of the index files."""

    files: IndexFiles

    def cells_of_terms(self, lookup_keys: DataFrame) -> DataFrame:
        """Return `(term, doc_id, weight, norm_sq)` for each `term` in `lookup_keys`, and possibly for others."""
        return IndexFiles(
            materialize(prefilter_by_keys(self.files.weights, lookup_keys, "term")),
            self.files.norms,
        ).joined()

    def packed_pages(self, lookup_keys: DataFrame) -> DataFrame:
        """Return materialized packed vectors for each `doc_id` in `lookup_keys`, and possibly for others."""
        return get_packed_hit_vectors(lookup_keys, self.files.weights)


class PartitionedIndex(NamedTuple):
    """Range-partitioned copies of the index files. Lookups read only the partitions with a requested term or page."""

    by_term: RangeTable
    by_page: RangeTable

    def cells_of_terms(self, lookup_keys: DataFrame) -> DataFrame:
        """Return `(term, doc_id, weight, norm_sq)` for each `term` in `lookup_keys`, and possibly for others."""
        return self.by_term.covering(lookup_keys)

    def packed_pages(self, lookup_keys: DataFrame) -> DataFrame:
        """Materialize the packed vector of each `doc_id` in `lookup_keys`, so clustering never rereads a partition."""
        return materialize(self.by_page.look_up(lookup_keys))


StoredIndex = FullScanIndex | PartitionedIndex


def open_index(spark: SparkSession, weights_path: str, norms_path: str) -> StoredIndex:
    """Open the latest complete build, using its partitioned copies if they are up to date.

    Raises `FileNotFoundError` if either index file is missing.
    """
    folders = resolve_latest_build(spark, weights_path, norms_path)
    for entry in _get_lookup_journal(spark, weights_path).history()[-1:]:
        source_fingerprint = Fingerprint(
            json.loads(Folder(spark, entry.path).read(_FINGERPRINT_FILE))
        )
        changes = Fingerprint.of(list_files(spark, *folders)).changes_since(
            source_fingerprint
        )
        if not changes:
            return PartitionedIndex(
                *(
                    RangeTable(spark, f"{entry.path}/{name}")
                    for name in PartitionedIndex._fields
                )
            )
        logger.warning(
            "The index at %s is read whole, because its copies are out of date (%s)",
            weights_path,
            changes,
        )
    return FullScanIndex(read_index_files(spark, *folders))


@contextmanager
def writing_copies(
    cells: DataFrame,
    terms: KeyCounts,
    pages: KeyCounts,
    weights_path: str,
    norms_path: str,
) -> Iterator[None]:
    """Write both copies of `cells` concurrently with the `with` block, then fingerprint the resulting index files."""
    spark = cells.sparkSession
    by_term = cells.select(*POSTING_COLUMNS)
    by_page = pack_pages(cells)
    with _get_lookup_journal(spark, weights_path).entry() as folder:
        with (
            alongside(
                spark,
                lambda: write_ranges(by_term, f"{folder}/by_term", terms, "doc_id"),
            ),
            alongside(spark, lambda: write_ranges(by_page, f"{folder}/by_page", pages)),
        ):
            yield
            source_fingerprint = Fingerprint.of(
                list_files(
                    spark, *resolve_latest_build(spark, weights_path, norms_path)
                )
            )
        Folder(spark, folder).write(
            _FINGERPRINT_FILE, json.dumps([*source_fingerprint.items()])
        )


def get_corpus_directory_path(weights_path: str) -> str:
    """Return the path of an index's corpus directory."""
    return f"{weights_path}/_directory"


def _get_lookup_journal(spark: SparkSession, weights_path: str) -> Journal:
    return Journal(spark, f"{weights_path}/_lookup")
