"""The inverted index used for ranking: range-partitioned by term, with the page norm stored in each posting."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from pagesift.operators.indexing import Index
from pagesift.sources.journal import Journal, resolve_published_path
from pagesift.sources.ranges import (
    KeyCounts,
    RangeTable,
    write_key_counts,
    write_ranges,
)

POSTING_COLUMNS = ("term", "doc_id", "weight", "norm_sq")


def write_search_index(index: Index, path: str) -> None:
    """Atomically replace the search index at `path`."""
    term_counts = KeyCounts(
        index.vocabulary.terms, "term", col("df"), index.vocabulary.cell_count
    )
    with Journal(index.cells.sparkSession, path).entry() as entry_path:
        write_ranges(
            index.weights.select(*POSTING_COLUMNS), entry_path, term_counts, "doc_id"
        )
        write_key_counts(entry_path, term_counts)


def read_search_index(spark: SparkSession, path: str) -> RangeTable:
    """Open the stored `(term, doc_id, weight, norm_sq)` postings for lookups by term."""
    return RangeTable(spark, resolve_published_path(spark, path))
