"""Plans for writing, reading, auditing and searching text-format index files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, size

from pagesift.jobs.indexer import import_archive
from pagesift.jobs.searcher import rank_from_archive
from pagesift.operators.indexing import (
    index_pages,
    page_norms,
    page_terms,
    posting_lists,
    posting_segments,
)
from pagesift.operators.scoring import ADDITIVE
from pagesift.sources import archive
from pagesift.sources.index_files import (
    read_postings,
    write_norms,
    write_postings,
    write_weights,
)
from pagesift.sources.lines import read_lines
from pagesift.sources.scratch import new_scratch_path
from pagesift.sources.tables import (
    select_with_search_id,
    read_pages,
    read_saved_searches,
    read_table,
)
from pagesift.sources.unpack import write_line_files


def weights_write(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the weights of `web_pages` as `term,doc_id,weight` lines, and return the lines."""
    work_dir = work_dir or new_scratch_path(spark, "weights")
    write_weights(index_pages(read_pages(spark, data_dir)).weights, work_dir)
    return read_lines(spark, work_dir).select("raw_line")


def norms_write(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the norms of `web_pages` as `doc_id,norm_sq` lines, and return the lines."""
    work_dir = work_dir or new_scratch_path(spark, "norms")
    write_norms(page_norms(read_pages(spark, data_dir)), work_dir)
    return read_lines(spark, work_dir).select("raw_line")


def postings_write(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the inverted index as `term,id,id,...` lines of bounded length, and return the lines.

    A posting list that spans multiple `doc_id` ranges is split into one line per range.
    """
    work_dir = work_dir or new_scratch_path(spark, "postings")
    write_postings(posting_segments(page_terms(read_pages(spark, data_dir))), work_dir)
    return read_lines(spark, work_dir).select("raw_line")


def postings_read(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run `postings_write` and read its output back as one row per `(term, doc_id)`."""
    work_dir = work_dir or new_scratch_path(spark, "postings")
    postings_write(spark, data_dir, work_dir)
    return read_postings(spark, work_dir).select(
        "term", explode_outer("doc_ids").alias("doc_id")
    )


def postings_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the inverted index with exactly one line per term, and read it back."""
    work_dir = work_dir or new_scratch_path(spark, "postings")
    write_postings(
        posting_lists(posting_segments(page_terms(read_pages(spark, data_dir)))),
        work_dir,
    )
    return read_postings(spark, work_dir).withColumn(
        "doc_count", size("doc_ids").cast("long")
    )


def weights_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived weights file into typed `(term, doc_id, weight)` rows."""
    path = write_line_files(read_table(spark, data_dir, "archive_weights"))
    return archive.valid_weights(archive.parse_weight_lines(read_lines(spark, path)))


def norms_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived norms file into typed `(doc_id, norm_sq)` rows."""
    path = write_line_files(read_table(spark, data_dir, "archive_norms"))
    return archive.valid_norms(archive.parse_norm_lines(read_lines(spark, path)))


def archive_index_import(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Import both archived files as typed tables, and return the weights left-joined to the norms."""
    work_dir = work_dir or new_scratch_path(spark, "archive")
    return import_archive(
        spark, *_unpack_archive_files(spark, data_dir), work_dir
    ).joined("left")


def archive_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the archived weights and norms files for consistency, returning one status per page."""
    weights = archive.parse_weight_lines(read_table(spark, data_dir, "archive_weights"))
    norms = archive.parse_norm_lines(read_table(spark, data_dir, "archive_norms"))
    return archive.Archive(weights, norms).audit()


def search_index_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank all hits of each saved search from the archived index files, without reading the corpus."""
    work_dir = work_dir or new_scratch_path(spark, "archive")
    searches = read_saved_searches(spark, data_dir)
    hits = rank_from_archive(
        spark,
        *_unpack_archive_files(spark, data_dir),
        searches,
        f"{work_dir}/quarantine",
    )
    return select_with_search_id(hits, "doc_id", "score", "rank")


def top_k_from_index_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the top 10 pages per saved search by additive score, using only the archived index files."""
    quarantine_path = f"{work_dir or new_scratch_path(spark, 'archive')}/quarantine"
    searches = read_saved_searches(spark, data_dir)
    hits = rank_from_archive(
        spark,
        *_unpack_archive_files(spark, data_dir),
        searches,
        quarantine_path,
        ADDITIVE,
        limit=10,
    )
    return select_with_search_id(hits, "doc_id", "score", "rank")


def _unpack_archive_files(spark: SparkSession, data_dir: str) -> list[str]:
    return [
        write_line_files(read_table(spark, data_dir, name))
        for name in ("archive_weights", "archive_norms")
    ]
