"""Read raw crawls: files of `id|title|category|url|date|body|` lines, or folder trees with one file per page.

Fields are neither quoted nor trimmed. An invalid record is rejected with the first reason that applies.
All records with a duplicate id are rejected, since there is no way to tell which one is correct.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    split,
    substring_index,
    when,
)

from pagesift.functions.fields import parse_integer
from pagesift.operators.joins import balanced_join
from pagesift.sources.lines import read_lines
from pagesift.sources.scratch import select_materialized, materialize
from pagesift.sources.tables import PAGE_FIELDS
from pagesift.sources.tree import read_file_tree

TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"
DUPLICATE_ID = "duplicate_id"

LINE_COLUMNS = ("file_name", "raw_line")

# Trailing empty fields do not count, so a non-pipe character must appear somewhere after the fifth pipe.
_SIX_FIELDS_PATTERN = r"\A(?:[^|]*+\|){5}\|*+[^|]"


class Crawl(NamedTuple):
    """The accepted pages of a crawl, and its rejected records with their `reject_reason`."""

    pages: DataFrame
    rejected: DataFrame


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `doc_id` and the page fields to each line. Malformed lines get a `reject_reason` and a null id.

    The id and the reason are computed without splitting the line, so queries that use only them stay cheap.
    """
    has_all_fields = col("raw_line").rlike(_SIX_FIELDS_PATTERN)
    doc_id = when(has_all_fields, parse_integer(substring_index("raw_line", "|", 1)))
    split_lines = lines.withColumns(
        {"fields": split("raw_line", r"\|", len(PAGE_FIELDS) + 2), "doc_id": doc_id}
    )
    fields = {
        name: get("fields", index) for index, name in enumerate(PAGE_FIELDS, start=1)
    }
    reason = when(
        isnull("doc_id"), when(has_all_fields, BAD_ID).otherwise(TOO_FEW_FIELDS)
    )
    return split_lines.withColumns({**fields, "reject_reason": reason}).drop("fields")


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return the ids that appear in more than one record."""
    return (
        records.groupBy("doc_id")
        .agg(count("doc_id").alias("copies"))
        .filter("copies > 1")
        .select("doc_id")
    )


def split_valid_and_rejected(records: DataFrame, duplicate_ids: DataFrame) -> Crawl:
    """Split parsed records into valid ones and those that are malformed or have an id in `duplicate_ids`."""
    duplicate_ids = materialize(duplicate_ids)
    flagged = balanced_join(
        records,
        select_materialized(duplicate_ids, "doc_id", repeated_id="doc_id"),
        "doc_id",
        "left",
    )
    reason = coalesce("reject_reason", when(isnotnull("repeated_id"), DUPLICATE_ID))
    rejected = (
        flagged.withColumn("reject_reason", reason)
        .filter("reject_reason IS NOT NULL")
        .drop("repeated_id")
    )
    return Crawl(
        filter_valid_records(records, duplicate_ids).drop("reject_reason"), rejected
    )


def filter_valid_records(records: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Return the records whose id is non-null and not in `duplicate_ids`."""
    return balanced_join(
        records.filter("doc_id IS NOT NULL"), duplicate_ids, "doc_id", "left_anti"
    )


def validate_lines(lines: DataFrame) -> Crawl:
    """Split `(file_name, raw_line)` rows into pages and rejected lines. Every line ends up in one of the two."""
    records = parse_lines(lines)
    accepted, rejected = split_valid_and_rejected(records, find_duplicate_ids(records))
    return Crawl(
        accepted.select("doc_id", *PAGE_FIELDS),
        rejected.select(*LINE_COLUMNS, "reject_reason"),
    )


def read_crawl(spark: SparkSession, path: str) -> Crawl:
    """Read and validate the pipe-delimited files at `path`. Only the duplicate ids are materialized."""
    return validate_lines(read_lines(spark, path))


def read_page_tree(spark: SparkSession, path: str) -> Crawl:
    """Read each UTF-8 file under `path` as one page, using the file name up to the first dot as its id.

    Empty files are ignored. Hidden files (names starting with `_` or `.`) are included.
    """
    doc_id = parse_integer(
        substring_index(substring_index("file_path", "/", -1), ".", 1)
    )
    records = read_file_tree(spark, path).select(
        "file_path",
        doc_id.alias("doc_id"),
        col("content").cast("string").alias("body"),
        when(doc_id.isNull(), BAD_ID).alias("reject_reason"),
    )
    accepted, rejected = split_valid_and_rejected(records, find_duplicate_ids(records))
    return Crawl(
        accepted.select("doc_id", "body"), rejected.select("file_path", "reject_reason")
    )
