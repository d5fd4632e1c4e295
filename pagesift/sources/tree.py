"""Recursively read all files in a directory, on any file system the session can access.

Spark's built-in readers keep the entire listing in memory and skip names that start with `_` or `.`. This
module paginates the listing, and the executors read one page of files while the next page is being listed.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pagesift.operators.overlap import alongside
from pagesift.operators.partitioning import task_count
from pagesift.settings import unless_set
from pagesift.sources.files import Folder
from pagesift.sources.scratch import new_scratch_path

FILES_PER_PAGE = 50_000

_SCHEMA = "file_path string, content binary"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_AUTHORITY = re.compile(r"\A[^:]+:(//[^/]*)?")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_REFUSED_NAME = re.compile(r"/(?:[_.][^/]*|[^/]*:[^/]*|[^/]*\._COPYING_)\Z")
_REFUSED_BYTES_AT_ONCE = 32 << 20


def read_file_tree(
    spark: SparkSession, path: str, files_per_page: int = FILES_PER_PAGE
) -> DataFrame:
    """Load the `file_path` and `content` of every non-empty file under `path`, recursively, into a scratch table.

    At most two pages of paths are kept in memory, regardless of directory size. Each file is opened once.
    Raises `FileNotFoundError` if `path` does not exist.
    """
    root = Folder(spark, path)
    table = new_scratch_path(spark, "files")
    if root.is_missing():
        raise FileNotFoundError(f"There is no folder at {path}")
    Folder(spark, table).create()
    pages = batched(root.walk(), files_per_page)
    page = next(pages, None)
    while page:
        with alongside(spark, partial(_append_page, spark, page, table)):
            page = next(pages, None)
    return spark.read.schema(_SCHEMA).parquet(table)


def _append_page(spark: SparkSession, paths: Sequence[str], table: str) -> None:
    if escaped_paths := [
        _GLOB_CHARACTER.sub(r"\\\g<0>", path)
        for path in paths
        if not _is_unreadable_by_spark(path)
    ]:
        with unless_set(spark, _LISTING_TASKS, str(task_count(spark))):
            files = spark.read.format("binaryFile").load(escaped_paths)
        files.selectExpr("path AS file_path", "content").coalesce(
            task_count(spark)
        ).write.parquet(table, "append")
    for files in _read_on_driver(spark, list(filter(_is_unreadable_by_spark, paths))):
        spark.createDataFrame(files, _SCHEMA).write.parquet(table, "append")


def _is_unreadable_by_spark(path: str) -> bool:
    """Return whether Spark's readers would skip or fail on a file. Glob escaping does not work in paths with a colon."""
    return bool(
        _REFUSED_NAME.search(path)
        or (_GLOB_CHARACTER.search(path) and ":" in _AUTHORITY.sub("", path))
    )


def _read_on_driver(spark: SparkSession, paths: Sequence[str]) -> Iterator[pa.Table]:
    """Use the driver to read the few files that Spark cannot, yielding Arrow tables of bounded size."""
    buffer, buffered_bytes = {}, 0
    for path in paths:
        parent_dir, _, file_name = path.rpartition("/")
        if content := Folder(spark, parent_dir).read(file_name):
            buffer[path], buffered_bytes = content, buffered_bytes + len(content)
        if buffer and (buffered_bytes >= _REFUSED_BYTES_AT_ONCE or path == paths[-1]):
            yield pa.table(
                {"file_path": list(buffer), "content": list(buffer.values())}
            )
            buffer, buffered_bytes = {}, 0
