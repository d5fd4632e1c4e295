"""Materialize intermediate tables on the cluster's shared storage.

A result that is reused, or carried across loop iterations, is written as Parquet under
`spark.checkpoint.dir`. This truncates its lineage, survives executor loss, allows column pruning
for each reader, and provides a measured size for broadcast decisions.
"""

import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

from pagesift.settings import get_broadcast_threshold, unless_set
from pagesift.sources.files import Folder, TemporaryFolder
from pagesift.sources.sizes import TableSize, size_metrics

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_sizes: weakref.WeakKeyDictionary[DataFrame, TableSize] = weakref.WeakKeyDictionary()
_scratch_tables: weakref.WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    weakref.WeakKeyDictionary()
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagesift-"))
    return sc.getCheckpointDir()


def _get_current_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    if folder := _scope.get():
        return folder
    cache_key = (spark.sparkContext.applicationId, _get_scratch_root(spark))
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(
            spark, _get_scratch_root(spark)
        )
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is cleaned up when the enclosing `scratch_scope`, or else the application, exits."""
    return f"{_get_current_scratch_folder(spark).path}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate tables on exit. Results must be written elsewhere before the block ends."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` and yield a function that materializes results in the parent scope to outlive the block."""
    parent_folder = _get_current_scratch_folder(spark)
    with scratch_scope(spark):
        yield lambda frame: _materialize_in_folder(parent_folder, frame)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and return its Parquet-backed copy. No-op if it is already materialized."""
    return (
        frame
        if frame in _sizes
        else _materialize_in_folder(
            _get_current_scratch_folder(frame.sparkSession), frame
        )
    )


def select_materialized(frame: DataFrame, *names: str, **aliases: str) -> DataFrame:
    """Select and optionally rename columns. If `frame` is materialized, the result inherits that status and its size."""
    return register_projection(
        frame,
        frame.select(
            *names, *(frame[source].alias(alias) for alias, source in aliases.items())
        ),
    )


def register_projection(frame: DataFrame, projection: DataFrame) -> DataFrame:
    """Copy the materialized status and size of `frame` to a projection that adds at most a few bytes per row."""
    if frame in _sizes:
        _sizes[projection] = _sizes[frame]
    return projection


def materialize_bucketed(
    frame: DataFrame, key: str, num_buckets: int, dealt: bool = False
) -> DataFrame:
    """Materialize a DataFrame bucketed by `key`, so that grouping by that key needs no shuffle.

    Large rows are supported. The table stays in the catalog only until its bucket spec has been read back.
    Set `dealt` to skip the repartition when an earlier shuffle already partitioned the rows into these buckets.
    """
    spark = frame.sparkSession
    table_name = f"pagesift_{uuid.uuid4().hex}"
    frame = frame if dealt else frame.repartition(num_buckets, key)
    writer = frame.write.bucketBy(num_buckets, key).option(
        "parquet.page.size.row.check.min", 1
    )
    with _shuffle_file_cleanup(spark):
        writer.saveAsTable(
            table_name, "parquet", path=new_scratch_path(spark, "buckets")
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def release(*frames: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for frame in frames:
        if frame in _scratch_tables:
            folder, table_name = _scratch_tables.pop(frame)
            folder.discard_child(table_name)


def _materialize_in_folder(folder: TemporaryFolder, frame: DataFrame) -> DataFrame:
    table_name = f"table-{uuid.uuid4().hex}"
    materialized_df = store(frame, f"{folder.path}/{table_name}")
    _scratch_tables[materialized_df] = (folder, table_name)
    return materialized_df


def store(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new path, record its size, and return the materialized copy."""
    spark = frame.sparkSession
    observation = Observation()
    with _shuffle_file_cleanup(spark):
        frame.observe(observation, *size_metrics(frame.schema)).write.parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _sizes[materialized_df] = TableSize(
        file_bytes=Folder(spark, path).size(), **observation.get
    )
    return materialized_df


def _shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup unless configured otherwise, as a materialized table never rereads its shuffles."""
    return unless_set(spark, _DROP_SHUFFLE_FILES, "true")


def row_count(frame: DataFrame) -> int:
    """Return the row count, without running a job if the DataFrame is materialized."""
    return _sizes[frame].rows if frame in _sizes else frame.count()


def avg_row_bytes(materialized_df: DataFrame) -> float:
    """Return the average decoded row size of a materialized DataFrame, in bytes."""
    return _sizes[materialized_df].decoded_bytes / max(_sizes[materialized_df].rows, 1)


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether a DataFrame is materialized and small enough to broadcast, both on disk and decoded."""
    return frame in _sizes and _sizes[frame].fits(
        get_broadcast_threshold(frame.sparkSession)
    )
