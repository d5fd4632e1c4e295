"""Helpers for inspecting file scans and shuffles in Spark's executed physical plans."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pagesift.sources import scratch


class Scan(NamedTuple):
    """A file scan's root paths, number of files read, and plan description including filters."""

    folders: str
    files: int
    text: str


def get_executed_plan_nodes(df: DataFrame) -> Iterator[JavaObject]:
    """Execute a DataFrame and return every node of its final physical plan."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return _walk_plan(execution.executedPlan())


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))


def get_file_scans(df: DataFrame, path_substring: str = "") -> list[Scan]:
    """Execute a DataFrame and return the file scans whose root paths contain `path_substring`."""
    scans = (
        Scan(
            node.relation().location().rootPaths().mkString(" "),
            node.metrics().apply("numFiles").value(),
            str(node),
        )
        for node in get_executed_plan_nodes(df)
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    )
    return [scan for scan in scans if path_substring in scan.folders]


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute a DataFrame and return the number of rows written by shuffles that include `column`."""
    shuffles = (
        node for node in get_executed_plan_nodes(df) if node.nodeName() == "Exchange"
    )
    matching_shuffles = (
        node for node in shuffles if f"{column}#" in str(node.output())
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_shuffles
    )


@contextmanager
def planned_shuffles() -> Iterator[list[set[str]]]:
    """Capture the column names of every shuffle planned for DataFrames written within the block."""
    shuffles = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        for node in _walk_plan(df._jdf.queryExecution().executedPlan()):
            if node.nodeName() == "Exchange":
                shuffles.append(set(node.schema().fieldNames()))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        yield shuffles


@contextmanager
def planned_scans() -> Iterator[list[str]]:
    """Capture the root paths of every file scan planned for DataFrames written within the block."""
    root_paths = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        for node in _walk_plan(df._jdf.queryExecution().executedPlan()):
            if node.getClass().getSimpleName() == "FileSourceScanExec":
                root_paths.append(node.relation().location().rootPaths().mkString(" "))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        yield root_paths


@contextmanager
def stored_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame materialized as an intermediate table within the block."""
    dfs, original_store = [], scratch.store
    with patch.object(
        scratch, "store", lambda df, path: dfs.append(df) or original_store(df, path)
    ):
        yield dfs


@contextmanager
def stage_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the task count of each stage run within the block, in stage order. The list is populated on exit."""
    task_counts = []
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        yield task_counts
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stages = map(
        tracker.getStageInfo,
        sorted({stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}),
    )
    task_counts.extend(
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    )
