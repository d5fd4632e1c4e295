"""Test helpers for config overrides, query plan checks and fault injection."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pagesift.settings import BROADCAST_BYTES, ROWS_PER_TASK
from pagesift.sources.journal import Journal

# Disable broadcast joins and treat any group of more than 40 rows as too large for one task.
FORCE_SPLIT_CONF = {BROADCAST_BYTES: "-1", ROWS_PER_TASK: "40"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set Spark config values within the block and unset them on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    ), plan


@contextmanager
def checking_written_plans() -> Iterator[None]:
    """Apply `assert_scalable_plan` to every DataFrame that is written, including intermediate tables."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        assert_scalable_plan(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", init_with_plan_check):
        yield


@contextmanager
def stop_at_commit(
    journal: Journal, label: str, committed: bool = False
) -> Iterator[None]:
    """Interrupt the write whose label contains `label` just before its commit marker, or just after if `committed`."""
    original_entry = journal.entry

    @contextmanager
    def failing_entry(kind: str, entry_label: str) -> Iterator[str]:
        with original_entry(kind, entry_label) as entry_dir:
            yield entry_dir
            if label in entry_label and not committed:
                raise InterruptedError(entry_label)
        if label in entry_label:
            raise InterruptedError(entry_label)

    with patch.object(journal, "entry", failing_entry):
        yield
