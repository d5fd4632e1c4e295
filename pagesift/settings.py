"""Size thresholds from the session config that determine whether a step runs directly or is split across tasks."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.pagesift.rowsPerTask"
ROWS_PER_RANGE = "spark.pagesift.rowsPerRange"
BROADCAST_BYTES = "spark.sql.autoBroadcastJoinThreshold"

_BYTE_PREFIXES = ("", "k", "m", "g", "t", "p")


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def get_rows_per_range(spark: SparkSession) -> int:
    """Return the target number of rows per partition for range-partitioned lookup tables."""
    return int(spark.conf.get(ROWS_PER_RANGE, "2000000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum stored size to broadcast, in bytes. Negative if broadcasting is disabled."""
    setting = spark.conf.get(BROADCAST_BYTES).strip().lower()
    number, prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** _BYTE_PREFIXES.index(prefix)


@contextmanager
def unless_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of the `with` block, unless it is already set on the session."""
    was_unset = spark.conf.get(key, None) is None
    if was_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)
