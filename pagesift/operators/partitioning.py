"""Partitioning helpers for inputs that are small on disk but expensive to process per row."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pagesift.settings import unless_set

_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_COALESCED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SPLIT_BYTES = 64 * 1024 * 1024
# Spark gives a file of this size its own split, unless there are more such files than cores.
_FILE_BYTES = 4 * 1024 * 1024


def spread(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition `df` across all cores by a unique `key`, if it has too few file splits to keep them busy.

    A large input, or one with a large enough file for each core, is returned unchanged,
    so text is never shuffled just to be read.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    has_enough_splits = size_bytes >= num_cores * _SPLIT_BYTES or (
        size_bytes >= num_cores * _FILE_BYTES and len(df.inputFiles()) >= num_cores
    )
    return df if has_enough_splits else df.repartition(num_cores, key)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is very large when no statistics are available."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_hash_partitioned(df: DataFrame) -> bool:
    """Return whether the physical plan reports hash partitioning for the output of `df`."""
    return (
        df._jdf.queryExecution()
        .sparkPlan()
        .outputPartitioning()
        .toString()
        .startswith("hashpartitioning")
    )


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that must not be coalesced: the larger of shuffle partitions and cores."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def reducing_in(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Use at least `tasks` shuffle partitions in the `with` block, for aggregations on high-cardinality keys.

    Unlike `repartition`, this preserves partial aggregation before the shuffle, so hot keys cause no skew. Small
    partitions are still coalesced, but only to a quarter of Spark's default size, since rows expand in a hash table.
    """
    num_partitions = str(max(tasks, task_count(spark)))
    with unless_set(spark, _FIRST_PARTITIONS, num_partitions), unless_set(
        spark, _COALESCED_BYTES, "16m"
    ):
        yield
