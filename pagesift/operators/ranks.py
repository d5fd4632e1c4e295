"""Exact row numbers within groups of any size. The sort order must have no ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from pagesift.settings import rows_per_task
from pagesift.sources.scratch import is_broadcastable, materialize


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 as `rank`.

    Spark pushes a small limit down before the shuffle, so each task shuffles at most `limit` rows per group.
    """
    can_push_down = limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    ranked = (
        _rank_in_window(df, group_cols, order_by)
        if can_push_down
        else rank_rows(df, group_cols, order_by)
    )
    return ranked.filter(col("rank") <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1).drop("rank")


def rank_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    rank_type: str = "int",
) -> DataFrame:
    """Number all rows of each group from 1 as `rank`, without putting a large group in one task."""
    df = materialize(df)
    fits_in_task = group_cols and (
        is_broadcastable(df) or _groups_fit_in_task(df, group_cols)
    )
    ranked = (
        _rank_in_window(df, group_cols, order_by)
        if fits_in_task
        else _rank_by_range_partition(df, group_cols, order_by)
    )
    return ranked.withColumn("rank", col("rank").cast(rank_type))


def _groups_fit_in_task(df: DataFrame, group_cols: Sequence[str]) -> bool:
    return (
        df.groupBy(*group_cols)
        .count()
        .filter(col("count") > rows_per_task(df.sparkSession))
        .isEmpty()
    )


def _rank_in_window(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )


def _rank_by_range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition and number the rows, then offset them by the group's row count in earlier partitions.

    The only window function here runs over one row per group and partition.
    """
    sorted_df = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    # Joining on a struct lets null group keys match.
    join_key = struct(*group_cols, "_slice").alias("_piece")
    offsets = partition_stats.select(
        join_key, (cumulative_rows - col("_last")).alias("_shift")
    )
    rank = col("_place") + col("_shift")
    return (
        sorted_df.select("*", join_key)
        .join(offsets, "_piece")
        .select(*df.columns, rank.alias("rank"))
    )
