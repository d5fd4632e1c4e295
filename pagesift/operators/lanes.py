"""Cogroup a bucketed table, without shuffling it, with rows streamed one chunk (`lane`) at a time."""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pagesift.operators.partitioning import is_hash_partitioned

_STATIC_LANE = -1

CogroupFunction = Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.RecordBatch]]


def stream_cogroup(
    bucketed_df: DataFrame,
    key: str,
    num_buckets: int,
    streamed_df: DataFrame,
    func: CogroupFunction,
    schema: StructType | str,
) -> DataFrame:
    """Call `func` for each `key` of `bucketed_df`, with its rows and one table per `lane` of its `streamed_df` rows.

    `bucketed_df` must come from `materialize_bucketed`, and is not shuffled. Lanes are numbered from 0. Unlike in a
    regular cogroup, a task holds only one lane in memory at a time. All tables have the columns of both sides.
    """

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lanes = _group_by_lane(batches)
        first_lane = next(lanes)
        if first_lane["lane"][0].as_py() == _STATIC_LANE:
            yield from func(first_lane, lanes)
        # Drain the iterator so that the order of any remaining lanes is still validated.
        for _ in lanes:
            pass

    # Both sides are co-partitioned, and their union preserves that. Spark only detects it once the
    # alias has removed the table qualifier from the key.
    static_df = bucketed_df.withColumns(
        {key: col(key).alias(key), "lane": lit(_STATIC_LANE)}
    )
    combined_df = static_df.unionByName(
        streamed_df.repartition(num_buckets, key), allowMissingColumns=True
    )
    # If Spark does not detect it, shuffle before sorting, since a later shuffle would lose the sort order.
    if not is_hash_partitioned(combined_df):
        combined_df = combined_df.repartition(num_buckets, key)
    return (
        combined_df.sortWithinPartitions(key, "lane")
        .groupBy(key)
        .applyInArrow(process_group, schema)
    )


def _group_by_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by `lane` into one table per lane."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["lane"].to_numpy())) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    previous_lane = -math.inf
    for lane, lane_batches in groupby(
        split_batches(), lambda batch: batch["lane"][0].as_py()
    ):
        if lane < previous_lane:
            raise RuntimeError("The lanes reached their task out of order.")
        previous_lane = lane
        yield pa.Table.from_batches(lane_batches)
