"""Reduce a DataFrame to a single bounded-size summary using tree aggregation."""

import math
import pickle
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from pagesift.sources.scratch import materialize, row_count, scratch_scope

FAN_IN = 32


def tree_aggregate[T](
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], T],
    merge: Callable[[T, T], T],
) -> T:
    """Summarize each partition, then merge the summaries, about `FAN_IN` per task, until one remains.

    Both functions must return summaries of bounded size. An empty DataFrame gives the result of `summarize`
    on an empty iterator.
    """

    def serialize(summary: T) -> pa.RecordBatch:
        return pa.record_batch({"summary": [zlib.compress(pickle.dumps(summary), 1)]})

    def deserialize(payload: bytes) -> T:
        return pickle.loads(zlib.decompress(payload))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield serialize(summarize(batches))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = (
            deserialize(value.as_py())
            for batch in batches
            for value in batch["summary"]
        )
        yield serialize(reduce(merge, summaries, summarize(iter(()))))

    with scratch_scope(df.sparkSession):
        summaries_df = materialize(df.mapInArrow(summarize_partition, "summary binary"))
        while row_count(summaries_df) > FAN_IN:
            num_partitions = math.ceil(row_count(summaries_df) / FAN_IN)
            summaries_df = materialize(
                summaries_df.repartition(num_partitions).mapInArrow(
                    merge_partition, "summary binary"
                )
            )
        return deserialize(
            summaries_df.coalesce(1)
            .mapInArrow(merge_partition, "summary binary")
            .toArrow()["summary"][0]
            .as_py()
        )
