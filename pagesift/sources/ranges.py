"""Range-partitioned Parquet tables, where a lookup scans only the partitions that contain its keys.

    <path>/key_range=17/part-...parquet    the sorted rows of one range
    <path>/_ranges.json                    manifest with the key column, schema and range boundaries
    <path>/_keys/counts/                   optional row counts per key

Boundaries are sampled from the data, so ranges have similar row counts for any key distribution. A hot key
that fills a whole range gets a dedicated partition, so lookups of rare keys never scan the rows of hot keys.
"""

import json
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    floor,
    get,
    lit,
    make_valid_utf8,
    pmod,
    rand,
    when,
)
from pyspark.sql.types import StringType, StructType

from pagesift.functions.arrays import array_literal
from pagesift.operators.joins import (
    KEY_ROWS,
    semi_join,
    collect_keys_if_small,
    build_in_predicate,
)
from pagesift.settings import get_rows_per_range, rows_per_task
from pagesift.sources.files import Folder
from pagesift.sources.scratch import row_count

RANGE_COLUMN = "key_range"
# Past this limit, ranges grow in size rather than in number. This bounds the sample size and the boundary list.
MAX_RANGES = 65_536

_MANIFEST_FILE = "_ranges.json"
_KEY_COUNTS_PATH = "_keys/counts"
_SAMPLES_PER_RANGE = 16
_MAX_BOUNDARY_CHARS = 256
_MAX_BIGINT = 2**63 - 1

Key = int | str


class KeyCounts(NamedTuple):
    """Row counts (`rows`) per value of `key`, and their `total`. A key value may appear more than once in `counts`."""

    counts: DataFrame
    key: str
    rows: Column
    total: int

    @classmethod
    def of_rows(cls, materialized_df: DataFrame, key: str) -> "KeyCounts":
        """Build key counts from a materialized DataFrame, counting each row once."""
        return cls(materialized_df, key, lit(1), row_count(materialized_df))


class RangeTable:
    """Reader for a range-partitioned table written to `path` by `write_ranges`."""

    def __init__(self, spark: SparkSession, path: str):
        manifest = json.loads(Folder(spark, path).read(_MANIFEST_FILE))
        self._spark, self._folder = spark, path
        self._schema = StructType.fromJson(manifest["schema"])
        self._cuts: list[Key] = manifest["cuts"]
        self._filled = set(manifest["filled"])
        self.key: str = manifest["key"]

    def rows(self) -> DataFrame:
        """Read the full table."""
        return self._scan(self._folder).drop(RANGE_COLUMN)

    def covering(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key is in `keys_df`, for a downstream join that drops the rest.

        For a small key set, the matching partitions are read directly and predicate pushdown skips row groups.
        A larger set is joined on the partition column, which triggers dynamic partition pruning.
        """
        return self._read(keys_df, collect_keys_if_small(keys_df, self.key))

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in `keys_df`, each row once."""
        collected_keys = collect_keys_if_small(keys_df, self.key)
        pruned_df = self._read(keys_df, collected_keys)
        return (
            semi_join(pruned_df, keys_df, self.key, self._crowded_keys())
            if collected_keys is None
            else pruned_df
        )

    def _crowded_keys(self) -> DataFrame | None:
        """Return the counts of hot keys that exceed the per-task row limit, or None if no counts were stored."""
        path = f"{self._folder}/{_KEY_COUNTS_PATH}"
        if not Folder(self._spark, path).exists():
            return None
        schema = StructType([self._schema[self.key]]).add(KEY_ROWS, "long")
        return (
            self._spark.read.schema(schema)
            .parquet(path)
            .filter(col(KEY_ROWS) > rows_per_task(self._spark))
        )

    def _read(self, keys_df: DataFrame, collected_keys: list[Key] | None) -> DataFrame:
        if collected_keys is None:
            # Dynamic partition pruning needs a filter on the broadcast side, which has at most one row per range.
            ranges_df = (
                keys_df.select(_get_range_id(keys_df, self.key, self._cuts))
                .filter(col(RANGE_COLUMN) >= 0)
                .distinct()
            )
            return (
                self._scan(self._folder)
                .join(broadcast(ranges_df), RANGE_COLUMN, "left_semi")
                .drop(RANGE_COLUMN)
            )
        range_ids = self._filled.intersection(
            bisect_right(self._cuts, key) for key in collected_keys
        )
        partition_paths = (
            f"{self._folder}/{RANGE_COLUMN}={range_id}"
            for range_id in sorted(range_ids)
        )
        return (
            self._scan(*partition_paths)
            .filter(build_in_predicate(self.key, collected_keys))
            .drop(RANGE_COLUMN)
        )

    def _scan(self, *paths: str) -> DataFrame:
        schema = StructType([*self._schema]).add(RANGE_COLUMN, "integer")
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._folder)
            .parquet(*paths)
        )


def write_ranges(
    df: DataFrame, path: str, key_counts: KeyCounts, *sort_cols: str
) -> None:
    """Write `df` to a new directory, range-partitioned by the non-null integer or string key of `key_counts`.

    Each file is sorted by the key and then by `sort_cols`, which also salt hot keys across multiple tasks.
    """
    key = key_counts.key
    boundaries, task_counts = _choose_range_boundaries(_sample_keys(key_counts))
    task_offsets = list(accumulate(task_counts, initial=0))
    salt = pmod(
        F.hash(key, *sort_cols), array_literal(task_counts, "int")[col(RANGE_COLUMN)]
    )
    partition_id = array_literal(task_offsets, "int")[col(RANGE_COLUMN)] + salt
    (
        df.select("*", _get_range_id(df, key, boundaries))
        .repartitionById(task_offsets[-1], partition_id)
        .sortWithinPartitions(RANGE_COLUMN, key, *sort_cols)
        .write.partitionBy(RANGE_COLUMN)
        .option("maxRecordsPerFile", 2 * get_rows_per_range(df.sparkSession))
        .parquet(path)
    )
    output_dir = Folder(df.sparkSession, path)
    non_empty_ranges = [
        int(name.removeprefix(f"{RANGE_COLUMN}="))
        for name in output_dir.names()
        if name.startswith(f"{RANGE_COLUMN}=")
    ]
    manifest = {
        "key": key,
        "schema": df.schema.jsonValue(),
        "cuts": boundaries,
        "filled": non_empty_ranges,
    }
    output_dir.write(_MANIFEST_FILE, json.dumps(manifest))


def write_key_counts(path: str, key_counts: KeyCounts) -> None:
    """Store counts (one row per key) with the table at `path`, so that lookups need not scan it for hot keys."""
    key_counts.counts.select(
        key_counts.key, key_counts.rows.cast("long").alias(KEY_ROWS)
    ).write.parquet(f"{path}/{_KEY_COUNTS_PATH}")


def _sample_keys(key_counts: KeyCounts) -> list[tuple[Key, int]]:
    """Sample keys weighted by row count and return `(key, sample_count)` pairs in ascending key order."""
    spark = key_counts.counts.sparkSession
    key_col = col(key_counts.key)
    target_ranges = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(key_counts.total / get_rows_per_range(spark)),
    )
    stride = math.ceil(
        max(key_counts.total, 1) / (min(target_ranges, MAX_RANGES) * _SAMPLES_PER_RANGE)
    )
    sample_count_col = floor((key_counts.rows + rand(seed=0) * stride) / stride)
    is_string_key = isinstance(
        key_counts.counts.schema[key_counts.key].dataType, StringType
    )
    boundary_col = (
        make_valid_utf8(key_col.substr(1, _MAX_BOUNDARY_CHARS))
        if is_string_key
        else key_col
    )
    sample_counts = Counter()
    for value, sample_count in (
        key_counts.counts.select(boundary_col, sample_count_col.alias("draws"))
        .filter("draws > 0")
        .collect()
    ):
        sample_counts[value] += sample_count
    return sorted(sample_counts.items())


def _choose_range_boundaries(
    sample: Iterable[tuple[Key, int]],
) -> tuple[list[Key], list[int]]:
    """Return the lower bound of every range except the first, and the number of write tasks for each range."""
    boundaries = []
    task_counts = [1]
    samples_in_range = 0
    for key, sample_count in sample:
        is_hot_key = sample_count >= _SAMPLES_PER_RANGE
        if is_hot_key or samples_in_range >= _SAMPLES_PER_RANGE:
            boundaries.append(key)
            task_counts.append(math.ceil(sample_count / _SAMPLES_PER_RANGE))
            samples_in_range = 0
        if is_hot_key and key != _MAX_BIGINT:
            boundaries.append(key + "\0" if isinstance(key, str) else key + 1)
            task_counts.append(1)
        else:
            samples_in_range += sample_count
    return boundaries, task_counts


def _get_range_id(df: DataFrame, key: str, boundaries: list[Key]) -> Column:
    """Compute the range ID, the number of boundaries less than or equal to the key, by binary search."""
    boundary_array = array_literal(
        boundaries,
        "string" if isinstance(df.schema[key].dataType, StringType) else "bigint",
    )
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def advance(position: Column, step: Column) -> Column:
        return when(
            get(boundary_array, position + step - 1) <= col(key), position + step
        ).otherwise(position)

    return aggregate(steps, lit(0), advance).alias(RANGE_COLUMN)
