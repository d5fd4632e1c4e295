"""Equi-joins that handle data skew, where one join key holds a large share of the rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from pagesift.operators.sieve import apply_bloom_filter
from pagesift.settings import rows_per_task
from pagesift.sources.scratch import (
    select_materialized,
    is_broadcastable,
    materialize,
    row_count,
)

# Only the most skewed keys are salted. Any other key accounts for less than 1 / MAX_SALTED_KEYS of the join.
MAX_SALTED_KEYS = 10_000
MAX_SALT_BUCKETS = 4_096
MAX_PUSHED_KEYS = 2_000
# Name of the column that holds the row count per key in a `counts` table.
KEY_ROWS = "key_rows"


def balanced_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    costly: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `other`, salting hot keys; `how` is inner, left, left_semi or left_anti.

    `other` is materialized and measured. If it is small it is broadcast, and `rows` is not shuffled.
    Otherwise each hot key is split across salt buckets on its larger side and replicated to all of
    them on its smaller side. `rows` is then read twice; set `costly` to materialize it first.
    It is read only once if the caller passes `counts`, with `KEY_ROWS` for every key that may be hot.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    other = materialize(other)
    if is_broadcastable(other):
        return rows.join(broadcast(other), join_keys, how)
    rows = materialize(rows) if costly else rows
    hot_keys = materialize(_find_hot_keys(rows, other, join_keys, how, counts))
    if not row_count(hot_keys):
        return rows.join(prepare_lookup_side(other), join_keys, how)
    split_left = col("_deal_rows")
    left = _with_salt(rows, hot_keys, join_keys, split_left)
    right = _with_salt(other, hot_keys, join_keys, ~split_left)
    return left.join(right.hint("merge"), [*join_keys, "_lane"], how).drop("_lane")


def prepare_lookup_side(df: DataFrame) -> DataFrame:
    """Materialize one side of a join that has no hot keys, and add a broadcast hint if it is small.

    Otherwise add a sort-merge hint, since Spark might still broadcast it based on its file size.
    """
    df = materialize(df)
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def prefilter_by_keys(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose integer or string `key` is not in `lookup_df`, as far as possible without shuffling them.

    This saves work ahead of a join that would drop them anyway. If there are too many keys to broadcast,
    a Bloom filter is used instead, which lets through a few false-positive keys, each with all its rows.
    """
    keys_df = distinct_keys(lookup_df, key)
    return (
        rows.join(broadcast(keys_df), key, "left_semi")
        if is_broadcastable(keys_df)
        else apply_bloom_filter(rows, keys_df, key)
    )


def selective_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run an inner `balanced_join` in which most rows have no match, dropping those before any shuffle."""
    lookup_df = materialize(lookup_df)
    return balanced_join(
        (
            rows
            if is_broadcastable(lookup_df)
            else prefilter_by_keys(rows, lookup_df, key)
        ),
        lookup_df,
        key,
    )


def semi_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, counts: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose integer or string `key` is in `lookup_df`. Most others are dropped before any shuffle.

    Passing `counts` saves a scan of `rows`, as in `balanced_join`.
    """
    keys_df = distinct_keys(lookup_df, key)
    return balanced_join(
        rows if is_broadcastable(keys_df) else apply_bloom_filter(rows, keys_df, key),
        keys_df,
        key,
        "left_semi",
        counts=counts,
    )


def look_up(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Like `semi_join`, but push a small key set down to the scan, which enables data skipping on a sorted table."""
    key_values = collect_keys_if_small(lookup_df, key)
    return (
        semi_join(rows, lookup_df, key)
        if key_values is None
        else rows.filter(build_in_predicate(key, key_values))
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the materialized keys of `df` for a semi-join, skipping deduplication if `df` is already broadcastable."""
    return (
        select_materialized(df, key)
        if is_broadcastable(df)
        else materialize(df.select(key).distinct())
    )


def collect_keys_if_small(df: DataFrame, key: str) -> list | None:
    """Collect the distinct non-null keys of `df`, or return None if there are too many for an IN predicate."""
    keys_df = (
        (df.coalesce(1) if is_broadcastable(df) else df).select(key).dropna().distinct()
    )
    key_values = [row[0] for row in keys_df.take(MAX_PUSHED_KEYS + 1)]
    return key_values if len(key_values) <= MAX_PUSHED_KEYS else None


def build_in_predicate(key: str, values: Collection[int | str]) -> str:
    """Build a SQL IN predicate on column `key` from integers or strings, suitable for predicate pushdown."""
    literals = (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
        for value in values
    )
    return f"{key} IN ({', '.join(literals)})" if values else "false"


def _find_hot_keys(
    rows: DataFrame,
    other: DataFrame,
    join_keys: list[str],
    how: str,
    counts: DataFrame | None,
) -> DataFrame:
    """Return the hashes of the keys with too many rows for one task, and the number of salt buckets for each."""
    key_hash = xxhash64(*join_keys).alias("_key_hash")
    if counts is None:
        left_counts = rows.groupBy(key_hash).agg(count("*").alias("left_rows"))
    else:
        left_counts = counts.groupBy(key_hash).agg(F.sum(KEY_ROWS).alias("left_rows"))
    right_counts = other.groupBy(key_hash).agg(count("*").alias("right_rows"))
    tasks_needed = (
        col("left_rows") / rows_per_task(rows.sparkSession) * col("right_rows")
    )
    # Only an inner join can replicate its left rows: other join types would return duplicates.
    split_left = col("left_rows") >= col("right_rows") if how == "inner" else lit(True)
    return (
        left_counts.join(right_counts, "_key_hash", "full")
        .fillna(1, ["left_rows", "right_rows"])
        .filter(tasks_needed > 1)
        .orderBy(tasks_needed.desc(), "_key_hash")
        .limit(MAX_SALTED_KEYS)
        .select(
            "_key_hash",
            ceil(least(tasks_needed, lit(MAX_SALT_BUCKETS))).alias("_lanes"),
            split_left.alias("_deal_rows"),
        )
    )


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, join_keys: list[str], should_split: Column
) -> DataFrame:
    # The salt must be deterministic across task retries, so floating-point columns are left out of the hash.
    stable_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    row_salt = array(pmod(xxhash64("_partition", *stable_cols), "_lanes"))
    all_salts = sequence(lit(0), coalesce("_lanes", lit(1)) - 1)
    return (
        df.withColumns(
            {"_key_hash": xxhash64(*join_keys), "_partition": spark_partition_id()}
        )
        .join(broadcast(hot_keys), "_key_hash", "left")
        .select(
            *df.columns,
            explode(when(should_split, row_salt).otherwise(all_salts)).alias("_lane"),
        )
    )
