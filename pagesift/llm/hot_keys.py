"""Skew-aware group aggregates and joins that avoid shuffling rows with hot keys.

Hot keys are detected by sampling. Their rows use a broadcast join, and all other rows are shuffled once.
Sampling affects only which path a row takes, never the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, desc

from pagesift.operators.joins import prepare_lookup_side
from pagesift.sources.scratch import is_broadcastable, materialize, row_count

# Caps the broadcast size. A shuffled key accounts for at most a small multiple of 1 / MAX_FREQUENT_KEYS of the rows.
MAX_FREQUENT_KEYS = 50_000

_MIN_SAMPLE_COUNT = 3
_MAX_SAMPLE_FRACTION = 1 / 32


def with_group_aggregates(rows: DataFrame, *keys: str, **totals: Column) -> DataFrame:
    """Add to each row the `totals` aggregated over all rows with the same `keys`. Keys must not be null.

    `rows` is scanned several times, so it should be materialized, or derived from a materialized table
    without a shuffle.
    """
    keys = list(keys)
    hot_groups = rows.join(_find_hot_keys(rows, keys), keys, "left_semi").groupBy(keys)
    hot_aggregates = broadcast(
        materialize(
            hot_groups.agg(*(agg_expr.alias(name) for name, agg_expr in totals.items()))
        )
    )
    window_cols = {
        name: agg_expr.over(Window.partitionBy(keys))
        for name, agg_expr in totals.items()
    }
    return (
        rows.join(hot_aggregates, keys, "left_anti")
        .withColumns(window_cols)
        .unionByName(rows.join(hot_aggregates, keys))
    )


def skew_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join to a lookup table with one row per `key`. Lookup rows for hot keys are broadcast if small enough."""
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), key)
    rows = materialize(rows)
    hot_lookup_df = materialize(
        lookup_df.join(_find_hot_keys(rows, [key]), key, "left_semi")
    )
    cold_rows = rows.join(broadcast(hot_lookup_df.select(key)), key, "left_anti")
    return cold_rows.join(lookup_df.hint("merge"), key).unionByName(
        rows.join(prepare_lookup_side(hot_lookup_df), key)
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    sample_fraction = min(
        _MAX_SAMPLE_FRACTION,
        _MIN_SAMPLE_COUNT * MAX_FREQUENT_KEYS / max(row_count(rows), 1),
    )
    sample_counts = (
        rows.select(keys)
        .sample(sample_fraction, seed=0)
        .groupBy(keys)
        .agg(count("*").alias("_sightings"))
    )
    hot_keys = sample_counts.filter(col("_sightings") >= _MIN_SAMPLE_COUNT).orderBy(
        desc("_sightings")
    )
    return broadcast(hot_keys.limit(MAX_FREQUENT_KEYS).select(keys))
