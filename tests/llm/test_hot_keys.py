"""Tests comparing skew-aware aggregates and joins with standard window functions and joins."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from pagesift.llm.hot_keys import skew_join, with_group_aggregates
from pagesift.settings import BROADCAST_BYTES
from tests.conditions import session_settings

ROW_COUNT = 24_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with two hot keys (a third and a tenth of the rows) and at most two rows per other key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 7 = 0 THEN -2 ELSE id div 2 END AS key"
    )
    with session_settings(
        spark,
        {
            BROADCAST_BYTES: "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield spark.range(0, ROW_COUNT, 1, 8).selectExpr(key_expr, "id")


def max_rows_per_task(df: DataFrame) -> int:
    pandas_df = df.select("*", spark_partition_id().alias("task")).toPandas()
    return pandas_df["task"].value_counts().max()


@pytest.mark.parametrize("most_keys", [1, 50_000])
def test_group_aggregates_match_window_regardless_of_hot_key_limit(
    skewed, monkeypatch, most_keys
):
    monkeypatch.setattr("pagesift.llm.hot_keys.MAX_FREQUENT_KEYS", most_keys)
    aggregates = {"size": count("*"), "first": F.min("id")}
    expected = skewed.withColumns(
        {name: agg.over(Window.partitionBy("key")) for name, agg in aggregates.items()}
    )
    assert sorted(
        with_group_aggregates(skewed, "key", **aggregates).collect()
    ) == sorted(expected.collect())


def test_group_aggregates_spread_hot_keys_across_partitions(skewed):
    assert (
        max_rows_per_task(with_group_aggregates(skewed, "key", size=count("*")))
        < ROW_COUNT / 10
    )


def test_skew_join_matches_inner_join_with_balanced_partitions(spark, skewed):
    lookup_df = spark.range(-1, ROW_COUNT // 3).selectExpr(
        "id AS key", "string(id) AS name"
    )
    joined_df = skew_join(skewed, lookup_df, "key")
    assert sorted(joined_df.collect()) == sorted(
        skewed.join(lookup_df, "key").collect()
    )
    assert max_rows_per_task(joined_df) < ROW_COUNT / 10
