"""Bloom-filtered lookups of key sets too large to broadcast match a plain join and shuffle few unmatched rows."""

import pytest
from pyspark.sql import DataFrame

from pagesift.operators.joins import look_up
from pagesift.operators.presentation import fetch_pages
from pagesift.operators.scoring import match_terms
from pagesift.operators.sieve import apply_bloom_filter
from pagesift.settings import BROADCAST_BYTES
from pagesift.sources.scratch import is_broadcastable, materialize
from tests.comparing import collect_sorted_rows
from tests.conditions import assert_scalable_plan, session_settings
from tests.scans import count_shuffled_rows, stored_frames

PAGES, WANTED = 40_000, 4_000


@pytest.fixture(scope="module")
def pages(spark):
    return spark.range(PAGES).selectExpr(
        "xxhash64(id) AS doc_id", "md5(string(id)) AS term", "string(id) AS body"
    )


@pytest.fixture(scope="module")
def wanted(pages):
    return materialize(pages.filter("body % 10 = 0").drop("body"))


@pytest.mark.parametrize(
    ("key", "limit", "others_passing"),
    [("doc_id", 8_192, 0.01), ("term", 4_096, 0.05), ("doc_id", 1_024, 0.42)],
)
def test_bloom_filter_has_no_false_negatives_and_fits_size_limit(
    spark, pages, wanted, key, limit, others_passing
):
    with session_settings(
        spark, {BROADCAST_BYTES: str(limit)}
    ), stored_frames() as materialized_dfs:
        filtered_df = apply_bloom_filter(pages, wanted, key)
    assert_scalable_plan(filtered_df)
    retained_keys = set(collect_sorted_rows(filtered_df, key))
    assert retained_keys >= set(collect_sorted_rows(wanted, key)) and len(
        retained_keys
    ) - WANTED < others_passing * (PAGES - WANTED)
    assert (
        sum(8 * len(bit_words) for _, bit_words in materialized_dfs[0].collect())
        <= limit
    )


@pytest.mark.parametrize("limit", ["-1", "512"])
def test_bloom_filter_is_skipped_when_broadcast_limit_is_too_small(
    spark, pages, wanted, limit
):
    with session_settings(spark, {BROADCAST_BYTES: limit}):
        assert apply_bloom_filter(pages, wanted, "doc_id") is pages


def test_bloom_filter_handles_narrow_integers_nulls_and_empty_keys(spark):
    df = spark.range(-50, 50).selectExpr("nullif(id, 7) AS doc_id")
    keys_df = materialize(spark.range(-5, 9).selectExpr("int(nullif(id, 8)) AS doc_id"))
    assert {
        row.doc_id for row in apply_bloom_filter(df, keys_df, "doc_id").collect()
    } >= set(range(-5, 7))
    assert apply_bloom_filter(df, materialize(keys_df.limit(0)), "doc_id").isEmpty()


def by_ids(pages: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    return look_up(pages, wanted, "doc_id"), pages.join(wanted, "doc_id", "left_semi")


def by_hits(pages: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    hits = wanted.selectExpr("explode(array(1, 2)) AS query_id", "doc_id")
    return fetch_pages(hits, pages), pages.join(hits, "doc_id")


def by_terms(pages: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    vectors = wanted.selectExpr("explode(array(1, 2)) AS query_id", "term")
    return match_terms(pages, vectors), pages.join(vectors, "term")


@pytest.mark.parametrize("lookup", [by_ids, by_hits, by_terms])
def test_unmatched_rows_are_filtered_before_shuffle(spark, pages, wanted, lookup):
    with session_settings(spark, {BROADCAST_BYTES: "8k"}):
        assert not is_broadcastable(wanted)
        actual, expected = lookup(pages, wanted)
        assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
        assert WANTED <= count_shuffled_rows(actual, "body") < 1.1 * WANTED
