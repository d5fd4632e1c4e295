"""Range-partitioned tables: lookups return exact results and prune files for any number of keys."""

from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from pagesift.operators.indexing import index_pages
from pagesift.settings import ROWS_PER_RANGE
from pagesift.sources.ranges import KeyCounts, RangeTable, write_ranges
from pagesift.sources.scratch import materialize
from pagesift.sources.search_index import read_search_index, write_search_index
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.conditions import session_settings
from tests.made_up_tables import EDGE_CASE_TERMS
from tests.scans import get_file_scans

MAX_BIGINT = 2**63 - 1


def stored(df, base_dir, rows_per_range):
    df = materialize(df)
    with session_settings(df.sparkSession, {ROWS_PER_RANGE: str(rows_per_range)}):
        write_ranges(df, f"{base_dir}/table", KeyCounts.of_rows(df, "key"), "id")
    return RangeTable(df.sparkSession, f"{base_dir}/table")


def count_range_files(table_dir):
    return len(list(Path(table_dir).rglob("key_range=*/*.parquet")))


@pytest.fixture(scope="module")
def term_index(spark, tmp_path_factory):
    """Index synthetic pages, each with the same twelve common terms and two unique hashes that sort among them."""
    common_terms = " ".join(f"{digit}common" for digit in "0123456789ab")
    body_expr = f"concat_ws(' ', '{common_terms}', md5(string(id)), sha1(string(id)))"
    pages = spark.range(6_000).selectExpr("id AS doc_id", f"{body_expr} AS body")
    index = index_pages(pages)
    index_dir = str(tmp_path_factory.mktemp("terms"))
    with session_settings(spark, {ROWS_PER_RANGE: "3000"}):
        write_search_index(index, index_dir)
    return index.weights.select("term", "doc_id", "weight", "norm_sq"), index_dir


def test_lookup_of_many_scattered_terms_prunes_most_files(
    spark, term_index, split_everything
):
    weights, index_dir = term_index
    keys_df = spark.range(5_000).selectExpr("md5(string(id)) AS term")
    result_df = read_search_index(spark, index_dir).look_up(keys_df.union(keys_df))
    (scan,) = get_file_scans(result_df, index_dir)
    assert (
        "dynamicpruning" in scan.text
        and 0 < scan.files < count_range_files(index_dir) / 2
    )
    assert_same_rows(
        result_df.toArrow(), weights.join(keys_df, "term", "left_semi").toArrow()
    )


def test_single_term_lookup_lists_and_reads_one_partition(spark, term_index):
    _, index_dir = term_index
    result_df = read_search_index(spark, index_dir).look_up(
        spark.sql("SELECT md5('17') AS term")
    )
    assert len(result_df.inputFiles()) == 1 and collect_sorted_rows(
        result_df, "doc_id"
    ) == [(17,)]


def test_hot_term_gets_dedicated_partition_written_by_multiple_tasks(spark, term_index):
    _, index_dir = term_index
    files = (
        read_search_index(spark, index_dir)
        .look_up(spark.sql("SELECT '7common' AS term"))
        .inputFiles()
    )
    assert len(files) > 1
    assert collect_sorted_rows(spark.read.parquet(*files).groupBy("term").count()) == [
        ("7common", 6_000)
    ]


def test_partitions_are_balanced_for_skewed_key_distribution(spark, tmp_path):
    df = spark.range(40_000).selectExpr(
        "if(id % 4 = 0, id * id * id * -1000, id) AS key", "id"
    )
    counts_by_file = (
        stored(df, tmp_path, 2_000).rows().groupBy(input_file_name()).count()
    )
    row_counts = [count for _, count in collect_sorted_rows(counts_by_file)]
    assert (
        sum(row_counts) == 40_000 and len(row_counts) >= 15 and max(row_counts) <= 4_000
    )


@pytest.mark.parametrize("most_named", [0, 100], ids=["joined", "named"])
@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        ("string", [*EDGE_CASE_TERMS, "", "a", "a\0", "a\0\0", "x" * 300, "x" * 301]),
        ("bigint", [-MAX_BIGINT - 1, -1, 0, 1, 2, 2**32, MAX_BIGINT - 1, MAX_BIGINT]),
    ],
    ids=["terms", "ids"],
)
def test_lookup_finds_keys_at_range_boundaries(
    spark, tmp_path, monkeypatch, kind, keys, most_named
):
    monkeypatch.setattr("pagesift.operators.joins.MAX_PUSHED_KEYS", most_named)
    rows = [
        (key, row_id)
        for i, key in enumerate(keys)
        for row_id in range(40 if i >= len(keys) - 5 else 5)
    ]
    table = stored(
        spark.createDataFrame(rows, f"key {kind}, id int").coalesce(1), tmp_path, 32
    )
    for lookup_keys in (keys[::2], keys[1::2]):
        keys_df = spark.createDataFrame(
            [(key,) for key in [*lookup_keys, None]], f"key {kind}"
        ).coalesce(1)
        assert collect_sorted_rows(table.look_up(keys_df)) == sorted(
            row for row in rows if row[0] in lookup_keys
        )


def test_empty_tables_and_empty_lookups(spark, tmp_path):
    df = spark.range(3_000).selectExpr("id AS key", "id")
    empty = stored(df.limit(0), tmp_path / "empty", 1_000)
    populated = stored(df, tmp_path / "full", 1_000)
    for result_df in (
        empty.rows(),
        empty.look_up(df),
        empty.look_up(df.limit(5)),
        populated.look_up(df.limit(0)),
    ):
        assert result_df.columns == ["key", "id"] and result_df.count() == 0
