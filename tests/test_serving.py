"""Search reflects the current index files and corpus, and scans only the data it needs."""

import logging
import shutil
from pathlib import Path

import pytest

from pagesift.jobs.indexer import index_corpus, refresh_lookup
from pagesift.jobs.searcher import rank_from_index, search_corpus
from pagesift.maintenance.page_store import PageStore
from pagesift.serving.corpus import open_corpus
from pagesift.serving.directory import (
    CorpusChangedError,
    Directory,
    fetch_records,
    write_corpus_directory,
)
from pagesift.serving.index import PartitionedIndex, FullScanIndex, open_index
from pagesift.settings import BROADCAST_BYTES, ROWS_PER_RANGE
from pagesift.sources.journal import Journal, resolve_published_path
from pagesift.sources.tables import read_pages, read_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.conditions import session_settings
from tests.scans import get_file_scans, count_shuffled_rows, stored_frames


def line(doc_id, title=None, body=None):
    """Build a crawl line. The default body has a unique term, one shared by five pages, and one shared by all."""
    body = body or f"own{doc_id} group{doc_id // 5} news"
    return f"{doc_id}|{title or f'Page {doc_id}'}|c|http://example.com/{doc_id}|2024-5-6|{body}|\n"


def write_crawl(crawl_dir, num_files, pages_per_file):
    crawl_dir.mkdir()
    for file_index in range(num_files):
        doc_ids = range(file_index * pages_per_file, (file_index + 1) * pages_per_file)
        (crawl_dir / f"crawl [{file_index}].txt").write_text(
            "".join(map(line, doc_ids))
        )
    return str(crawl_dir)


def ids(spark, *doc_ids):
    return spark.range(1).selectExpr(
        f"explode(array({', '.join(f'{doc_id}L' for doc_id in doc_ids)})) AS doc_id"
    )


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Return the paths of a 12,000-page crawl in 12 files and of its index. Tests must not modify these files."""
    base_dir = tmp_path_factory.mktemp("site")
    paths = (
        write_crawl(base_dir / "crawl", 12, 1_000),
        str(base_dir / "weights"),
        str(base_dir / "norms"),
    )
    with session_settings(spark, {ROWS_PER_RANGE: "2500"}):
        index_corpus(spark, *paths)
    return paths


@pytest.fixture
def small_site(spark, tmp_path):
    paths = (
        write_crawl(tmp_path / "crawl", 3, 2),
        str(tmp_path / "weights"),
        str(tmp_path / "norms"),
    )
    index_corpus(spark, *paths)
    return paths


def get_scan_stats(dfs, site_paths):
    """Return the file scans and total file count for the crawl and for each lookup table."""
    table_dirs = {
        "crawl": Path(site_paths[0]),
        **{path.name: path for path in Path(site_paths[1]).glob("_lookup/*/by_*")},
    }
    site_dfs = [
        df
        for df in dfs
        if any(str(Path(site_paths[0]).parent) in file for file in df.inputFiles())
    ]
    scans = [
        scan
        for df in site_dfs
        for scan in get_file_scans(df, str(Path(site_paths[0]).parent))
    ]
    assert all(
        any(str(table_dir) in scan.folders for table_dir in table_dirs.values())
        for scan in scans
    )
    return {
        name: (
            [scan for scan in scans if str(table_dir) in scan.folders],
            len(list(table_dir.rglob("[cp]*.*"))),
        )
        for name, table_dir in table_dirs.items()
    }


def test_large_query_batch_prunes_files_and_matches_full_scan(spark, site, tmp_path):
    query_expr = "array_join(transform(sequence(5 * id, 5 * id + 4), page -> concat('own', page)), ' ')"
    queries = spark.range(500).selectExpr(
        "id AS query_id", f"{query_expr} AS query_text"
    )
    with stored_frames() as materialized_dfs:
        results = search_corpus(spark, *site, queries).toArrow()
    assert results.num_rows == 2_500
    scan_stats = get_scan_stats(materialized_dfs, site)
    assert [scan.files for scan in scan_stats.pop("crawl")[0]] == [3]
    for (scan,), total_files in scan_stats.values():
        assert "dynamicpruning" in scan.text and 0 < scan.files < total_files / 2

    full_scan_paths = (site[0], str(tmp_path / "weights"), str(tmp_path / "norms"))
    index_corpus(spark, *full_scan_paths, lookup=False)
    assert isinstance(open_index(spark, *full_scan_paths[1:]), FullScanIndex)
    assert_same_rows(search_corpus(spark, *full_scan_paths, queries).toArrow(), results)


def test_scattered_hits_above_broadcast_limit_shuffle_few_unmatched_records(
    spark, site
):
    query_expr = "array_join(transform(sequence(20 * id, 20 * id + 16, 4), page -> concat('own', page)), ' ')"
    queries = spark.range(600).selectExpr(
        "id AS query_id", f"{query_expr} AS query_text"
    )
    with session_settings(
        spark, {BROADCAST_BYTES: "6k"}
    ), stored_frames() as materialized_dfs:
        results = search_corpus(spark, *site, queries).toArrow()
        (records,) = (
            df for df in materialized_dfs if {"in_corpus", "body"} <= set(df.columns)
        )
        assert results.num_rows == 3_000 <= count_shuffled_rows(records, "body") < 3_300
    assert_same_rows(results, search_corpus(spark, *site, queries).toArrow())


def test_single_term_search_reads_one_file_per_table_with_predicate_pushdown(
    spark, site
):
    with stored_frames() as materialized_dfs:
        results = search_corpus(spark, *site, "own7007")
    assert collect_sorted_rows(results, "doc_id", "title", "snippet") == [
        (7007, "Page 7007", "own7007group1401news")
    ]
    scans = {
        name: scan
        for name, ((scan,), _) in get_scan_stats(materialized_dfs, site).items()
    }
    assert {name: scan.files for name, scan in scans.items()} == {
        "crawl": 1,
        "by_term": 1,
        "by_page": 1,
    }
    assert (
        "EqualTo(term,own7007)" in scans["by_term"].text
        and "EqualTo(doc_id,7007)" in scans["by_page"].text
    )


@pytest.mark.parametrize(
    ("place", "content"), list(enumerate(["corpus", "weights file", "norms file"]))
)
def test_missing_input_raises(spark, site, tmp_path, place, content):
    paths = [*site[:place], str(tmp_path / "missing"), *site[place + 1 :]]
    with pytest.raises(FileNotFoundError, match=content):
        search_corpus(spark, *paths, "news")


def test_empty_corpus_raises(spark, site, tmp_path):
    with pytest.raises(FileNotFoundError, match="no files"):
        search_corpus(spark, str(tmp_path), *site[1:], "news")


def test_search_reflects_updates_deletes_moves_and_duplicates_without_reindexing(
    spark, small_site, caplog
):
    crawl_dir = Path(small_site[0])
    before = search_corpus(spark, *small_site, "group0", require_unchanged=True)
    (crawl_dir / "crawl [0].txt").write_text(
        line(0, "Corrected", "other words") + line(1)
    )
    (crawl_dir / "crawl [1].txt").unlink()
    (crawl_dir / "later.txt").write_text(
        line(3, "Moved") + line(4, "A second claim") + line(99, body="group0")
    )

    with caplog.at_level(logging.WARNING):
        after = search_corpus(spark, *small_site, "group0")
    assert "added: 1, rewritten: 1, removed: 1" in caplog.text
    index_columns = ("doc_id", "rank", "score", "cluster_id", "label")
    assert collect_sorted_rows(after, *index_columns) == collect_sorted_rows(
        before, *index_columns
    )
    assert collect_sorted_rows(
        after, "doc_id", "in_corpus", "title", "year", "snippet"
    ) == [
        (0, True, "Corrected", 2024, ""),
        (1, True, "Page 1", 2024, "own1group0news"),
        (2, False, None, None, None),
        (3, True, "Moved", 2024, "own3group0news"),
        (4, False, None, None, None),
    ]
    with pytest.raises(CorpusChangedError):
        search_corpus(spark, *small_site, "group0", require_unchanged=True)


def test_modified_or_deleted_index_files_invalidate_lookup_tables(spark, small_site):
    index_paths = small_site[1:]
    weights_dir = Path(resolve_published_path(spark, small_site[1]))
    assert isinstance(open_index(spark, *index_paths), PartitionedIndex)
    (weights_dir / "by-hand.txt").write_text("promoted,4,3.0\n")
    expected = [(4, pytest.approx(3**0.5))]
    assert isinstance(open_index(spark, *index_paths), FullScanIndex)
    assert (
        collect_sorted_rows(
            rank_from_index(spark, *index_paths, "promoted"), "doc_id", "score"
        )
        == expected
    )

    refresh_lookup(spark, *small_site)
    assert isinstance(open_index(spark, *index_paths), PartitionedIndex)
    assert (
        collect_sorted_rows(
            rank_from_index(spark, *index_paths, "promoted"), "doc_id", "score"
        )
        == expected
    )

    shutil.rmtree(weights_dir)
    with pytest.raises(FileNotFoundError, match="weights file"):
        open_index(spark, *index_paths)


def test_directory_refresh_scans_only_changed_files(spark, tmp_path):
    crawl_dir = write_crawl(tmp_path / "crawl", 6, 3)
    directory_path = str(tmp_path / "directory")
    (tmp_path / "crawl/repeat.txt").write_text(line(7, "A second claim"))
    write_corpus_directory(open_corpus(spark, crawl_dir), directory_path)
    write_corpus_directory(open_corpus(spark, crawl_dir), directory_path)
    assert len(Journal(spark, directory_path).history()) == 1

    (tmp_path / "crawl/repeat.txt").unlink()
    (tmp_path / "crawl/crawl [0].txt").write_text(line(40))
    (tmp_path / "crawl/new.txt").write_text(line(1, "Moved"))
    corpus = open_corpus(spark, crawl_dir)
    stale_directory = Directory.latest(spark, directory_path)
    assert [
        scan.files
        for scan in get_file_scans(stale_directory.brought_up_to(corpus), crawl_dir)
    ] == [2]
    write_corpus_directory(corpus, directory_path)

    for directory, expected_files in (
        (None, 7),
        (stale_directory, 3),
        (Directory.latest(spark, directory_path), 2),
    ):
        records = fetch_records(corpus, ids(spark, 0, 1, 1, 7), directory)
        assert collect_sorted_rows(records, "doc_id", "title") == [
            (0, None),
            (1, "Moved"),
            (7, "Page 7"),
        ]
        assert [scan.files for scan in get_file_scans(records, crawl_dir)] == [
            expected_files
        ]


def test_parquet_tables_and_page_stores_can_be_opened_as_corpora(
    spark, awkward_dir, tmp_path
):
    pages = read_pages(spark, awkward_dir)
    table_path = str(tmp_path / "table")
    pages.repartition(5).write.parquet(table_path)
    store = PageStore(spark, str(tmp_path / "store"))
    store.create(pages)
    for path in (table_path, store.path):
        write_corpus_directory(open_corpus(spark, path), f"{path}-directory")
    store.merge_in_batches(read_table(spark, awkward_dir, "page_changes"), batches=2)

    keys_df = pages.select("doc_id").union(store.versions().select("doc_id"))
    for path, expected in ((table_path, pages), (store.path, store.pages())):
        corpus = open_corpus(spark, path)
        records = fetch_records(
            corpus, keys_df, Directory.latest(spark, f"{path}-directory")
        )
        assert (
            collect_sorted_rows(records.filter("in_corpus"), *pages.columns)
            == collect_sorted_rows(expected)
            == collect_sorted_rows(corpus.pages())
        )
    single_page = fetch_records(
        open_corpus(spark, table_path),
        pages.limit(1),
        Directory.latest(spark, f"{table_path}-directory"),
    )
    assert [scan.files for scan in get_file_scans(single_page, table_path)] == [1]
