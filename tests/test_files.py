"""Tests for crawl ingestion, index file I/O, atomic publishing and scratch tables."""

import csv
import tracemalloc
from pathlib import Path
from unittest.mock import Mock

import pytest

from pagesift.jobs.indexer import import_archive, index_folder, load_corpus
from pagesift.operators.joins import look_up
from pagesift.plans import index_files as file_queries
from pagesift.plans import matrix_sql
from pagesift.sources import index_files, tree
from pagesift.sources.crawl import read_page_tree
from pagesift.sources.files import Folder
from pagesift.sources.journal import Journal, publish_table, read_published_table
from pagesift.sources.lines import read_lines
from pagesift.sources.scratch import (
    materialize,
    release,
    new_scratch_path,
    scratch_scope,
    scratch_step,
)
from pagesift.sources.tree import read_file_tree
from pagesift.sources.unpack import write_line_files
from tests.comparing import get_physical_plan, collect_sorted_rows, fetch_sql_rows
from tests.conditions import session_settings
from tests.made_up_tables import EDGE_CASE_TERMS

# Synthetic crawl lines, mostly malformed on purpose, mapped to their reject reason (None if accepted).
LINES = {
    "10|T|c|u|2015-01-01|a b": None,
    "11|T|c|u|2015-01-01||": "too_few_fields",
    "12|too|short": "too_few_fields",
    "": "too_few_fields",
    "abc|T|c|u|2015-01-01|a b|": "bad_id",
    "13|T|c|u|2015-01-01|a b|extra|": None,
    "14|T|c|u|2015-01-01| a  b |": None,
    "15|T|c|u|2015-01-01|a|": "duplicate_id",
    "15|T|c|u|2015-01-01|b|": "duplicate_id",
    "007|T|c|u|2015-01-01|a b|": None,
}
TERMS = [*EDGE_CASE_TERMS, "nul\x00byte", "\x00", "x" * 100_000]


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    (tmp_path / "crawl.txt").write_text("\n".join(LINES))
    pages = load_corpus(
        spark, *(str(tmp_path / name) for name in ("crawl.txt", "pages", "quarantine"))
    )
    assert collect_sorted_rows(pages, "doc_id", "body") == [
        (7, "a b"),
        (10, "a b"),
        (13, "a b"),
        (14, " a  b "),
    ]
    quarantine = read_published_table(spark, str(tmp_path / "quarantine"))
    assert dict(collect_sorted_rows(quarantine, "raw_line", "reject_reason")) == {
        line: reason for line, reason in LINES.items() if reason
    }


def test_files_with_invalid_or_duplicate_ids_are_quarantined(spark, tmp_path):
    for name, body in {
        "1.txt": "a",
        "x/y/2.b.txt": "b",
        "x/3": "c",
        "03.txt": "d",
        "x/note": "e",
        "x/1": "",
    }.items():
        (tmp_path / "tree" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / name).write_text(body)
    index_folder(
        spark,
        *(str(tmp_path / name) for name in ("tree", "weights", "norms", "quarantine")),
    )
    assert collect_sorted_rows(
        index_files.read_norms(spark, str(tmp_path / "norms"))
    ) == [(1, 1.0), (2, 1.0)]
    quarantined = collect_sorted_rows(
        read_published_table(spark, str(tmp_path / "quarantine"))
    )
    reasons = {Path(path).name: reason for path, reason in quarantined}
    assert reasons == {"3": "duplicate_id", "03.txt": "duplicate_id", "note": "bad_id"}


@pytest.mark.parametrize("files_per_page", [1, 100])
def test_reads_hidden_files_and_paths_with_special_characters(
    spark, tmp_path, files_per_page
):
    names = [
        "1.txt",
        "_old/2.txt",
        ".x/3.txt",
        "_4.txt",
        "a:b/100%/c*/5.txt.gz",
        "_old/.y/6._COPYING_",
        "7.a:b",
    ]
    names += ["{a,b}/[1]?/8.*", "back\\slash #/9"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    files = read_file_tree(spark, str(tmp_path), files_per_page)
    assert collect_sorted_rows(files) == sorted(
        (f"file:{tmp_path / name}", name.encode()) for name in names
    )
    pages, rejected = read_page_tree(spark, str(tmp_path))
    assert collect_sorted_rows(pages, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
        (6,),
        (7,),
        (8,),
        (9,),
    ]
    assert collect_sorted_rows(rejected) == [(f"file:{tmp_path}/_4.txt", "bad_id")]


def test_read_file_tree_paginates_on_hadoop_only_filesystem(
    spark, tmp_path, monkeypatch
):
    names = [*(f"flat/{i}.txt" for i in range(90)), "_old/deep/90.txt", "_91.txt"]
    for name in [*names, "flat/empty"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name.removeprefix("flat/empty"))
    append_page = Mock(side_effect=tree._append_page)
    monkeypatch.setattr(tree, "_append_page", append_page)
    with session_settings(
        spark, {"fs.viewfs.mounttable.crawls.link./pages": tmp_path.as_uri()}
    ):
        files = collect_sorted_rows(
            read_file_tree(spark, "viewfs://crawls/pages", files_per_page=40)
        )
    assert files == sorted(
        (f"viewfs://crawls/pages/{name}", name.encode()) for name in names
    )
    assert [len(call.args[1]) for call in append_page.call_args_list] == [40, 40, 13]


def test_flat_directory_listing_uses_constant_memory(spark, tmp_path):
    for i in range(20_000):
        (tmp_path / f"{i}.txt").touch()
    paths = Folder(spark, str(tmp_path)).walk()
    tracemalloc.start()
    count = sum(1 for _ in paths)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 20_000 and peak_bytes < 100_000


def test_empty_directory_returns_no_files_and_missing_directory_raises(spark, tmp_path):
    assert read_file_tree(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        read_file_tree(spark, str(tmp_path / "missing"))


@pytest.mark.parametrize("step", [1, -1], ids=["marked line first", "marked line last"])
def test_byte_order_mark_is_preserved_on_any_line(spark, step):
    rows = [
        ("crawl", line)
        for line in ("\ufeff1|a", "\ufeff", "\ufeff\ufeff2|b", "", "3|c")[::step]
    ]
    folder = write_line_files(
        spark.createDataFrame(rows, "file_name string, raw_line string").coalesce(1)
    )
    assert collect_sorted_rows(read_lines(spark, folder), "raw_line") == sorted(
        (line,) for _, line in rows
    )


def test_malformed_archive_lines_are_quarantined(spark, tmp_path):
    # Synthetic files with deliberately malformed lines.
    (tmp_path / "weights.txt").write_text("1,500,7,0.5\n,7,1\na,x,1\na,7,NaN\n")
    (tmp_path / "norms.txt").write_text("7,4.0\n8,0.0\n")
    imported = import_archive(
        spark, *(str(tmp_path / name) for name in ("weights.txt", "norms.txt", "out"))
    )
    assert collect_sorted_rows(imported.joined()) == [("1,500", 7, 0.5, 4.0)]
    assert collect_sorted_rows(
        read_published_table(spark, str(tmp_path / "out/quarantine")),
        "index_file",
        "reject_reason",
    ) == [
        *(
            ("norms", "bad_norm"),
            ("weights", "bad_id"),
            ("weights", "bad_weight"),
            ("weights", "no_term"),
        ),
    ]


def test_weights_round_trip_exactly(spark, tmp_path):
    rows = [(term, -i, 1 / 3**i) for i, term in enumerate(TERMS)]
    one_line_per_file = spark.createDataFrame(
        rows, index_files.WEIGHTS_SCHEMA
    ).repartitionByRange(len(rows), "doc_id")
    index_files.write_weights(one_line_per_file, str(tmp_path))
    assert collect_sorted_rows(
        index_files.read_weights(spark, str(tmp_path))
    ) == sorted(rows)


def test_postings_round_trip_exactly(spark, tmp_path):
    rows = [(term, list(range(-1, i))) for i, term in enumerate(TERMS)]
    index_files.write_postings(
        spark.createDataFrame(rows, "term string, doc_ids array<long>"), str(tmp_path)
    )
    assert collect_sorted_rows(
        index_files.read_postings(spark, str(tmp_path))
    ) == sorted(rows)


def test_written_lines_are_standard_csv(spark, awkward_dir):
    weights = csv.reader(
        row.raw_line for row in file_queries.weights_write(spark, awkward_dir).collect()
    )
    expected = {
        (term, doc_id): weight
        for term, doc_id, weight in fetch_sql_rows(
            matrix_sql.TFIDF_WEIGHTS, awkward_dir
        )
    }
    assert {
        (term, int(doc_id)): float(weight) for term, doc_id, weight in weights
    } == pytest.approx(expected)
    norms = csv.reader(
        row.raw_line for row in file_queries.norms_write(spark, awkward_dir).collect()
    )
    expected = {
        row[0]: row[-1] for row in fetch_sql_rows(matrix_sql.DOC_NORMS, awkward_dir)
    }
    assert {int(doc_id): float(norm_sq) for doc_id, norm_sq in norms} == expected


def test_uncommitted_write_is_ignored_and_superseded_by_next_publish(spark, tmp_path):
    path = str(tmp_path)
    publish_table(spark.range(1), path)
    with pytest.raises(InterruptedError), Journal(spark, path).entry() as folder:
        spark.range(2).write.parquet(folder)
        raise InterruptedError
    assert read_published_table(spark, path).count() == 1
    publish_table(spark.range(3), path)
    assert read_published_table(spark, path).count() == 3
    assert sorted(
        spark.read.parquet(old_path).count()
        for old_path in Journal(spark, path).obsolete()
    ) == [1, 2]


def test_partially_written_index_build_is_ignored(spark, tmp_path):
    paths = (str(tmp_path / "weights"), str(tmp_path / "norms"))
    initial_df = spark.sql(
        "SELECT 'old' AS term, 1L AS doc_id, 0.5D AS weight, 2D AS norm_sq"
    )
    index_files.write_index_files(
        index_files.IndexFiles(initial_df, initial_df), *paths
    )
    index_files.write_weights(
        initial_df.replace("old", "new"), paths[0], "build-stopped"
    )
    assert collect_sorted_rows(
        index_files.read_index_files(spark, *paths).joined()
    ) == [("old", 1, 0.5, 2.0)]


@pytest.mark.parametrize(
    ("wanted", "step"), [(30, "PushedFilters: [In(term"), (2_500, "LeftSemi")]
)
def test_plain_table_lookup_uses_filter_pushdown_or_semi_join(
    spark, tmp_path, wanted, step
):
    weights = spark.range(3_000).selectExpr(
        "concat('t', id) AS term", "id AS doc_id", "1D AS weight", "1D AS norm_sq"
    )
    matched_df = look_up(
        publish_table(weights, str(tmp_path)),
        weights.filter(weights.doc_id < wanted),
        "term",
    )
    assert step in get_physical_plan(matched_df)
    assert matched_df.count() == wanted


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = materialize(spark.range(3)).inputFiles()[0].rpartition("/")[0]
        assert Folder(spark, inner_path).exists()
    assert not Folder(spark, inner_path).exists()
    assert outer_df.count() == 3


def test_scratch_step_retains_result_until_release_and_published_tables_persist(
    spark, tmp_path
):
    with scratch_step(spark) as retain:
        intermediate_df = materialize(spark.range(3))
        retained_df = retain(intermediate_df.filter("id > 0"))
    published_df = publish_table(retained_df, str(tmp_path))
    release(retained_df, published_df)
    folders = [
        Folder(spark, df.inputFiles()[0].rpartition("/")[0])
        for df in (intermediate_df, retained_df, published_df)
    ]
    assert [folder.exists() for folder in folders] == [False, False, True]


def test_cluster_without_checkpoint_dir_raises():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "table")
