"""End-to-end CLI tests, from a crawl file to result lines."""

import pytest

from pagesift.__main__ import main
from pagesift.serving.directory import CorpusChangedError
from pagesift.sources.journal import read_published_table
from pagesift.sources.result_lines import read_result_lines
from tests.comparing import collect_sorted_rows

# Synthetic pages.
CRAWL = """\
1|Orchard|food|http://example.com/1|2015-07-30|apple banana apple news|
2|Market|food|http://example.com/2|2015-8-1|banana cherry news|
5|Cluster|tech|http://example.com/5|2015-11|spark spark cluster news|
"""


def test_index_then_rank_and_search(spark, tmp_path):
    crawl, weights, norms, out = (
        str(tmp_path / name) for name in ("crawl.txt", "weights", "norms", "out")
    )
    (tmp_path / "crawl.txt").write_text(CRAWL)
    main(["index", crawl, weights, norms, f"{out}/quarantine"])

    main(["rank", weights, norms, "--query", "banana", "--output", f"{out}/ranked"])
    assert collect_sorted_rows(
        read_published_table(spark, f"{out}/ranked"), "rank", "doc_id"
    ) == [(1, 2), (2, 1)]

    main(
        [
            "search",
            crawl,
            weights,
            norms,
            "--query",
            "cluster",
            "--lines",
            f"{out}/lines",
        ]
    )
    expected_line = (
        "5|Cluster|http://example.com/5|(2015,11,)|spark|sparksparkclusternews||"
    )
    assert collect_sorted_rows(read_result_lines(spark, f"{out}/lines")) == [
        (0, 5, 1, expected_line)
    ]


def test_search_and_additive_rank_support_legacy_unquoted_files(spark, tmp_path):
    crawl, weights, norms, out = (
        str(tmp_path / name)
        for name in ("crawl.txt", "weights.txt", "norms.txt", "out")
    )
    (tmp_path / "crawl.txt").write_text(CRAWL)
    # Synthetic index files with one deliberately malformed line and a page that is missing from the crawl.
    (tmp_path / "weights.txt").write_text('"q,1,0.9\n"q,9,0.2\nbroken\n')
    (tmp_path / "norms.txt").write_text("1,9.0\n9,1.0\n")
    legacy_args = ["--query", '"q', "--archive-quarantine", f"{out}/quarantine"]

    main(["search", crawl, weights, norms, *legacy_args, "--output", f"{out}/found"])
    results = collect_sorted_rows(
        read_published_table(spark, f"{out}/found"),
        "rank",
        "doc_id",
        "title",
        "label",
        "snippet",
    )
    assert results == [(1, 1, "Orchard", '"q', ""), (2, 9, None, '"q', None)]
    assert collect_sorted_rows(
        read_published_table(spark, f"{out}/quarantine"), "raw_line"
    ) == [("broken",)]

    main(
        [
            "rank",
            weights,
            norms,
            *legacy_args,
            "--scorer",
            "additive",
            "--limit",
            "1",
            "--output",
            f"{out}/best",
        ]
    )
    assert collect_sorted_rows(
        read_published_table(spark, f"{out}/best"), "doc_id", "score"
    ) == [(9, 0.2)]


def test_require_unchanged_rejects_modified_crawl_until_refresh(spark, tmp_path):
    crawl, weights, norms, out = (
        str(tmp_path / name) for name in ("crawl.txt", "weights", "norms", "out")
    )
    (tmp_path / "crawl.txt").write_text(CRAWL)
    main(["index", crawl, weights, norms, f"{out}/quarantine"])
    (tmp_path / "crawl.txt").write_text(CRAWL.replace("|Cluster|", "|Corrected|"))
    search_args = [
        "search",
        crawl,
        weights,
        norms,
        "--query",
        "cluster",
        "--require-unchanged",
        "--output",
        f"{out}/found",
    ]
    with pytest.raises(CorpusChangedError):
        main(search_args)

    main(["refresh", crawl, weights, norms])
    main(search_args)
    assert collect_sorted_rows(
        read_published_table(spark, f"{out}/found"), "doc_id", "title"
    ) == [(5, "Corrected")]


def test_run_prints_predefined_query_result(spark, tiny_dir, capsys):
    main(["run", "corpus_size", tiny_dir])
    assert "page_count" in capsys.readouterr().out
