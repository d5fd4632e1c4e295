"""Test paragraph and passage deduplication against all-pairs line comparison and exhaustive window matching."""

import pytest

from pagesift.llm import queries
from pagesift.llm.minhash import ParagraphDedupRules
from pagesift.llm.substring_dedup import remove_duplicate_passages, remove_word_spans
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_words,
    make_edge_case_rows,
    deduplicate_texts_by_id,
    prose,
)
from tests.llm.linking import find_connected_components


def mostly_shared(first: set, second: set) -> bool:
    return 9 * len(first & second) >= 4 * (len(first) + len(second))


def kept_words(
    texts: dict[int, str], window_size: int | None, min_words=20, similar=mostly_shared
) -> dict[int, list[str]]:
    shingles_by_line = {}
    removed_positions = set()
    first_doc_by_window = {}
    for doc_id, text in sorted(texts.items()):
        start, words = 0, text.split()
        for line in map(str.split, text.split("\n")):
            if len(line) >= min_words:
                shingles_by_line[doc_id, start, len(line)] = set(
                    zip(*(line[offset:] for offset in range(5)))
                )
            start += len(line)
        for start in range(len(words) - window_size + 1 if window_size else 0):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(
                    (doc_id, position) for position in range(start, start + window_size)
                )
    roots = find_connected_components(shingles_by_line, similar)
    for (doc_id, start, length), root in roots.items():
        if root != (doc_id, start, length):
            removed_positions.update(
                (doc_id, position) for position in range(start, start + length)
            )
    return {
        doc_id: [
            word
            for position, word in enumerate(text.split())
            if (doc_id, position) not in removed_positions
        ]
        for doc_id, text in texts.items()
    }


def test_lsh_banding_meets_recall_target():
    num_bands, rows_per_band = ParagraphDedupRules().banding()
    assert (num_bands, rows_per_band) == (9, 4) and 1 - (
        1 - 0.8**rows_per_band
    ) ** num_bands >= 0.99


def test_remove_word_spans_preserves_layout():
    assert (
        remove_word_spans(" a b\nc  d e\n\nf g ", [0, 2, 4], [1, 3, 5])
        == "b\nd\n\nf g "
    )
    assert remove_word_spans("a b\n", [0], [2]) == ""


def test_removes_repeated_passages_and_near_duplicates_and_handles_edge_cases(spark):
    passage, line = prose(1, 50), prose(2, 45)
    rows = [
        *(
            (doc_id, f"{prose(doc_id + 10, 70)} {passage} {prose(doc_id + 20, 70)}")
            for doc_id in range(4)
        ),
        (4, f"{prose(30, 70)} {passage.rsplit(' ', 1)[0]} {prose(31, 70)}"),
        (5, f"short line\n{line}\nshort line\n{line} more"),
        (6, f"other {line}"),
        (7, f"  {prose(32, 30)}\t\n"),
        *make_edge_case_rows(100),
    ]
    docs_df = documents(spark, rows).withColumnRenamed("rank", "removed_words")
    actual = {row.doc_id: row for row in remove_duplicate_passages(docs_df).collect()}
    texts = deduplicate_texts_by_id(rows)
    assert {
        doc_id: (row.text or "").split() for doc_id, row in actual.items()
    } == kept_words(texts, 50)
    assert [actual[doc_id].removed_words for doc_id in range(8)] == [
        0,
        50,
        50,
        50,
        0,
        46,
        46,
        0,
    ]
    assert (actual[6].text, actual[7].text, actual[100].text, actual[7].spans) == (
        "",
        texts[7],
        None,
        "clash",
    )


@pytest.mark.parametrize(
    "tile_side", [1, 4], ids=["by prefixes", "by prefixes and whole"]
)
def test_oversized_buckets_preserve_connectivity(
    spark, split_everything, monkeypatch, tile_side
):
    """Lines shift gradually, so most are too dissimilar to their bucket's hub and only connect transitively."""
    monkeypatch.setattr("pagesift.llm.crowds.TILE_SIDE", tile_side)
    words = generate_words(3, 400)
    rows = [
        (doc_id, " ".join(words[3 * doc_id : 3 * doc_id + 100]))
        for doc_id in [*range(40), *range(46, 70)]
    ]
    rows += [
        (doc_id, " ".join([*words[:80], *generate_words(doc_id, 25)]))
        for doc_id in range(100, 130)
    ]
    deduplicated_df = remove_duplicate_passages(
        documents(spark, rows), ParagraphDedupRules(max_bucket=1), passage_words=None
    )
    assert {
        row.doc_id: row.text.split() for row in deduplicated_df.collect()
    } == kept_words(dict(rows), None)


def test_handles_frequent_passages_periodic_texts_and_short_lines(
    spark, split_everything
):
    """Copies of a passage start and end at different words, so each has its longest match in a different earlier copy."""
    passage = generate_words(1, 120)
    notice = prose(2, 6)

    def make_text_with_passage(doc_id: int) -> str:
        return f"{prose(doc_id, 30)} {' '.join(passage[doc_id % 37 : 120 - doc_id % 41])} {prose(-doc_id - 999, 30)}"

    rows = [
        (doc_id, f"{make_text_with_passage(doc_id)}\n{notice}")
        for doc_id in range(10, 410)
    ]
    rows += [
        (500, "a b " * 40),
        (501, "b a " * 90),
        (502, "c " * 200),
        (503, "c\n" * 50),
        (504, "c\n" * 49),
    ]
    rows += [(505, f"{prose(3, 60)} {prose(4, 200)} {prose(3, 60)}")]
    deduplicated_df = remove_duplicate_passages(
        documents(spark, rows), ParagraphDedupRules(min_words=5, similarity=1.0)
    )
    expected = kept_words(dict(rows), 50, min_words=5, similar=set.__eq__)
    assert {
        row.doc_id: row.text.split() for row in deduplicated_df.collect()
    } == expected


def test_sample_texts_match_reference(spark, tiny_dir):
    expected = kept_words(
        dict(
            collect_sorted_rows(
                queries.read(spark, tiny_dir, "documents"), "doc_id", "text"
            )
        ),
        50,
    )
    assert {
        row.doc_id: row.text.split()
        for row in queries.deduplicated_texts(spark, tiny_dir).collect()
    } == expected


def test_empty_input(spark):
    assert remove_duplicate_passages(documents(spark, [])).collect() == []
