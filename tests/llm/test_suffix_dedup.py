"""Test the column-wise BWT against a full suffix sort, and deduplication against brute-force window counting."""

import hashlib
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm import collection_bwt, queries
from pagesift.llm.batches import lengths_to_offsets
from pagesift.llm.documents import select_texts
from pagesift.llm.suffix_dedup import remove_repeated_substrings
from pagesift.llm.windows import find_shared_segments
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    deduplicate_texts_by_id,
    prose,
)


def reference_suffix_dedup(
    texts: dict[int, str], window: int
) -> dict[int, tuple[bytes, list]]:
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        text[start : start + window]
        for text in encoded.values()
        for start in range(len(text) - window + 1)
    )
    results = {}
    for doc_id, text in encoded.items():
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        results[doc_id] = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(), [
            (run[0], run[-1] + 1) for run in runs
        ]
    return results


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=12).map(str.encode), min_size=1, max_size=8),
    st.sampled_from([3, 7, 1000]),
)
def test_bwt_and_lcp_match_full_suffix_sort(tmp_path_factory, strings, block_rows):
    scratch_dir = tmp_path_factory.mktemp("transform")
    offsets = lengths_to_offsets(list(map(len, strings)))
    data = np.frombuffer(b"".join(strings), np.uint8)
    with patch.object(collection_bwt, "BLOCK_ROWS", block_rows):
        bwt, lcp = collection_bwt.build_bwt_and_lcp(data, offsets, scratch_dir.as_uri())
    positions = [
        (index, start)
        for index, string in enumerate(strings)
        for start in range(len(string) + 1)
    ]
    suffixes = sorted(
        (strings[index][start:], index, start) for index, start in positions
    )
    assert bwt.tolist() == [
        strings[index][start - 1] if start else 0 for _, index, start in suffixes
    ]
    assert lcp.tolist() == [
        0,
        *(
            len(commonprefix([previous[0], current[0]]))
            for previous, current in pairwise(suffixes)
        ),
    ]
    assert not list(scratch_dir.iterdir())


@pytest.mark.parametrize(
    ("window", "limits"),
    [(200, {}), (21, {"collection_strings": 10, "anchor_strings": 3}), (600, {})],
    ids=["default", "crowded anchors", "wide prefixes"],
)
def test_removes_exactly_the_repeated_windows(spark, window, limits):
    passage = prose(1, 130)
    window_text = (
        ("0123456789" + prose(2, 300)).encode("ascii", "ignore").decode()[:window]
    )
    rows = [
        *(
            (
                doc_id,
                prose(doc_id + 10, 60)
                + passage[: 700 + doc_id]
                + prose(doc_id + 50, 60),
            )
            for doc_id in range(12)
        ),
        *((doc_id, prose(3, 150)) for doc_id in range(12, 18)),
        (20, f"<{window_text}>"),
        (21, f"({window_text})"),
        (22, f"[{window_text[:-1]}]"),
        (23, window_text[: window // 2]),
        (24, window_text[window // 2 :]),
        (25, "ab" * (window // 2 + 2)),
        (26, "é" + prose(4, 140) + "é"),
        (27, "ȩ" + prose(4, 140) + "ü"),
        *make_edge_case_rows(100),
    ]
    actual = remove_repeated_substrings(
        documents(spark, rows), window, **limits
    ).collect()
    expected = reference_suffix_dedup(deduplicate_texts_by_id(rows), window)
    assert {
        row.doc_id: (row.kept, list(map(tuple, row.spans))) for row in actual
    } == expected


def test_distinguishes_texts_with_colliding_hashes(spark):
    # A Thue-Morse string and its complement have the same polynomial hash modulo 2^64, regardless of the multiplier.
    rows = [
        (
            flip,
            "".join(
                "ab"[(position.bit_count() + flip) % 2] for position in range(2_048)
            ),
        )
        for flip in (0, 1)
    ]
    first, second = find_shared_segments(
        select_texts(documents(spark, rows)), 2_048, 2_048
    ).collect()
    assert first.digest == second.digest and first.seal != second.seal and first.mixed


def test_sample_digests_match_reference(spark, tiny_dir):
    texts = dict(
        collect_sorted_rows(
            queries.read(spark, tiny_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (retained_bytes, spans) in reference_suffix_dedup(
            texts, 200
        ).items()
    ]
    assert collect_sorted_rows(queries.repeated_bytes(spark, tiny_dir)) == expected


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
