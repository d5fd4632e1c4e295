"""Tests that fill-in-the-middle (FIM) matches a pure-Python reference and round-trips losslessly."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pagesift.llm import queries, queries_sql
from pagesift.llm.fenwick import FenwickTree
from pagesift.llm.fill_in_middle import FimOptions, TextBlocks, apply_fim, restore_text
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"[ \t-\r]+|[^ \t-\r]+[ \t-\r]*",
    "line": r"[^\n]*\n|[^\n]+",
}
SHORT_TEXTS = st.lists(st.text("aé电🍃 \n\r\0", max_size=30), min_size=1)


def reference_fill_in_middle(doc_id, text, options):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[options.unit], text)
    digest = hashlib.sha256(f"{options.seed}:{doc_id}".encode()).hexdigest()
    first_split_hash, second_split_hash, fim_hash, spm_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    has_marker = any(marker in text for marker in options.markers)
    if (
        doc_id is None
        or not text
        or has_marker
        or fim_hash % 100 >= options.fill_percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(
        split_hash % (len(units) + 1)
        for split_hash in (first_split_hash, second_split_hash)
    )
    prefix, suffix, middle = segments = [
        "".join(part) for part in (units[:low], units[high:], units[low:high])
    ]
    form, segment_order = (
        ("spm", (1, 0, 2))
        if spm_hash % 100 < options.spm_percent
        else ("psm", (0, 1, 2))
    )
    output = "".join(options.markers[i] + segments[i] for i in segment_order)
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        output,
        prefix + middle + suffix,
    )


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9))))
def test_fenwick_tree_matches_prefix_sums(counts):
    counts = np.array(counts, np.int64).reshape(-1, 2)
    tree = FenwickTree(counts)
    prefix_sums = np.vstack([[0, 0], counts.cumsum(axis=0)])
    assert np.array_equal(tree.sums_before(np.arange(len(prefix_sums))), prefix_sums)
    block_indices, preceding_sums = tree.descend(np.arange(prefix_sums[-1, 0]), 0)
    assert np.array_equal(
        block_indices, np.repeat(np.arange(len(counts)), counts[:, 0])
    )
    assert np.array_equal(preceding_sums, prefix_sums[block_indices])


@settings(deadline=None)
@given(SHORT_TEXTS, st.sampled_from(list(UNIT_PATTERNS)), st.integers(1, 9))
def test_locates_unit_boundaries_even_when_blocks_split_multibyte_characters(
    texts, unit, block_bytes
):
    blocks = TextBlocks(pa.array(texts), unit, block_bytes)
    units = [re.findall(UNIT_PATTERNS[unit], text) for text in texts]
    assert blocks.units.tolist() == list(map(len, units))
    for count in range(max(blocks.units) + 1):
        byte_offsets, code_points = blocks.locate(np.minimum(count, blocks.units))
        prefixes = ["".join(text_units[:count]) for text_units in units]
        assert (byte_offsets - blocks.offsets[:-1]).tolist() == [
            len(prefix.encode()) for prefix in prefixes
        ]
        assert code_points.tolist() == list(map(len, prefixes))


@pytest.mark.parametrize(
    "options",
    [
        FimOptions(),
        FimOptions(seed=7, unit="word", spm_percent=50, block_bytes=5),
        FimOptions(
            unit="line",
            fill_percent=100,
            markers=("<|prefix|>", "<|suffix|>", "<|middle|>"),
        ),
    ],
    ids=lambda options: options.unit,
)
def test_output_matches_reference_and_round_trips(spark, options):
    edge_cases = [
        "a<P>b",
        "<M>",
        "<<PP>><S<M",
        "🍃",
        "é\r\n\n电影 \0",
        "P><",
        "line\n" * 400_000,
    ]
    texts = [
        *edge_cases,
        *edge_cases[:-1] * 8,
        *(prose(seed, seed).replace("a ", "a\n") for seed in range(100)),
    ]
    rows = [*enumerate(texts, -20), *make_edge_case_rows(1_000)]
    fim_df = apply_fim(documents(spark, rows), options)
    actual = collect_sorted_rows(
        fim_df.withColumn("text", restore_text(col("output"), col("form"), options))
    )
    assert sorted(actual, key=repr) == sorted(
        (reference_fill_in_middle(*row, options) for row in rows), key=repr
    )
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_empty_input_returns_no_rows(spark):
    assert apply_fim(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "markers",
    [("<P>", "<P>", "<M>"), ("ab", "bc", "d"), ("aa", "b", "c"), ("<P>", "P", "<M>")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        FimOptions(markers=markers)


def test_sample_data_matches_sql_without_shuffle(spark, small_dir):
    result = queries.rearranged_texts(spark, small_dir)
    assert "Exchange" not in get_physical_plan(result)
    assert_matches_sql(result, queries_sql.REARRANGED_TEXTS_SQL, small_dir)
