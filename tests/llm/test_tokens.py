"""Test token counting and packing against the reference tokenizer, and cut selection against brute-force search."""

import os
import zlib
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagesift.llm import queries
from pagesift.llm.packing import PackingOptions, find_min_cost_cuts, pack_documents
from pagesift.llm.pretokens import (
    PretokenCache,
    default_tokenizer_path,
    get_local_encoder,
    broadcast_tokenizer,
)
from pagesift.llm.token_counts import LengthTable, count_tokens, build_length_table
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose

FRAGMENTS = [
    *"ab Zé×'\n\r\t\x0b\x1c\x85\xa0 　.,!1<|>中🙂\x00",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]
ROWS = [
    *(
        (doc_id, ". ".join(prose(doc_id * 50 + part, 7) for part in range(doc_id * 3)))
        for doc_id in range(1, 25)
    ),
    (-(2**63), "It's  done.\n\nNext<|endoftext|> one \xa0 中文。"),
    *make_edge_case_rows(100),
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark):
    return get_local_encoder(broadcast_tokenizer(spark))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_pretoken_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(ids_of, texts)
    )


def test_cache_resets_when_full_and_returns_correct_values():
    cache = PretokenCache(entries=8, pool_bytes=64)
    miss_counts = []

    def repeat_twice(pretokens):
        miss_counts.append(len(pretokens))
        return pa.array(
            [pretoken * 2 for pretoken in pretokens.to_pylist()], pa.binary()
        )

    for start in (0, 0, 3, 6, 9, 0, 40):
        pretokens = [b"%d" % number for number in range(start, start + 5)]
        assert cache.fetch(pa.array(pretokens), repeat_twice).to_pylist() == [
            pretoken * 2 for pretoken in pretokens
        ]
    assert miss_counts[1] < miss_counts[0]


def test_length_table_resolves_collisions():
    table = LengthTable.build(np.array([6, 13, 20], np.uint64), np.array([1, 2, 3]))
    assert table.find(np.array([20, 27, 6, 13, 0], np.uint64)).tolist() == [
        3,
        0,
        1,
        2,
        0,
    ]


def test_token_counts_match_tokenizer_with_small_length_table(spark, ids_of):
    docs = documents(spark, ROWS)
    actual = count_tokens(docs, table=build_length_table(docs, entries=20)).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in ROWS
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_normalizing_tokenizer_encodes_full_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Mixed  CASE,\nand 123 more."
    counts_df = count_tokens(documents(spark, [(1, text), (2, " ")]), path)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (1, len(Tokenizer.from_file(path).encode(text).ids)),
        (2, 0),
    ]


def test_token_counts_on_sample_data(spark, tiny_dir, ids_of):
    expected = {
        row.doc_id: len(ids_of(row.text))
        for row in queries.read(spark, tiny_dir, "documents").collect()
    }
    counts_df = queries.token_counts(spark, tiny_dir)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens", "over_limit") == [
        (*item, item[1] > 512) for item in expected.items()
    ]
    assert "hashpartitioning" not in get_physical_plan(counts_df)


def expected_padding(length: int, capacity: int) -> int:
    return 0 if length.bit_count() == 1 else capacity - length


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_cuts_minimize_total_cost(steps):
    points = [0, *np.cumsum([gap for gap, _ in steps]).tolist()]
    penalties = [0, *(penalty for _, penalty in steps)]

    def total_cost(cuts):
        costs = (
            expected_padding(end - start, 10) + penalties[points.index(end)]
            for start, end in pairwise(cuts)
        )
        return sum(costs) if max(np.diff(cuts)) <= 10 else np.inf

    candidates = (
        [0, *inner, points[-1]]
        for size in range(len(points))
        for inner in combinations(points[1:-1], size)
    )
    assert total_cost(find_min_cost_cuts(points, penalties, 10)) == min(
        map(total_cost, candidates)
    )


def test_packing_preserves_all_tokens_in_order_regardless_of_partitioning(
    spark, ids_of
):
    docs = documents(spark, ROWS)
    options = PackingOptions(capacity=128, shard_bytes=8_000)
    segments = pack_documents(docs, options).orderBy("sequence_id", "offset").collect()
    sorted_rows = sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    token_stream = np.frombuffer(
        b"".join(segment.token_ids for segment in segments), "<u4"
    ).tolist()
    assert token_stream == [
        token for _, text in sorted_rows for token in [*ids_of(text), 0]
    ]
    assert len({segment.sequence_id >> 32 for segment in segments}) > 1
    for _, sequence in groupby(segments, lambda segment: segment.sequence_id):
        sequence_length = 0
        for segment in sequence:
            assert segment.offset == sequence_length
            sequence_length += segment.length
        assert sequence_length <= 128
    assert (
        pack_documents(docs.repartition(5), options)
        .orderBy("sequence_id", "offset")
        .collect()
        == segments
    )


def test_packing_prefers_small_padding_over_splitting(spark):
    docs = documents(
        spark, [(1, "a b c d e f"), (2, "a b. c d e"), (3, "a b c d. a b c d. a b")]
    )
    segments = collect_sorted_rows(
        pack_documents(docs, PackingOptions(capacity=12)),
        "doc_id",
        "start",
        "length",
        "sequence_id",
    )
    assert segments == [(1, 0, 7, 0), (2, 0, 7, 1), (3, 0, 5, 1), (3, 5, 8, 2)]


def test_packing_splits_only_sentences_exceeding_capacity(spark):
    docs = documents(
        spark, [(1, " a" * 59 + "." + " b" * 59 + "." + " c" * 58), (2, " d" * 109)]
    )
    segments = collect_sorted_rows(
        pack_documents(docs, PackingOptions(capacity=100)), "doc_id", "start"
    )
    assert [start for doc_id, start in segments if doc_id == 1] == [0, 60, 120]
    assert [doc_id for doc_id, _ in segments].count(2) > 1


def test_packing_does_not_truncate_very_long_documents(spark):
    num_sentences = 400_000
    docs = documents(
        spark, [(1, " a b c d e." * num_sentences), (1, "a b"), (2, "a b")]
    )
    segments = (
        pack_documents(docs)
        .drop("token_ids")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert sum(segment.length for segment in segments) == 6 * num_sentences + 1 + 3 + 3
    assert [segment.doc_tokens for segment in segments if segment.start == 0] == [
        6 * num_sentences + 1,
        3,
        3,
    ]
    assert len({(segment.sequence_id, segment.offset) for segment in segments}) == len(
        segments
    )


def test_packing_on_sample_data(spark, tiny_dir, ids_of):
    ids_by_doc = {
        row.doc_id: [*ids_of(row.text), 0]
        for row in queries.read(spark, tiny_dir, "documents").collect()
    }
    segments = queries.packed_sequences(spark, tiny_dir).collect()
    for segment in segments:
        expected_ids = np.array(
            ids_by_doc[segment.doc_id][segment.start : segment.start + segment.length],
            "<u4",
        )
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[segment.doc_id]),
        )
    total_tokens = sum(segment.length for segment in segments)
    lengths = dict(
        sorted(
            (segment.sequence_id, segment.offset + segment.length)
            for segment in segments
        )
    ).values()
    assert (
        total_tokens
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * sum(length + expected_padding(length, 1024) for length in lengths)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, [])).collect()
        == pack_documents(documents(spark, [])).collect()
        == []
    )
