"""Test MinHash runs of word blocks against a reference that hashes each block separately."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm.batches import Words
from pagesift.llm.minhash import ParagraphDedupRules, MinHasher
from tests.llm.corpora import prose

SMALL_VOCABULARY_TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "b", "c\n"]), max_size=30).map(" ".join),
    min_size=1,
    max_size=5,
)


def compute_runs(hasher: MinHasher, texts: list[str]):
    words = Words.of(pa.array(texts))
    return words, hasher.runs(words, hasher.shingles(words))


@settings(deadline=None)
@given(SMALL_VOCABULARY_TEXTS, st.integers(5, 12))
def test_each_block_belongs_to_one_run_with_matching_signature(texts, block_words):
    hasher = MinHasher(ParagraphDedupRules(), block_words)
    words, runs = compute_runs(hasher, texts)
    block_bands = [
        (block_start, band)
        for start, end, (band,) in zip(runs.starts, runs.ends, runs.bands.tolist())
        for block_start in range(start, end - block_words + 1)
    ]
    text_bounds = zip(words.offsets, words.offsets[1:])
    expected_starts = [
        block_start
        for start, end in text_bounds
        for block_start in range(start, end - block_words + 1)
    ]
    assert [block_start for block_start, _ in block_bands] == expected_starts

    shingles = hasher.shingles(words).tolist()

    def compute_signature(block_start: int) -> tuple[int, ...]:
        block_shingles = shingles[block_start : block_start + block_words - 4]
        return tuple(
            min(shingle * factor % 2**64 for shingle in block_shingles)
            for factor in hasher.block_factors.tolist()
        )

    pairs = {
        (compute_signature(block_start), band) for block_start, band in block_bands
    }
    assert len(pairs) == len(dict(pairs)) == len({band for _, band in pairs})


@settings(deadline=None)
@given(SMALL_VOCABULARY_TEXTS, st.integers(5, 12))
def test_runs_share_a_node_iff_they_have_the_same_blocks(texts, block_words):
    runs = compute_runs(MinHasher(ParagraphDedupRules(), block_words), texts * 2)[1]
    words = " ".join(texts * 2).split()

    def get_sorted_blocks(start: int, end: int) -> tuple[str, ...]:
        block_starts = range(start, end - block_words + 1)
        return tuple(
            sorted(
                " ".join(words[block_start : block_start + block_words])
                for block_start in block_starts
            )
        )

    pairs = {
        (get_sorted_blocks(start, end), node)
        for start, end, node in zip(runs.starts, runs.ends, runs.nodes.tolist())
    }
    assert len(pairs) == len(dict(pairs)) == len(set(runs.nodes.tolist()))


def test_produces_far_fewer_runs_than_blocks():
    assert (
        len(
            compute_runs(MinHasher(ParagraphDedupRules(), 50), [prose(1, 20_000)])[
                1
            ].starts
        )
        < 2_000
    )


def test_rejects_block_size_smaller_than_shingle_size():
    with pytest.raises(ValueError, match="no shingle"):
        MinHasher(ParagraphDedupRules(), 4)
