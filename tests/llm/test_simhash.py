"""Test SimHash fingerprints against a reference implementation, and the signature join against all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from pagesift.llm import queries
from pagesift.llm.simhash import (
    find_near_duplicate_components,
    find_near_duplicate_pairs,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_words,
    make_edge_case_rows,
    deduplicate_texts_by_id,
    table,
)
from tests.llm.linking import find_connected_components


def fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_simhash_clusters(texts: dict[int, str]) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    roots = find_connected_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 3
    )
    return [(doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in sorted(texts)]


def test_clusters_overlapping_documents_and_handles_edge_cases(spark):
    words = generate_words(1, 700)
    rows = [
        (doc_id, " ".join(words[5 * doc_id : 5 * doc_id + 500])) for doc_id in range(30)
    ]
    rows += [
        (40, "ÉA b"),
        (41, "Éa\x0b\x0cB"),
        (42, "éa b"),
        (43, "Éa\xa0b"),
        (44, "a b c d"),
        *make_edge_case_rows(100),
    ]
    actual = collect_sorted_rows(find_near_duplicate_components(documents(spark, rows)))
    assert [
        (doc_id, signed_hash % 2**64, root) for doc_id, signed_hash, root in actual
    ] == reference_simhash_clusters(deduplicate_texts_by_id(rows))


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(3, 512), (3, 12), (1, 2), (4, 512)]
)
def test_finds_all_near_duplicate_pairs_even_in_oversized_buckets(
    spark, distance, max_bucket
):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64)
    flippable_bits = [range(64), range(28, 36), range(5), [0, 17, 33, 47, 63]]
    flip_masks = {
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        for bits in flippable_bits * 30
    }
    rows = [
        (node, (base_fingerprint ^ mask) - 2**63)
        for node, mask in enumerate(flip_masks)
    ]
    all_pairs = combinations(enumerate(flip_masks), 2)
    expected = {
        (high_id, low_id)
        for (low_id, left), (high_id, right) in all_pairs
        if (left ^ right).bit_count() <= distance
    }
    pairs_df = find_near_duplicate_pairs(
        table(spark, rows, "node bigint, fingerprint bigint"), distance, max_bucket
    )
    assert set(collect_sorted_rows(pairs_df)) == expected


def test_sample_clusters_match_reference(spark, tiny_dir):
    expected = reference_simhash_clusters(
        dict(
            collect_sorted_rows(
                queries.read(spark, tiny_dir, "documents"), "doc_id", "text"
            )
        )
    )
    actual = collect_sorted_rows(queries.simhash_classes(spark, tiny_dir))
    assert actual == [
        (doc_id, f"{simhash:016x}", root) for doc_id, simhash, root in expected
    ]


def test_empty_input(spark):
    assert find_near_duplicate_components(documents(spark, [])).collect() == []
