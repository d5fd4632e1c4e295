"""Near-duplicate clustering with SimHash, using signatures with one wildcard bit.

If two fingerprints that differ in at most d bits are split into d // 2 + 1 segments, at least one segment
differs in at most one bit. Each segment is therefore indexed once per bit, with that bit masked out.
Fingerprints are joined on signature, and candidate pairs are verified by Hamming distance.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, count, expr

from pagesift.llm.batches import chunks
from pagesift.llm.documents import repartition_if_small, deduplicate_texts_by_id
from pagesift.operators.components import connected_components
from pagesift.operators.partitioning import task_count
from pagesift.sources.scratch import materialize, scratch_step

SEED = 42

_VOTE_BATCH_SIZE = 1 << 15
# A bucket whose members can differ in at most this many bits is necessarily small, so it is never split.
_MIN_FREE_BITS = 8


def find_near_duplicate_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)`, where `component_id` is the lowest id in the connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null, empty and blank texts
    have fingerprint 0 and are matched like any other. Rows with a null id are dropped, and duplicate ids keep
    the maximum text. Fingerprints are deduplicated before the search. Texts are never truncated, other columns
    are ignored, and empty input gives empty output.
    """
    with scratch_step(docs.sparkSession) as persist:
        fingerprints = persist(
            compute_fingerprints(deduplicate_texts_by_id(docs), shingle_words)
        )
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        with_roots = nodes.join(
            connected_components(find_near_duplicate_pairs(nodes, max_distance)),
            "node",
            "left",
        )
        components = persist(
            with_roots.select(
                "fingerprint", coalesce("root", "node").alias("component_id")
            )
        )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_fingerprints(texts: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `(doc_id, fingerprint)`, setting each bit that is set in over half of a text's XXH64 shingle hashes.

    Only ASCII letters are lowercased. Repeated shingles count once per occurrence, and a text with fewer than
    `shingle_words` words is a single shingle.
    """

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * votes > len(hashes)).tobytes()

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            packed = b"".join(
                map(compute_simhash, chunk["text"].cast(pa.binary()).to_pylist())
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "fingerprint": np.frombuffer(packed, np.int64),
                }
            )

    return repartition_if_small(texts).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 512
) -> DataFrame:
    """Return `(node, other)` for all pairs of distinct `(fingerprint, node)` rows within `max_distance`.

    A pair may appear more than once. Members of a bucket larger than `max_bucket_size` already match on one
    segment, so their remaining bits are segmented and indexed recursively. This avoids self-joining a large
    bucket without missing any pairs.
    """
    pending = fingerprints.selectExpr(
        "node", "fingerprint", "0L AS signature", "-1L AS free", "0L AS differing"
    )
    free_masks, pair_dfs = {-1}, []
    while True:
        variants = {
            free_mask: _variant_masks(free_mask, max_distance)
            for free_mask in free_masks
        }
        members = _find_bucket_collisions(_explode_signatures(pending, variants))
        free_masks = {
            remaining
            for mask_triples in variants.values()
            for _, _, remaining in mask_triples
        }
        needs_split = (col("size") > max_bucket_size) & (
            bit_count("free") > max(_MIN_FREE_BITS, max_distance)
        )
        pair_dfs.append(
            _verify_candidate_pairs(members.filter(~needs_split), max_distance)
        )
        pending = members.filter(needs_split)
        if pending.isEmpty():
            return reduce(DataFrame.union, pair_dfs)


def _variant_masks(free_mask: int, max_distance: int) -> list[tuple[int, int, int]]:
    """Return `(compared, differing, rest)` bitmasks for each wildcard position in each segment of the free bits.

    Pairs that match a segment exactly are handled by its first variant. The other variants require the
    wildcard bit to differ.
    """
    bits = [1 << bit for bit in range(64) if free_mask >> bit & 1]
    num_segments, variants = max_distance // 2 + 1, []
    for index in range(num_segments):
        segment = bits[
            index * len(bits) // num_segments : (index + 1) * len(bits) // num_segments
        ]
        segment_mask = sum(segment)
        variants += [
            (
                segment_mask - bit,
                bit if bit != segment[0] else 0,
                sum(bits) - segment_mask,
            )
            for bit in segment
        ]
    return variants


def _explode_signatures(
    df: DataFrame, variants: dict[int, list[tuple[int, int, int]]]
) -> DataFrame:
    def to_sql_long(mask: int) -> str:
        return f"{(mask + 2**63) % 2**64 - 2**63}L"

    def to_sql_structs(mask_triples: list[tuple[int, int, int]]) -> str:
        return ", ".join(
            f"struct({', '.join(map(to_sql_long, masks))})" for masks in mask_triples
        )

    cases = " ".join(
        f"WHEN {to_sql_long(free_mask)} THEN array({to_sql_structs(triples)})"
        for free_mask, triples in variants.items()
        if triples
    )
    # Repartition before exploding: the rows are narrow, so a file split holds far too many for one task.
    df = df.repartition(task_count(df.sparkSession), "node")
    return df.selectExpr(
        "*", f"inline(CASE free {cases} END) AS (compared, wildcard, rest)"
    ).selectExpr(
        "node",
        "fingerprint",
        "xxhash64(signature, rest, compared, wildcard, fingerprint & compared) AS signature",
        "rest AS free",
        "differing | wildcard AS differing",
    )


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Materialize the members of buckets that can contain a matching pair, with each bucket's `size`."""
    varying_bits = expr(
        "bit_or(fingerprint & differing) ^ bit_and(fingerprint & differing) AS varying"
    )
    buckets = signatures.groupBy("signature", "differing").agg(
        count("*").alias("size"), varying_bits
    )
    candidate_buckets = materialize(
        buckets.filter("size > 1 AND varying = differing").select("signature", "size")
    )
    return materialize(signatures.join(candidate_buckets, "signature"))


def _verify_candidate_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    others = members.selectExpr(
        "signature", "node AS other", "fingerprint AS other_print"
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("other_print"))
    is_match = (bit_count(diff_bits) <= max_distance) & (
        diff_bits.bitwiseAND(col("differing")) == col("differing")
    )
    return (
        members.join(others, "signature")
        .filter(is_match & (col("node") > col("other")))
        .select("node", "other")
    )
