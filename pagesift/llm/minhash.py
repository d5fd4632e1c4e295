"""Compute MinHash LSH bands for paragraphs and overlapping word blocks in one pass over shared shingles.

Blocks are sliding windows that start at every word and span line breaks, so a copied passage is detected at any
offset. Adjacent blocks usually have the same MinHash values, and those that share a band are merged into one run
(compact windows; Feng and Deng, 2021). Paragraphs and runs are both *units*: spans of `length` words beginning at
word index `start`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from pagesift.llm.batches import (
    HASH_MULTIPLIER,
    Words,
    byte_view,
    chunks,
    lengths_to_offsets,
    rolling_hashes,
)
from pagesift.llm.documents import repartition_if_small

# Blocks must match exactly, so one band gives full recall. The second row keeps a single common shingle
# from being enough to produce a candidate pair.
BLOCK_BAND_ROWS = 2

_UNIT_SCHEMA = "doc_id bigint, start int, length int, paragraph boolean, node bigint"


@dataclass(frozen=True)
class ParagraphDedupRules:
    """Settings for near-duplicate paragraph detection. Each line is treated as a paragraph."""

    min_words: int = 20
    """Shorter lines, such as headings and greetings, repeat by chance and are not deduplicated."""
    shingle_words: int = 5
    similarity: float = 0.8
    """Minimum Jaccard similarity of the shingle sets."""
    recall: float = 0.99
    """Minimum probability that a pair at the similarity threshold shares a band. Higher for more similar pairs."""
    max_hashes: int = 40
    max_bucket: int = 24
    """LSH buckets larger than this are handled separately as oversized buckets."""

    def banding(self) -> tuple[int, int]:
        """Return the `(bands, rows)` that meets the recall with the most rows per band, minimizing false positives."""
        for rows in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.similarity**rows
            bands = (
                math.ceil(math.log1p(-self.recall) / math.log(min(miss_prob, 1 - 1e-9)))
                if miss_prob
                else 1
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )


class SignedUnits(NamedTuple):
    """Word offsets and signatures of the paragraphs or runs in a batch. `bands` has one row of band keys per unit."""

    starts: np.ndarray
    ends: np.ndarray
    nodes: np.ndarray
    bands: np.ndarray


class MinHasher:
    """Splits texts into units and computes their MinHash signatures. Without `block_words`, emits only paragraphs."""

    def __init__(self, rules: ParagraphDedupRules, block_words: int | None):
        if block_words and block_words < rules.shingle_words:
            raise ValueError(
                f"A block of {block_words} words holds no shingle of {rules.shingle_words}."
            )
        self.rules = rules
        self.block_words = block_words or 0
        self._block_shingles = self.block_words - rules.shingle_words + 1
        rng = np.random.default_rng(0)
        self.paragraph_factors = (
            rng.integers(0, 1 << 31, rules.banding(), np.uint32) * 2 + 1
        )
        self.block_factors = (
            rng.integers(0, 1 << 63, BLOCK_BAND_ROWS, np.uint64) * 2 + 1
        )

    def sign(self, texts: DataFrame) -> DataFrame:
        """Return `(doc_id, start, length, paragraph, node, bands)` for each eligible paragraph and run of blocks.

        `node` is a 64-bit hash of a paragraph's shingles or a run's blocks, so exact duplicates share a node.
        """
        return repartition_if_small(texts).mapInArrow(
            self._signed, f"{_UNIT_SCHEMA}, bands array<bigint>"
        )

    def with_hashes(self, units: DataFrame, texts: DataFrame) -> DataFrame:
        """Add a `hashes` column with each paragraph's shingle hashes or each run's block hashes, in text order."""
        units_by_doc = units.groupBy("doc_id").agg(
            collect_list(struct(*units.columns)).alias("units")
        )
        schema = ", ".join([*map(" ".join, units.dtypes), "hashes array<bigint>"])
        return texts.join(units_by_doc, "doc_id").mapInArrow(self._filled, schema)

    def shingles(self, words: Words) -> np.ndarray:
        """Return the hash of the shingle starting at each word, plus a sentinel that terminates the last range."""
        return _mix_hashes(
            np.append(
                rolling_hashes(words.hashes(), self.rules.shingle_words), np.uint64(0)
            )
        )

    def paragraphs(
        self, texts: pa.Array, words: Words, shingles: np.ndarray
    ) -> SignedUnits:
        """Compute signatures for the lines that meet the minimum word count."""
        bounds = np.union1d(
            words.offsets,
            np.searchsorted(words.starts, np.flatnonzero(byte_view(texts)[0] == 10)),
        )
        is_eligible = np.diff(bounds) >= max(
            self.rules.min_words, self.rules.shingle_words
        )
        starts = bounds[:-1][is_eligible]
        ends = bounds[1:][is_eligible]
        ranges = np.column_stack([starts, ends - self.rules.shingle_words + 1]).ravel()
        shingles32 = (shingles >> 32).astype(np.uint32)
        keys = np.tile(
            np.arange(len(self.paragraph_factors), dtype=np.uint64) << 32,
            (len(starts), 1),
        )
        for (band, _), factor in np.ndenumerate(self.paragraph_factors):
            keys[:, band] = (
                keys[:, band] + np.minimum.reduceat(shingles32 * factor, ranges)[::2]
            ) * HASH_MULTIPLIER
        return SignedUnits(starts, ends, np.add.reduceat(shingles, ranges)[::2], keys)

    def runs(self, words: Words, shingles: np.ndarray) -> SignedUnits:
        """Group consecutive blocks with the same band key into runs. Each block within a text is in exactly one run."""
        block_hashes = self._blocks(shingles)
        keys = np.zeros(len(block_hashes), np.uint64)
        for factor in self.block_factors:
            keys = (
                keys + _sliding_minima(shingles * factor, self._block_shingles)
            ) * HASH_MULTIPLIER
        block_limits = np.maximum(
            words.offsets[1:] - self.block_words + 1, words.offsets[:-1]
        )
        bounds = np.union1d(
            np.flatnonzero(keys[1:] != keys[:-1]) + 1,
            np.append(words.offsets, block_limits),
        )
        is_within_text = (
            bounds[:-1]
            < block_limits[np.searchsorted(words.offsets, bounds[:-1], "right") - 1]
        )
        starts = bounds[:-1][is_within_text]
        stops = bounds[1:][is_within_text]
        nodes = np.add.reduceat(block_hashes, np.column_stack([starts, stops]).ravel())[
            ::2
        ]
        return SignedUnits(
            starts, stops + self.block_words - 1, nodes, keys[starts, None]
        )

    def _blocks(self, shingles: np.ndarray) -> np.ndarray:
        """Return the hash of the block starting at each word, combining the shingles that cover it."""
        hashes = np.zeros(max(len(shingles) - self._block_shingles + 1, 0), np.uint64)
        for shift in (
            *range(0, self._block_shingles - 1, self.rules.shingle_words),
            self._block_shingles - 1,
        ):
            hashes += shingles[shift : shift + len(hashes)]
            hashes *= HASH_MULTIPLIER
        return _mix_hashes(hashes)

    def _signed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words.of(chunk["text"])
            shingles = self.shingles(words)
            yield _units_to_record_batch(
                self.paragraphs(chunk["text"], words, shingles),
                chunk["doc_id"],
                words,
                paragraph=True,
            )
            if self.block_words:
                yield _units_to_record_batch(
                    self.runs(words, shingles), chunk["doc_id"], words, paragraph=False
                )

    def _filled(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words.of(chunk["text"])
            units = pa.RecordBatch.from_struct_array(chunk["units"].flatten())
            shingles = self.shingles(words)
            all_hashes = (
                np.append(shingles, self._blocks(shingles))
                if self.block_words
                else shingles
            )
            is_paragraph = units["paragraph"].to_numpy(zero_copy_only=False)
            starts = (
                np.repeat(words.offsets[:-1], chunk["units"].value_lengths())
                + units["start"].to_numpy()
            )
            counts = (
                units["length"].to_numpy()
                - np.where(is_paragraph, self.rules.shingle_words, self.block_words)
                + 1
            )
            offsets = lengths_to_offsets(counts)
            shifts = starts + np.where(is_paragraph, 0, len(shingles)) - offsets[:-1]
            hashes = all_hashes[np.repeat(shifts, counts) + np.arange(offsets[-1])]
            yield units.append_column("hashes", _to_list_array(hashes, offsets))


def _units_to_record_batch(
    units: SignedUnits, doc_ids: pa.Array, words: Words, paragraph: bool
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(words.offsets, units.starts, "right") - 1
    num_units, num_bands = units.bands.shape
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": (units.starts - words.offsets[doc_indices]).astype(np.int32),
            "length": (units.ends - units.starts).astype(np.int32),
            "paragraph": np.full(num_units, paragraph),
            "node": units.nodes.view(np.int64),
            "bands": _to_list_array(
                units.bands.ravel(), num_bands * np.arange(num_units + 1)
            ),
        }
    )


def _to_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of polynomial hashes. Without this step, their sum would not depend on word order."""
    return (hashes ^ hashes >> 32) * HASH_MULTIPLIER


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
