"""Find candidate regions for duplicate byte windows in a corpus without enumerating every window.

A window's anchor is its substring of `anchor` bytes with the lowest hash (a minimizer; Schleimer et
al., 2003). Equal windows have equal anchors. Consecutive windows with the same anchor form a segment,
so a duplicate window can only occur in a segment that shares its anchor with another segment.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    struct,
    transform,
)

from pagesift.llm.batches import HASH_MULTIPLIER, byte_view, chunks
from pagesift.llm.documents import repartition_if_small
from pagesift.sources.scratch import materialize, scratch_step

_TILE_SIZE = 1 << 15


def find_shared_segments(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Materialize the segments with a repeated anchor as `(anchor, doc_id, start, length, lead, digest, seal, mixed)`.

    `lead` is the anchor's byte offset in the segment, and `digest` is the segment's hash. When `mixed` is false,
    all segments with that anchor are identical, so each of their windows is a duplicate. Adversarial text can
    cause digest collisions, so segments also get a cryptographic checksum, `seal`, and are considered equal
    only if both hashes match.
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(window, anchor)
        for chunk in chunks(batches):
            if segment_batches := list(
                segmenter.segments(
                    *byte_view(chunk["text"]), chunk["doc_id"].to_numpy()
                )
            ):
                yield pa.concat_batches(segment_batches)

    schema = "doc_id bigint, start int, length int, lead int, anchor bigint, digest bigint, seal bigint"
    with scratch_step(texts.sparkSession) as persist_result:
        segments = materialize(
            repartition_if_small(texts).mapInArrow(extract_segments, schema)
        )
        is_mixed = expr("min(digest) < max(digest) OR min(seal) < max(seal)").alias(
            "mixed"
        )
        anchor_stats = segments.groupBy("anchor").agg(
            count("*").alias("uses"), is_mixed
        )
        # Materialize so that both sides of the join are plain shuffles and Spark can split skewed anchors.
        repeated_anchors = materialize(anchor_stats.filter("uses > 1").drop("uses"))
        return persist_result(segments.join(repeated_anchors, "anchor"))


def with_content(
    spans: DataFrame,
    texts: DataFrame,
    source_expr: Column,
    slice_fn: Callable[..., Column],
) -> DataFrame:
    """Add `content` to `(doc_id, start, length, ...)` spans by slicing `source_expr`, evaluated once per text."""
    span_columns = [name for name in spans.columns if name != "doc_id"]
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct(*span_columns)).alias("places")
    )

    def add_content(span: Column) -> Column:
        return span.withField(
            "content", slice_fn(col("whole"), span["start"] + 1, span["length"])
        )

    joined = texts.join(spans_by_doc, "doc_id").select(
        "doc_id", "places", source_expr.alias("whole")
    )
    return joined.select("doc_id", inline(transform("places", add_content)))


class Segmenter:
    """Splits symbols into segments one tile at a time, using prefix sums for polynomial substring hashes."""

    def __init__(self, window: int, anchor: int):
        self._window, self._anchor = window, anchor
        size = _TILE_SIZE + window
        self._positions = np.arange(size, dtype=np.uint64)
        self._position_mask = np.uint64((1 << size.bit_length()) - 1)
        self._powers = np.cumprod(np.full(size, HASH_MULTIPLIER)) * HASH_MULTIPLIER
        self._inverses = np.cumprod(
            np.full(size, pow(int(HASH_MULTIPLIER), -1, 1 << 64), np.uint64)
        )

    def segments(
        self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield segments such that every window contained in a single text belongs to exactly one segment."""
        window = self._window
        start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        forced_splits = np.union1d(offsets, start_limits)
        for tile_start in range(0, len(symbols) - window + 1, _TILE_SIZE):
            tile = symbols[tile_start : tile_start + _TILE_SIZE + window - 1]
            prefix_sums = np.zeros(len(tile) + 1, np.uint64)
            np.cumsum(
                (tile + np.uint64(1)) * self._powers[: len(tile)], out=prefix_sums[1:]
            )
            kgram_hashes = (
                prefix_sums[self._anchor :] - prefix_sums[: -self._anchor]
            ) * self._inverses[: len(prefix_sums) - self._anchor]
            minimizers = self._lowest_in_each_window(kgram_hashes)

            is_boundary = np.concatenate(
                [[True], minimizers[1:] != minimizers[:-1], [True]]
            )
            is_boundary[
                forced_splits[
                    slice(
                        *np.searchsorted(
                            forced_splits, [tile_start, tile_start + len(minimizers)]
                        )
                    )
                ]
                - tile_start
            ] = True
            bounds = np.flatnonzero(is_boundary)
            doc_idx = np.searchsorted(offsets, tile_start + bounds[:-1], "right") - 1
            within_doc = tile_start + bounds[:-1] < start_limits[doc_idx]
            starts = bounds[:-1][within_doc]
            ends = bounds[1:][within_doc] + window - 1
            doc_idx = doc_idx[within_doc]
            anchor_positions = (minimizers[starts] & self._position_mask).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_idx],
                    "start": (tile_start + starts - offsets[doc_idx]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "lead": (anchor_positions - starts).astype(np.int32),
                    "anchor": kgram_hashes[anchor_positions].view(np.int64),
                    "digest": (
                        (prefix_sums[ends] - prefix_sums[starts])
                        * self._inverses[starts]
                    ).view(np.int64),
                    "seal": _segment_checksums(tile, starts, ends),
                }
            )

    def _lowest_in_each_window(self, kgram_hashes: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash, with its position packed into the low bits so the leftmost wins ties."""
        minimizers = (
            kgram_hashes & ~self._position_mask | self._positions[: len(kgram_hashes)]
        )
        covered = 1
        kgrams_per_window = self._window - self._anchor + 1
        while covered < kgrams_per_window:
            step = min(covered, kgrams_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        return minimizers


def _segment_checksums(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    data = symbols.data
    bounds = zip(starts.tolist(), ends.tolist())
    checksums = [
        blake2b(data[start:end], digest_size=8).digest() for start, end in bounds
    ]
    return np.frombuffer(b"".join(checksums), np.int64)
