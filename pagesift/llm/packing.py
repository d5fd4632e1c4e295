"""Order-preserving packing of documents into training sequences.

Documents are concatenated in id order. Dynamic programming chooses the sequence boundaries that minimize
padding plus the penalties for cutting inside documents. A sequence is padded to the capacity unless its
length is a power of two. The corpus is range-partitioned by id into shards that are packed independently,
which adds less than one sequence of padding per shard.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64

from pagesift.llm.batches import to_binary_array, lengths_to_offsets
from pagesift.llm.documents import select_texts
from pagesift.llm.pretokens import CachedEncoder, get_local_encoder, broadcast_tokenizer
from pagesift.operators.partitioning import task_count
from pagesift.sources.scratch import materialize, scratch_scope

MAX_SHARDS = 1 << 17
_SAMPLES_PER_SHARD = 8
_RUN_BYTES = 4 << 20

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"


@dataclass(frozen=True)
class PackingOptions:
    """Sequence capacity and cut penalties, measured in padding tokens. Cuts between documents have no penalty."""

    capacity: int = 1024
    separator_id: int = 0
    sentence_penalty: int = 8
    """Penalty for cutting between two sentences of a document."""
    mid_sentence_penalty: int = 32
    """Penalty for cutting inside a sentence."""
    mid_sentence_stride: int = 16
    """Tokens between candidate cuts in a sentence longer than `capacity`. Other sentences are never split."""
    shard_bytes: int = 2 << 20
    """Target text size per shard. Shards get larger if their count would otherwise exceed `MAX_SHARDS`."""


def pack_documents(
    docs: DataFrame,
    options: PackingOptions = PackingOptions(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    The output schema is `(doc_id, start, length, doc_tokens, sequence_id, offset, token_ids)`. `start` is the
    piece's token offset in its document, and `offset` is its token offset in the sequence. `token_ids` holds
    little-endian uint32 values. Sequence ids increase with `doc_id`, with a gap after each shard.

    The separator is appended to every document, so a null or empty text yields one token. Every row is packed:
    null ids sort first, and rows with duplicate ids are ordered by text. The result does not depend on input
    partitioning. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    shard_starts = spark.sparkContext.broadcast(
        _sample_shard_boundaries(texts, options.shard_bytes)
    )

    @arrow_udf("bigint")
    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        min_id = np.iinfo(np.int64).min
        return pa.array(
            np.searchsorted(
                shard_starts.value, doc_ids.fill_null(min_id).to_numpy(), "right"
            )
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, slices in groupby(_iter_shard_slices(batches), itemgetter(0)):
            next_sequence_id = shard << 32
            for _, run in groupby(slices, itemgetter(1)):
                rows = pa.concat_batches([rows for _, _, rows in run])
                pieces = _pack_run(
                    rows, next_sequence_id, get_local_encoder(tokenizer), options
                )
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    sharded = texts.withColumn("shard", assign_shard("doc_id"))
    sharded = sharded.repartitionById(task_count(spark), col("shard").cast("int"))
    return sharded.sortWithinPartitions("shard", "doc_id", "text").mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def find_min_cost_cuts(
    points: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return the cut points that minimize penalties plus padding, always including the first and last point.

    Total padding equals total sequence size minus a constant. A padded sequence always costs `capacity`, so its
    best start is the lowest-cost point within `capacity` of its end. A monotonic queue tracks that sliding-window
    minimum, breaking ties by the latest point. The few sequences that need no padding are checked individually.
    """
    costs = [0] * len(points)
    predecessors = [0] * len(points)
    queue = deque([0])
    unpadded_starts = _unpadded_starts(np.array(points), capacity)
    for index in range(1, len(points)):
        point = points[index]
        while points[queue[0]] < point - capacity:
            queue.popleft()
        cost, predecessors[index] = costs[queue[0]] + capacity, queue[0]
        for start in unpadded_starts.get(index, ()):
            if (unpadded_cost := costs[start] + point - points[start]) < cost:
                cost, predecessors[index] = unpadded_cost, start
        costs[index] = cost = cost + penalties[index]
        while queue and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(index)
    cut_indices = [len(points) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [points[index] for index in reversed(cut_indices)]


def _unpadded_starts(points: np.ndarray, capacity: int) -> dict[int, list[int]]:
    """Map each end index to the start indices that give a power-of-two sequence length below `capacity`."""
    starts = defaultdict(list)
    for exponent in reversed(range((capacity - 1).bit_length())):
        candidate_starts = np.searchsorted(points, points - (1 << exponent))
        ends = np.flatnonzero(points - points[candidate_starts] == 1 << exponent)
        for end, start in zip(ends.tolist(), candidate_starts[ends].tolist()):
            starts[end].append(start)
    return starts


def _candidate_cut_points(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, options: PackingOptions
) -> tuple[list, list]:
    """Return the positions where a sequence may end and the penalty for each."""
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = options.sentence_penalty
    penalties[doc_bounds] = 0
    bounds = np.flatnonzero(penalties >= 0)
    lengths = np.diff(bounds)
    stride = min(options.mid_sentence_stride, options.capacity)
    cut_counts = np.where(lengths > options.capacity, (lengths - 1) // stride, 0)
    steps = (
        np.arange(cut_counts.sum())
        - np.repeat(lengths_to_offsets(cut_counts)[:-1], cut_counts)
        + 1
    )
    penalties[np.repeat(bounds[:-1], cut_counts) + stride * steps] = (
        options.mid_sentence_penalty
    )
    points = np.flatnonzero(penalties >= 0)
    return points.tolist(), penalties[points].tolist()


def _pack_run(
    rows: pa.RecordBatch,
    first_sequence_id: int,
    encoder: CachedEncoder,
    options: PackingOptions,
) -> pa.RecordBatch:
    token_ids, text_bounds = encoder.encode(rows["text"])
    token_ids = np.insert(token_ids, text_bounds[1:], options.separator_id).astype(
        "<u4", copy=False
    )
    doc_bounds = text_bounds + np.arange(len(text_bounds))
    sentence_ends = np.flatnonzero(encoder.ends_sentence[token_ids]) + 1
    cuts = np.array(
        find_min_cost_cuts(
            *_candidate_cut_points(doc_bounds, sentence_ends, options), options.capacity
        )
    )
    piece_bounds = np.union1d(cuts, doc_bounds)
    doc_idx, sequence_idx = (
        np.searchsorted(bounds, piece_bounds[:-1], "right") - 1
        for bounds in (doc_bounds, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(doc_idx),
            "start": piece_bounds[:-1] - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": piece_bounds[:-1] - cuts[sequence_idx],
            "token_ids": to_binary_array(token_ids, 4 * piece_bounds),
        }
    )


def _iter_shard_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield `(shard, run, rows)` slices of sorted batches. A run is the portion of a shard packed in one pass."""
    current_shard, byte_offset = None, 0
    for batch in batches:
        shards = batch["shard"].to_numpy()
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        for start, end in _equal_value_ranges(shards):
            if shards[start] != current_shard:
                current_shard, byte_offset = int(shards[start]), 0
            positions = byte_offset + lengths_to_offsets(sizes[start:end])
            byte_offset = positions[-1]
            runs = positions[:-1] // _RUN_BYTES
            for run_start, run_end in _equal_value_ranges(runs):
                yield current_shard, runs[run_start], batch.slice(
                    start + run_start, run_end - run_start
                )


def _equal_value_ranges(values: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise([*np.unique(values, return_index=True)[1], len(values)])


def _sample_shard_boundaries(texts: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return shard start ids, evenly spaced over a size-weighted, hash-based sample of the documents."""
    with scratch_scope(texts.sparkSession):
        sizes = materialize(
            texts.select("doc_id", (octet_length("text") + 1).alias("size")).dropna()
        )
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
        interval = (
            max(shard_bytes, total_bytes // MAX_SHARDS, _SAMPLES_PER_SHARD)
            // _SAMPLES_PER_SHARD
        )
        sampled = (
            sizes.filter(pmod(xxhash64("doc_id"), lit(interval)) < col("size"))
            .select("doc_id")
            .distinct()
        )
        return np.sort(sampled.toArrow()["doc_id"].to_numpy())[
            _SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD
        ]
