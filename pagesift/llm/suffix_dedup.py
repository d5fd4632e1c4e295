"""Exact substring deduplication: remove every byte of any long substring that is repeated in the corpus.

Two suffixes can share a prefix of `window` bytes only if their segments share an anchor (see `windows`),
so no global suffix array is needed. Distinct segments are partitioned by anchor into collections of bounded
size, and each task builds the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of one
collection. Duplicate segments are counted up front and indexed once. A skewed anchor with too many segments
for one collection is extended until they fit.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    xxhash64,
)

from pagesift.llm.batches import byte_view, chunks, merge_spans, lengths_to_offsets
from pagesift.llm.collection_bwt import build_bwt_and_lcp, longest_repeat_lengths
from pagesift.llm.documents import deduplicate_texts_by_id
from pagesift.llm.windows import find_shared_segments, with_content
from pagesift.sources.files import Folder
from pagesift.sources.scratch import materialize, new_scratch_path, scratch_step

# Within a collection, each anchor is encoded as this marker byte, which never occurs in UTF-8, plus a 3-byte id.
_ANCHOR_MARKER = 0xFE
_CODE_BYTES = 4


def remove_repeated_substrings(
    docs: DataFrame, window: int = 200, **limits: int
) -> DataFrame:
    """Return `(doc_id, n_bytes, kept, spans)`: each text's remaining UTF-8 bytes and the removed `(start, end)` spans.

    A byte is removed if it lies in a substring of `window` bytes that also occurs at another position, in the
    same document or another. All occurrences are removed, including overlapping ones, and matches never cross
    document boundaries. `kept` is binary because a span may end inside a multibyte character. Nothing is removed
    from null or short texts. Rows with a null id are dropped, and duplicate ids keep the maximum text.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    `limits` are passed to `find_repeated_spans`.
    """
    texts = deduplicate_texts_by_id(docs)
    grouped_spans = find_repeated_spans(texts, window, **limits).groupBy("doc_id")
    spans_by_doc = grouped_spans.agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    joined = texts.select("doc_id", col("text").cast("binary")).join(
        spans_by_doc, "doc_id", "left"
    )
    return joined.mapInArrow(
        _cut,
        "doc_id bigint, n_bytes bigint, kept binary, spans array<struct<start:int,end:int>>",
    )


def find_repeated_spans(
    texts: DataFrame,
    window: int,
    collection_strings: int = 12_000,
    anchor_strings: int = 4_000,
) -> DataFrame:
    """Materialize `(doc_id, start, end)` spans that cover exactly the repeated windows. Spans may overlap.

    `texts` must be unique by id. Each task processes about `collection_strings` segments. An anchor with more than
    `anchor_strings` distinct segments is replaced by longer anchors. Neither limit affects the result.
    """
    anchor_length = extended_length = (window + 1) // 2
    with scratch_step(texts.sparkSession) as persist:
        shared_segments = find_shared_segments(texts, window, anchor_length)
        locations = _distinct_unresolved_segments(
            shared_segments.filter("mixed").withColumn("copies", lit(1))
        )
        variants = materialize(
            with_content(locations, texts, col("text").cast("binary"), substring)
        )
        duplicate_spans, is_skewed = (
            _duplicate_segment_spans(shared_segments, variants),
            col("variants") > anchor_strings,
        )
        variants = variants.withColumn("long_lead", col("lead"))
        within_limit = variants.limit(0)
        while extended_length < window and not variants.filter(is_skewed).isEmpty():
            within_limit, extension = (
                within_limit.unionByName(variants.filter(~is_skewed)),
                (window - extended_length + 1) // 2,
            )
            subsegments = _split_segments(
                variants.filter(is_skewed), window, extended_length, extension
            )
            variants, extended_length = (
                materialize(
                    _distinct_unresolved_segments(subsegments, "long_lead", "content")
                ),
                extended_length + extension,
            )
            duplicate_spans = duplicate_spans.union(
                _duplicate_segment_spans(subsegments, variants)
            )
        bwt_spans = _find_repeats_with_bwt(
            within_limit.unionByName(variants),
            collection_strings,
            window,
            anchor_length,
        )
        return persist(duplicate_spans.union(bwt_spans))


def _distinct_unresolved_segments(
    segments: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one location per distinct segment, for anchors that still have a segment with no exact duplicate."""
    first_location = F.min(
        struct("doc_id", "start", "length", "lead", *extra_columns)
    ).alias("place")
    distinct_segments = materialize(
        segments.groupBy("anchor", "digest", "seal").agg(
            F.sum("copies").alias("copies"), first_location
        )
    )
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        count("*").alias("variants"), F.min("copies").alias("fewest")
    )
    unresolved_anchors = materialize(anchor_stats.filter("fewest = 1"))
    return distinct_segments.join(unresolved_anchors, "anchor").select(
        "anchor", "variants", "copies", "place.*"
    )


def _duplicate_segment_spans(segments: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the spans of segments that have an exact duplicate."""
    unique_segments = variants.filter("copies = 1").select("doc_id", "start")
    duplicates = segments.join(unique_segments, ["doc_id", "start"], "left_anti")
    return duplicates.selectExpr("doc_id", "start", "start + length AS end")


def _split_segments(
    variants: DataFrame, window: int, anchor_length: int, extension: int
) -> DataFrame:
    """Split each segment in two, extending its `anchor_length`-byte anchor at `long_lead` by `extension` bytes.

    Every window has at least `extension` bytes either before or after its anchor. Identical windows extend the
    anchor on the same side.
    """
    last_window_start = f"length - {window}"
    sides_expr = f"""inline(array(
        named_struct('first', 0, 'last', least(long_lead - {extension}, {last_window_start}), 'begin', long_lead - {extension}),
        named_struct('first', greatest(long_lead - {extension} + 1, 0), 'last', {last_window_start}, 'begin', long_lead)))"""
    subsegments = (
        variants.selectExpr("*", sides_expr)
        .filter("first <= last")
        .selectExpr(
            f"xxhash64(substring(content, begin + 1, {anchor_length + extension})) AS anchor",
            f"substring(content, first + 1, last - first + {window}) AS content",
            "copies",
            "doc_id",
            "start + first AS start",
            f"last - first + {window} AS length",
            "lead - first AS lead",
            "begin - first AS long_lead",
        )
    )
    return subsegments.withColumns(
        {"digest": xxhash64("content"), "seal": sha2("content", 256)}
    )


def _find_repeats_with_bwt(
    variants: DataFrame, collection_strings: int, window: int, anchor_length: int
) -> DataFrame:
    spark = variants.sparkSession
    folder_uri = Folder(spark, new_scratch_path(spark, "transforms")).task_uri()

    def search_collection(segments: pa.Table) -> pa.Table:
        data, offsets = _encode_anchors(
            segments["content"].to_pylist(), segments["lead"].to_pylist(), anchor_length
        )
        repeat_lengths = longest_repeat_lengths(
            *build_bwt_and_lcp(data + np.uint8(1), offsets, folder_uri), offsets
        )
        boundaries = np.flatnonzero(
            np.diff(
                repeat_lengths >= window - anchor_length + _CODE_BYTES,
                prepend=False,
                append=False,
            )
        )
        segment_indices = np.searchsorted(offsets, boundaries[::2], "right") - 1
        # Every window starts at or before its anchor, so encoding the anchor does not change its start offset.
        shift = segments["start"].to_numpy()[segment_indices] - offsets[segment_indices]
        starts = boundaries[::2] + shift
        ends = boundaries[1::2] + shift + window - 1
        return pa.table(
            {
                "doc_id": segments["doc_id"].take(segment_indices),
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )

    num_partitions = max(
        math.ceil(variants.count() / collection_strings),
        spark.sparkContext.defaultParallelism,
    )
    collection_id = pmod(xxhash64("anchor"), lit(num_partitions)).cast("int")
    partitioned = variants.withColumn("collection", collection_id).repartitionById(
        num_partitions, "collection"
    )
    return partitioned.groupBy("collection").applyInArrow(
        search_collection, "doc_id bigint, start int, end int"
    )


def _encode_anchors(
    segments: list[bytes], anchor_offsets: list[int], anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode each segment's anchor as a short code. Every byte removed saves one BWT construction pass."""
    anchor_ids: dict[bytes, int] = {}
    encoded_segments = []
    for segment, offset in zip(segments, anchor_offsets):
        anchor_id = anchor_ids.setdefault(
            segment[offset : offset + anchor_length], len(anchor_ids)
        )
        code = bytes(
            [_ANCHOR_MARKER, anchor_id >> 14, anchor_id >> 7 & 127, anchor_id & 127]
        )
        encoded_segments.append(
            segment[:offset] + code + segment[offset + anchor_length :]
        )
    return np.frombuffer(b"".join(encoded_segments), np.uint8), lengths_to_offsets(
        [len(encoded) for encoded in encoded_segments]
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for chunk in chunks(batches):
        texts = chunk["text"].to_pylist()
        cleaned_texts = []
        removed_spans = []
        starts, ends = (
            column.to_numpy() for column in chunk["spans"].flatten().flatten()
        )
        span_offsets = lengths_to_offsets(
            chunk["spans"].value_lengths().fill_null(0).to_numpy()
        ).tolist()
        for text, lo, hi in zip(texts, span_offsets, span_offsets[1:]):
            merged = merge_spans(starts[lo:hi], ends[lo:hi]) if hi > lo else ((), ())
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *merged[1]], [*merged[0], len(text)])
                )
            )
            removed_spans.append(list(zip(*merged)))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "kept": pa.array(cleaned_texts, pa.binary()),
                "spans": pa.array(removed_spans, span_type),
            }
        )
