"""Dictionary encoding of packed pages, for vectors that are replicated to many tasks.

A cell with a common term takes three bytes: the term's index in a bounded codebook, and its count. The
receiving task recomputes a bit-identical weight. All other cells store their term and weight unencoded.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from pagesift.operators.blocks import choose_block_count
from pagesift.operators.indexing import Vocabulary
from pagesift.operators.joins import selective_join
from pagesift.operators.sparse import SparseRows, to_binary_array
from pagesift.sources.scratch import materialize, row_count

CODED_TERMS = 1 << 16
# Number of packed cells that count as one row when sizing tasks.
CELLS_PER_ROW = 4

_MAX_COUNT = np.iinfo(np.uint8).max
# Encode this many batches together to amortize the cost of hashing the codebook.
_BATCHES_AT_ONCE = 10
_PAGES_AT_ONCE = 500
_BOOK = pa.schema({"term": pa.string(), "idf": pa.float64()})
_SCHEMA = "doc_id bigint, word_count bigint, cells bigint, codes binary, counts binary, terms binary, weights binary"


class EncodedPages:
    """Encoded `weights`, materialized as `pages` with about one row per page, and the broadcast codebook for `decode`.

    The codebook (`book`) is empty unless the `vocabulary` that produced the weights is provided.
    """

    def __init__(self, weights: DataFrame, vocabulary: Vocabulary | None = None):
        spark = weights.sparkSession
        if vocabulary is None:
            top_terms = _BOOK.empty_table()
            cell_count = row_count(weights)
            weights = weights.withColumns({"tf": lit(1), "word_count": lit(1)})
        else:
            top_terms = (
                vocabulary.terms.orderBy(desc("df"), "term")
                .limit(CODED_TERMS)
                .select(*_BOOK.names)
                .toArrow()
            )
            cell_count = vocabulary.cell_count
        self.book = codebook = spark.sparkContext.broadcast(top_terms.combine_chunks())

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in batched(filter(len, batches), _BATCHES_AT_ONCE):
                yield _encode_cells(pa.Table.from_batches(chunk), codebook.value)

        cells = weights.filter("doc_id IS NOT NULL").select(
            "doc_id", "word_count", "term", "tf", "weight"
        )
        num_partitions = choose_block_count(spark, cell_count // CELLS_PER_ROW)
        # Joining on term scatters a page's cells. Regroup them by page so that each is not replicated as its own row.
        encoded = cells.mapInArrow(encode_batches, _SCHEMA).repartition(
            num_partitions, "doc_id"
        )
        self.pages = materialize(
            encoded.sortWithinPartitions("doc_id", "word_count").mapInArrow(
                _merge_page_rows, _SCHEMA
            )
        )

    def vectors(self, lookup_df: DataFrame) -> DataFrame:
        """Join `lookup_df` to every `term` and `weight` of its `doc_id`. Pages are decoded only after the join."""
        codebook = self.book
        lookup_cols = lookup_df.columns

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _PAGES_AT_ONCE):
                    pages = batch.slice(start, _PAGES_AT_ONCE)
                    row_indices, terms, values = _decode_cells(pages, codebook.value)
                    yield pages.select(lookup_cols).take(row_indices).append_column(
                        "term", terms
                    ).append_column("weight", values)

        joined = selective_join(self.pages, lookup_df, "doc_id")
        cells = joined.mapInArrow(
            decode_batches,
            joined.select(lookup_cols)
            .schema.add("term", "string")
            .add("weight", "double"),
        )
        return cells.select(
            "doc_id", "term", "weight", *lookup_df.drop("doc_id").columns
        )


Weights = DataFrame | EncodedPages


def decode(pages: pa.Table, codebook: pa.Table) -> SparseRows:
    """Decode rows of `EncodedPages.pages`, which may be in any order. No term is flagged as noise."""
    row_indices, terms, values = _decode_cells(pages, codebook)
    return SparseRows.from_cells(
        pages["doc_id"].to_numpy(), row_indices, terms, values.to_numpy()
    )


def _decode_cells(
    pages: pa.Table | pa.RecordBatch, codebook: pa.Table
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each cell's row index in `pages`, term and weight."""
    codes, counts, term_bytes, weights = (
        pages[name].to_pylist() for name in ("codes", "counts", "terms", "weights")
    )
    num_encoded = np.fromiter(map(len, counts), np.int64)
    num_raw = pages["cells"].to_numpy() - num_encoded
    row_indices = np.repeat(
        np.tile(np.arange(len(pages)), 2), np.r_[num_encoded, num_raw]
    )

    entries = codebook.take(np.frombuffer(b"".join(codes), np.uint16))
    term_freqs = np.frombuffer(b"".join(counts), np.uint8) / np.repeat(
        pages["word_count"].to_numpy(), num_encoded
    )
    values = np.r_[
        term_freqs * entries["idf"].to_numpy(), np.frombuffer(b"".join(weights))
    ]
    raw_terms = pc.split_pattern(
        pa.array([b"".join(term_bytes)], pa.string()), "\n"
    ).flatten()[:-1]
    return (
        row_indices,
        pa.concat_arrays([*entries["term"].chunks, raw_terms]),
        pa.array(values),
    )


def _encode_cells(cells: pa.Table, codebook: pa.Table) -> pa.RecordBatch:
    """Encode each consecutive run of a page's cells as one row. A page's rows can be concatenated column by column."""
    offsets, keys = _find_page_runs(cells)
    codes = pc.index_in(cells["term"], codebook["term"]).fill_null(-1).to_numpy()
    counts = cells["tf"].to_numpy()
    is_encodable = (codes >= 0) & (counts <= _MAX_COUNT)
    encoded_offsets = np.r_[0, np.cumsum(is_encodable)][offsets].astype(np.int32)
    raw_cells = cells.select(["term", "weight"]).filter(~is_encodable)
    raw_offsets = offsets - encoded_offsets
    lines = pc.binary_join_element_wise(raw_cells["term"].combine_chunks(), "", "\n")
    return pa.record_batch(
        {
            **keys,
            "cells": np.diff(offsets).astype(np.int64),
            "codes": to_binary_array(
                codes[is_encodable].astype(np.uint16), encoded_offsets
            ),
            "counts": to_binary_array(
                counts[is_encodable].astype(np.uint8), encoded_offsets
            ),
            "terms": _concat_runs(lines.cast(pa.binary()), raw_offsets),
            "weights": to_binary_array(
                np.asarray(raw_cells["weight"], np.float64), raw_offsets
            ),
        }
    )


def _merge_page_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        offsets, keys = _find_page_runs(batch)
        merged = {
            name: _concat_runs(batch[name], offsets)
            for name in ("codes", "counts", "terms", "weights")
        }
        yield pa.record_batch(
            {
                **keys,
                "cells": np.add.reduceat(batch["cells"].to_numpy(), offsets[:-1]),
                **merged,
            }
        )


def _find_page_runs(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the offsets and key values of consecutive runs with the same `doc_id` and `word_count`."""
    doc_ids, word_counts = (
        np.asarray(rows[name], np.int64) for name in ("doc_id", "word_count")
    )
    key_changed = (doc_ids[1:] != doc_ids[:-1]) | (word_counts[1:] != word_counts[:-1])
    offsets = np.flatnonzero(np.r_[True, key_changed, True]).astype(np.int32)
    return offsets, {
        "doc_id": doc_ids[offsets[:-1]],
        "word_count": word_counts[offsets[:-1]],
    }


def _concat_runs(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), b"")
