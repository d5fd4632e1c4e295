"""Compact serialization of page vectors for shuffles, and the sparse matrix built from them within a task."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagesift.functions.text import is_meaningful

_PACKED_PAGE_SCHEMA = (
    "doc_id bigint, cells bigint, terms string, weights binary, meaningful binary"
)


def pack_pages(weights: DataFrame) -> DataFrame:
    """Pack consecutive `(doc_id, term, weight)` postings with the same `doc_id` into one row, without a shuffle.

    Packed rows are much cheaper to shuffle than individual postings. A page may span several packed rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            doc_ids = batch["doc_id"].to_numpy()
            offsets = np.flatnonzero(
                np.r_[True, doc_ids[1:] != doc_ids[:-1], True]
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[offsets[:-1]],
                    "cells": np.diff(offsets).astype(np.int64),
                    "terms": pc.binary_join(
                        pa.ListArray.from_arrays(offsets, batch["term"]), "\n"
                    ),
                    "weights": to_binary_array(np.asarray(batch["weight"]), offsets),
                    "meaningful": to_binary_array(
                        np.asarray(batch["meaningful"]), offsets
                    ),
                }
            )

    postings = weights.select(
        "doc_id", "term", "weight", is_meaningful("term").alias("meaningful")
    )
    return postings.mapInArrow(pack, _PACKED_PAGE_SCHEMA)


def unpack_pages(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode packed pages into `(*extra_cols, doc_id, term, weight)` postings."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = pc.split_pattern(batch["terms"], "\n")
            postings = batch.select([*extra_cols, "doc_id"]).take(
                pc.list_parent_indices(terms)
            )
            weights = np.frombuffer(b"".join(batch["weights"].to_pylist()))
            yield postings.append_column("term", terms.flatten()).append_column(
                "weight", pa.array(weights)
            )

    packed = pages.select(*extra_cols, "doc_id", "terms", "weights")
    return packed.mapInArrow(
        unpack, packed.schema[:-2].add("term", "string").add("weight", "double")
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at the int32 `offsets` and return the bytes of each slice as an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix. Rows are sorted by id and columns by term, and no row is empty."""

    row_ids: np.ndarray
    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    terms: pa.Array
    meaningful: np.ndarray

    @classmethod
    def from_pages(cls, pages: pa.Table) -> "SparseRows":
        """Build a matrix from the output of `pack_pages`. The result does not depend on input row order."""
        terms = pc.split_pattern(pages["terms"].combine_chunks(), "\n").flatten()
        meaningful = np.frombuffer(b"".join(pages["meaningful"].to_pylist()), bool)
        values = np.frombuffer(b"".join(pages["weights"].to_pylist()))
        doc_indices = np.repeat(np.arange(pages.num_rows), pages["cells"].to_numpy())
        return cls.from_cells(
            pages["doc_id"].to_numpy(), doc_indices, terms, values, meaningful
        )

    @classmethod
    def from_cells(
        cls,
        doc_ids: np.ndarray,
        doc_indices: np.ndarray,
        terms: pa.Array,
        values: np.ndarray,
        meaningful: np.ndarray | bool = True,
    ) -> "SparseRows":
        """Build a matrix from unsorted entries. `doc_indices` index into `doc_ids`, which may contain duplicates."""
        encoded = terms.dictionary_encode()
        columns = (pc.rank(encoded.dictionary).to_numpy().astype(np.int64) - 1)[
            encoded.indices.to_numpy()
        ]
        meaningful_mask = np.zeros(len(encoded.dictionary), bool)
        meaningful_mask[columns] = meaningful

        row_ids, rows = np.unique(doc_ids, return_inverse=True)
        rows = rows[doc_indices]
        order = np.argsort(rows * len(meaningful_mask) + columns, kind="stable")
        row_offsets = np.searchsorted(rows[order], np.arange(len(row_ids)))
        return cls(
            row_ids,
            row_offsets,
            columns[order],
            values[order],
            encoded.dictionary.sort(),
            meaningful_mask,
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of stored entries in each row."""
        return np.diff(self.starts, append=len(self.values))

    def per_cell(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row, along the last axis."""
        return np.repeat(row_values, self.sizes, axis=-1)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row, along the last axis."""
        return np.add.reduceat(entry_values, self.starts, axis=-1)

    def column_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by column (term)."""
        return np.bincount(self.columns, entry_values, len(self.terms))

    def at_unit_length(self) -> "SparseRows":
        """Return a copy with L2-normalized rows. Every row must have a non-zero value."""
        return replace(
            self,
            values=self.values
            / self.per_cell(np.sqrt(self.row_sums(np.square(self.values)))),
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix of shape `(n_terms, k)`."""
        return np.column_stack(
            [
                self.row_sums(self.values * vector[self.columns])
                for vector in dense.T.copy()
            ]
        )

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by a dense matrix of shape `(n_rows, k)`."""
        return np.column_stack(
            [
                self.column_sums(self.values * self.per_cell(vector))
                for vector in dense.T
            ]
        )
