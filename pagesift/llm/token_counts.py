"""Count tokens with a two-tier map-side lookup.

Each pre-token's token count is looked up in a broadcast table of frequent pre-tokens, falling back to the
tokenizer through a worker-local cache. Neither texts nor their pre-tokens are shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagesift.llm.batches import chunks, hash_binary_values, lengths_to_offsets
from pagesift.llm.documents import repartition_if_small, select_texts
from pagesift.llm.folding import tree_aggregate
from pagesift.llm.pretokens import CachedEncoder, get_local_encoder, broadcast_tokenizer

TABLE_ENTRIES = 1 << 16
_MAX_PRETOKEN_BYTES = 48
_CHUNK_BYTES = 4 << 20


class LengthTable(NamedTuple):
    """Open-addressing hash table from a pre-token's 64-bit hash to its length in tokens. Length 0 marks an empty slot."""

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, lengths: np.ndarray) -> "LengthTable":
        """Build a table with a load factor below 0.5, using nine bytes per slot."""
        capacity = 2 * len(keys) + 1
        table = cls(np.zeros(capacity, np.uint64), np.zeros(capacity, np.uint8))
        for key, length in zip(keys.tolist(), lengths.tolist()):
            slot = key % capacity
            while table.lengths[slot]:
                slot = (slot + 1) % capacity
            table.keys[slot], table.lengths[slot] = key, length
        return table

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the length for each key, or 0 if the key is missing."""
        result = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = (keys % len(self.keys)).astype(np.intp)
        while len(pending):
            lengths = self.lengths[slots]
            is_hit = self.keys[slots] == keys[pending]
            result[pending[is_hit]] = lengths[is_hit]
            is_collision = ~is_hit & (lengths > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.keys)
        return result


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, table: LengthTable | None = None
) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens)` for every row, counting tokens without adding special tokens.

    Null and empty texts have zero tokens. Rows with a null or duplicate id are counted like any other.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    `table` only affects performance: pass one from `build_length_table` for the same tokenizer to avoid a scan.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    broadcast_table = spark.sparkContext.broadcast(
        tuple(table or build_length_table(docs, tokenizer_path))
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_local_encoder(tokenizer)
        length_table = LengthTable(*broadcast_table.value)
        for chunk in chunks(batches, _CHUNK_BYTES):
            pretokens, doc_offsets = encoder.split(chunk["text"])
            lengths = length_table.find(hash_binary_values(pretokens.dictionary))
            misses = np.flatnonzero(lengths == 0)
            lengths[misses] = _encoded_lengths(
                encoder, pretokens.dictionary.take(misses)
            )
            n_tokens = np.diff(
                lengths_to_offsets(lengths[pretokens.indices.to_numpy()])[doc_offsets]
            )
            n_bytes = pc.binary_length(chunk["text"]).cast(pa.int64())
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return repartition_if_small(select_texts(docs)).mapInArrow(
        count_batches, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def build_length_table(
    docs: DataFrame, tokenizer_path: str | None = None, entries: int = TABLE_ENTRIES
) -> LengthTable:
    """Build a lookup table of token counts for up to `entries` pre-tokens that are frequent across the corpus.

    Each task maintains a bounded top-k frequency table, and only these partial aggregates are transferred.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def merge_counts(*partial_counts: pa.Table) -> pa.Table:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("piece", use_threads=False)
            .aggregate([("count", "sum")])
        )
        top_indices = np.argsort(-totals["count_sum"].to_numpy())[:entries]
        return totals.take(top_indices).rename_columns({"count_sum": "count"})

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> pa.Table:
        counts = pa.schema({"piece": pa.binary(), "count": pa.int64()}).empty_table()
        for chunk in chunks(batches, _CHUNK_BYTES):
            pretokens, _ = get_local_encoder(tokenizer).split(chunk["text"])
            chunk_counts = pa.table(
                {
                    "piece": pretokens.dictionary,
                    "count": np.bincount(pretokens.indices.to_numpy()),
                }
            )
            counts = merge_counts(
                counts,
                chunk_counts.filter(
                    pc.less_equal(
                        pc.binary_length(pretokens.dictionary), _MAX_PRETOKEN_BYTES
                    )
                ),
            )
        return counts

    top_pretokens = tree_aggregate(
        repartition_if_small(select_texts(docs)), count_pretokens, merge_counts
    )["piece"].combine_chunks()
    return LengthTable.build(
        hash_binary_values(top_pretokens),
        _encoded_lengths(get_local_encoder(tokenizer), top_pretokens),
    )


def _encoded_lengths(encoder: CachedEncoder, pretokens: pa.Array) -> np.ndarray:
    return pc.binary_length(encoder.encode_pieces(pretokens)).to_numpy() // 4
