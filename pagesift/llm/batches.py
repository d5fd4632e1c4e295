"""Executor-side text helpers: size-bounded Arrow batches, with their bytes and words as NumPy arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

# Fibonacci hashing constant (2^64 divided by the golden ratio): odd, with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `size` bytes of `text` to keep intermediate arrays small."""
    for batch in batches:
        if batch.num_rows:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
                // size
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, batch.num_rows]
            ):
                yield batch.slice(start, end - start)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets that delimit each text. Nulls are not supported."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets, without copying `data`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_binary_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `window_size` 64-bit symbols."""
    window_count = max(len(symbols) - window_size + 1, 0)
    hashes = np.zeros(window_count, np.uint64)
    for offset in range(window_size):
        hashes += symbols[offset : offset + window_count]
        hashes *= HASH_MULTIPLIER
    return hashes


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their starts and ends in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap_indices = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gap_indices + 1]]), np.concatenate(
        [ends[gap_indices], ends[-1:]]
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in order. Words are delimited by space or U+0009 to U+000D."""

    vocabulary: pa.Array
    """The distinct words, as bytes."""
    codes: np.ndarray
    """Each word's index in the vocabulary."""
    starts: np.ndarray
    """Each word's byte offset in the concatenated texts."""
    offsets: np.ndarray
    """The word offsets that delimit each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize `texts`, which must not contain nulls."""
        data, text_offsets = byte_view(texts)
        is_word_byte = (data != 32) & ((data < 9) | (data > 13))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
        encoded = to_binary_array(
            data[is_word_byte], lengths_to_offsets(inclusive_ends - starts + 1)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_binary_values(self.vocabulary)[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
