"""Document quality classifier using word embeddings from random indexing (Sahlgren, 2005).

Each word has a sparse random index vector, and its context vector is the sum of its neighbours' index vectors
over the corpus. Words are hashed into a fixed number of embedding rows. Each word also contributes to a row for
its shape (character classes and binned length), which gives rare words a useful vector. Documents are
represented by mean-pooling their word vectors, and a small MLP maps the result to a probability.
"""

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagesift.llm.batches import (
    HASH_MULTIPLIER,
    Words,
    byte_view,
    chunks,
    hash_binary_values,
)
from pagesift.llm.documents import repartition_if_small, select_texts
from pagesift.llm.folding import tree_aggregate
from pagesift.llm.network import MLPClassifier, fit_mlp
from pagesift.llm.training import sample_labelled_docs
from pagesift.sources.scratch import scratch_scope

EMBEDDING_DIM = 32
WORD_HASH_BUCKETS = 1 << 15

# A word's shape is a bitmask with one bit per byte class it contains, plus a final bit for any other byte.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    b".,;:'\"-",
    b"!?",
    b"()[]{}<>/=",
)
_BYTE_CLASS_TABLE = np.array(
    [
        next(
            (1 << bit for bit, members in enumerate(_BYTE_CLASSES) if byte in members),
            128,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_LENGTH_BIN_EDGES = (2, 4, 8, 16, 32)
_NUM_EMBEDDINGS = WORD_HASH_BUCKETS + 256 * (len(_LENGTH_BIN_EDGES) + 1)
_NUM_FEATURES = 2 * EMBEDDING_DIM + 5


class QualityModel(NamedTuple):
    """L2-normalized context vectors (about 4 MB regardless of corpus size) and the classifier trained on them."""

    vectors: np.ndarray
    network: MLPClassifier


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> QualityModel:
    """Fit the vectors on all documents and the classifier on at most `max_examples` `(doc_id, label)` rows.

    Label 1 means high quality. Null labels and labels with no matching document are ignored. If either class
    is missing, the model predicts the smoothed class prior for every text, or 0.5 if there are no labels.
    """
    vectors = build_context_vectors(docs)
    vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            features = pa.array(
                [
                    row.tobytes()
                    for row in _pool_features(chunk["text"], vectors_bc.value)
                ]
            )
            yield chunk.select(["doc_id", "label"]).append_column("features", features)

    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_docs(docs, labels, max_examples)
        examples = (
            sample.mapInArrow(
                extract_features, "doc_id bigint, label int, features binary"
            )
            .toArrow()
            .sort_by("doc_id")
        )
    features = (
        byte_view(examples["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, _NUM_FEATURES)
    )
    return QualityModel(vectors, fit_mlp(features, examples["label"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `(doc_id, score)` for every row, where `score` is the probability that the text is high quality.

    Other columns are ignored. Null, empty and blank texts get the score of the zero vector. Rows with null or
    duplicate ids are scored normally. Texts are never truncated, and empty input gives empty output.
    """
    vectors_bc = docs.sparkSession.sparkContext.broadcast(model.vectors)
    network = model.network

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            scores = network.probabilities(
                _pool_features(chunk["text"], vectors_bc.value)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores.round(9)})

    return repartition_if_small(select_texts(docs)).mapInArrow(
        score_partition, "doc_id bigint, score double"
    )


def build_context_vectors(docs: DataFrame) -> np.ndarray:
    """Return an L2-normalized context vector for each word bucket and shape, or zeros if it has no neighbours.

    Sums are accumulated as integers, so they are exact.
    """

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(_NUM_EMBEDDINGS * EMBEDDING_DIM, np.int64)
        for chunk in chunks(batches):
            _accumulate_contexts(sums, Words.of(chunk["text"]))
        return sums

    sums = tree_aggregate(
        repartition_if_small(select_texts(docs)), aggregate_partition, np.add
    ).reshape(_NUM_EMBEDDINGS, EMBEDDING_DIM)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def _rows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row indices of each distinct word and of its shape."""
    data, offsets = byte_view(words.vocabulary)
    class_masks = np.bitwise_or.reduceat(_BYTE_CLASS_TABLE[data], offsets[:-1])
    shape_rows = (
        WORD_HASH_BUCKETS
        + 256 * np.searchsorted(_LENGTH_BIN_EDGES, np.diff(offsets), "right")
        + class_masks
    )
    return (hash_binary_values(words.vocabulary) % WORD_HASH_BUCKETS).astype(
        np.intp
    ), shape_rows


def _accumulate_contexts(sums: np.ndarray, words: Words) -> None:
    """Add the index vectors of each word's neighbours to `sums` in place.

    An index vector has one +1 or -1 entry for the word and one for its shape, hashed separately for left and
    right contexts.
    """
    embedding_rows = _rows(words)
    same_text = np.diff(words.owners()) == 0
    left = words.codes[:-1][same_text].astype(np.intp)
    right = words.codes[1:][same_text].astype(np.intp)
    for side, (targets, neighbours) in enumerate([(left, right), (right, left)]):
        target_offsets = [(EMBEDDING_DIM * rows)[targets] for rows in embedding_rows]
        for context_rows in embedding_rows:
            mixed = (2 * context_rows + side + 1).astype(np.uint64) * HASH_MULTIPLIER
            hashes = ((mixed ^ mixed >> 29) * HASH_MULTIPLIER >> 40).astype(np.intp)
            dimensions = (hashes // 2 % EMBEDDING_DIM)[neighbours]
            signs = (hashes % 2 * 2 - 1)[neighbours]
            for row_offsets in target_offsets:
                np.add.at(sums, row_offsets + dimensions, signs)


def _pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Compute per-text features: mean word and shape vectors, their norms, log word count and repetition metrics."""
    words = Words.of(texts)
    word_rows, shape_rows = (rows[words.codes] for rows in _rows(words))
    word_counts = np.diff(words.offsets)
    text_idx = words.owners()
    means, distinct_counts = [], []
    for rows in (word_rows, shape_rows):
        keys, counts = np.unique(text_idx * _NUM_EMBEDDINGS + rows, return_counts=True)
        bounds = np.searchsorted(keys, _NUM_EMBEDDINGS * np.arange(len(texts) + 1))
        row_idx, weights = keys % _NUM_EMBEDDINGS, counts.astype(np.float64)
        sums = [
            weights[start:end] @ vectors.take(row_idx[start:end], axis=0)
            for start, end in pairwise(bounds.tolist())
        ]
        means.append(np.array(sums) / np.maximum(word_counts, 1)[:, None])
        distinct_counts.append(np.diff(bounds))
    norms = [np.linalg.norm(mean, axis=1) for mean in means]
    repetition = np.log1p(word_counts) - np.log1p(distinct_counts[0])
    is_adjacent_repeat = (np.diff(words.codes) == 0) & (np.diff(text_idx) == 0)
    adjacent_repeat_rate = np.bincount(
        text_idx[1:][is_adjacent_repeat], minlength=len(texts)
    ) / np.maximum(word_counts, 1)
    return np.column_stack(
        [*means, *norms, np.log1p(word_counts), repetition, adjacent_repeat_rate]
    ).astype(np.float32)
