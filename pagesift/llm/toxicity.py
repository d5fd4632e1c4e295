"""A fastText-style toxicity classifier on bags of subwords (after Joulin et al., 2017).

Each character n-gram is hashed to an embedding. A window of a few words is represented by the weighted average
of its n-gram embeddings, and a linear softmax layer gives its odds of being toxic. The embeddings and softmax
are trained jointly. An unseen misspelling still shares most of its n-grams with the original word. A text's
odds are the sum over all its windows, so clean text cannot dilute the score of a toxic window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, xxhash64

from pagesift.llm.batches import Words, byte_view, chunks, lengths_to_offsets
from pagesift.llm.documents import repartition_if_small, select_texts
from pagesift.llm.training import Adam, sample_labelled_docs, prior_logit, sigmoid
from pagesift.sources.scratch import scratch_scope

NGRAM_LENGTHS = range(3, 8)
BUCKET_BITS = 19
DIMENSIONS = 4
WINDOW_WORDS = 4
# L2 regularization strength: the weight of half the squared parameter norm, relative to one example's loss.
PENALTY = 0.01

_BUCKETS = 1 << BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
# Punctuation stripped from both ends of each word.
_EDGE_PUNCTUATION = ".,;:!?\"'()[]"
# The range of n-gram weights, and the z-score for the Wilson lower bound on an n-gram's toxic rate.
_LEAST_WEIGHT, _MOST_WEIGHT = 0.005, 0.25
_WILSON_Z_SCORE = 2.5


class WindowFeatures:
    """Hashed n-gram features for a batch of texts, as a linear map from per-bucket values to per-window values.

    Short windows are treated as zero-padded, and a text with no words has one empty window.
    """

    def __init__(self, texts: pa.Array):
        words = Words.of(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.vocabulary.cast(pa.string())), _EDGE_PUNCTUATION
        ).dictionary_encode()
        self._codes = normalized.indices.to_numpy()[words.codes]
        self._ngrams = list(ngram_buckets(normalized.dictionary))
        self._word_count = len(normalized.dictionary)

        word_counts = np.diff(words.offsets)
        self.bounds = lengths_to_offsets(np.maximum(-(-word_counts // WINDOW_WORDS), 1))
        positions = np.arange(len(self._codes)) - np.repeat(
            words.offsets[:-1], word_counts
        )
        self._windows = (
            np.repeat(self.bounds[:-1], word_counts) + positions // WINDOW_WORDS
        )

    def averages(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum the bucket values for each word, then average over each window."""
        word_values = sum(
            np.bincount(word_ids, bucket_values[buckets], self._word_count)
            for word_ids, buckets in self._ngrams
        )
        return (
            np.bincount(self._windows, word_values[self._codes], self.bounds[-1])
            / WINDOW_WORDS
        )

    def spread(self, window_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of `averages`, scattering each window's value to its buckets."""
        return self._by_bucket(self._codes, window_values[self._windows]) / WINDOW_WORDS

    def uses(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each bucket's occurrences in the selected texts, counting each distinct word once per text."""
        text_ids = self.per_window(np.arange(len(text_mask)))[self._windows]
        return self._by_bucket(
            np.unique((text_ids << 32 | self._codes)[text_mask[text_ids]]) & 0xFFFFFFFF,
            None,
        )

    def _by_bucket(self, codes: np.ndarray, values: np.ndarray | None) -> np.ndarray:
        word_values = np.bincount(codes, values, self._word_count)
        return sum(
            np.bincount(buckets, word_values[word_ids], _BUCKETS)
            for word_ids, buckets in self._ngrams
        )

    def per_window(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value for all its windows."""
        return np.repeat(text_values, np.diff(self.bounds))


class ToxicityModel(NamedTuple):
    """Per-bucket pooling weights and embeddings, plus the clean/toxic softmax layer (12 MB in total)."""

    bucket_weights: np.ndarray
    embeddings: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def log_odds(
        self, features: WindowFeatures, bucket_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds of each text and each window, given the output of `bucket_log_odds`."""
        window_logits = features.averages(bucket_logits) + np.diff(self.output_bias)
        max_logits = np.maximum.reduceat(window_logits, features.bounds[:-1])
        return (
            max_logits
            + np.log(
                np.add.reduceat(
                    np.exp(window_logits - features.per_window(max_logits)),
                    features.bounds[:-1],
                )
            ),
            window_logits,
        )

    def bucket_log_odds(self) -> np.ndarray:
        """Return each bucket's log-odds contribution. The output layer is linear, so it can be applied before pooling."""
        return self.bucket_weights * (
            self.embeddings @ np.diff(self.output_weights)[:, 0]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Train on at most `max_examples` `(doc_id, label)` rows, or fewer if their full texts total over `max_bytes`.

    Label 1 is toxic. Null labels and labels for unknown documents are ignored. If either class is missing, the
    model predicts the smoothed class prior for every text, which is 0.5 when there are no examples.
    """
    with scratch_scope(docs.sparkSession):
        sample_key = xxhash64("doc_id", "label")
        text_bytes = octet_length("text")
        sample = sample_labelled_docs(docs, labels, max_examples).filter(
            text_bytes <= max_bytes
        )
        sample_keys, sizes = (
            np.array(sorted(sample.select(sample_key, text_bytes).collect()), np.int64)
            .reshape(-1, 2)
            .T
        )
        if len(over_budget_keys := sample_keys[np.cumsum(sizes) > max_bytes]):
            sample = sample.filter(sample_key < int(over_budget_keys[0]))
        examples = sample.toArrow().sort_by("doc_id")
    return train(
        WindowFeatures(examples["text"].combine_chunks()), examples["label"].to_numpy()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `(doc_id, score)` for every row, where `score` is the probability that the untruncated text is toxic.

    Scoring is case-insensitive and ignores other columns. Null, empty and blank texts are scored as one all-zero
    window. Rows with a null or duplicate id are scored like any other, and empty input gives empty output.
    """
    if not model.embeddings.any():
        return select_texts(docs).select(
            "doc_id", lit(float(sigmoid(np.diff(model.output_bias))[0])).alias("score")
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = ToxicityModel(*broadcast_model.value)
        bucket_logits = local_model.bucket_log_odds()
        for chunk in chunks(batches):
            scores = sigmoid(
                local_model.log_odds(WindowFeatures(chunk["text"]), bucket_logits)[0]
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    return repartition_if_small(select_texts(docs)).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def ngram_buckets(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(word_ids, buckets)` for each n-gram length, padding each word with a space at both ends."""
    padded = pc.binary_join_element_wise("", vocabulary, "", " ")
    code_points = np.frombuffer(
        byte_view(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    word_ids = np.repeat(
        np.arange(len(vocabulary), dtype=np.int32), pc.utf8_length(padded).to_numpy()
    )
    hashes = code_points * _MULTIPLIER
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[length - 1 :]
        ) * _MULTIPLIER
        if length in NGRAM_LENGTHS:
            within_word = word_ids[: len(hashes)] == word_ids[length - 1 :]
            yield word_ids[: len(hashes)][within_word], hashes[
                within_word
            ] >> 32 - BUCKET_BITS


def train(
    features: WindowFeatures,
    labels: np.ndarray,
    steps: int = 50,
    learning_rate: float = 0.3,
) -> ToxicityModel:
    """Minimize the L2-regularized cross-entropy with full-batch Adam."""
    embeddings = np.zeros((_BUCKETS, DIMENSIONS), np.float32)
    output_weights = (
        np.random.default_rng(0).normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    )
    if len(np.unique(labels)) < 2:
        return ToxicityModel(
            np.zeros(_BUCKETS),
            embeddings,
            output_weights,
            np.array([0, prior_logit(labels)]),
        )
    output_bias = np.array(
        [np.log(features.bounds[-1] / len(labels)), prior_logit(labels)]
    )
    model = ToxicityModel(
        _bucket_weights(features, labels), embeddings, output_weights, output_bias
    )
    optimizer = Adam([embeddings, output_weights, output_bias])
    for step in range(steps):
        optimizer.step(
            compute_gradients(model, features, labels),
            learning_rate * (1 - step / steps),
        )
    return model


def _bucket_weights(features: WindowFeatures, labels: np.ndarray) -> np.ndarray:
    """Upweight buckets whose toxic rate exceeds the base rate, using the Wilson lower bound.

    With uniform weights, the model could fit a toxic text through any rare word as easily as through its toxic terms.
    """
    toxic_counts = features.uses(labels == 1)
    clean_counts = features.uses(labels == 0)
    z = _WILSON_Z_SCORE
    total = np.maximum(toxic_counts + clean_counts, 1)
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    lower_bound = (
        toxic_counts
        + z**2 / 2
        - z * np.sqrt(toxic_counts * clean_counts / total + z**2 / 4)
    ) / (total + z**2)
    excess_rate = np.maximum(lower_bound - base_rate, 0)
    return _LEAST_WEIGHT + (_MOST_WEIGHT - _LEAST_WEIGHT) * np.square(
        excess_rate / (excess_rate.max() or 1)
    )


def compute_gradients(
    model: ToxicityModel, features: WindowFeatures, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the summed cross-entropy plus the L2 `PENALTY`.

    A text's error is backpropagated to each window in proportion to that window's share of the odds.
    """
    text_logits, window_logits = model.log_odds(features, model.bucket_log_odds())
    error = sigmoid(text_logits) - labels
    bucket_grads = features.spread(
        features.per_window(error)
        * np.exp(window_logits - features.per_window(text_logits))
    )
    class_grads = np.outer(model.bucket_weights * bucket_grads, [-1, 1]).astype(
        model.embeddings.dtype
    )
    return [
        class_grads @ model.output_weights.T + PENALTY * model.embeddings,
        model.embeddings.T @ class_grads + PENALTY * model.output_weights,
        np.array([-1, 1]) * error.sum(),
    ]
