"""Shared training utilities for the classifiers: bounded sampling of labelled documents and an optimizer."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from pagesift.llm.batches import Words, chunks, rolling_hashes
from pagesift.llm.documents import deduplicate_texts_by_id
from pagesift.sources.scratch import materialize

_FAMILY_SHINGLE_WORDS = 5


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize at most `max_examples` `(doc_id, text, label)` rows, sampled by hash from `(doc_id, label)` rows.

    Labels other than 0 and 1 are ignored, and 1 takes precedence if a document has both. The sample is
    deduplicated by label and minimum shingle hash, so a heavily duplicated text counts roughly once.
    """

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words.of(chunk["text"])
            word_hashes = words.hashes()
            minhashes = [
                rolling_hashes(
                    word_hashes[start:end], min(_FAMILY_SHINGLE_WORDS, end - start)
                ).min()
                for start, end in pairwise(words.offsets)
            ]
            yield chunk.append_column(
                "family", pa.array(np.array(minhashes).view(np.int64))
            )

    texts = deduplicate_texts_by_id(docs)
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = texts.join(broadcast(sampled_labels), "doc_id")
    hashed_examples = examples.mapInArrow(
        add_minhash, "doc_id bigint, text string, label int, family bigint"
    )
    deduplicated = hashed_examples.groupBy("family", "label").agg(
        F.min(struct("doc_id", "text")).alias("example")
    )
    return materialize(deduplicated.select("example.*", "label"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, with add-one smoothing so that the result is always finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019). Parameters are updated in place."""

    def __init__(self, parameters: list[np.ndarray], decay: float = 0.0):
        self._parameters = parameters
        self._decay = decay
        self._steps = 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: list[np.ndarray], rate: float) -> None:
        """Apply one optimization step with learning rate `rate`."""
        self._steps += 1
        bias_correction = np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= rate * (
                bias_correction * first_moment / (np.sqrt(second_moment) + 1e-8)
                + self._decay * parameter
            )
