"""Topic modelling with probabilistic LSA (Hofmann, 1999): topics are word distributions, pages are topic mixtures.

A fixed background topic, given by the corpus word frequencies, accounts for a fraction of every page.
It absorbs common words, so the learned topics need no stop word list.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)

from pagesift.functions.ordering import highest
from pagesift.functions.text import is_meaningful
from pagesift.models.topic_clusters import run_kmeans_iteration, init_centre_sums
from pagesift.operators import dense
from pagesift.operators.blocks import BlockMatrix, Columns
from pagesift.operators.indexing import Index
from pagesift.operators.ranks import top_n_per_group
from pagesift.operators.sparse import SparseRows
from pagesift.sources.scratch import materialize, release, row_count, scratch_step

BACKGROUND_SHARE = 0.6
# Number of k-means iterations to initialize the topics, and of EM iterations on each page's mixture per pass.
SEEDING_ITERATIONS = 3
MIXTURE_ITERATIONS = 8
MAX_PASSES = 200
_MIXTURE_PRIOR = 0.01


class TopicModel(NamedTuple):
    """Fitted model: `topics` as `(topic_id, term, probability)` and `mixtures` as `(doc_id, mixture)` summing to 1."""

    topics: DataFrame
    mixtures: DataFrame

    def topic_words(self, limit: int = 5) -> DataFrame:
        """Return `(topic_id, topic_words)` with each topic's most probable meaningful terms, space-separated."""
        meaningful = self.topics.filter(is_meaningful("term"))
        top_terms = top_n_per_group(
            meaningful, ["topic_id"], highest("probability", "term"), limit
        )
        sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
        return top_terms.groupBy("topic_id").agg(
            array_join(sorted_terms, " ").alias("topic_words")
        )


def fit_topic_model(
    index: Index,
    page_ids: DataFrame,
    k: int = 24,
    tolerance: float = 1e-3,
    seed: int = 42,
) -> TopicModel:
    """Fit `k` topics by EM, initialized with k-means, until the relative log-likelihood gain is within `tolerance`.

    Terms that occur in every page are excluded. Each `doc_id` in `page_ids` gets a mixture, which is
    uniform if the page has no other terms.
    """
    matrix = BlockMatrix.of_index(index)
    sums = init_centre_sums(matrix, k, seed)
    for _ in range(SEEDING_ITERATIONS):
        previous = sums
        sums = run_kmeans_iteration(matrix, sums)
        release(previous.by_term)

    vocabulary = index.vocabulary.terms.filter("idf > 0")
    word_count = vocabulary.agg(F.sum("occurrences")).first()[0] or 1
    background = vocabulary.select(
        "term", (col("occurrences") / word_count).alias("background")
    )
    occurrences = index.weights.filter("idf > 0").withColumn(
        "weight", col("tf").cast("double")
    )
    counts = BlockMatrix.of_cells(
        occurrences, index.vocabulary.cell_count, row_count(index.vocabulary.terms)
    )
    expected, totals = _maximize_likelihood(
        counts, sums.by_term, background, k, tolerance
    )
    topics = (
        expected.select(
            "term", posexplode(F.slice("vector", 1, k)).alias("topic_id", "expected")
        )
        .filter("expected > 0")
        .select(
            "topic_id",
            "term",
            (col("expected") / lit(totals)[col("topic_id")]).alias("probability"),
        )
    )
    mixtures = page_ids.select("doc_id").join(
        _infer_mixtures(counts, expected, totals), "doc_id", "left"
    )
    return TopicModel(
        topics,
        mixtures.withColumn(
            "mixture", coalesce("mixture", array_repeat(lit(1 / k), k))
        ),
    )


def _maximize_likelihood(
    counts: BlockMatrix,
    initial: DataFrame,
    background: DataFrame,
    k: int,
    tolerance: float,
) -> tuple[DataFrame, np.ndarray]:
    """Run EM to convergence and return the model and its per-topic totals.

    Each term's `vector` holds its expected count per topic, followed by its log-likelihood.
    """
    model = materialize(
        initial.withColumn("vector", array_append("vector", 0.0)).join(
            background, "term"
        )
    )
    totals = dense.column_totals(model, k)
    log_likelihood = -np.inf
    for _ in range(MAX_PASSES):
        with scratch_step(model.sparkSession) as persist:
            previous, model = model, persist(
                _expected_counts(counts, model, totals).join(background, "term")
            )
        release(previous)
        column_sums = dense.column_totals(model, k + 1)
        totals = column_sums[:k]
        gain = column_sums[k] - log_likelihood
        log_likelihood = column_sums[k]
        if gain <= tolerance * abs(log_likelihood):
            return model, totals
    raise RuntimeError(f"The likelihood was still rising after {MAX_PASSES} passes.")


def _run_e_step(
    rows: SparseRows, entries: pa.Table, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """With the topics fixed, return each page's mixture and the block's per-term contribution to the next model."""
    k = len(totals)
    expected = dense.term_matrix(rows, entries, k + 1)[:, :k]
    topics = (1 - BACKGROUND_SHARE) * expected / np.where(totals > 0, totals, np.inf)
    background = np.zeros(len(rows.terms))
    background[entries["column"].to_numpy()] = (
        BACKGROUND_SHARE * entries["background"].to_numpy()
    )

    cell_topics = np.ascontiguousarray(topics.T, np.float32).take(rows.columns, axis=1)
    mixtures = np.full((k, len(rows.row_ids)), 1 / k, np.float32)
    for _ in range(MIXTURE_ITERATIONS):
        contributions = rows.per_cell(mixtures) * cell_topics
        probabilities = contributions.sum(axis=0) + background[rows.columns]
        contributions *= (rows.values / probabilities).astype(np.float32)
        mixtures = rows.row_sums(contributions) + np.float32(_MIXTURE_PRIOR)
        mixtures /= mixtures.sum(axis=0)
    mixtures = mixtures.T.astype(np.float64)
    term_sums = [
        rows.column_sums(values)
        for values in (*contributions, rows.values * np.log(probabilities))
    ]
    return mixtures / mixtures.sum(axis=1, keepdims=True), np.column_stack(term_sums)


def _expected_counts(
    counts: BlockMatrix, model: DataFrame, totals: np.ndarray
) -> DataFrame:
    def compute_counts(rows: SparseRows, entries: pa.Table) -> np.ndarray:
        return _run_e_step(rows, entries, totals)[1]

    width = len(totals) + 1
    return dense.sum_by_term(
        counts.partial_sums(model, compute_counts, width, coarse=True), width
    )


def _infer_mixtures(
    counts: BlockMatrix, model: DataFrame, totals: np.ndarray
) -> DataFrame:
    def compute_mixtures(rows: SparseRows, entries: pa.Table) -> Columns:
        return {
            "doc_id": rows.row_ids,
            "mixture": dense.to_vectors(_run_e_step(rows, entries, totals)[0]),
        }

    return counts.apply(model, compute_mixtures, "doc_id bigint, mixture array<double>")
