"""Tests for the classifiers on held-out data, unseen spellings and edge-case rows."""

from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat_ws, expr, lit

from pagesift.llm import network, quality, queries, toxicity
from pagesift.llm.batches import Words
from pagesift.llm.folding import FAN_IN, tree_aggregate
from pagesift.llm.network import fit_temperature, fit_mlp
from pagesift.llm.quality import build_context_vectors, fit_quality, score_quality
from pagesift.llm.toxicity import fit_toxicity, score_toxicity
from pagesift.llm.training import sample_labelled_docs, sigmoid
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, table

parametrize_classifiers = pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)


def make_labels_df(spark, rows):
    return table(spark, rows, "doc_id bigint, label int")


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_high_recall_and_low_false_positive_rate_on_held_out_docs(
    spark, medium_dir, query, label
):
    predictions = (
        query(spark, medium_dir)
        .filter("held_out")
        .join(queries.read(spark, medium_dir, "labels"), "doc_id")
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_rows(
        predictions.groupBy(label).avg("predicted")
    )
    assert false_positive_rate < 0.05 and recall > 0.9


def test_toxicity_is_robust_to_appended_clean_text(spark, medium_dir):
    docs = queries.read(spark, medium_dir, "documents")
    model = fit_toxicity(docs, queries.load_training_labels(spark, medium_dir, "toxic"))
    held_out = docs.join(
        queries.read(spark, medium_dir, "labels").filter(queries.held_out()), "doc_id"
    )
    clean_words = " ".join(
        row.text for row in held_out.filter("toxic = 0").orderBy("doc_id").take(50)
    ).split()[:5_000]
    scores = score_toxicity(
        held_out.withColumn("text", concat_ws(" ", "text", lit(" ".join(clean_words)))),
        model,
    )
    positive_rates = (
        scores.join(held_out, "doc_id")
        .groupBy("toxic")
        .agg(expr("avg(int(score >= 0.5))"))
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_rows(positive_rates)
    assert len(clean_words) == 5_000 and false_positive_rate < 0.02 and recall >= 0.9


def assert_gradients_match_numerical(parameters, gradients, loss_fn):
    """Check the largest-magnitude entries of each gradient against finite differences of the loss."""
    for parameter, gradient in zip(parameters, gradients):
        for idx in np.argsort(-np.abs(gradient), axis=None)[:3]:
            base_loss = loss_fn()
            parameter.flat[idx] += 1e-6
            assert (loss_fn() - base_loss) / 1e-6 == pytest.approx(
                gradient.flat[idx], rel=1e-2
            )
            parameter.flat[idx] -= 1e-6


def test_toxicity_scores_and_gradients_match_reference():
    rng = np.random.default_rng(1)
    num_buckets = 1 << toxicity.BUCKET_BITS
    shapes = [
        num_buckets,
        (num_buckets, toxicity.DIMENSIONS),
        (toxicity.DIMENSIONS, 2),
        2,
    ]
    model = toxicity.ToxicityModel(*(rng.normal(0, 0.5, shape) for shape in shapes))
    texts = ["", "é", "(Bala) bala! ... kimü", prose(1, 11), prose(2, 8)]
    labels = np.array([0, 1, 0, 1, 0])

    def embed_word(word):
        word = word.lower().strip("().!")
        bucket_ids = np.concatenate(
            [buckets for _, buckets in toxicity.ngram_buckets(pa.array([word]))]
        )
        assert len(bucket_ids) == sum(
            max(len(word) + 3 - length, 0) for length in toxicity.NGRAM_LENGTHS
        )
        return model.bucket_weights[bucket_ids] @ model.embeddings[bucket_ids]

    def compute_odds(text):
        windows = list(
            batched(map(embed_word, text.split()), toxicity.WINDOW_WORDS)
        ) or [[0 * model.embeddings[0]]]
        logits = (
            sum(window) / toxicity.WINDOW_WORDS @ model.output_weights
            + model.output_bias
            for window in windows
        )
        return sum(np.exp(toxic - clean) for clean, toxic in logits)

    def compute_loss():
        penalty = (
            toxicity.PENALTY
            / 2
            * (
                np.square(model.embeddings).sum()
                + np.square(model.output_weights).sum()
            )
        )
        return penalty + sum(
            np.log1p(compute_odds(text) ** (1 - 2 * label))
            for text, label in zip(texts, labels)
        )

    features = toxicity.WindowFeatures(pa.array(texts))
    np.testing.assert_allclose(
        np.exp(model.log_odds(features, model.bucket_log_odds())[0]),
        list(map(compute_odds, texts)),
    )
    assert_gradients_match_numerical(
        model[1:], toxicity.compute_gradients(model, features, labels), compute_loss
    )


def test_quality_pooling_and_gradients_match_reference():
    rng = np.random.default_rng(1)
    texts = ["a a B2 é!", prose(1, 50), "one"]
    embeddings = rng.normal(size=(quality._NUM_EMBEDDINGS, quality.EMBEDDING_DIM))
    labels = np.array([0, 1, 1])

    def reference_pool_features(words):
        embedding_ids = np.hstack(
            [quality._rows(Words.of(pa.array([word]))) for word in words]
        )
        means = embeddings[embedding_ids].mean(axis=1)
        log_length = np.log1p(len(words))
        repeat_rate = sum(left == right for left, right in pairwise(words)) / len(words)
        return [
            *means.ravel(),
            *np.linalg.norm(means, axis=1),
            log_length,
            log_length - np.log1p(len(set(embedding_ids[0]))),
            repeat_rate,
        ]

    features = quality._pool_features(pa.array(texts), embeddings)
    np.testing.assert_allclose(
        features, [reference_pool_features(text.split()) for text in texts], atol=1e-5
    )

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.probabilities(features))).mean()

    model = fit_mlp(features, labels, steps=3)
    assert_gradients_match_numerical(
        model[2:6], network._compute_gradients(model, features, labels), compute_loss
    )


def test_toxicity_detects_unseen_misspellings_and_handles_long_texts(spark):
    # "Snarfwizzle" is a made-up insult, and the misspellings below are intentional.
    rows = [
        (doc_id, prose(doc_id, 40) + " snarfwizzle" * (doc_id % 5 == 0))
        for doc_id in range(300)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        make_labels_df(spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]),
    )
    suffixes = [" SNARFWIZZEL!", " snarffwizzle", " sn4rfwizzle", ""]
    unseen_texts = [
        *(prose(900, 40) + suffix for suffix in suffixes),
        prose(901, 20_000) + " snarfwizzle",
    ]
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, list(enumerate(unseen_texts))), model)
    )
    assert [score >= 0.5 for _, score in scores] == [True, True, True, False, True]


@parametrize_classifiers
def test_edge_case_rows_are_scored_by_text_only(spark, fit, score):
    rows = [
        *(
            (doc_id, prose(doc_id, 30) + " $$$" * 9 * (doc_id % 2))
            for doc_id in range(40)
        ),
        *make_edge_case_rows(100),
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)]
    labels += [(1, 0), (100, 1), (101, None), (None, 1), (999, 0), (2, 7)]
    docs = documents(spark, rows)
    scores = collect_sorted_rows(score(docs, fit(docs, make_labels_df(spark, labels))))
    assert len(scores) == len(rows) and all(0 <= value <= 1 for _, value in scores)
    assert dict(scores)[100] == dict(scores)[101] == dict(scores)[102]


@parametrize_classifiers
def test_empty_training_set_gives_neutral_scores(spark, fit, score):
    model = fit(documents(spark, []), make_labels_df(spark, []))
    assert score(documents(spark, []), model).collect() == []
    assert collect_sorted_rows(
        score(documents(spark, [(1, None), (2, "some words")]), model)
    ) == [(1, 0.5), (2, 0.5)]


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = documents(
        spark, [(doc_id, prose(max(doc_id, 50), 20)) for doc_id in range(100)]
    )
    sample = sample_labelled_docs(
        docs,
        make_labels_df(spark, [(doc_id, 1) for doc_id in range(200)]),
        max_examples=40,
    ).collect()
    assert 10 < len(sample) == len({row.text for row in sample}) < 40


def test_context_vectors_are_independent_of_document_order(spark):
    rows = [(doc_id, prose(doc_id, 50)) for doc_id in range(30)]
    assert np.array_equal(
        build_context_vectors(documents(spark, rows)),
        build_context_vectors(documents(spark, rows[::-1])),
    )


def test_tree_aggregate_handles_more_partitions_than_fan_in(spark):
    def sum_ids(batches):
        return sum(int(batch["id"].to_numpy().sum()) for batch in batches)

    assert (
        tree_aggregate(spark.range(0, 1000, 1, FAN_IN + 3), sum_ids, int.__add__)
        == 499_500
    )


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(2_000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    model = fit_mlp(points[:1_500], labels[:1_500])
    assert np.mean((model.probabilities(points[1_500:]) > 0.5) == labels[1_500:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)
