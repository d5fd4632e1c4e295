"""Learning to rank from relevance judgments, using ridge regression on query-page features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    col,
    count,
    log1p,
    size,
    try_divide,
)

from pagesift.clustering.steps import HIT_KEY
from pagesift.functions.ordering import highest
from pagesift.functions.text import distinct_words, words
from pagesift.operators.indexing import index_pages
from pagesift.operators.joins import balanced_join
from pagesift.operators.partitioning import spread
from pagesift.operators.presentation import fetch_pages, with_keywords
from pagesift.operators.queries import query_vectors
from pagesift.operators.ranks import top_n_per_group
from pagesift.operators.retrieval import build_bm25_scorer
from pagesift.operators.scoring import COSINE, match_pairs
from pagesift.reports.quality import PAGE_SIZE, dcg, compute_ideal_dcg
from pagesift.sources.journal import Journal, resolve_published_path

FEATURES = (
    "default_score",
    "bm25",
    "log_occurrences",
    "body_coverage",
    "title_coverage",
    "log_length",
    "category_share",
)


def add_ranking_features(
    pairs: DataFrame, pages: DataFrame, queries: DataFrame
) -> DataFrame:
    """Add the `FEATURES` to `(query_id, doc_id)` pairs, including non-matching ones. No feature uses the labels.

    The coverage features are the fractions of query terms found in the body and in the title. `category_share`
    is the fraction of those terms' usage that falls in the page's category, weighted towards rare terms.
    It also provides a signal for on-topic pages that do not contain the terms.
    """
    vectors = query_vectors(queries)
    index = index_pages(pages, "category", only=vectors)
    body_features = (
        match_pairs(pairs, index.weights, vectors)
        .groupBy(HIT_KEY)
        .agg(
            F.sum(COSINE.contribution()).alias("default_score"),
            F.sum(build_bm25_scorer(pages).contribution() / col("query_norm_sq")).alias(
                "bm25"
            ),
            log1p(F.sum("tf")).alias("log_occurrences"),
            F.sum(1 / col("distinct_words")).alias("body_coverage"),
        )
    )
    term_usage = index.weights.groupBy("term", "category").agg(
        F.sum(col("idf") / col("df")).alias("usage")
    )
    category_shares = (
        balanced_join(vectors, term_usage, "term")
        .groupBy("query_id", "category")
        .agg(F.sum("usage").alias("usage"))
        .withColumn(
            "category_share",
            try_divide("usage", F.sum("usage").over(Window.partitionBy("query_id"))),
        )
    )
    title_match_count = size(array_intersect("keywords", distinct_words("title")))
    page_features = fetch_pages(with_keywords(pairs, queries), spread(pages)).select(
        *pairs.columns,
        "category",
        try_divide(title_match_count, size("keywords")).alias("title_coverage"),
        log1p(size(words("body"))).alias("log_length"),
    )
    features = balanced_join(
        page_features, category_shares, ["query_id", "category"], "left", costly=True
    )
    return (
        features.join(body_features, HIT_KEY, "left")
        .select(*pairs.columns, *FEATURES)
        .fillna(0.0, list(FEATURES))
    )


def train_ranker(examples: DataFrame, path: str) -> None:
    """Fit and save a model that predicts `gain` from the `FEATURES`. With no examples, it uses `default_score`."""
    if examples.isEmpty():
        stages = [
            SQLTransformer(statement="SELECT *, default_score AS score FROM __THIS__")
        ]
    else:
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LinearRegression(
                labelCol="gain", predictionCol="score", regParam=0.01, solver="normal"
            ),
        ]
    model = Pipeline(stages=stages).fit(examples)
    with Journal(examples.sparkSession, path).entry() as output_dir:
        model.save(output_dir)


def score_with_ranker(spark: SparkSession, path: str, features: DataFrame) -> DataFrame:
    """Add the `score` predicted by the model saved at `path`."""
    return (
        PipelineModel.load(resolve_published_path(spark, path))
        .transform(features)
        .select(*features.columns, "score")
    )


def ndcg_report(scored: DataFrame) -> DataFrame:
    """Return `(ordering, query_count, ndcg_at_10)` for the learned and default rankings of judged pairs."""
    orderings = scored.selectExpr(
        *HIT_KEY,
        "gain",
        "stack(2, 'learned', score, 'default', default_score) AS (ordering, value)",
    )
    return (
        top_n_per_group(
            orderings,
            ["ordering", "query_id"],
            highest("value", then="doc_id"),
            PAGE_SIZE,
        )
        .groupBy("ordering", "query_id")
        .agg(dcg().alias("achieved"))
        .join(compute_ideal_dcg(scored).filter("ideal > 0"), "query_id")
        .groupBy("ordering")
        .agg(
            count("*").alias("query_count"),
            avg(col("achieved") / col("ideal")).alias("ndcg_at_10"),
        )
    )
