"""Classify pages into editorial categories with naive Bayes over the distinct words of the title and body.

Each category's word distribution is interpolated with that of all training pages (Jelinek-Mercer smoothing).
Relative to that background distribution, a word only contributes to the categories it occurs in. The model is
therefore a sparse table of per-term `votes`, each a `(category, evidence)` pair, trained and applied with joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    first,
    inline,
    ln,
    log1p,
    row_number,
    struct,
    transform,
    when,
)

from pagesift.functions.text import distinct_words
from pagesift.operators.indexing import Vocabulary
from pagesift.operators.joins import balanced_join
from pagesift.operators.partitioning import spread
from pagesift.sources.scratch import materialize, row_count

CATEGORY_SHARE = 0.1
# Bounds the row size, since all of a term's `votes` are stored in one row.
MAX_CATEGORIES = 20_000
# Log scores are stored as fixed-point integers. Their sums are exact, so identical texts get identical predictions.
_FIXED_POINT_SCALE = 1_000_000
# Sentinel term added to every page; it cannot occur in real text. Its `evidence` is the category's log prior.
_PRIOR_TERM = ""


def train_test_role(key: str) -> Column:
    """Assign 'test' to ids divisible by five and 'train' to the rest."""
    return when(col(key) % 5 == 0, "test").otherwise("train")


def with_roles(pages: DataFrame) -> DataFrame:
    """Add each page's `role`: 'unlabelled' if it has no category, otherwise 'train' or 'test'."""
    return pages.withColumn(
        "role",
        when(col("category") != "", train_test_role("doc_id")).otherwise("unlabelled"),
    )


def train_category_model(labelled_pages: DataFrame) -> DataFrame:
    """Train the model on pages with a trusted `category` label and return it as `(term, df, votes)`."""
    features = _extract_features(labelled_pages, "category")
    counts = materialize(
        features.groupBy("term", "category").agg(count("*").alias("uses"))
    )
    category_totals = materialize(
        counts.groupBy("category").agg(F.sum("uses").alias("size"))
    )
    if row_count(category_totals) > MAX_CATEGORIES:
        raise ValueError(
            f"{row_count(category_totals)} categories are too many; merge them to {MAX_CATEGORIES} or fewer."
        )
    total_count = category_totals.agg(F.sum("size")).first()[0] or 1
    terms = balanced_join(counts, category_totals, "category").groupBy("term")
    terms = terms.agg(
        F.sum("uses").alias("df"),
        collect_list(struct("category", "uses", "size")).alias("users"),
    )

    def compute_evidence(stats: Column) -> Column:
        lift = (stats["uses"] / stats["size"]) / (col("df") / total_count)
        log_likelihood_ratio = log1p(lift * CATEGORY_SHARE / (1 - CATEGORY_SHARE))
        evidence = when(col("term") == _PRIOR_TERM, ln(stats["uses"])).otherwise(
            log_likelihood_ratio
        )
        return struct(
            stats["category"].alias("category"),
            (evidence * _FIXED_POINT_SCALE).cast("long").alias("evidence"),
        )

    return terms.select(
        "term", "df", transform("users", compute_evidence).alias("votes")
    )


def predict_categories(model: DataFrame, pages: DataFrame) -> DataFrame:
    """Return `(doc_id, predicted_category, confidence)` for every page, or no rows if the model is empty."""
    scores = (
        Vocabulary(materialize(model))
        .attach(_extract_features(pages))
        .select("doc_id", inline("votes"))
        .groupBy("doc_id", "category")
        .agg((F.sum("evidence") / _FIXED_POINT_SCALE).alias("score"))
    )
    rank_window = Window.partitionBy("doc_id").orderBy(desc("score"), "category")
    page_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        scores.withColumn("odds", exp(col("score") - first("score").over(rank_window)))
        .withColumns(
            {
                "confidence": 1 / F.sum("odds").over(page_window),
                "place": row_number().over(rank_window),
            }
        )
        .filter("place = 1")
        .select("doc_id", col("category").alias("predicted_category"), "confidence")
    )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return the `page_count` and `accuracy` of the train and test splits."""
    is_correct = col("category").eqNullSafe(col("predicted_category")).cast("int")
    labelled = predictions.filter("role != 'unlabelled'")
    return labelled.groupBy("role").agg(
        count("*").alias("page_count"), avg(is_correct).alias("accuracy")
    )


def _extract_features(pages: DataFrame, *extra_columns: str) -> DataFrame:
    terms = array_append(distinct_words(concat_ws(" ", "title", "body")), _PRIOR_TERM)
    return spread(pages).select("doc_id", *extra_columns, explode(terms).alias("term"))
