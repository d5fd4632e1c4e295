"""Approximate aggregations using mergeable sketches. Each shuffles fixed-size sketches instead of tokens or hits."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode_outer,
    sort_array,
    spark_partition_id,
)

from pagesift.functions.fields import null_to_empty
from pagesift.functions.text import distinct_words, words
from pagesift.operators.indexing import page_terms
from pagesift.operators.joins import balanced_join, prefilter_by_keys
from pagesift.operators.partitioning import spread
from pagesift.sources.scratch import materialize

# Log2 of the HyperLogLog register counts, giving standard errors of about 0.8% and 1.6% respectively.
VOCABULARY_SKETCH_LG_K = 14
PAGE_SET_SKETCH_LG_K = 12
# Pre-aggregate frequent-items sketches into this many groups so that no task merges one sketch per input split.
MERGE_GROUPS = 256


def estimate_vocabulary(pages: DataFrame) -> DataFrame:
    """Return exact page and word counts and approximate `distinct_terms`, per category and overall."""
    tokens = spread(pages).select(
        null_to_empty("category").alias("category"),
        posexplode_outer(words("body")).alias("position", "term"),
    )
    category_stats = tokens.groupBy("category").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("page_count"),
        count("term").alias("word_count"),
        hll_sketch_agg("term", VOCABULARY_SKETCH_LG_K).alias("sketch"),
    )
    category_stats = materialize(
        category_stats.select(lit("category").alias("scope"), "*")
    )
    overall_stats = category_stats.agg(
        lit("all").alias("scope"),
        lit("").alias("category"),
        F.sum("page_count").alias("page_count"),
        F.sum("word_count").alias("word_count"),
        hll_union_agg("sketch", True).alias("sketch"),
    )
    stats = category_stats.unionByName(overall_stats).withColumn(
        "distinct_terms", hll_sketch_estimate("sketch")
    )
    return stats.drop("sketch").fillna(0)


def estimate_hit_counts(pages: DataFrame, queries: DataFrame) -> DataFrame:
    """Return `(query_text, known_words, estimated_hits)` by merging per-term HyperLogLog sketches of page IDs.

    The estimate is clamped between the maximum and the sum of the query terms' exact document frequencies.
    """
    word_set = array_join(sort_array(distinct_words("query_text")), " ")
    keyed_queries = queries.select("query_text", word_set.alias("word_set"))
    terms = materialize(
        keyed_queries.select("word_set")
        .distinct()
        .withColumn("term", explode(words("word_set")))
    )
    postings = prefilter_by_keys(page_terms(pages), terms, "term")
    sketches = postings.groupBy("term").agg(
        count("*").alias("df"),
        hll_sketch_agg("doc_id", PAGE_SET_SKETCH_LG_K).alias("sketch"),
    )
    union_size = hll_sketch_estimate(hll_union_agg("sketch"))
    estimates = (
        balanced_join(terms, sketches, "term")
        .groupBy("word_set")
        .agg(
            count("*").cast("int").alias("known_words"),
            least(greatest(union_size, F.max("df")), F.sum("df")).alias(
                "estimated_hits"
            ),
        )
    )
    return (
        balanced_join(keyed_queries, estimates, "word_set", "left")
        .drop("word_set")
        .fillna(0)
    )


def estimate_frequent_terms(
    pages: DataFrame, min_support: float = 0.001, epsilon: float = 0.0002
) -> DataFrame:
    """Return `(term, estimated_count, total_words)` for terms with a relative frequency of at least `min_support`.

    Counts are accurate to within `epsilon * total_words`, so terms with a relative frequency as low as
    `min_support - 2 * epsilon` may be included.
    """
    # A sketch that tracks n items overcounts by less than 3.5 / n of its input size.
    max_tracked = math.ceil(3.5 / epsilon)
    top_k = math.ceil(1 / (min_support - 2 * epsilon))
    tokens = spread(pages).select(
        pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("merge_group"),
        explode(words("body")).alias("term"),
    )
    partial_sketches = tokens.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
        count("*").alias("words"),
    )
    merged_sketch = partial_sketches.groupBy(lit(True).alias("any_words")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_words"
        )
        .filter(col("count") >= col("total_words") * (min_support - epsilon))
        .selectExpr("item AS term", "count AS estimated_count", "total_words")
    )


def estimate_score_quantiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return each query's exact `hit_count` and `max_score` and approximate `p50`, `p90` and `p99` scores.

    The percentiles have a relative rank error of at most `1 / accuracy`.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("score", list(quantiles.values()), accuracy)
    return scores.groupBy("query_id").agg(
        count("*").alias("hit_count"),
        F.max("score").alias("max_score"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )
