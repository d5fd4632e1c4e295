"""Build, tokenize and deduplicate tables of keyword queries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, posexplode, size

from pagesift.functions.text import bag_of_words_key, word_counts, words
from pagesift.operators.joins import balanced_join
from pagesift.operators.overlap import alongside
from pagesift.sources.scratch import materialize


def single_query(spark: SparkSession, text: str) -> DataFrame:
    """Create a single-row query table for `text`, with id 0."""
    return spark.range(0, 1, 1, 1).select(
        col("id").alias("query_id"), lit(text).cast("string").alias("query_text")
    )


def query_norm_sq() -> Column:
    """Return a query's squared norm. Each occurrence counts separately with weight 1, so this is its word count."""
    return size(words("query_text")).cast("double").alias("query_norm_sq")


def query_tokens(queries: DataFrame) -> DataFrame:
    """Tokenize queries into one row per word occurrence: `(query_id, position, term, weight, query_norm_sq)`."""
    queries_with_norm = queries.withColumn("query_norm_sq", query_norm_sq())
    occurrences = posexplode(words("query_text")).alias("position", "term")
    return queries_with_norm.select(
        "query_id", occurrences, lit(1.0).alias("weight"), "query_norm_sq"
    )


def query_vectors(queries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return a materialized table with one row per query and distinct word.

    Its columns are `query_id`, `*extra_cols`, `query_norm_sq`, `distinct_words`, `term` and `times_asked`.
    """
    term_counts = queries.select(
        "query_id",
        *extra_cols,
        query_norm_sq(),
        word_counts("query_text").alias("counts")
    )
    vectors = term_counts.withColumn("distinct_words", size("counts")).select(
        "*", inline("counts")
    )
    return materialize(
        vectors.withColumn("times_asked", col("tf").cast("int")).drop("counts", "tf")
    )


def apply_to_distinct_queries(
    queries: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate queries by bag of words, apply `func`, and join its results back to every original query."""
    normalized_queries = queries.select(
        "query_id", bag_of_words_key("query_text").alias("query_text")
    )
    distinct_queries = materialize(
        normalized_queries.groupBy("query_text").agg(
            F.min("query_id").alias("query_id")
        )
    )
    id_mapping = balanced_join(
        normalized_queries.withColumnRenamed("query_id", "asker_id"),
        distinct_queries,
        "query_text",
    )
    with alongside(
        queries.sparkSession, lambda: materialize(id_mapping.drop("query_text"))
    ) as id_mapping_future:
        results = func(distinct_queries)
    expanded_results = balanced_join(
        results, id_mapping_future.result(), "query_id", costly=True
    )
    return expanded_results.withColumn("query_id", col("asker_id")).select(
        *results.columns
    )
