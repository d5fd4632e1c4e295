"""Normalize, deduplicate and repartition document tables for downstream operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, max_by, struct

from pagesift.operators.partitioning import estimated_bytes

_SMALL_INPUT_BYTES_PER_CORE = 4 << 20


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, text)` for every row, with the text sanitized."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per non-null key. Among duplicates, keep the greatest row, compared column by column.

    If there are no duplicates, only the keys are shuffled.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    # Map and variant types are not orderable, so compare them as strings.
    order_cols = (
        (
            col("row")[name].cast("string")
            if "map<" in dtype or "variant" in dtype
            else col("row")[name]
        )
        for name, dtype in df.dtypes
    )
    keyed_df = df.select(col(key).alias("key"), struct("*").alias("row"))
    return (
        keyed_df.groupBy("key")
        .agg(max_by("row", struct(*order_cols)).alias("row"))
        .select("row.*")
    )


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one `(doc_id, text)` row per non-null id, keeping the lexicographically greatest text."""
    return deduplicate_by_key(select_texts(docs))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small to get parallelism from file splits. Large inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )
