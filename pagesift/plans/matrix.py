"""The term-document matrix of `web_pages` and its statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from pagesift.functions.text import noise_reason, words
from pagesift.operators import indexing
from pagesift.operators.partitioning import spread
from pagesift.operators.queries import query_tokens
from pagesift.sources.journal import publish_table
from pagesift.sources.scratch import new_scratch_path
from pagesift.sources.search_index import read_search_index, write_search_index
from pagesift.sources.tables import read_pages, read_saved_searches


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages, tokens, distinct terms and term-document matrix entries."""
    return indexing.corpus_totals(read_pages(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each page body into one row per token, with its position."""
    return indexing.tokens(read_pages(spark, data_dir)).select(
        "doc_id", "position", "term"
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term frequency of each term in each page."""
    return indexing.page_cells(read_pages(spark, data_dir)).select(
        "doc_id", "term", "tf"
    )


def doc_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count of each page, which is 0 for pages excluded from the index."""
    return spread(read_pages(spark, data_dir)).select(
        "doc_id", size(words("body")).cast("long").alias("word_count")
    )


def doc_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indexed page's word count, distinct term count and the squared norm used to normalize scores."""
    return indexing.page_norms(read_pages(spark, data_dir))


def doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary with each term's document frequency, total occurrences and IDF."""
    pages = read_pages(spark, data_dir)
    return indexing.with_idf(
        indexing.term_frequencies(indexing.page_cells(pages)), pages.count()
    )


def tfidf_weights(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the TF-IDF matrix to a table, and return it."""
    weights = indexing.index_pages(read_pages(spark, data_dir)).weights.select(
        "term", "doc_id", "weight"
    )
    return publish_table(weights, work_dir or new_scratch_path(spark, "weights"))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each term's sorted posting list, split into segments by `doc_id` range."""
    return indexing.posting_segments(indexing.page_terms(read_pages(spark, data_dir)))


def noise_term_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the vocabulary terms that clustering treats as noise, with the reason for each."""
    terms = indexing.page_terms(read_pages(spark, data_dir)).select("term").distinct()
    reason = noise_reason("term")
    return terms.withColumns({"is_noise": reason.isNotNull(), "reason": reason})


def term_lookup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the full index range-partitioned by term, and look up the postings for the saved search terms."""
    work_dir = work_dir or new_scratch_path(spark, "index")
    write_search_index(indexing.index_pages(read_pages(spark, data_dir)), work_dir)
    search_terms = query_tokens(read_saved_searches(spark, data_dir))
    return (
        read_search_index(spark, work_dir)
        .look_up(search_terms)
        .select("term", "doc_id", "weight")
    )
