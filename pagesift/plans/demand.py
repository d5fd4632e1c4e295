"""Search demand reports and serving tables derived from `query_log`."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.reports import query_log
from pagesift.reports.reformulations import find_top_reformulations
from pagesift.reports.segmentation import segment_unknown_words
from pagesift.reports.spelling import suggest_spellings
from pagesift.sources.journal import publish_table
from pagesift.sources.scratch import new_scratch_path
from pagesift.sources.tables import read_pages, read_table


def zero_hit_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged queries that have no hits, with their search volume, to identify gaps in index coverage."""
    return query_log.find_zero_result_queries(*_read_log_and_pages(spark, data_dir))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an indexed term at edit distance 1 for each out-of-vocabulary word in the query log."""
    return suggest_spellings(*_read_log_and_pages(spark, data_dir))


def query_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best segmentation into indexed terms for each out-of-vocabulary word in the query log."""
    return segment_unknown_words(*_read_log_and_pages(spark, data_dir))


def query_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's five most frequent reformulations: queries with hits issued within the next 30 minutes."""
    return find_top_reformulations(*_read_log_and_pages(spark, data_dir))


def query_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logged queries by the pages they retrieve, with the search volume of each group."""
    return query_log.group_queries_by_results(*_read_log_and_pages(spark, data_dir))


def query_completions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish and return the autocomplete table, with five completions per prefix."""
    completions = query_log.completions(*_read_log_and_pages(spark, data_dir))
    return publish_table(
        completions, work_dir or new_scratch_path(spark, "completions")
    )


def result_cache_build(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish and return the first page of results for every query logged at least five times."""
    cache = query_log.build_first_result_pages(*_read_log_and_pages(spark, data_dir))
    return publish_table(cache, work_dir or new_scratch_path(spark, "cache"))


def _read_log_and_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "query_log"), read_pages(spark, data_dir)
