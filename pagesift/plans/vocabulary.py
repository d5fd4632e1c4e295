"""Term-level reports on `web_pages`."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.operators.indexing import index_pages
from pagesift.reports import terms
from pagesift.sources.tables import read_pages


def page_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five meaningful terms of each page by TF-IDF weight."""
    return terms.extract_page_keywords(index_pages(read_pages(spark, data_dir)).weights)


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten meaningful terms of each editorial category by total TF-IDF weight."""
    return terms.extract_category_keywords(read_pages(spark, data_dir))


def term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most overrepresented terms in each month's pages."""
    return terms.find_trending_terms(read_pages(spark, data_dir))


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's top five co-occurring terms by PMI, for related-search suggestions."""
    return terms.find_related_terms(read_pages(spark, data_dir))
