"""Schemas and readers for the input tables. Each table is a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

PAGE_FIELDS = ("title", "category", "url", "pub_date", "body")

_PAGE_FIELDS_DDL = ", ".join(f"{field} string" for field in PAGE_FIELDS)

SCHEMAS = {
    "web_pages": f"doc_id bigint, {_PAGE_FIELDS_DDL}",
    "documents": "doc_id bigint, text string",
    "corpus_lines": "file_name string, raw_line string",
    "page_files": "file_path string, body string",
    "page_changes": (
        "change_id bigint, doc_id bigint, change_kind string, changed_at timestamp, "
        f"received_at timestamp, {_PAGE_FIELDS_DDL}"
    ),
    "archive_weights": "raw_line string",
    "archive_norms": "raw_line string",
    "search_queries": "query_id bigint, query_text string",
    "saved_searches": "search_id bigint, query_text string, category string, from_date date, to_date date",
    "query_log": "request_id bigint, visitor_id bigint, query_text string, asked_at timestamp, received_at timestamp",
    "relevance_grades": "grade_id bigint, query_id bigint, doc_id bigint, rater_id bigint, grade int",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `web_pages` table."""
    return read_table(spark, data_dir, "web_pages")


def read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batch of keyword queries."""
    return read_table(spark, data_dir, "search_queries")


def read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved searches, renaming `search_id` to `query_id`, the key column that operators expect."""
    return read_table(spark, data_dir, "saved_searches").withColumnRenamed(
        "search_id", "query_id"
    )


def select_with_search_id(df: DataFrame, *columns: str) -> DataFrame:
    """Select `query_id` as `search_id`, followed by the given columns, from a saved search result."""
    return df.select(col("query_id").alias("search_id"), *columns)
