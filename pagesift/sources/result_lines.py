"""Text export of search results. Each line has a tab-separated query ID, rank and result, with the result formatted as:

doc_id|title|url|(year,month,day)|label|snippet||
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    regexp_replace,
    split,
    substring_index,
)

from pagesift.functions.fields import null_to_empty
from pagesift.sources.journal import publish_lines
from pagesift.sources.lines import read_lines

# Format string for a result and the columns substituted into it.
RESULT_FORMAT = "%s|%s|%s|(%s,%s,%s)|%s|%s||"
RESULT_FIELDS = ("doc_id", "title", "url", "year", "month", "day", "label", "snippet")


def _sanitize_field(name: str) -> Column:
    """Replace null with an empty string, and pipes and line breaks with spaces, so that fields stay aligned."""
    return regexp_replace(null_to_empty(col(name).cast("string")), "[|\r\n]", " ")


def write_result_lines(results_df: DataFrame, path: str) -> None:
    """Write search results as text, replacing the export at `path`."""
    formatted_result = format_string(
        RESULT_FORMAT, *map(_sanitize_field, RESULT_FIELDS)
    )
    publish_lines(
        results_df.select(concat_ws("\t", "query_id", "rank", formatted_result)), path
    )


def read_result_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as `(query_id, doc_id, rank, result_line)`."""
    parts = split("raw_line", "\t", 3)
    return read_lines(spark, path).select(
        parts[0].cast("bigint").alias("query_id"),
        substring_index(parts[2], "|", 1).cast("bigint").alias("doc_id"),
        parts[1].cast("int").alias("rank"),
        parts[2].alias("result_line"),
    )
