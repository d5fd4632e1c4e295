"""Read legacy weights and norms files, which are unquoted and may contain malformed lines.

Weight lines are split on their last two commas, so terms that contain commas are preserved.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, get, isnull, lit, split, when

from pagesift.functions.fields import parse_integer, parse_number
from pagesift.sources.index_files import IndexFiles, split_weight_line
from pagesift.sources.lines import read_lines

_IS_VALID = "reject_reason IS NULL"


def parse_weight_lines(lines: DataFrame) -> DataFrame:
    """Add `term`, `doc_id`, `weight` and, for malformed lines, `reject_reason`."""
    term, doc_id, weight = split_weight_line("raw_line")
    parsed = lines.withColumns(
        {"term": term, "doc_id": parse_integer(doc_id), "weight": parse_number(weight)}
    )
    reason = (
        when(col("term") == "", "no_term")
        .when(isnull("doc_id"), "bad_id")
        .when(isnull("weight"), "bad_weight")
    )
    return parsed.withColumn("reject_reason", reason)


def parse_norm_lines(lines: DataFrame) -> DataFrame:
    """Add `doc_id`, `norm_sq` and, for malformed lines, `reject_reason`. Norms must be positive."""
    fields = split("raw_line", ",", 2)
    parsed = lines.withColumns(
        {
            "doc_id": parse_integer(get(fields, 0)),
            "norm_sq": parse_number(get(fields, 1)),
        }
    )
    reason = when(isnull("doc_id"), "bad_id").when(
        isnull("norm_sq") | (col("norm_sq") == 0), "bad_norm"
    )
    return parsed.withColumn("reject_reason", reason)


def valid_weights(weight_lines: DataFrame) -> DataFrame:
    """Return `(term, doc_id, weight)` from the valid lines, keeping the maximum value for duplicate keys."""
    return (
        weight_lines.filter(_IS_VALID)
        .groupBy("term", "doc_id")
        .agg(F.max("weight").alias("weight"))
    )


def valid_norms(norm_lines: DataFrame) -> DataFrame:
    """Return `(doc_id, norm_sq)` from the valid lines, keeping the maximum value for duplicate keys."""
    return (
        norm_lines.filter(_IS_VALID)
        .groupBy("doc_id")
        .agg(F.max("norm_sq").alias("norm_sq"))
    )


class Archive(NamedTuple):
    """The parsed lines of a legacy index, including malformed ones."""

    weight_lines: DataFrame
    norm_lines: DataFrame

    def index_files(self) -> IndexFiles:
        """Return the valid, deduplicated weights and norms."""
        return IndexFiles(
            valid_weights(self.weight_lines), valid_norms(self.norm_lines)
        )

    def rejected(self) -> DataFrame:
        """Return the malformed lines of both files as `(index_file, file_name, raw_line, reject_reason)`."""
        weights, norms = (
            lines.select(
                lit(name).alias("index_file"), "file_name", "raw_line", "reject_reason"
            )
            for name, lines in (
                ("weights", self.weight_lines),
                ("norms", self.norm_lines),
            )
        )
        return weights.unionByName(norms).filter(f"NOT {_IS_VALID}")

    def audit(self) -> DataFrame:
        """Return each page's valid line counts and a status showing whether a search would miss or mis-score it."""
        weights = self.weight_lines.filter(_IS_VALID).select(
            "doc_id", "term", col("weight").alias("value")
        )
        norms = self.norm_lines.filter(_IS_VALID).select(
            "doc_id", col("norm_sq").alias("value")
        )
        # Norm rows get a null term so that both files can share one aggregation.
        key_stats = (
            weights.unionByName(norms, allowMissingColumns=True)
            .groupBy("doc_id", "term")
            .agg(
                count("*").alias("lines"),
                (F.min("value") != F.max("value")).alias("conflict"),
            )
        )
        page_stats = key_stats.groupBy("doc_id").agg(
            F.sum(when(isnull("term"), 0).otherwise(col("lines"))).alias(
                "weight_lines"
            ),
            F.sum(when(isnull("term"), col("lines")).otherwise(0)).alias("norm_lines"),
            count("term").alias("term_count"),
            bool_or("conflict").alias("conflict"),
        )
        status = (
            when(col("norm_lines") == 0, "no_norm")
            .when(col("weight_lines") == 0, "no_weights")
            .when(col("conflict"), "conflict")
            .when(
                (col("weight_lines") > col("term_count")) | (col("norm_lines") > 1),
                "repeated",
            )
            .otherwise("ok")
        )
        return page_stats.select(
            "doc_id", "weight_lines", "norm_lines", "term_count", status.alias("status")
        )


def read_archive(spark: SparkSession, weights_path: str, norms_path: str) -> Archive:
    """Read and parse the weights and norms files of a legacy index."""
    return Archive(
        parse_weight_lines(read_lines(spark, weights_path)),
        parse_norm_lines(read_lines(spark, norms_path)),
    )
