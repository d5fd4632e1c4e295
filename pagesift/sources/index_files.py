"""Read and write the index as headerless text files: weights, norms and posting lists.

    weights   term,doc_id,weight
    norms     doc_id,norm_sq
    postings  term,doc_id,doc_id,...

Terms that contain special characters are double-quoted, with embedded quotes escaped by doubling.
`pagesift.sources.archive` reads legacy files that have no quoting.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    replace,
    split,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from pagesift.operators.joins import balanced_join
from pagesift.operators.overlap import alongside
from pagesift.sources.journal import (
    Journal,
    resolve_existing_path,
    publish_lines,
    resolve_published_path,
)
from pagesift.sources.lines import read_lines

WEIGHTS_SCHEMA = "term string, doc_id bigint, weight double"
NORMS_SCHEMA = "doc_id bigint, norm_sq double"

# Matches the delimiter, the quote character, control characters and the byte order mark.
_NEEDS_QUOTES_PATTERN = r'[,"\x00-\x1F\uFEFF]'


class IndexFiles(NamedTuple):
    """The weights and norms tables required for a search."""

    weights: DataFrame
    norms: DataFrame

    def joined(self, how: str = "inner") -> DataFrame:
        """Join weights to norms on `doc_id`, returning `(term, doc_id, weight, norm_sq)`."""
        return balanced_join(self.weights, self.norms, "doc_id", how).select(
            "term", "doc_id", "weight", "norm_sq"
        )


def _quote(term: Column) -> Column:
    quoted = concat(lit('"'), replace(term, lit('"'), lit('""')), lit('"'))
    return when(term.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(term)


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def split_weight_line(line: Column | str) -> tuple[Column, Column, Column]:
    """Split a line into term, id and weight strings. Splitting on the last two commas preserves commas in terms."""
    numeric_fields = substring_index(line, ",", -2)
    term = left(line, length(line) - length(numeric_fields) - 1)
    return term, substring_index(numeric_fields, ",", 1), substring_index(line, ",", -1)


def write_weights(weights: DataFrame, path: str, label: str = "data") -> None:
    """Overwrite the weights file at `path`."""
    publish_lines(
        weights.select(concat_ws(",", _quote(col("term")), "doc_id", "weight")),
        path,
        label,
    )


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """Load a weights file with `WEIGHTS_SCHEMA`. Splitting the lines is several times faster than a CSV parser."""
    term, doc_id, weight = split_weight_line("raw_line")
    fields = zip((_unquote(term), doc_id, weight), StructType.fromDDL(WEIGHTS_SCHEMA))
    return read_lines(spark, path).select(
        [
            raw_value.cast(field.dataType).alias(field.name)
            for raw_value, field in fields
        ]
    )


def write_norms(norms: DataFrame, path: str, label: str = "data") -> None:
    """Overwrite the norms file at `path`."""
    publish_lines(norms.select(concat_ws(",", "doc_id", "norm_sq")), path, label)


def read_norms(spark: SparkSession, path: str) -> DataFrame:
    """Load a norms file with `NORMS_SCHEMA`."""
    return spark.read.csv(
        resolve_published_path(spark, path), schema=NORMS_SCHEMA, mode="FAILFAST"
    )


def write_index_files(files: IndexFiles, weights_path: str, norms_path: str) -> None:
    """Overwrite the weights and norms files, tagging both with the same build label."""
    build_label = f"build-{uuid.uuid4().hex[:12]}"
    with alongside(
        files.norms.sparkSession,
        lambda: write_norms(files.norms, norms_path, build_label),
    ):
        write_weights(files.weights, weights_path, build_label)


def resolve_latest_build(
    spark: SparkSession, weights_path: str, norms_path: str
) -> tuple[str, str]:
    """Return the folders of the latest build that wrote both files, or the given paths if another tool wrote them.

    Raises `FileNotFoundError` if either is missing.
    """
    norms_path_by_label = {
        entry.label: entry.path for entry in Journal(spark, norms_path).history()
    }
    for entry in reversed(Journal(spark, weights_path).history()):
        if entry.label in norms_path_by_label:
            weights_path, norms_path = entry.path, norms_path_by_label[entry.label]
            break
    return resolve_existing_path(
        spark, weights_path, "weights file"
    ), resolve_existing_path(spark, norms_path, "norms file")


def read_index_files(
    spark: SparkSession, weights_path: str, norms_path: str
) -> IndexFiles:
    """Load the latest complete build, so that new weights are never paired with stale norms."""
    weights_folder, norms_folder = resolve_latest_build(spark, weights_path, norms_path)
    return IndexFiles(
        read_weights(spark, weights_folder), read_norms(spark, norms_folder)
    )


def write_postings(postings: DataFrame, path: str) -> None:
    """Overwrite the postings file at `path`, with one line per `(term, doc_ids)` row."""
    ids_csv = btrim(to_json("doc_ids"), lit("[]"))
    publish_lines(postings.select(concat_ws(",", _quote(col("term")), ids_csv)), path)


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """Load a postings file as `(term, doc_ids)`."""
    line = col("raw_line")
    # Ids never contain quotes, so a quoted term ends at the last quote on its line.
    after_last_quote = substring_index(line, '"', -1)
    quoted_term = left(line, length(line) - length(after_last_quote))
    term = when(line.startswith('"'), _unquote(quoted_term)).otherwise(
        substring_index(line, ",", 1)
    )
    doc_ids = split(split(after_last_quote, ",", 2)[1], ",").cast("array<bigint>")
    return read_lines(spark, path).select(term.alias("term"), doc_ids.alias("doc_ids"))
