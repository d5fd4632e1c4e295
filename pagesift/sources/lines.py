"""Read and write text files as `(file_name, raw_line)` DataFrames."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    monotonically_increasing_id,
    when,
)

from pagesift.sources.journal import resolve_published_path

_BYTE_ORDER_MARK = "\ufeff"
# `monotonically_increasing_id` reserves this many IDs for each partition.
_IDS_PER_PARTITION = 1 << 33


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with the path of its source file."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("raw_line")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory recursively. Each file's leading byte order mark (BOM) is stripped."""
    return with_source_file(
        spark.read.text(resolve_published_path(spark, path), recursiveFileLookup=True)
    )


def write_lines(lines: DataFrame, folder: str, *grouped_by: str) -> None:
    """Write `raw_line` to text files in a new directory, so that every line round-trips through `read_lines`.

    Lines that start with U+FEFF go to separate files, which begin with an extra BOM for the reader to strip.
    """
    starts_with_bom = col("raw_line").startswith(_BYTE_ORDER_MARK)
    observation = Observation()
    non_bom_df = lines.observe(
        observation, count_if(starts_with_bom).alias("marked")
    ).filter(~starts_with_bom)
    non_bom_df.select(*grouped_by, "raw_line").write.partitionBy(*grouped_by).text(
        folder
    )
    if observation.get["marked"]:
        bom_prefix = when(
            monotonically_increasing_id() % _IDS_PER_PARTITION == 0, _BYTE_ORDER_MARK
        )
        escaped_df = lines.filter(starts_with_bom).select(
            concat_ws("", bom_prefix, "raw_line")
        )
        escaped_df.write.option("maxRecordsPerFile", 0).text(f"{folder}/marked")
