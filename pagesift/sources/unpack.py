"""Extract file contents stored in tables to actual files, for use with the file-based readers."""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pagesift.operators.partitioning import spread
from pagesift.sources.files import Folder
from pagesift.sources.lines import write_lines
from pagesift.sources.scratch import new_scratch_path


def write_line_files(lines_df: DataFrame) -> str:
    """Write `raw_line` to text files, partitioned by `file_name` if present, and return the output directory."""
    output_path = new_scratch_path(lines_df.sparkSession, "lines")
    write_lines(
        lines_df,
        output_path,
        *(column for column in lines_df.columns if column == "file_name"),
    )
    return output_path


def write_page_files(files_df: DataFrame) -> str:
    """Write each `body` to its `file_path` under a new directory, from the executors, and return that directory."""
    output_path = new_scratch_path(files_df.sparkSession, "tree")
    output_dir = Folder(files_df.sparkSession, output_path)
    output_dir.create()
    uri = output_dir.task_uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, root), created_dirs = fs.FileSystem.from_uri(uri), set()
        for batch in batches:
            target_paths = [
                f"{root}/{file_path}" for file_path in batch["file_path"].to_pylist()
            ]
            for parent_dir in set(map(posixpath.dirname, target_paths)) - created_dirs:
                file_system.create_dir(parent_dir)
                created_dirs.add(parent_dir)
            for target_path, content in zip(target_paths, batch["body"]):
                with file_system.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"written": [batch.num_rows]})

    contents_df = spread(files_df, "file_path").select(
        "file_path", col("body").cast("binary")
    )
    contents_df.mapInArrow(write_files, "written bigint").write.format("noop").mode(
        "append"
    ).save()
    return output_path
