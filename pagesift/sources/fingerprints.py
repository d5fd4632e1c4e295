"""Detect file changes from listing metadata, without reading file contents."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64


class FileChanges(NamedTuple):
    """The ids of the files that differ between two fingerprints."""

    added: set[int]
    rewritten: set[int]
    removed: set[int]

    def __bool__(self) -> bool:
        return any(self)

    def __str__(self) -> str:
        return "files " + ", ".join(
            f"{change_type}: {len(file_ids)}"
            for change_type, file_ids in self._asdict().items()
        )


class Fingerprint(dict[int, int]):
    """A mapping from file id to a hash of the file's size and modification time."""

    @classmethod
    def of(cls, listing: DataFrame) -> "Fingerprint":
        """Collect the result of `list_files` to the driver: two numbers per file that Spark has already listed."""
        return cls(
            listing.coalesce(
                listing.sparkSession.sparkContext.defaultParallelism
            ).collect()
        )

    def changes_since(self, previous: "Fingerprint") -> FileChanges:
        """Return the files added, rewritten or removed since `previous`."""
        rewritten = {
            file
            for file in self.keys() & previous.keys()
            if self[file] != previous[file]
        }
        return FileChanges(
            self.keys() - previous.keys(), rewritten, previous.keys() - self.keys()
        )


def file_id(file_path: str = "_metadata.file_path") -> Column:
    """Hash a row's source file path into an id. Filtering on it lets Spark skip other files."""
    return xxhash64(file_path).alias("file_id")


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return a `(file_id, version)` snapshot of the files currently visible to Spark's readers under `paths`."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.select(
        file_id(), xxhash64("_metadata.file_size", "_metadata.file_modification_time")
    )
