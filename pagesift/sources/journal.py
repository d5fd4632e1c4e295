"""Atomic writes to output directories.

Each write goes to a new directory under the output path and is visible only once its commit marker exists:

    <path>/0000002.full.<label>.<attempt>/...      data files
    <path>/_commits/0000002.full.<label>.<attempt> commit marker

A `full` entry supersedes all earlier entries, and a `delta` entry appends to them. A job that fails
midway leaves no marker, so readers keep seeing the previous state. Nothing is overwritten or deleted.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagesift.sources.files import Folder
from pagesift.sources.scratch import store

FULL = "full"
DELTA = "delta"
# Compact after this many deltas, provided their total size reaches `_COMPACTION_RATIO` of the preceding full entry.
FOLD_AFTER_DELTAS = 32
_COMPACTION_RATIO = 0.1
_COMMITS_DIR = "_commits"
_ENTRY_NAME_PATTERN = re.compile(rf"(\d+)\.({FULL}|{DELTA})\.([\w-]+)\.\w+")


class JournalEntry(NamedTuple):
    """A single committed write."""

    sequence: int
    kind: str
    label: str
    path: str


class Journal:
    """Commit log for one output path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = Folder(spark, f"{self.path}/{_COMMITS_DIR}")
        self._schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        """Return whether a write was ever started at this path."""
        return self._commits.exists()

    def history(self) -> list[JournalEntry]:
        """Return all committed entries, oldest first."""
        return [
            self._entry(name)
            for name in self._commits.names()
            if _ENTRY_NAME_PATTERN.fullmatch(name)
        ]

    def current(self) -> list[JournalEntry]:
        """Return the entries of the current snapshot: the latest full entry and all later deltas."""
        history = self.history()
        if not history:
            raise FileNotFoundError(f"Nothing has been committed under {self.path}")
        start = max(
            (i for i, entry in enumerate(history) if entry.kind == FULL), default=0
        )
        return history[start:]

    def has(self, label: str) -> bool:
        """Return whether a write with this label was committed, so that a retried batch can be skipped."""
        return any(entry.label == label for entry in self.history())

    def needs_folding(self) -> bool:
        """Return whether compaction into a new full entry is due. The thresholds keep write amplification bounded."""
        if len(self.history()) <= FOLD_AFTER_DELTAS:
            return False
        base, *deltas = self.current()
        if not deltas or len(deltas) % FOLD_AFTER_DELTAS:
            return False
        base_bytes, *delta_bytes = (
            Folder(self.spark, entry.path).size() for entry in (base, *deltas)
        )
        return sum(delta_bytes) >= _COMPACTION_RATIO * base_bytes

    def obsolete(self) -> list[str]:
        """Return the directories of superseded and aborted writes, which the owner of the path may delete."""
        current = self.current()
        attempts = (
            self._entry(name)
            for name in Folder(self.spark, self.path).names()
            if _ENTRY_NAME_PATTERN.fullmatch(name)
        )
        return [
            entry.path
            for entry in attempts
            if entry.sequence <= current[-1].sequence and entry not in current
        ]

    @contextmanager
    def entry(self, kind: str = FULL, label: str = "data") -> Iterator[str]:
        """Yield a new path to write to, and commit it if the block exits without an exception."""
        if not label.replace("-", "").isalnum():
            raise ValueError(
                f"A label may hold only letters, digits and hyphens: {label!r}"
            )
        self._commits.create()
        sequence = max((entry.sequence for entry in self.history()), default=0) + 1
        name = f"{sequence:07d}.{kind}.{label}.{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/{name}"
        self._commits.touch(name)

    def commit(
        self, tables: Mapping[str, DataFrame], kind: str = FULL, label: str = "data"
    ) -> None:
        """Write multiple Parquet tables atomically as one entry."""
        with self.entry(kind, label) as path:
            for name, df in tables.items():
                df.write.parquet(f"{path}/{name}")
        self._schemas.update({name: df.schema for name, df in tables.items()})

    def read(
        self, table_name: str, entries: list[JournalEntry] | None = None
    ) -> DataFrame:
        """Read a table from the given entries, defaulting to the current snapshot."""
        paths = [f"{entry.path}/{table_name}" for entry in entries or self.current()]
        if table_name not in self._schemas:
            self._schemas[table_name] = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self._schemas[table_name]).parquet(*paths)

    def _entry(self, name: str) -> JournalEntry:
        sequence, kind, label = _ENTRY_NAME_PATTERN.fullmatch(name).groups()
        return JournalEntry(int(sequence), kind, label, f"{self.path}/{name}")


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed entry, or `path` itself if another tool wrote it."""
    journal = Journal(spark, path)
    return journal.current()[-1].path if journal.exists() else path


def resolve_existing_path(spark: SparkSession, path: str, description: str) -> str:
    """Resolve an input's published path. Raises `FileNotFoundError`, mentioning `description`, if it is missing."""
    published_path = resolve_published_path(spark, path)
    if Folder(spark, published_path).is_missing():
        raise FileNotFoundError(f"There is no {description} at {published_path}")
    return published_path


def publish_table(df: DataFrame, path: str, label: str = "data") -> DataFrame:
    """Atomically replace the Parquet table at `path` and return a DataFrame backed by the new files."""
    with Journal(df.sparkSession, path).entry(label=label) as entry_path:
        return store(df, entry_path)


def read_published_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table most recently published at `path`."""
    return spark.read.parquet(resolve_published_path(spark, path))


def publish_lines(lines_df: DataFrame, path: str, label: str = "data") -> None:
    """Atomically replace the UTF-8 text files at `path` with a DataFrame that has a single string column."""
    with Journal(lines_df.sparkSession, path).entry(label=label) as entry_path:
        lines_df.write.text(entry_path)
