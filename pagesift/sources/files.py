"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import os
import uuid
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def task_uri(self) -> str:
        """Return a PyArrow-compatible URI, for tasks that open files directly."""
        return self.uri().replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self._fs.isDirectory(self._path)

    def is_missing(self) -> bool:
        """Return whether the path matches no file or folder, either literally or as a glob pattern."""
        return not (self._fs.exists(self._path) or self._fs.globStatus(self._path))

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's children."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def touch(self, name: str) -> None:
        """Create an empty file in the folder."""
        self._fs.create(self._path.suffix(f"/{name}"), False).close()

    def write(self, name: str, text: str) -> None:
        """Create a small UTF-8 file in the folder."""
        with closing(self._fs.create(self._path.suffix(f"/{name}"), False)) as stream:
            stream.write(text.encode())

    def read(self, name: str) -> bytes:
        """Read the contents of a small file in the folder."""
        if local_path := self._mounted_path():
            return Path(local_path, name).read_bytes()
        with closing(self._fs.open(self._path.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes())

    def walk(self, hidden: bool = True) -> Iterator[str]:
        """Recursively yield the full path of every file. With `hidden=False`, skip those Spark's readers ignore.

        Entries are fetched lazily, with one open listing per level.
        """
        local_path = self._mounted_path() if self.exists() else None
        list_entries, root = (
            (_list_mounted_entries, local_path)
            if local_path
            else (self._entries, self._path)
        )
        listings = [list_entries(root)]
        while listings:
            path, subfolder = next(listings[-1], (None, None))
            if path is None:
                listings.pop()
            elif hidden or not path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES):
                if subfolder is None:
                    yield path
                else:
                    listings.append(list_entries(subfolder))

    def _entries(self, folder: JavaObject) -> Iterator[tuple[str, JavaObject | None]]:
        """Yield each child's full path, plus its Hadoop `Path` if it is a folder. Remote listings are paginated."""
        listing = self._fs.listStatusIterator(folder)
        while listing.hasNext():
            status = listing.next()
            path = status.getPath()
            yield path.toString(), path if status.isDirectory() else None

    def _mounted_path(self) -> str | None:
        """Return the OS path if the folder is on the local file system, where Hadoop lists folders eagerly."""
        return (
            self._fs.makeQualified(self._path).toUri().getPath()
            if self._fs.getUri().getScheme() == "file"
            else None
        )

    def move_to(self, path: str) -> None:
        """Move the folder to `path` on the same file system."""
        if not self._fs.rename(self._path, self._hadoop_path(path)):
            raise OSError(f"Could not move {self.uri()} to {path}")

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()


def _list_mounted_entries(folder: str) -> Iterator[tuple[str, str | None]]:
    """List a local folder in the same format as `Folder._entries`, skipping `.crc` checksum files as Hadoop does."""
    with os.scandir(folder) as listing:
        for entry in listing:
            if entry.is_dir():
                yield f"file:{entry.path}", entry.path
            elif entry.is_file() and not (
                entry.name.startswith(".") and entry.name.endswith(".crc")
            ):
                yield f"file:{entry.path}", None


class TemporaryFolder(Folder):
    """A randomly named folder, created on construction and deleted on JVM exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/pagesift-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.create()
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder and all its contents."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def discard_child(self, name: str) -> None:
        """Delete the named subfolder and all its contents."""
        self._fs.delete(self._path.suffix(f"/{name}"), True)
