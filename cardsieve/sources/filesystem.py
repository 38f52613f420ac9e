"""File and directory operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

from collections.abc import Iterable, Sequence
from contextlib import closing
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority, for use by other processes."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._listing())

    def child_count(self) -> int:
        """Return the number of directory entries. Much cheaper than fetching their names with ``children``."""
        return len(self._listing())

    def holds_any(self, uris: Iterable[str]) -> bool:
        """Return whether any of the URIs is at or under this path."""
        prefix = _normalize_uri(self.uri)
        return any(_normalize_uri(uri).startswith(prefix) for uri in uris)

    def create_file(self, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content)

    def read_file(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes()

    def _listing(self) -> Sequence:
        return self._files.listStatus(self._path) if self.exists() else []


class OwnedFolder(SharedPath):
    """A new directory created by this process. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._path)
        self.path = path

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_child(self, name: str) -> None:
        self._files.delete(self._path.suffix(f"/{name}"), True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def to_glob_escaped_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that readers treat it as a literal path."""
    return "".join("\\" + char if char in "\\*?[]{}" else char for char in unquote(uri))


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}/"
