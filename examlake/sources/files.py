"""Directory operations via the Hadoop FileSystem API, supporting any URI that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    def full_uri(self) -> str:
        """Return the fully qualified URI, matching the prefix of the paths that Spark reports."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob pattern, has any matches."""
        return bool(self._fs.globStatus(self._path))

    def is_local(self) -> bool:
        """Return whether the path is on the local file system rather than distributed storage."""
        return self._fs.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        """Return whether the path is a file. The path must exist."""
        return self._fs.getFileStatus(self._path).isFile()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """List the sorted names of non-hidden entries; empty if the directory does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        if not statuses:
            return []
        # A long-running stream's directory can hold many entries, so fetch them from the JVM as a
        # single "{a,b,...}" string.
        paths = _get_jvm_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = _get_jvm_class(
            self.spark, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        _, *names = f",{listing[1:-1]}".split(
            f",{str(paths[0].getParent()).rstrip('/')}/"
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()


class TemporaryFolder(Folder):
    """A directory with a unique random name. The library never deletes any other kind."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{uuid.uuid4().hex}")

    def publish_as(self, target: Folder) -> None:
        """Publish the contents with a single rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target.uri} was written by another job")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file to the directory and return its URI."""
        stream = self._fs.create(self._path.suffix(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.uri}/{name}"

    def date_files(self, file_names: Iterable[str]) -> bool:
        """Set increasing modification times in the given order; return False if unsupported."""
        for index, name in enumerate(file_names, start=1):
            path = self._path.suffix(f"/{name}")
            mtime_ms = index * 1000
            self._fs.setTimes(path, mtime_ms, -1)
            if self._fs.getFileStatus(path).getModificationTime() != mtime_ms:
                return False
        return True

    def discard(self) -> None:
        """Delete the directory recursively, if it exists."""
        self._fs.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.create()
        self._fs.deleteOnExit(self._path)
