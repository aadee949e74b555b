"""Lightweight file operations using the Hadoop FileSystem that Spark resolves for a path."""

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(path)
        self.uri: str = self._root.toString().rstrip("/")

    @property
    def depth(self) -> int:
        """The number of path components from the file system root to this folder."""
        return self._root.depth()

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry in this folder."""
        return f"{self.uri}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._inside(name))

    def make(self, name: str) -> str:
        """Create a subfolder if it does not exist, and return its path."""
        self._files.mkdirs(self._inside(name))
        return self.path(name)

    def make_and_measure(self, name: str) -> int:
        """Create a subfolder if it does not exist, and return the total size of its files in bytes."""
        self.make(name)
        return self._files.getContentSummary(self._inside(name)).getLength()

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names of a subfolder's immediate children."""
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._inside(name))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._inside(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        target_path = self._inside(name)
        temp_path = self._path_class(target_path.getParent(), f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path(name)} was written by another job")

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on subfolders that the caller created."""
        self._files.delete(self._inside(name), True)

    def _inside(self, name: str) -> JavaObject:
        return self._path_class(self.path(name))
