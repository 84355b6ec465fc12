"""Directory listing and small text file I/O on Hadoop file systems, which PySpark has no API for."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def uri_to_literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape its glob characters."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


class Folder:
    """A directory on any Hadoop file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def depth(self) -> int:
        """Return the number of components in this directory's fully qualified path."""
        return self._filesystem.makeQualified(self._path).depth()

    def has(self, name: str) -> bool:
        return self._filesystem.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        return self._filesystem.isFile(self._child(name))

    def names(self) -> list[str]:
        """List the names of direct children, excluding those that Spark treats as hidden."""
        if not self._filesystem.exists(self._path):
            return []
        entries = [
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        ]
        return [name for name in entries if not name.startswith(("_", "."))]

    def read_text(self, name: str) -> str:
        stream = self._filesystem.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._filesystem.rename(temp_path, self._child(name)):
            raise FileExistsError(f"Another writer has created {self._child(name)}")

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        target = self._child(new_name)
        self._filesystem.mkdirs(target.getParent())
        if self.has(new_name) or not self._filesystem.rename(self._child(name), target):
            raise FileExistsError(f"Cannot move {self._child(name)} to {target}")

    def _child(self, name: str):
        return self._path_type(self._path, name)
