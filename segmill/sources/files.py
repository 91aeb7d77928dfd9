"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A path on shared storage that all executors can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def children(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def touch(self) -> None:
        self._files.create(self._path, True).close()

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        with closing(self._files.create(temp_path, True)) as stream:
            stream.write(text.encode())
        self._files.rename(temp_path, self._path)


class TemporaryFolder(SharedPath):
    """A temporary directory under ``parent``, deleted by ``remove`` or when the session that created it ends."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/segmill-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_part(self, *path_parts: str) -> None:
        """Delete the subdirectory at ``path_parts``, each of which must be a plain directory name."""
        if not path_parts or any(
            part in ("", ".", "..") or "/" in part for part in path_parts
        ):
            raise ValueError(f"{path_parts} does not name a part of this folder")
        self._files.delete(self._path.suffix("/" + "/".join(path_parts)), True)
