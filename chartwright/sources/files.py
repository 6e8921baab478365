"""File utilities for any file system the session is configured for (HDFS, S3, local)."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the names of the folder's children, or an empty list if it does not exist."""
        children = self._fs.listStatus(self._path) if self.exists() else []
        return [child.getPath().getName() for child in children]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. Fails if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri())

    def create_folder(self) -> None:
        """Create the folder. Fails if it already exists, to avoid overwriting its contents."""
        if self.exists() or not self._fs.mkdirs(self._path):
            raise FileExistsError(self.uri())
        self._made_here = True

    def remove_own_folder(self) -> None:
        """Delete the folder recursively. Fails unless this instance created it."""
        if not self._made_here:
            raise PermissionError(self.uri())
        self._fs.delete(self._path, True)

    def create_temporary_folder(self) -> None:
        """Create the folder and mark it for deletion on JVM exit. No-op if it already exists."""
        if not self.exists() and self._fs.mkdirs(self._path):
            self._fs.deleteOnExit(self._path)

    @contextmanager
    def short_lived_folder(self) -> Iterator[None]:
        """Create the folder and delete it when the context exits. Fails if it already exists."""
        self.create_folder()
        try:
            yield
        finally:
            self.remove_own_folder()
