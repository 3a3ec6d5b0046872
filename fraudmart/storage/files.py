"""File operations that DataFrames lack, built on the Hadoop FileSystem API to support any storage Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def children(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        return (
            [
                entry.getPath().getName()
                for entry in self._storage.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def signature(self) -> str:
        """Return a fingerprint for change detection: file count, total size and modification time."""
        if not self.exists():
            return "absent"
        summary = self._storage.getContentSummary(self._path)
        modified_at = self._storage.getFileStatus(self._path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed at {modified_at}"

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._storage.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        self._storage.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._storage.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._storage.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


class TemporaryFolder(StoragePath):
    """A folder created on construction and deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri())
        self.path = path
        self.make_folder()
        self._storage.deleteOnExit(self._path)

    def remove(self) -> None:
        self._storage.delete(self._path, True)
        self._storage.cancelDeleteOnExit(self._path)
