"""File utilities for the warehouse that work on any file system Spark supports."""

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def zstd_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for warehouse Parquet files. Zstandard compresses IDs much better than the default codec."""
    return df.write.option("compression", "zstd")


class Files:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Names of a folder's direct children; none if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        ]

    def numbered_entries(self, folder: str) -> list[int]:
        return [int(name) for name in self.names_in(folder) if name.isdigit()]

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raise `FileExistsError` if `target` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)


class TemporaryFolder(Files):
    """A uniquely named temporary folder under `parent`. These are the only paths this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self._made = self._path(f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    @property
    def path(self) -> str:
        return self._made.toString()

    def discard(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
