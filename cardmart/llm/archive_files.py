"""Streaming archive I/O for Spark tasks, so memory use depends on record size rather than file size."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_GZIP_MAGIC = b"\x1f\x8b"
_MAX_LINE_BYTES = 1 << 24
_BUFFER_BYTES, _BATCH_BYTES = 1 << 20, 4 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed. Unlike an I/O error, this is not retryable."""


def list_archives(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the `path` of each file under `folder` matching `pattern`, partitioned by file size."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select("path")


def flat_map_archives(
    files_df: DataFrame, read_rows: Callable[[str], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Apply `read_rows` to each path, passing the rows to Spark in batches of a few megabytes."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in read_rows(path)
        ):
            rows.append(row)
            buffered_bytes += sum(
                len(value) if isinstance(value, str | bytes) else 8
                for value in row.values()
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files_df.mapInArrow(read_partition, schema_ddl)


@contextmanager
def open_archive(location: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    filesystem, path = _resolve_filesystem(location)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as stream:
        try:
            yield (
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2).startswith(_GZIP_MAGIC)
                else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"broken compression: {error}") from error


def write_archive(
    location: str, records: Iterable[bytes], compression_level: int
) -> None:
    """Write each record as a separate gzip member, as archive tools expect.

    Output goes to a temporary file that is renamed on completion. A failed task leaves only a hidden file
    that readers ignore, and a task that runs twice writes identical bytes.
    """
    filesystem, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in records:
            stream.write(
                zlib.compress(record, compression_level, wbits=zlib.MAX_WBITS + 16)
            )
    filesystem.move(temp_path, path)


def read_line(stream: BinaryIO) -> bytes:
    """Read the next line, including its line feed. Returns empty bytes at EOF."""
    line = stream.readline(_MAX_LINE_BYTES)
    if line and not line.endswith(b"\n"):
        raise CorruptArchiveError("a header line does not end")
    return line


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes, in chunks so that a corrupt length cannot trigger a huge allocation."""
    chunks, remaining = [], length
    while remaining:
        chunks.append(stream.read(min(remaining, _BUFFER_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError(
                f"a record declares {length} bytes, but only {length - remaining} follow"
            )
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, authority, path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", location
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path
