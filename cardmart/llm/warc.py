"""Writing and reading WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.archive_files import (
    CorruptArchiveError,
    list_archives,
    open_archive,
    read_block,
    read_line,
    flat_map_archives,
)
from cardmart.operators.joins import lookup
from cardmart.operators.skew import SkewStrategy

# Maps `read_warc` output columns to the WARC header fields they are read from.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD_END = b"\r\n\r\n"
_END_OF_HTTP_HEAD = re.compile(rb"\n\r?\n")


def format_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head (including the blank line) and its payload."""
    blank_line = _END_OF_HTTP_HEAD.search(message)
    end = blank_line.end() if blank_line else len(message)
    return message[:end], message[end:]


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty headers and adding the block's length and digest."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in all_headers.items() if value
    )
    return b"".join(
        [b"WARC/1.1\r\n", header_lines.encode(), b"\r\n", block, _RECORD_END]
    )


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its block, validating the length and digest."""
    while version := read_line(stream):
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not start with its version")
        headers, name = {}, ""
        while line := read_line(stream).decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.strip()
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record declares no length")
        block = read_block(stream, int(headers["content-length"]))
        if stream.read(len(_RECORD_END)) != _RECORD_END or not _matches_digest(
            block, headers.get("warc-block-digest", "")
        ):
            raise CorruptArchiveError(
                f"record {headers.get('warc-record-id')} does not match its length or digest"
            )
        yield headers, block


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read the `.warc` and `.warc.gz` files in `directory`, one row per record.

    The columns are `file`, `record_id`, `record_type`, `target_uri`, `date`, `refers_to` and `payload_digest`,
    with nulls for missing headers, plus the block split into `http_head` (empty unless HTTP) and `payload`.
    A corrupt file raises an error.
    """
    fields = ", ".join(
        f"{name} string" for name in ("file", *_HEADER_COLUMNS, "http_head")
    )
    return flat_map_archives(
        list_archives(spark, directory, "*.{warc,warc.gz}"),
        _read_warc_rows,
        f"{fields}, payload binary",
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record that a revisit refers to, or null if there is none."""
    originals = records.filter("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop("original")
    resolved = lookup(
        revisits, originals, ["refers_to"], skew=SkewStrategy(revisits, "record_id")
    )
    return resolved.unionByName(
        records.filter(~is_revisit).drop("original"), allowMissingColumns=True
    )


def http_header(head: Column | str, name: str) -> Column:
    """Extract the value of an HTTP header, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(head, rf"(?im)^\Q{name}\E:[ \t]*(.*?)[ \t]*$", 1), F.lit("")
    )


def _read_warc_rows(path: str) -> Iterator[dict]:
    try:
        with open_archive(path) as stream:
            for headers, block in parse_warc(stream):
                is_http = headers.get("content-type", "").startswith("application/http")
                head, payload = split_http(block) if is_http else (b"", block)
                metadata = {
                    name: headers.get(header)
                    for name, header in _HEADER_COLUMNS.items()
                }
                yield {
                    "file": path,
                    **metadata,
                    "http_head": head.decode("latin-1"),
                    "payload": payload,
                }
    except CorruptArchiveError as error:
        raise CorruptArchiveError(f"{path}: {error}") from error


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Check the block against a hex or Base32 digest. Return True if it is absent or its algorithm is unsupported."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
