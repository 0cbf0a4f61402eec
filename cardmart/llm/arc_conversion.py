"""Convert a collection of legacy ARC files to WARC, deduplicating payloads.

Payloads are never shuffled. The first pass extracts digests, which Spark uses to find records with duplicate
payloads. The second pass rewrites each file and needs only the short list of that file's duplicates.
"""

import re
from collections import Counter
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote_from_bytes
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.arc import ArcRecord, parse_arc
from cardmart.llm.archive_files import (
    CorruptArchiveError,
    list_archives,
    open_archive,
    flat_map_archives,
    write_archive,
)
from cardmart.llm.warc import format_record, http_header, format_digest, split_http
from cardmart.operators.joins import lookup
from cardmart.operators.skew import SkewStrategy
from cardmart.storage.files import Files
from cardmart.storage.scratch import materialize

MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 2
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps ARC version 2 fields with no standard WARC equivalent to the extension fields that preserve them.
_ARC_TO_WARC_FIELDS = {
    "status": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}
_RESPONSE_SCHEMA = "path string, record_id string, target_uri string, date string, digest string, size bigint, http_head string"
_MANIFEST_SCHEMA = (
    "arc_file string, warc_file string, records bigint, revisits bigint, damage string"
)


class Capture(NamedTuple):
    """The WARC representation of an ARC record."""

    fields: dict[str, str | None]
    http_head: bytes
    payload: bytes


def convert_arc_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    sequence_header: str | None = None,
    compression_level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write a `.warc.gz` to the new `warc_folder` for every `.arc` and `.arc.gz` under `arc_folder`, recursively.

    When HTTP responses share a payload of at least `min_revisit_bytes`, the first remains a response and the
    rest become revisit records that refer to it. Responses are ordered by the integer in the HTTP header
    `sequence_header`, if specified and present, then by date, then by record id. Every record is converted,
    including duplicates. Ids are derived from the file's relative path and the record's offset and content,
    so reruns produce byte-identical output.

    Returns one row per file: `arc_file`, `warc_file`, the `records` and `revisits` counts, and `damage`.
    `damage` is null unless the file is corrupt, in which case the records before the error are converted.
    """
    source = Files(spark, arc_folder).absolute(arc_folder)
    target_fs = Files(spark, warc_folder)
    if target_fs.names_in(warc_folder):
        raise FileExistsError(f"{warc_folder} is not empty")
    files_df = list_archives(spark, arc_folder, "*.{arc,arc.gz}")
    sequence = (
        http_header("http_head", sequence_header) if sequence_header else F.lit(None)
    )
    responses_df = flat_map_archives(
        files_df, partial(_list_responses, source), _RESPONSE_SCHEMA
    )
    revisits_df = _find_revisits(
        responses_df.filter(F.col("size") >= min_revisit_bytes),
        sequence.try_cast("bigint"),
    )

    target_fs.make_folder(warc_folder)
    convert_file = partial(
        _convert_file, source, target_fs.absolute(warc_folder), compression_level
    )
    # Rows are tiny but each file is expensive, so fix the partition count to prevent coalescing by size.
    num_partitions = max(files_df.count(), 1)
    by_file = [
        df.repartition(num_partitions, "path").groupBy("path")
        for df in (files_df, revisits_df)
    ]
    return materialize(
        by_file[0].cogroup(by_file[1]).applyInArrow(convert_file, _MANIFEST_SCHEMA)
    )


def to_capture(file_name: str, record: ArcRecord) -> Capture:
    """Convert an ARC record to a `Capture`, deriving its WARC type, id, timestamp and digest.

    The version block becomes `warcinfo`, HTTP and DNS responses `response`, and anything else `resource`.
    A date may omit the time. An invalid date is replaced with `UNKNOWN_DATE` and preserved in `ARC-Date`.
    """
    header = {
        name: _encode_header_value(value)
        for name, value in record.fields.items()
        if value not in (b"-", b"0.0.0.0")
    }
    uri = header.get("url", "-").replace(" ", "%20")
    date = _parse_timestamp(header["date"])
    head, payload = b"", record.content
    if record.describes_file:
        warc_type = "warcinfo"
        content_type = "application/warc-fields"
        payload = _build_warcinfo(uri, record.content)
    elif record.content.startswith(b"HTTP/"):
        warc_type, content_type, (head, payload) = (
            "response",
            "application/http; msgtype=response",
            split_http(payload),
        )
    else:
        warc_type = "response" if uri.startswith("dns:") else "resource"
        content_type = (
            header["content_type"]
            if "/" in header.get("content_type", "")
            else "application/octet-stream"
        )

    digest = format_digest(payload)
    record_id = uuid5(
        NAMESPACE_URL, f"{file_name} {record.offset} {uri} {header['date']} {digest}"
    )
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date or UNKNOWN_DATE,
        "Content-Type": content_type,
        "ARC-Date": None if date else header["date"],
    }
    if not record.describes_file:
        fields |= {
            "WARC-Target-URI": uri,
            "WARC-IP-Address": header.get("ip_address"),
            "WARC-Payload-Digest": digest,
        }
        fields |= {
            extension: header.get(name)
            for name, extension in _ARC_TO_WARC_FIELDS.items()
        }
    return Capture(fields, head, payload)


def _encode_header_value(value: bytes) -> str:
    """Convert bytes of unknown encoding to an ASCII header value, percent-encoding non-printable bytes."""
    if value.isascii() and (text := value.decode()).isprintable():
        return text
    return quote_from_bytes(value, punctuation + " ")


def _parse_timestamp(digits: str) -> str | None:
    try:
        return (
            datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}").isoformat() + "Z"
        )
    except ValueError:
        return None


def _build_warcinfo(uri: str, version_block: bytes) -> bytes:
    version = _encode_header_value(version_block.splitlines()[0])
    return f"format: WARC File Format 1.1\r\nconverted-from: {uri}\r\narc-version: {version}\r\n".encode()


def _read_captures(source: str, path: str, errors: list[str]) -> Iterator[Capture]:
    """Yield a file's valid records. On corruption, stop and append the error message to `errors`."""
    try:
        with open_archive(path) as stream:
            yield from map(
                partial(to_capture, path.removeprefix(source)), parse_arc(stream)
            )
    except CorruptArchiveError as error:
        errors.append(str(error))


def _list_responses(source: str, path: str) -> Iterator[dict]:
    for fields, head, payload in _read_captures(source, path, []):
        if head:
            yield {
                "path": path,
                "record_id": fields["WARC-Record-ID"],
                "target_uri": fields["WARC-Target-URI"],
                "date": fields["WARC-Date"],
                "digest": fields["WARC-Payload-Digest"],
                "size": len(payload),
                "http_head": head.decode("latin-1"),
            }


def _find_revisits(responses_df: DataFrame, sequence: Column) -> DataFrame:
    """Return the `path`, `record_id` and `original` (first occurrence) of each response with a duplicate payload."""
    sequence_sort_keys = sequence.isNull().alias("unnumbered"), sequence.alias("number")
    precedence = F.struct(*sequence_sort_keys, "date", "record_id", "target_uri")
    digests_df = materialize(
        responses_df.select(
            "path", "record_id", "digest", precedence.alias("precedence")
        )
    )
    duplicate_digests_df = (
        digests_df.groupBy("digest")
        .agg(F.min("precedence").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        lookup(
            digests_df,
            duplicate_digests_df,
            ["digest"],
            "inner",
            skew=SkewStrategy(digests_df, "record_id"),
        )
        .filter("record_id <> original.record_id")
        .select("path", "record_id", "original")
    )


def _convert_file(
    source: str, warc_folder: str, level: int, file: pa.Table, revisits: pa.Table
) -> pa.Table:
    path = file["path"][0].as_py()
    stem = re.sub(r"^[._]+|\.arc(\.gz)?$", "", path.rpartition("/")[2])
    # Append a hash of the relative path, since files in different folders may share a name.
    warc_name = (
        f"{stem}-{uuid5(NAMESPACE_URL, path.removeprefix(source)).hex[-16:]}.warc.gz"
    )
    originals = dict(
        zip(revisits["record_id"].to_pylist(), revisits["original"].to_pylist())
    )
    record_counts, errors = Counter(), []

    def generate_records() -> Iterator[bytes]:
        warcinfo_id = None
        for fields, head, payload in _read_captures(source, path, errors):
            if fields["WARC-Type"] == "warcinfo":
                fields["WARC-Filename"], warcinfo_id = (
                    warc_name,
                    fields["WARC-Record-ID"],
                )
            else:
                fields["WARC-Warcinfo-ID"] = warcinfo_id
            if original := originals.get(fields["WARC-Record-ID"]):
                payload = b""
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": original["record_id"],
                    "WARC-Refers-To-Target-URI": original["target_uri"],
                    "WARC-Refers-To-Date": original["date"],
                    "WARC-Truncated": "length",
                }
            record_counts[fields["WARC-Type"]] += 1
            yield format_record(fields, head + payload)

    write_archive(f"{warc_folder}/{warc_name}", generate_records(), level)
    return pa.table(
        {
            "arc_file": [path],
            "warc_file": [f"{warc_folder}/{warc_name}"],
            "records": [record_counts.total()],
            "revisits": [record_counts["revisit"]],
            "damage": pa.array(errors or [None], pa.string()),
        }
    )
