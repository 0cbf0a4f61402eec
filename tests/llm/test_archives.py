"""Tests for ARC and WARC parsing and conversion. All archives, valid or deliberately corrupt, are synthetic."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest

from cardmart.llm.arc import parse_arc
from cardmart.llm.arc_conversion import UNKNOWN_DATE, convert_arc_to_warc, to_capture
from cardmart.llm.archive_files import CorruptArchiveError
from cardmart.llm.cli import EXIT_CORRUPT_ARCHIVES, main
from cardmart.llm.warc import format_record, parse_warc, read_warc, with_originals

HTTP_HEADER = b"HTTP/1.0 200 OK\r\n\r\n"
ADVERSARIAL_PAYLOAD = (
    b"\r\n\r\nWARC/1.1\nhttp://fake.example/ 192.0.2.9 20010101000000 text/html 5\n"
    + bytes(range(256))
)


def make_arc_record(header_line, content):
    return header_line + b" %d\n" % len(content) + content + b"\n"


def make_page_record(name, date, payload, extra_fields=b"", head=HTTP_HEADER):
    return make_arc_record(
        b"http://example.com/%s 192.0.2.1 %s text/html%s" % (name, date, extra_fields),
        head + payload,
    )


ARC_V1_HEADER = make_arc_record(
    b"filedesc://a.arc 0.0.0.0 19960923142103 text/plain", b"1 0 test\nURL IP-address\n"
)
ARC_V2_HEADER = make_arc_record(
    b"filedesc://b.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 b.arc",
    b"2 0 test\nURL IP\n",
)
ARC_V2_EXTRA_FIELDS = b" 302 abc http://example.com/moved 99 b.arc"


def parse_captures(archive):
    return [to_capture("name", record) for record in parse_arc(io.BytesIO(archive))]


def test_parses_record_headers_using_preceding_version_block():
    record_with_spaces = make_arc_record(
        b"http://example.com/a b\xe9 192.0.2.1 199611041421 text/html; charset=x",
        HTTP_HEADER + ADVERSARIAL_PAYLOAD,
    )
    non_http_records = make_arc_record(
        b"dns:example.com - 19961304 text/dns", b"192.0.2.1"
    ) + make_arc_record(b"ftp://x - 19961104 no-type", b"")
    captures = parse_captures(
        ARC_V1_HEADER
        + record_with_spaces
        + non_http_records
        + ARC_V2_HEADER
        + make_page_record(b"c", b"19970102030405", b"", ARC_V2_EXTRA_FIELDS)
    )
    assert [
        (capture.fields["WARC-Type"], capture.fields["WARC-Date"])
        for capture in captures
    ] == [
        ("warcinfo", "1996-09-23T14:21:03Z"),
        ("response", "1996-11-04T14:21:00Z"),
        ("response", UNKNOWN_DATE),
        ("resource", "1996-11-04T00:00:00Z"),
        ("warcinfo", "1997-01-01T00:00:00Z"),
        ("response", "1997-01-02T03:04:05Z"),
    ]
    assert captures[1].fields["WARC-Target-URI"] == "http://example.com/a%20b%E9"
    assert (
        captures[1].fields["WARC-Payload-Digest"]
        == "sha256:" + hashlib.sha256(ADVERSARIAL_PAYLOAD).hexdigest()
    )
    assert captures[5].fields["ARC-Location"] == "http://example.com/moved"
    assert len({capture.fields["WARC-Record-ID"] for capture in captures}) == 6


@pytest.mark.parametrize(
    "archive",
    [
        make_page_record(b"no-version", b"19970101", b""),
        ARC_V1_HEADER.replace(b"1 0", b"3 0"),
        ARC_V2_HEADER + make_page_record(b"fields-of-version-1", b"19970101", b""),
        ARC_V1_HEADER + make_page_record(b"cut", b"19970101", b"payload")[:-4],
        ARC_V1_HEADER
        + make_page_record(b"longer-than-declared", b"19970101", b"payload")[:-1]
        + b"more\n",
    ],
)
def test_rejects_corrupt_arc(archive):
    with pytest.raises(CorruptArchiveError):
        parse_captures(archive)


def test_warc_round_trip_detects_corrupt_byte():
    record_bytes = format_record({"WARC-Type": "resource"}, ADVERSARIAL_PAYLOAD)
    assert [block for _, block in parse_warc(io.BytesIO(record_bytes * 2))] == [
        ADVERSARIAL_PAYLOAD
    ] * 2
    with pytest.raises(CorruptArchiveError):
        list(parse_warc(io.BytesIO(record_bytes.replace(b"fake", b"fame"))))


def test_conversion_deduplicates_payloads_across_archives(spark, tmp_path):
    source_dir = tmp_path / "old archives"
    large_payload = b"long " * 1_000_000
    (source_dir / "more").mkdir(parents=True)
    boundary_records = (
        make_page_record(b"short", b"19990101", b"s" * 99) * 2
        + make_page_record(b"exact", b"19990101", b"e" * 100) * 2
    )
    (source_dir / "a.arc").write_bytes(
        ARC_V1_HEADER
        + make_page_record(b"late", b"19990101", ADVERSARIAL_PAYLOAD)
        + boundary_records
    )
    v2_records = [
        ARC_V2_HEADER,
        make_page_record(
            b"early", b"19980101", ADVERSARIAL_PAYLOAD, ARC_V2_EXTRA_FIELDS
        ),
        make_page_record(b"large", b"19980101", large_payload, ARC_V2_EXTRA_FIELDS),
    ]
    (source_dir / "more" / "a.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    (source_dir / "cut.arc.gz").write_bytes(
        gzip.compress(ARC_V1_HEADER)
        + gzip.compress(make_page_record(b"x", b"19990101", ADVERSARIAL_PAYLOAD))[:99]
    )

    manifest = (
        convert_arc_to_warc(spark, str(source_dir), str(tmp_path / "new"))
        .orderBy("arc_file")
        .collect()
    )
    assert [(row.records, row.revisits, bool(row.damage)) for row in manifest] == [
        (6, 2, 0),
        (1, 0, 1),
        (3, 0, 0),
    ]
    records_df = with_originals(
        read_warc(spark, str(tmp_path / "new")), "payload"
    ).filter("target_uri IS NOT NULL")
    actual = [
        (Path(row.target_uri).name, row.record_type, (row.original or row).payload)
        for row in records_df.collect()
    ]
    assert sorted(actual) == [
        ("early", "response", ADVERSARIAL_PAYLOAD),
        ("exact", "response", b"e" * 100),
        ("exact", "revisit", b"e" * 100),
        ("large", "response", large_payload),
        ("late", "revisit", ADVERSARIAL_PAYLOAD),
        *[("short", "response", b"s" * 99)] * 2,
    ]

    convert_arc_to_warc(spark, str(source_dir), str(tmp_path / "again"))
    first_output, rerun_output = (
        {file.name: file.read_bytes() for file in (tmp_path / run).iterdir()}
        for run in ("new", "again")
    )
    assert first_output == rerun_output
    with pytest.raises(FileExistsError):
        convert_arc_to_warc(spark, str(source_dir), str(tmp_path / "new"))


def test_sequence_number_takes_precedence_over_date(spark, tmp_path):
    headers_by_date = {
        b"19970101": HTTP_HEADER,
        b"19980101": b"HTTP/1.0\nseq: 10\n\n",
        b"19990101": b"HTTP/1.0\r\nSeq:9\r\n\r\n",
    }
    pages = (
        make_page_record(b"same", date, ADVERSARIAL_PAYLOAD, head=header)
        for date, header in headers_by_date.items()
    )
    (tmp_path / "a.arc").write_bytes(ARC_V1_HEADER + b"".join(pages))
    convert_arc_to_warc(
        spark, str(tmp_path), str(tmp_path / "new"), sequence_header="Seq"
    )
    responses = (
        read_warc(spark, str(tmp_path / "new"))
        .filter("record_type = 'response'")
        .collect()
    )
    assert [row.date[:4] for row in responses] == ["1999"]


def test_empty_directory_produces_no_records(spark, tmp_path):
    assert convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "new")).isEmpty()
    assert read_warc(spark, str(tmp_path / "new")).isEmpty()


def test_cli_converts_valid_records_and_reports_corrupt_files(spark, tmp_path, capsys):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "cut.arc").write_bytes(
        ARC_V1_HEADER + make_page_record(b"a", b"19970102030405", b"sound") + b"cut off"
    )
    assert (
        main(["convert_archives", str(tmp_path / "arc"), str(tmp_path / "warc")])
        == EXIT_CORRUPT_ARCHIVES
    )
    assert (
        "cut.arc" in capsys.readouterr().out
        and read_warc(spark, str(tmp_path / "warc")).count() == 2
    )
