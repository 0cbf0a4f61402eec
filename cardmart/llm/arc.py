"""Parser for ARC, the web archive format that preceded WARC (Burner and Kahle, 1996).

Each record consists of a header line, content of the declared length, and a line feed. A file starts with
a record for a `filedesc:` URL, whose content specifies the version and therefore the header fields.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from cardmart.llm.archive_files import CorruptArchiveError, read_block, read_line

# Header fields for each version. Crawlers left unescaped spaces in URLs and content types.
_COMMON_FIELDS_PATTERN = rb"(?P<url>.+?) (?P<ip_address>[0-9A-Fa-f.:-]+) (?P<date>\d{8,17}) (?P<content_type>.*)"
_V2_FIELDS_PATTERN = rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<filename>\S+)"
_LENGTH_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    b"1": re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN),
    b"2": re.compile(_COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN),
}


class ArcRecord(NamedTuple):
    offset: int
    """Byte offset of the header line in the decompressed file."""
    fields: dict[str, bytes]
    content: bytes
    describes_file: bool


def parse_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of an ARC version 1 or 2 file, or of several concatenated files.

    Record boundaries depend only on declared lengths, so content may look like a header line. Raises
    `CorruptArchiveError` at the first malformed record, after yielding the valid records before it.
    """
    header_pattern = None
    length_pattern = re.compile(_LENGTH_PATTERN)
    position = 0
    while line := read_line(stream):
        offset, position = position, position + len(line)
        if line.isspace():
            continue
        if not (length_match := length_pattern.search(line)):
            raise CorruptArchiveError(f"the line at byte {offset} declares no length")
        content = read_block(stream, int(length_match["length"]))
        position += len(content)

        is_version_block = line.startswith(b"filedesc:") and content[:1].isdigit()
        if is_version_block:
            header_pattern = _HEADER_PATTERNS.get(content.split(maxsplit=1)[0])
        else:
            # Version blocks skip this check: writers disagree on whether their length includes the last line feed.
            terminator = read_line(stream)
            position += len(terminator)
            if terminator.strip():
                raise CorruptArchiveError(
                    f"the record at byte {offset} does not end where it declares"
                )
        if not header_pattern:
            raise CorruptArchiveError(
                f"no version block for ARC 1 or 2 precedes byte {position}"
            )
        if not (header_match := header_pattern.fullmatch(line)):
            raise CorruptArchiveError(
                f"the line at byte {offset} lacks the fields of its version"
            )
        yield ArcRecord(offset, header_match.groupdict(), content, is_version_block)
