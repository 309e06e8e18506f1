"""Read versions 1 and 2 of ARC, the web archive format that preceded WARC.

Each record is a header line ending in the content length, followed by that many bytes. The first
record is the file description, whose content declares the version used by all other header lines.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.archive_files import (
    CORRUPTION_ERRORS,
    parse_archives,
    read_exactly,
    sha1_base32,
    split_http,
)

# Old crawlers left spaces in URLs and media types, so the pattern anchors on the date field.
_HEADER_PREFIX_PATTERN = (
    r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{12}(?:\d\d)?)\d{0,3} (?P<media_type>.*?)"
)
_V2_FIELDS_PATTERN = (
    r"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
_HEADER_PATTERNS = {
    1: re.compile(rf"{_HEADER_PREFIX_PATTERN} (?P<length>\d{{1,18}})\r?\n", re.ASCII),
    2: re.compile(
        rf"{_HEADER_PREFIX_PATTERN} {_V2_FIELDS_PATTERN} (?P<length>\d{{1,18}})\r?\n",
        re.ASCII,
    ),
}

_ARC_RECORD_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "version": pa.int32(),
        **dict.fromkeys(["url", "ip", "date", "media_type"], pa.string()),
        **dict.fromkeys(["status", "checksum", "location"], pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        **dict.fromkeys(
            ["head_digest", "payload_digest", "block_digest", "problem"], pa.string()
        ),
    }
)


def read_arc(archives_df: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC files, given as ``path`` and either ``content`` or ``uri``.

    Return one row per record with its ``archive``, uncompressed ``offset``, header fields, content
    split into ``http_head`` (empty if absent) and ``payload``, and their digests.
    Corrupt data produces a row with ``problem`` set, and parsing resumes at the next header line.
    An empty or null file produces no rows.
    """
    return parse_archives(archives_df, _parse_arc_records, _ARC_RECORD_SCHEMA)


def _parse_arc_records(stream: BinaryIO) -> Iterator[dict]:
    version, offset, in_sync = 1, 0, True
    try:
        while line := stream.readline():
            is_filedesc = line.startswith(b"filedesc:")
            text = line.decode(errors="replace")
            if header := _HEADER_PATTERNS[1 if is_filedesc else version].fullmatch(
                text
            ):
                content = read_exactly(stream, int(header["length"]))
                if is_filedesc:
                    version = _parse_version(content)
                    header = _HEADER_PATTERNS[version].fullmatch(text) or header
                yield header.groupdict() | _parse_content(content) | {
                    "offset": offset,
                    "version": version,
                }
                in_sync = True
            elif in_sync and line.strip():
                yield {
                    "offset": offset,
                    "problem": f"not a header line of version {version}",
                }
                in_sync = False
            offset = stream.tell()
    except CORRUPTION_ERRORS as error:
        yield {"offset": offset, "problem": str(error)}


def _parse_version(filedesc: bytes) -> int:
    if match := re.match(rb"([12]) ", filedesc):
        return int(match[1])
    raise ValueError("the file is of neither version 1 nor version 2")


def _parse_content(content: bytes) -> dict:
    head, payload = split_http(content)
    return {
        "http_head": head,
        "payload": payload,
        "head_digest": sha1_base32(head),
        "payload_digest": sha1_base32(payload),
        "block_digest": sha1_base32(content),
    }
