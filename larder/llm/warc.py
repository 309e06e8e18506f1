"""Convert ARC files to WARC 1.1 and read WARC files."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arc import read_arc
from larder.llm.archive_files import (
    CORRUPTION_ERRORS,
    parse_archives,
    read_exactly,
    sha1_base32,
    split_http,
    write_gzip_members,
)
from larder.llm.storage import materialize_rows
from larder.operators.joins import join_dimension

SUFFIX = ".warc.gz"

# Profile URI that the WARC standard defines for revisit records with identical payloads.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"

# Maps lowercase WARC header names to the reader's output columns.
_HEADER_COLUMNS = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "warc-date": "date",
    "warc-target-uri": "url",
    "warc-refers-to": "refers_to",
    "content-type": "content_type",
}
_WARC_RECORD_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS.values(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


def convert_arc_to_warc(
    archives_df: DataFrame,
    folder: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    records_per_file: int = 20_000,
) -> None:
    """Write one WARC record per ARC record to a new folder, deduplicating payloads.

    ``archives_df`` has ``path`` and either ``content`` or ``uri``; other columns are ignored. ARC
    file headers become ``warcinfo`` records, HTTP and DNS captures become ``response``, and other
    captures become ``resource``. Corrupt input produces a ``metadata`` record describing the error.
    Record IDs are hashed from the file, offset and content, so they are stable across reruns.
    Invalid dates default to the Unix epoch. Empty and large payloads are preserved in full, null or
    empty files produce no records, and duplicate input files are written again.

    Among HTTP responses with identical payloads of at least ``min_revisit_bytes``, the one with the
    highest ``precedence`` is the original and the others become ``revisit`` records referring to
    it. ``precedence`` is an expression over the columns of :func:`read_arc` and by default prefers
    the earliest date. Nulls rank last, and the highest record ID breaks ties.
    """
    precedence = -_padded_date().cast("long") if precedence is None else precedence
    is_revisit_eligible = (F.length("http_head") > 0) & (
        F.length("payload") >= min_revisit_bytes
    )
    captures_df = read_arc(archives_df).select(
        "*",
        _record_id().alias("record_id"),
        _warc_date().alias("warc_date"),
        F.when(is_revisit_eligible, F.col("payload_digest")).alias("repeat_key"),
    )
    candidate = F.struct(
        precedence.alias("precedence"), "record_id", "url", "warc_date"
    )
    by_payload = captures_df.filter("repeat_key IS NOT NULL").groupBy("repeat_key")
    originals_df = by_payload.agg(
        F.max(candidate).alias("original"), F.count("*").alias("copies")
    )
    # Records that cannot be revisits use their record ID as the join key to avoid null-key skew.
    captures_df = captures_df.withColumn(
        "repeat_key", F.coalesce("repeat_key", "record_id")
    )
    joined_df = join_dimension(
        captures_df, materialize_rows(originals_df.filter("copies > 1")), ["repeat_key"]
    )
    write_gzip_members(joined_df, _serialize_record(), folder, SUFFIX, records_per_file)


def read_warc(archives_df: DataFrame) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record.

    ``archives_df`` has ``path`` and either ``content`` or ``uri``. ``payload_digest`` is the base32
    SHA-1 of the payload, or the declared digest for a revisit record. ``problem`` is set if a
    record does not match a declared SHA-1, or if the file is truncated or corrupt at that offset.
    """
    return parse_archives(archives_df, _parse_warc_records, _WARC_RECORD_SCHEMA)


def _padded_date() -> Column:
    return F.rpad("date", 14, "0")


def _warc_date() -> Column:
    iso_date = F.regexp_replace(
        _padded_date(), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    return F.when(
        iso_date.try_cast("timestamp").isNull(), "1970-01-01T00:00:00Z"
    ).otherwise(iso_date)


def _record_id() -> Column:
    """Build a name-based UUID from a SHA-1 digest with the version and variant digits set."""
    digest = F.sha1(F.concat_ws(" ", "archive", "offset", "block_digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _serialize_record() -> Column:
    """Serialize a capture to WARC bytes, as a revisit if its ``original`` is another record."""
    is_corrupt = F.col("problem").isNotNull()
    is_file_header = F.col("url").startswith("filedesc:")
    is_http = F.length("http_head") > 0
    is_revisit = F.col("original.record_id") != F.col("record_id")
    block = (
        F.when(is_corrupt, F.col("problem").cast("binary"))
        .when(is_revisit, F.col("http_head"))
        .otherwise(F.concat("http_head", "payload"))
    )
    record_type = (
        F.when(is_corrupt, "metadata")
        .when(is_file_header, "warcinfo")
        .when(is_revisit, "revisit")
        .when(is_http | F.col("url").startswith("dns:"), "response")
        .otherwise("resource")
    )
    block_digest = F.when(is_revisit, F.col("head_digest")).otherwise(
        F.col("block_digest")
    )
    media_type = F.coalesce(F.nullif("media_type", F.lit("")), F.lit("text/plain"))
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("warc_date"),
        "WARC-Target-URI": F.when(~is_file_header, _escape_uri("url")),
        "WARC-IP-Address": F.when(~is_file_header & (F.col("ip") != "-"), F.col("ip")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE_URI),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, _escape_uri("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("original.warc_date")),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), block_digest),
        "WARC-Payload-Digest": F.when(
            ~is_file_header, F.concat(F.lit("sha1:"), "payload_digest")
        ),
        "ARC-Source": F.concat_ws("#", _escape_uri("archive"), "offset"),
        "Content-Type": F.when(is_http, _HTTP_RESPONSE_CONTENT_TYPE).otherwise(
            media_type
        ),
        "Content-Length": F.length(block).cast("string"),
    }
    return F.concat(_format_header(headers).cast("binary"), block, F.lit(b"\r\n\r\n"))


def _escape_uri(column: str) -> Column:
    return F.replace(
        F.replace(column, F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D")
    )


def _format_header(headers: Mapping[str, Column]) -> Column:
    """Format the version line and non-null headers, followed by a blank line."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))


def _parse_warc_records(stream: BinaryIO) -> Iterator[dict]:
    offset = 0
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _record(stream) | {"offset": offset}
            elif line.strip():
                raise ValueError("no record begins here")
            offset = stream.tell()
    except CORRUPTION_ERRORS as error:
        yield {"offset": offset, "problem": str(error)}


def _record(stream: BinaryIO) -> dict:
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()] = value.strip(" \t")
    block = read_exactly(stream, int(headers.get("content-length", "")))
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head, payload = split_http(block) if is_http else (b"", block)
    digests = {
        "warc-block-digest": sha1_base32(block),
        "warc-payload-digest": sha1_base32(payload),
    }
    declared_digests = {
        name: headers[name][5:]
        for name in digests
        if headers.get(name, "")[:5] == "sha1:"
    }
    if headers.get("warc-type") == "revisit":
        digests["warc-payload-digest"] = declared_digests.get("warc-payload-digest")
    return {column: headers.get(name) for name, column in _HEADER_COLUMNS.items()} | {
        "http_head": http_head,
        "payload": payload,
        "payload_digest": digests["warc-payload-digest"],
        "problem": (
            None
            if declared_digests.items() <= digests.items()
            else "a digest does not match"
        ),
    }
