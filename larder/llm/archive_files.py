"""Shared ARC and WARC helpers for gzip members, length-prefixed content and HTTP messages."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from larder.llm.batches import apply_arrow_batched
from larder.sources.files import Location, literal_path

# Exceptions raised when reading a truncated or corrupt archive.
CORRUPTION_ERRORS = (EOFError, ValueError, gzip.BadGzipFile, zlib.error)

_BATCH_BYTES = 4 << 20
_READ_BYTES = 1 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def load_archives(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path`` of each matching file in a folder and the ``uri`` to stream it from.

    Spark only lists the files and assigns them to tasks by size, so no file has to fit in memory.
    """
    location = Location(spark, folder)
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    relative_path = F.substr("path", F.lit(len(f"{location}/") + 1))
    encoded_path = F.replace(F.url_encode(relative_path), F.lit("+"), F.lit("%20"))
    uri = F.concat(F.lit(f"{location.arrow_uri()}/"), encoded_path)
    return reader.load(literal_path(str(location))).select("path", uri.alias("uri"))


def parse_archives(
    archives_df: DataFrame,
    parse: Callable[[BinaryIO], Iterator[dict]],
    record_schema: pa.Schema,
) -> DataFrame:
    """Stream each archive through ``parse`` and return its records with an ``archive`` column.

    Each input row has a ``path`` and either the archive's ``content`` or its ``uri``.
    """
    schema = record_schema.insert(0, pa.field("archive", pa.string()))
    source_column = "content" if "content" in archives_df.columns else "uri"

    def parse_archive(path: str, stream: io.BufferedReader) -> Iterator[pa.RecordBatch]:
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream)
        records, last_flush_offset = [], 0
        for record in parse(stream):
            records.append(record | {"archive": path})
            if record["offset"] - last_flush_offset >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, last_flush_offset = [], record["offset"]
        yield pa.RecordBatch.from_pylist(records, schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, archive in zip(batch["path"], batch[source_column], strict=True):
                with _open_archive(archive.as_py()) as stream:
                    yield from parse_archive(path.as_py(), stream)

    return archives_df.select("path", source_column).mapInArrow(
        parse_partition, from_arrow_schema(schema)
    )


def _open_archive(uri_or_content: str | bytes | None) -> io.BufferedReader:
    if isinstance(uri_or_content, str):
        filesystem, path = FileSystem.from_uri(uri_or_content)
        return io.BufferedReader(filesystem.open_input_file(path), _READ_BYTES)
    return io.BufferedReader(io.BytesIO(uri_or_content or b""))


def write_gzip_members(
    df: DataFrame, record: Column, folder: str, suffix: str, records_per_file: int
) -> None:
    """Write each binary record as a separate gzip member. The output folder must not exist.

    Uses Spark's text writer so that task retries do not produce duplicates. The writer requires a
    line separator, so each member's trailing zero byte is stripped and written as the separator.
    """

    def compress(records: pa.Array) -> pa.Array:
        return pa.array(
            [_compress_member(record)[:-1] for record in records.to_pylist()],
            pa.binary(),
        )

    members_df = df.select(
        apply_arrow_batched(compress, "binary", record).cast("string")
    )
    members_df.write.option("maxRecordsPerFile", records_per_file).text(
        folder, lineSep="\0"
    )
    Location(df.sparkSession, folder).change_suffixes(".txt", suffix)


def _compress_member(record: bytes) -> bytes:
    """Gzip a record, appending an empty member if needed so that the output ends in a zero byte.

    A member ends in its little-endian uncompressed size, so only records of 16 MB or more need it.
    """
    member = zlib.compress(record, level=3, wbits=31)
    return member if member[-1] == 0 else member + zlib.compress(b"", wbits=31)


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so a corrupt length causes no huge allocation."""
    content = bytearray()
    while len(content) < length and (
        chunk := stream.read(min(length - len(content), _READ_BYTES))
    ):
        content += chunk
    if len(content) != length:
        raise EOFError(f"the file ends after {len(content)} of {length} declared bytes")
    return bytes(content)


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head, including the blank line, and its body.

    The head is empty for non-HTTP content.
    """
    if not content.startswith(b"HTTP/"):
        return b"", content
    head_end = match.end() if (match := _BLANK_LINE.search(content)) else len(content)
    return content[:head_end], content[head_end:]


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()
