"""Tests for ARC-to-WARC conversion using synthetic archives, some deliberately corrupted."""

import base64
import gzip
import hashlib
import uuid
import zlib

import pytest

from larder.llm.arc import read_arc
from larder.llm.archive_files import load_archives
from larder.llm.warc import convert_arc_to_warc, read_warc
from tests.helpers import row_multiset, make_df, physical_plan
from tests.llm.corpus import with_clashing_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: example\r\n\r\n"
EDGE_CASE_PAYLOAD = b"\xff\x00\r\n\r\nWARC/1.1\r\n\nhttp://inner.example/ 0.0.0.0 19990101000000 text/html 3\n"


def make_arc_record(header_prefix: str, content: bytes) -> bytes:
    return f"{header_prefix} {len(content)}\n".encode() + content + b"\n"


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://one.arc 0 19960923142103 text/plain",
        b"1 0 Example\nURL IP-address\n",
    ),
    make_arc_record(
        "http://a.example/two words 192.0.2.1 19961104142103 text/html",
        HTTP_HEADER + EDGE_CASE_PAYLOAD,
    ),
    make_arc_record(
        "ftp://a.example/file 192.0.2.1 199611041421 text/plain; charset=x",
        EDGE_CASE_PAYLOAD,
    ),
    make_arc_record("dns:a.example 192.0.2.9 19961399000000 text/dns", b""),
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 two.arc",
        b"2 0 E\n",
    ),
    make_arc_record(
        "http://b.example/ - 19970102030405 text/html 302 abc /new 84 two.arc",
        HTTP_HEADER + EDGE_CASE_PAYLOAD,
    ),
]
ARCHIVE_FILES = [
    ("one.arc", b"".join(ARC_V1_RECORDS)),
    ("two.arc.gz", b"".join(map(gzip.compress, ARC_V2_RECORDS))),
]


def make_archives_df(files: list[tuple]):
    return with_clashing_columns(
        make_df("path string, content binary", files).coalesce(2)
    )


@pytest.fixture
def convert(spark, tmp_path):
    """Return a function that converts ARC files to WARC in a new directory and reads them back."""

    def convert_and_read(files: list[tuple], dir_name: str = "out", **options) -> list:
        convert_arc_to_warc(
            make_archives_df(files), str(tmp_path / dir_name), **options
        )
        return read_warc(
            load_archives(spark, str(tmp_path / dir_name), "*.warc.gz")
        ).collect()

    return convert_and_read


def test_parses_headers_by_arc_version_and_content_by_declared_length():
    captures_df = read_arc(make_archives_df(ARCHIVE_FILES)).filter("offset > 0")
    assert row_multiset(
        captures_df.select("version", "url", "media_type", "location", "payload")
    ) == row_multiset(
        [
            (1, "http://a.example/two words", "text/html", None, EDGE_CASE_PAYLOAD),
            (
                1,
                "ftp://a.example/file",
                "text/plain; charset=x",
                None,
                EDGE_CASE_PAYLOAD,
            ),
            (1, "dns:a.example", "text/dns", None, b""),
            (2, "http://b.example/", "text/html", "/new", EDGE_CASE_PAYLOAD),
        ]
    )


def test_streaming_paths_with_special_characters_matches_in_memory_read(
    spark, tmp_path
):
    archive_dir = tmp_path / "crawl [100%]"
    archive_dir.mkdir()
    for name, content in ARCHIVE_FILES:
        (archive_dir / f"é +%20#?{name}").write_bytes(content)
    archives_df = load_archives(spark, str(archive_dir), "*.arc*")
    assert "content" not in physical_plan(read_arc(archives_df))
    assert row_multiset(read_arc(archives_df).drop("archive")) == row_multiset(
        read_arc(make_archives_df(ARCHIVE_FILES)).drop("archive")
    )


def test_assigns_record_types_dates_digests_and_stable_ids(convert):
    records = convert(ARCHIVE_FILES)
    assert row_multiset(
        (r.record_type, r.url, r.date, r.problem) for r in records
    ) == row_multiset(
        [
            ("warcinfo", None, "1996-09-23T14:21:03Z", None),
            ("response", "http://a.example/two%20words", "1996-11-04T14:21:03Z", None),
            ("resource", "ftp://a.example/file", "1996-11-04T14:21:00Z", None),
            ("response", "dns:a.example", "1970-01-01T00:00:00Z", None),
            ("warcinfo", None, "1997-01-01T00:00:00Z", None),
            ("revisit", "http://b.example/", "1997-01-02T03:04:05Z", None),
        ]
    )
    response, revisit = sorted(
        (r for r in records if r.http_head == HTTP_HEADER), key=lambda r: r.date
    )
    digest = base64.b32encode(hashlib.sha1(EDGE_CASE_PAYLOAD).digest()).decode()
    assert (response.payload, response.payload_digest) == (EDGE_CASE_PAYLOAD, digest)
    assert (revisit.payload, revisit.payload_digest) == (b"", digest)
    assert revisit.refers_to == response.record_id
    record_ids = {r.record_id for r in records}
    assert [uuid.UUID(record_id.strip("<>")).version for record_id in record_ids] == [
        5
    ] * 6

    rerun_records = convert(
        ARCHIVE_FILES[::-1], "again", min_revisit_bytes=len(EDGE_CASE_PAYLOAD) + 1
    )
    assert {r.record_id for r in rerun_records} == record_ids
    assert "revisit" not in {r.record_type for r in rerun_records}


def test_writes_one_gzip_member_per_record_including_large_records(convert, tmp_path):
    large_record = make_arc_record(
        "http://c.example/ - 19990101000000 text/html",
        HTTP_HEADER + b"long" * 4_300_000,
    )
    records = convert(
        [("one.arc", b"".join([*ARC_V1_RECORDS, large_record]))], records_per_file=2
    )
    assert max(len(r.payload) for r in records) == 17_200_000
    members = []
    for file in (tmp_path / "out").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert [(m[:10], m[-4:]) for m in members if m] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 5
    with pytest.raises(Exception, match="already exists"):
        convert(ARCHIVE_FILES)


def test_reports_corruption_as_metadata_and_converts_valid_records(convert):
    files = [
        (
            "noise.arc",
            ARC_V1_RECORDS[0] + b"noise\nmore noise\n" + ARC_V1_RECORDS[1] * 2,
        ),
        ("cut.arc", ARC_V1_RECORDS[0] + ARC_V1_RECORDS[2][:-9]),
        ("cut.arc.gz", gzip.compress(ARC_V1_RECORDS[0])[:20]),
        (None, ARC_V1_RECORDS[0].replace(b"\n1 0", b"\n3 0")),
        ("empty.arc", b""),
        ("null.arc", None),
    ]
    type_counts = row_multiset((r.record_type,) for r in convert(files))
    assert type_counts == {
        ("warcinfo",): 2,
        ("response",): 1,
        ("revisit",): 1,
        ("metadata",): 4,
    }


def test_reader_reports_digest_mismatches_and_corrupt_files():
    bad_digest_record = b"WARC/1.0\r\nWARC-Block-Digest: sha1:AAAA\r\ncontent-length: 2\r\n\r\nab\r\n\r\n"
    errors_df = read_warc(
        make_archives_df([("a", bad_digest_record + b"noise")])
    ).select("payload", "problem")
    assert row_multiset(errors_df) == row_multiset(
        [(b"ab", "a digest does not match"), (None, "no record begins here")]
    )


def test_empty_input_returns_no_records(convert):
    assert convert([]) == []
