"""Tests for CSV ingestion and file listing, using synthetic, deliberately malformed files."""

import hashlib
import os
from contextlib import nullcontext
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from larder.audits.arrivals import landing_schema_drift
from larder.lakehouse import ORDERS
from larder.operators.profile import with_inferred_types
from larder.plans.prices import PRICE_FILE_COLUMNS
from larder.sources import csv_files
from larder.sources.csv_files import parse_csv_documents, read_csv_folder
from larder.sources.extracts import INGEST_COLUMNS, read_extract
from larder.sources.listing import list_files
from larder.streaming.ingest import ingest_landing
from tests.helpers import (
    row_multiset,
    make_df,
    write_landing_files,
    session_settings,
    stopped_before_publishing,
)


@pytest.fixture
def ingest(lake):
    """Return a helper that writes landing files, ingests them and reads the bronze table."""

    def run(files, **options):
        write_landing_files(lake.landing("feed"), files)
        ingest_landing(lake.landing("feed"), lake.bronze("feed"), ["a", "b"], **options)
        return lake.bronze("feed").read()

    return run


def test_each_file_is_parsed_with_its_own_header(ingest):
    df = ingest(
        {
            "plain.csv": "a,b\n1,2\n",
            "swapped.csv": '\N{BYTE ORDER MARK}B,"A"\r\n4,3',
            "repeated.csv": "a,A,,c.d,file_name\n5,x,y,6,z\n",
            "header only.csv": "a,b,unused",
            "empty.csv": "",
        }
    )
    assert df.columns == ["a", "b", "read_timestamp", "file_name", "file_size", "c.d"]
    assert row_multiset(df.select("a", "b", "`c.d`", "file_name")) == row_multiset(
        [
            ("1", "2", None, "plain.csv"),
            ("3", "4", None, "swapped.csv"),
            ("5", None, "6", "repeated.csv"),
        ]
    )


def test_fields_are_preserved_as_raw_strings(ingest):
    expected_by_line = {
        '"x,1","say ""hi"""': ("x,1", 'say "hi"'),
        ' 007 ,"back\\slash\\"': (" 007 ", "back\\slash\\"),
        ',""': (None, None),
        "short": ("short", None),
        "#1,null,surplus": ("#1", "null"),
        "a,b": ("a", "b"),
        "lone\rreturn,": ("lone\rreturn", None),
        '"lone\rreturn",1': ("lone\rreturn", "1"),
    }
    content = "a,b\n\n" + "\n\n".join([*expected_by_line, *expected_by_line])
    df = ingest({"100% é+.csv": content})
    assert row_multiset(df.select("a", "b")) == row_multiset(
        [*expected_by_line.values()] * 2
    )
    assert row_multiset(df.select("file_name", "file_size").distinct()) == row_multiset(
        [("100% é+.csv", len(content))]
    )


def test_files_with_glob_characters_or_in_subdirectories_are_ingested_once(ingest):
    df = ingest(
        {"[1].csv": "a\n1", "{2}*.csv": "a\n2", "3.csv": "a\n3", "day=4/3.csv": "a\n4"}
    )
    assert row_multiset(df.select("a")) == row_multiset("1234")


def test_hidden_files_and_names_with_colons_are_ingested_once_across_restart(
    lake, ingest
):
    files = {
        "a.csv": "a\n1",
        "_b.csv": "b,a\r\n,2\r\n",
        "in/.c.csv": "a\n3",
        "10:30.csv": "a\n4",
    }
    writer_artifacts = {
        "_SUCCESS": "",
        ".x.csv.crc": "a\nsum",
        "_temporary/_d.csv": "a\nunfinished",
    }
    with stopped_before_publishing(lake.bronze("feed"), after_writes=2):
        ingest(files | writer_artifacts)
    assert ingest({}).select("read_timestamp").distinct().count() == 1
    df = ingest({"_e.csv": "a\n5"})
    assert row_multiset(df.select("a")) == row_multiset("12345")
    assert row_multiset(
        df.filter("a = '3'").select("file_name", "file_size")
    ) == row_multiset([(".c.csv", 3)])


def test_hidden_files_are_tracked_outside_manifest_and_committed_with_their_rows(
    lake, ingest
):
    bronze = lake.bronze("feed")
    ingest({})
    bronze.record_progress({"hidden files": ["_listed.csv"]})
    ingest({"_listed.csv": "a\n0", "_first.csv": "a\n1"})
    assert ".csv" not in bronze.snapshot().to_json()
    with stopped_before_publishing(bronze, after_writes=1):
        ingest({"_second.csv": "a\n2"})
    assert row_multiset(ingest({}).select("a")) == row_multiset("12")


def test_wide_headers_are_supported_and_headerless_files_add_no_columns(ingest):
    wide_header = ",".join(f"c{number}" for number in range(1_004))
    df = ingest(
        {
            "wide.csv": f"a,{wide_header}\n",
            "headless.csv": "o7,17\no8,18",
            "good.csv": "a\n1",
        }
    )
    assert row_multiset(df.drop(*INGEST_COLUMNS)) == row_multiset(
        [("1", None), (None, None)]
    )
    df = ingest({"filled.csv": f"{wide_header},a\n{wide_header},2"})
    assert row_multiset(df.filter("a = '2'").select("c1003")) == row_multiset(
        [("c1003",)]
    )


@pytest.mark.parametrize("cache_is_lost", [False, True])
def test_large_file_is_split_across_tasks_and_keeps_its_header(
    ingest, monkeypatch, cache_is_lost
):
    if cache_is_lost:
        monkeypatch.setattr(csv_files, "cached", nullcontext)
    content = "b,a\n" + "".join(f"{number},x\n" for number in range(3000))
    with session_settings({"spark.sql.files.maxPartitionBytes": 2000}):
        df = ingest({"large.csv": content})
    assert len(df.inputFiles()) > 1
    assert row_multiset(df.select("a", "b")) == row_multiset(
        ("x", str(number)) for number in range(3000)
    )


def test_incremental_runs_ingest_only_new_files_and_evolve_schema(lake, ingest):
    assert ingest({}).count() == 0
    read_at = ingest({"1.csv": "a,b\n1,1"}).first().read_timestamp
    assert abs(datetime.now(UTC) - read_at.replace(tzinfo=UTC)) < timedelta(minutes=5)
    version = lake.bronze("feed").version
    ingest({})
    assert lake.bronze("feed").version == version
    write_landing_files(lake.landing("feed"), {"old copy.csv": "a,b,c\n2,2,2"})
    os.utime(f"{lake.landing('feed')}/old copy.csv", (1e9, 1e9))
    assert row_multiset(ingest({}).select("a", "c")) == row_multiset(
        [("1", None), ("2", "2")]
    )


def test_interrupted_run_resumes_with_same_read_timestamp(lake, ingest):
    files = {f"{number}.csv": f"a\n{number}" for number in range(3)}
    with stopped_before_publishing(lake.bronze("feed"), after_writes=2):
        ingest(files, max_files_per_batch=1)
    assert lake.bronze("feed").read().count() == 1
    df = ingest({}, max_files_per_batch=1)
    assert row_multiset(df.select("a")) == row_multiset("012")
    assert df.select("read_timestamp").distinct().count() == 1
    assert ingest({"3.csv": "a\n3"}).select("read_timestamp").distinct().count() == 2


def test_schema_drift_matches_between_landing_directory_and_table(
    spark, lake, data_dirs
):
    files = read_extract(spark, data_dirs["odd"], "order_files")
    for name, modified_at, content in files.collect():
        write_landing_files(lake.landing(ORDERS), {name: content})
        mtime = modified_at.replace(tzinfo=UTC, microsecond=0).timestamp()
        os.utime(f"{lake.landing(ORDERS)}/{name}", (mtime, mtime))
    lake.adopt_extracts(data_dirs["odd"], ORDERS)

    def collect_drift_at_second_precision(data_dir: str):
        truncated_timestamps = {
            name: F.left(name, F.lit(19)) for name in ("first_seen", "last_seen")
        }
        return row_multiset(
            landing_schema_drift(spark, data_dir).withColumns(truncated_timestamps)
        )

    assert collect_drift_at_second_precision(
        lake.home
    ) == collect_drift_at_second_precision(data_dirs["odd"])


def test_schema_drift_includes_hidden_files(spark, lake, data_dirs):
    files = {"a.csv": "x\n1", "_b.csv": "y,X\r\n2,2", "in/.c.csv": "y"}
    write_landing_files(lake.landing(ORDERS), files)
    for day, name in enumerate(files):
        os.utime(f"{lake.landing(ORDERS)}/{name}", (86_400 * day + 1,) * 2)
    drift = landing_schema_drift(
        spark, lake.adopt_extracts(data_dirs["empty"], ORDERS).home
    )
    assert row_multiset(
        drift.select("column_name", "file_count", "first_file", "last_seen")
    ) == row_multiset(
        [
            ("x", 2, "a.csv", datetime(1970, 1, 2, 0, 0, 1)),
            ("y", 2, "_b.csv", datetime(1970, 1, 3, 0, 0, 1)),
        ]
    )


def test_price_files_parse_identically_from_directory_and_table(
    spark, data_dirs, tmp_path
):
    files = read_extract(spark, data_dirs["odd"], "price_files")
    write_landing_files(tmp_path, dict(files.select("file_name", "content").collect()))
    from_folder = read_csv_folder(spark, str(tmp_path), PRICE_FILE_COLUMNS)
    from_table = parse_csv_documents(files, PRICE_FILE_COLUMNS)
    assert from_folder.dtypes == from_table.dtypes
    assert row_multiset(from_folder.drop("read_timestamp")) == row_multiset(
        from_table.drop("read_timestamp")
    )


def test_price_readers_handle_bare_carriage_returns_blank_headers_and_special_file_names(
    spark, tmp_path
):
    files = {
        "return.csv": "a,b\n1,5\r7\r\n",
        "blank first.csv": "\n2,2\n",
        "_hidden.csv": "a,b\n3,5\r7",
        "p_10:30.csv": "a,b\n4,",
        ".other.txt": "a,b\n5,5",
    }
    write_landing_files(tmp_path, files)
    documents = make_df("file_name string, content string", files.items())
    for df in (
        read_csv_folder(spark, str(tmp_path), "ab"),
        parse_csv_documents(documents, "ab"),
    ):
        assert row_multiset(df.select("a", "b", "file_name")) == row_multiset(
            zip("1234", ["5\r7", "2", "5\r7", None], files)
        )


def test_csv_column_types_are_inferred_from_values(spark, tmp_path):
    write_landing_files(
        tmp_path,
        {"1.csv": "a,b,c,d\n1,2025-01-01,1,1", "2.csv": "a,b,c,d\n-2,,0.5,1e3"},
    )
    typed_df = with_inferred_types(
        read_csv_folder(spark, str(tmp_path), "abcd"), "abcd"
    ).select(*"abcd")
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "date",
        "double",
        "string",
    ]
    assert row_multiset(typed_df) == row_multiset(
        [(1, date(2025, 1, 1), 1.0, "1"), (-2, None, 0.5, "1e3")]
    )


def test_list_files_returns_all_files_under_root_or_subdirectory(spark, tmp_path):
    files = {
        "orders/empty.csv": "",
        "orders/_é 1%.gz": "é\r\n",
        "prices/old/.a": "x",
        "top.txt": "x",
    }
    root = tmp_path / "drop zone"
    write_landing_files(root, files)
    (root / "nothing").mkdir()
    os.utime(root / "top.txt", (86_400, 86_400))
    expected = [
        (
            *path.rpartition("/")[::2],
            len(text.encode()),
            hashlib.md5(text.encode()).hexdigest(),
        )
        for path, text in files.items()
    ]
    listing = list_files(spark, str(root))
    assert row_multiset(listing.drop("modified_at")) == row_multiset(expected)
    assert listing.filter("folder = ''").first().modified_at == datetime(1970, 1, 2)
    assert row_multiset(
        list_files(spark, str(root), "orders").drop("modified_at")
    ) == row_multiset(expected[:2])
