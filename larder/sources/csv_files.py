"""Readers for CSV with one record per line, returning string columns and ingest metadata.

Types are never inferred on read: a price of ``10000000`` read as a double prints as ``1.0E7``,
and one bad value would change the type of a whole column. Empty and missing fields are null,
extra fields are ignored, and blank lines are skipped.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import utc_now, to_utc_ntz
from larder.operators.joins import join_dimension
from larder.session import cached
from larder.sources.extracts import FILE_COLUMNS, INGEST_COLUMNS
from larder.sources.files import literal_path
from larder.sources.hidden_files import (
    hidden_files,
    read_hidden_headers,
    read_hidden_lines,
)

# Quotes inside a quoted field are escaped by doubling; Spark expects a backslash by default.
_CSV_OPTIONS = {"escape": '"'}

# Text source options required for batch and streaming reads of landed files.
LINE_OPTIONS = {
    # Include subfolders. Without this, one file name with a character such as "[" also makes a
    # stream read all other files in the batch twice.
    "recursiveFileLookup": "true",
    # A carriage return on its own is part of a value.
    "lineSep": "\n",
    # Hadoop's local file system looks for a checksum file, and fails on a name with a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def text_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


def read_csv_folder(
    spark: SparkSession, folder: str, columns: Sequence[str], suffix: str = ".csv"
) -> DataFrame:
    """Read the data rows from a folder of CSV files that all have the given columns in order."""
    numbered_lines = _with_line_numbers(_read_folder_lines(spark, folder, suffix))
    headers = _extract_headers(numbered_lines, "file_path").drop("header")
    return _parse_by_position(_drop_header_lines(numbered_lines, headers), columns)


def parse_csv_documents(
    files: DataFrame, columns: Sequence[str], suffix: str = ".csv"
) -> DataFrame:
    """Parse files stored as ``file_name`` and ``content`` rows, like :func:`read_csv_folder`."""
    numbered_lines = F.posexplode(F.split("content", "\n")).alias("number", "line")
    lines = (
        files.filter(F.col("file_name").endswith(suffix))
        .withColumn("file_size", F.octet_length("content").cast("bigint"))
        .select("file_name", "file_size", numbered_lines)
        .filter("number > 0")
        .withColumn("line", _strip_trailing_cr(F.col("line")))
    )
    return _parse_by_position(lines, columns)


def parse_header_names(header_line: Column) -> Column:
    """Split a header into lowercase column names, stripping any BOM and trailing CR."""
    return F.split(F.lower(F.regexp_replace(header_line, r"\A\x{FEFF}|\r\z", "")), ",")


def select_file_lines(text_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the columns :func:`parsed_by_header` needs from a batch or streaming text source."""
    return text_df.select(
        _strip_trailing_cr(F.col("value")).alias("line"),
        F.col("_metadata.file_path"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        *_file_metadata_columns(),
        *extra_columns,
    )


def read_hidden_file_lines(
    spark: SparkSession, folder: str, paths: DataFrame
) -> DataFrame:
    """Read files that Spark's text source skips, with the schema of :func:`select_file_lines`."""
    return read_hidden_lines(spark, folder, paths).select(
        _strip_trailing_cr(F.col("value")).alias("line"),
        "file_path",
        F.lit(True).alias("in_first_split"),
        F.substring_index("file_path", "/", -1).alias("file_name"),
        "file_size",
    )


@contextmanager
def parsed_by_header(
    lines: DataFrame, expected: Sequence[str], read_at: str
) -> Iterator[DataFrame]:
    """Parse :func:`select_file_lines` output from files whose column names and order may differ.

    Spark's CSV source applies one schema by position to all files. Here each line is joined to the
    header of its own file instead, so a large file is still read in parallel.

    The result is valid inside the ``with`` block. Its schema is the union of the columns of all
    files that have data and at least one ``expected`` column. A file with no expected column is
    treated as headerless and yields null fields. ``FILE_COLUMNS`` lists the columns present in
    each row's source file.
    """
    with cached(_with_line_numbers(lines)) as numbered_lines:
        first_lines = _extract_headers(numbered_lines, "file_path")
        names = F.transform(
            parse_header_names(F.col("header")), lambda name: F.btrim(name, F.lit('"'))
        )
        names = F.when(F.arrays_overlap(names, F.lit([*expected])), names).otherwise(
            F.array()
        )
        with cached(first_lines.withColumn("names", names).drop("header")) as headers:
            yield _parse_by_name(numbered_lines, headers, read_at)


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read each landed file's ``file_name``, UTC ``modified_at`` and first line as ``header``."""
    text_df = spark.read.options(**LINE_OPTIONS).text(literal_path(folder))
    modified_at = to_utc_ntz(F.col("_metadata.file_modification_time")).alias(
        "modified_at"
    )
    lines = _with_line_numbers(
        select_file_lines(text_df, modified_at).filter("in_first_split")
    )
    headers = _extract_headers(lines, "file_path", "file_name", "modified_at")
    headers = headers.select("file_name", "modified_at", "header")
    if not (hidden_paths := hidden_files(spark, folder, subfolders=True)).isEmpty():
        hidden_headers = read_hidden_headers(spark, folder, hidden_paths)
        return headers.union(
            hidden_headers.withColumn("value", _strip_trailing_cr(F.col("value")))
        )
    return headers


def _read_folder_lines(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    options = {
        **LINE_OPTIONS,
        "recursiveFileLookup": "false",
        "pathGlobFilter": f"*{suffix}",
    }
    lines = select_file_lines(spark.read.options(**options).text(literal_path(folder)))
    hidden_paths = hidden_files(spark, folder, subfolders=False).filter(
        F.col("path").endswith(suffix)
    )
    return (
        lines
        if hidden_paths.isEmpty()
        else lines.union(read_hidden_file_lines(spark, folder, hidden_paths))
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    # Every task attempt reads its split from the start, so the lowest number in a file's first
    # split always marks its first line.
    return lines.withColumn("number", F.monotonically_increasing_id())


def _extract_headers(numbered_lines: DataFrame, *group_columns: str) -> DataFrame:
    number_in_first_split = F.when(F.col("in_first_split"), F.col("number"))
    return numbered_lines.groupBy(*group_columns).agg(
        F.min(number_in_first_split).alias("header_number"),
        F.min_by("line", number_in_first_split).alias("header"),
        (F.count_if(_is_non_blank(F.col("line"))) > 1).alias("has_data"),
    )


def _drop_header_lines(numbered_lines: DataFrame, headers: DataFrame) -> DataFrame:
    return join_dimension(numbered_lines, headers, ["file_path"], how="inner").filter(
        "number != header_number"
    )


def _parse_by_position(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    positions = {name: F.lit(position) for position, name in enumerate(columns)}
    return _parse_records(lines, positions, len(columns), utc_now())


def _parse_by_name(
    numbered_lines: DataFrame, headers: DataFrame, read_at: str
) -> DataFrame:
    max_positions = _get_max_header_positions(headers.filter("has_data"))
    names = [
        name for name in max_positions if name not in (*INGEST_COLUMNS, FILE_COLUMNS)
    ]
    names_array = F.lit(names).cast("array<string>")
    positions_df = headers.select(
        "file_path",
        "header_number",
        F.transform(
            names_array, lambda name: F.array_position("names", name) - 1
        ).alias("positions"),
        F.array_intersect(names_array, "names").alias(FILE_COLUMNS),
    )
    positions = {
        name: F.col("positions")[index].cast("int") for index, name in enumerate(names)
    }
    num_fields = max(max_positions.values(), default=0) + 1
    return _parse_records(
        _drop_header_lines(numbered_lines, positions_df),
        positions,
        num_fields,
        read_at,
        FILE_COLUMNS,
    )


def _get_max_header_positions(headers: DataFrame) -> dict[str, int]:
    """Return each column name's maximum position across all headers, ordered by position."""
    max_positions_df = (
        headers.select(F.posexplode("names").alias("position", "name"))
        .filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.max("position").alias("position"))
    )
    return dict(
        sorted(max_positions_df.collect(), key=lambda row: (row.position, row.name))
    )


def _parse_records(
    lines: DataFrame,
    positions: Mapping[str, Column],
    num_fields: int,
    read_at: str,
    *more: str,
) -> DataFrame:
    """Parse non-blank lines into columns by ``positions``, which must be below ``num_fields``."""
    line = F.col("line")
    # Use the CSV parser only for lines with quotes, as it throws on every field count mismatch.
    has_quotes = line.contains('"')
    parsed = F.from_csv(
        line,
        text_schema([f"field_{index}" for index in range(num_fields)]),
        _CSV_OPTIONS,
    )
    fields_df = (
        lines.filter(_is_non_blank(line))
        .withColumn("parsed", F.when(has_quotes, parsed))
        .withColumn(
            "fields",
            F.when(has_quotes, F.array("parsed.*")).otherwise(F.split(line, ",")),
        )
    )
    values = [
        F.nullif(F.get("fields", pos), F.lit("")).alias(name)
        for name, pos in positions.items()
    ]
    return fields_df.select(
        *values, _read_timestamp_column(read_at), "file_name", "file_size", *more
    )


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"[^ \t]")


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _read_timestamp_column(read_at: str) -> Column:
    return F.lit(read_at).cast("timestamp_ntz").alias("read_timestamp")


def _file_metadata_columns() -> list[Column]:
    # Spark reports the file name URI-encoded, where "+" is a literal plus and not a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return [
        file_name.alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
    ]
