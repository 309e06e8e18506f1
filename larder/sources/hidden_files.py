"""Readers for landed files that Spark skips because their names start with ``_`` or ``.``."""

import io
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from larder.sources.files import Location
from larder.sources.listing import list_entries

# Hadoop checksum files and in-progress copies, which are not input data.
_IGNORED_SUFFIXES = (".crc", "._COPYING_")
_ROWS_PER_BATCH = 10_000


def hidden_files(spark: SparkSession, folder: str, subfolders: bool) -> DataFrame:
    """List the ``path`` of each non-empty hidden file, relative to ``folder``.

    Hidden folders are excluded, because writers use them for uncommitted output.
    """
    path = F.col("path")
    condition = (
        path.rlike("(^|/)[_.]")
        & ~path.rlike("(^|/)[_.][^/]*/")
        & (F.col("file_size") > 0)
    )
    for suffix in _IGNORED_SUFFIXES:
        condition &= ~path.endswith(suffix)
    return (
        list_entries(spark, folder, subfolders=subfolders)
        .where(condition)
        .select("path")
    )


def read_hidden_lines(spark: SparkSession, folder: str, paths: DataFrame) -> DataFrame:
    """Read each line as ``value``, with ``file_path`` and ``file_size``. Tasks stream the files."""
    folder_uri = Location(spark, folder).arrow_uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(folder_uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with filesystem.open_input_file(f"{base_path}/{path}") as file:
                size = file.size()
                for lines in batched(io.BufferedReader(file), _ROWS_PER_BATCH):
                    values = [
                        line.decode(errors="replace").removesuffix("\n")
                        for line in lines
                    ]
                    columns = [values, [path] * len(values), [size] * len(values)]
                    yield pa.record_batch(columns, ["value", "file_path", "file_size"])

    return _repartition_paths(paths).mapInArrow(
        read_partition, "value string, file_path string, file_size long"
    )


def read_hidden_headers(
    spark: SparkSession, folder: str, paths: DataFrame
) -> DataFrame:
    """Read each file's ``file_name``, UTC ``modified_at`` and first line as ``value``."""
    folder_uri = Location(spark, folder).arrow_uri()
    header_type = pa.struct(
        {"file_name": "string", "modified_at": "timestamp[us]", "value": "string"}
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(folder_uri)

        def read_header(path: str) -> tuple:
            info = filesystem.get_file_info(f"{base_path}/{path}")
            with filesystem.open_input_file(info.path) as file:
                line = io.BufferedReader(file).readline().decode(errors="replace")
            return info.base_name, info.mtime_ns // 1000, line.removesuffix("\n")

        for batch in batches:
            headers = pa.array(map(read_header, batch["path"].to_pylist()), header_type)
            yield pa.RecordBatch.from_struct_array(headers)

    schema = "file_name string, modified_at timestamp_ntz, value string"
    return _repartition_paths(paths).mapInArrow(read_partition, schema)


def read_hidden_parquet(
    spark: SparkSession, folder: str, paths: Sequence[str], arrow_schema: bytes
) -> DataFrame:
    """Read Parquet files that all share the given serialised Arrow schema."""
    folder_uri = Location(spark, folder).arrow_uri()
    file_schema = pa.ipc.read_schema(pa.py_buffer(arrow_schema))
    spark_schema = from_arrow_schema(file_schema, prefer_timestamp_ntz=True)
    target_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(folder_uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with pq.ParquetFile(f"{base_path}/{path}", filesystem=filesystem) as file:
                yield from (
                    rows.cast(target_schema)
                    for rows in file.iter_batches(_ROWS_PER_BATCH)
                )

    return _paths_to_dataframe(spark, paths).mapInArrow(read_partition, spark_schema)


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Distribute paths across partitions, sorted so that task retries are deterministic."""
    num_partitions = paths.sparkSession.sparkContext.defaultParallelism
    return paths.repartition(num_partitions, "path").sortWithinPartitions("path")


def _paths_to_dataframe(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
