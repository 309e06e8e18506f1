"""Folder listings as DataFrames.

Spark's ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``, and loads
a whole file into memory to hash it, so tasks list and read files through Arrow instead.
"""

import hashlib
import os
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.columns import union_all
from larder.session import materialize
from larder.sources.files import Location

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, file_size bigint, modified_at timestamp_ntz"
)
_ENTRIES_PER_BATCH = 5_000


def list_entries(
    spark: SparkSession, root: str, folder: str = "", subfolders: bool = True
) -> DataFrame:
    """List a folder's files with ``path`` relative to ``root``, ``file_size`` and ``modified_at``.

    The tree is traversed breadth-first, with each level's folders distributed across tasks. Mounted
    folders are streamed in batches; for other stores Arrow loads a folder's whole listing at once.
    """
    root_uri = Location(spark, root).arrow_uri()

    def iter_entries(filesystem: fs.FileSystem, path: str) -> Iterator[fs.FileInfo]:
        if isinstance(filesystem, fs.LocalFileSystem):
            with os.scandir(path) as dir_entries:
                yield from (
                    filesystem.get_file_info(entry.path) for entry in dir_entries
                )
        else:
            yield from filesystem.get_file_info(fs.FileSelector(path))

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(root_uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for entries in batched(
                iter_entries(filesystem, f"{base_path}/{path}".rstrip("/")),
                _ENTRIES_PER_BATCH,
            ):
                mtimes_us = [(info.mtime_ns or 0) // 1000 for info in entries]
                yield pa.record_batch(
                    {
                        "path": [info.path[len(base_path) + 1 :] for info in entries],
                        "is_folder": [
                            info.type == fs.FileType.Directory for info in entries
                        ],
                        "file_size": [info.size or 0 for info in entries],
                        "modified_at": pa.array(mtimes_us, pa.timestamp("us")),
                    }
                )

    folders = spark.range(1, numPartitions=1).select(F.lit(folder).alias("path"))
    levels = []
    while True:
        levels.append(materialize(folders.mapInArrow(list_children, _ENTRY_SCHEMA)))
        folders = levels[-1].filter("is_folder").select("path")
        if not subfolders or not (folder_count := folders.count()):
            return union_all(levels).filter("NOT is_folder").drop("is_folder")
        folders = folders.repartition(
            min(folder_count, spark.sparkContext.defaultParallelism)
        )


def list_files(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """List all files under ``root``, or one ``folder`` of it, with size, MD5 and modified time."""
    root_uri = Location(spark, root).arrow_uri()

    @F.arrow_udf("string")
    def compute_checksums(paths: pa.Array) -> pa.Array:
        filesystem, base_path = fs.FileSystem.from_uri(root_uri)

        def compute_md5(path: str) -> str:
            with filesystem.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                return hashlib.file_digest(stream, "md5").hexdigest()

        return pa.array(map(compute_md5, paths.to_pylist()), pa.string())

    files = list_entries(spark, root, folder)
    return files.repartition(spark.sparkContext.defaultParallelism, "path").select(
        F.regexp_extract("path", r"(?s)\A(.*)/", 1).alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "file_size",
        compute_checksums("path").alias("checksum"),
        "modified_at",
    )


def list_parquet_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``.parquet`` files, excluding uncommitted output in hidden folders."""
    in_hidden_folder = F.col("path").rlike("(^|/)[_.].*/")
    return list_entries(spark, folder).filter(
        F.col("path").endswith(".parquet") & ~in_hidden_folder
    )


def inspect_parquet_files(files: DataFrame, folder: str) -> DataFrame:
    """Add each file's MD5 ``checksum``, ``row_count`` and ``arrow_schema``, opening it only once.

    ``row_count`` and ``arrow_schema`` are null for files that are not valid Parquet.
    """
    folder_uri = Location(files.sparkSession, folder).arrow_uri()
    metadata_type = pa.struct(
        {"checksum": "string", "row_count": "int64", "arrow_schema": "binary"}
    )

    @F.arrow_udf("checksum string, row_count bigint, arrow_schema binary")
    def inspect_batch(paths: pa.Array) -> pa.Array:
        filesystem, base_path = fs.FileSystem.from_uri(folder_uri)

        def inspect_file(path: str) -> tuple:
            with filesystem.open_input_file(f"{base_path}/{path}") as file:
                checksum = hashlib.file_digest(file, "md5").hexdigest()
                try:
                    parquet_file = pq.ParquetFile(file)
                except pa.ArrowInvalid:
                    return checksum, None, None
                schema = (
                    parquet_file.schema_arrow.remove_metadata().serialize().to_pybytes()
                )
                return checksum, parquet_file.metadata.num_rows, schema

        return pa.array(map(inspect_file, paths.to_pylist()), metadata_type)

    repartitioned_df = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.withColumn("_found", inspect_batch("path")).select(
        *files.columns, "_found.*"
    )
