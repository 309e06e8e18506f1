"""Read corpus tables and materialize intermediate tables in storage shared by all executors."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.session import (
    coalesce_output_files,
    materialize,
    overriding,
    create_scratch_folder,
)
from larder.sources.extracts import extract_path
from larder.sources.files import literal_path

_MATERIALIZE_CONF = {
    # Shuffle files are never reread once a table is materialized, so delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data folder without enforcing a schema."""
    return spark.read.parquet(literal_path(extract_path(data_dir, name)))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_rows(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, so it is computed once and survives executor loss."""
    with overriding(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Like :func:`materialize_rows`, but writes fewer files for narrow tables of ids and hashes."""
    return materialize_rows(coalesce_output_files(df))


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so grouping or joining on it needs no shuffle.

    Bucketing metadata requires the catalog, so the table is registered until its scan is planned.
    """
    spark = df.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(shuffle_partitions(df), key)
    with overriding(spark, _MATERIALIZE_CONF):
        writer.saveAsTable(table_name, path=f"{create_scratch_folder(spark)}/rows")
    try:
        return spark.table(table_name).select(*df.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
