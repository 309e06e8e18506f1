"""Raw input extracts, stored as one Parquet file or folder per table in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import bound_task_sizes, scale_shuffle_partitions
from larder.sources.files import Location, literal_path

# Ingest metadata: a row's read time and source file. These columns come last in every bronze table.
INGEST_COLUMNS = ("read_timestamp", "file_name", "file_size")
INGEST_SCHEMA = "read_timestamp timestamp_ntz, file_name string, file_size bigint"

# Where files may omit columns, this column lists those present in a row's source file.
FILE_COLUMNS = "file_columns"

_FILES_SCHEMA = "file_name string, modified_at timestamp_ntz, content string"

EXTRACT_SCHEMAS = {
    "raw_orders": "order_id string, order_placement_date string, customer_id string, "
    f"product_id string, order_qty string, {INGEST_SCHEMA}",
    "raw_customers": f"customer_id bigint, customer_name string, city string, {INGEST_SCHEMA}",
    "raw_products": f"product_id string, product_name string, category string, {INGEST_SCHEMA}",
    "raw_prices": f"product_id string, month string, gross_price string, {INGEST_SCHEMA}",
    "customer_updates": f"customer_id bigint, city string, store_format string, {INGEST_SCHEMA}",
    "city_fixes": "customer_id bigint, fixed_city string",
    "parent_prices": "product_id string, product_code string, year string, price_inr double",
    "order_files": _FILES_SCHEMA,
    "price_files": _FILES_SCHEMA,
    "staged_files": "file_path string, file_size bigint, checksum string, "
    "modified_at timestamp_ntz",
    "load_log": "load_id bigint, table_name string, file_path string, checksum string, "
    "loaded_at timestamp_ntz, status string, row_count bigint, forced boolean, first_error string",
}

# Timestamp at which historical replays split the extracts into an earlier and a later load.
REPLAY_CUTOFF = "2025-07-01 00:00:00"


def extract_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    bound_task_sizes(spark)
    path = extract_path(data_dir, name)
    df = spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(literal_path(path))
    scale_shuffle_partitions(spark, Location(spark, path).size())
    return df


def is_ingested_before(cutoff: str) -> Column:
    """Return a predicate matching bronze rows ingested before the UTC ``cutoff``."""
    return F.col("read_timestamp") < F.lit(cutoff).cast("timestamp_ntz")
