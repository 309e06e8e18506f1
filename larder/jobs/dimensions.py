"""Silver customer and product jobs, and schema evolution for customer extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.lakehouse import CITY_FIXES, CUSTOMERS, PRODUCTS, Lakehouse
from larder.operators.dedup import latest_by
from larder.operators.merge import find_merge_conflicts
from larder.plans.customers import clean_customers
from larder.plans.products import clean_products
from larder.sources.extracts import INGEST_COLUMNS, read_extract
from larder.sources.tables import Table
from larder.streaming.ingest import ingest_landing

_EXPECTED_COLUMNS = {
    CUSTOMERS: ("customer_id", "customer_name", "city"),
    PRODUCTS: ("product_id", "product_name", "category"),
}
_CUSTOMER_COLUMNS = (*_EXPECTED_COLUMNS[CUSTOMERS], "store_format")


def run_dimensions_job(lake: Lakehouse) -> None:
    """Ingest newly landed customer and product files, then overwrite both silver tables."""
    for source, columns in _EXPECTED_COLUMNS.items():
        ingest_landing(
            lake.landing(source), lake.bronze(source), columns, note_file_columns=True
        )
    refresh_silver_customers(lake)
    refresh_silver_products(lake)


def refresh_silver_customers(lake: Lakehouse) -> None:
    """Rebuild silver customers from bronze, applying manual city fixes if that table exists."""
    city_fixes = lake.bronze(CITY_FIXES)
    customers = clean_customers(
        lake.bronze(CUSTOMERS).read(),
        city_fixes.read() if city_fixes.exists() else None,
    )
    lake.silver_customers().overwrite(customers)


def refresh_silver_products(lake: Lakehouse) -> None:
    """Rebuild silver products from bronze."""
    lake.silver_products().overwrite(clean_products(lake.bronze(PRODUCTS).read()))


def merge_customer_extract(table: Table, extract: DataFrame) -> None:
    """Upsert the latest row for each non-null customer ID, with schema evolution."""
    rows_with_id = extract.filter(F.col("customer_id").isNotNull())
    latest = latest_by(rows_with_id, ["customer_id"], ["read_timestamp", "file_name"])
    table.merge(latest, ["customer_id"], known_unique=True)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table with one cleaned row per customer ID."""
    lake = Lakehouse.scratch(spark).adopt_extracts(data_dir, CUSTOMERS, CITY_FIXES)
    refresh_silver_customers(lake)
    return lake.silver_customers().read()


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table with one classified row per product ID."""
    lake = Lakehouse.scratch(spark).adopt_extracts(data_dir, PRODUCTS)
    refresh_silver_products(lake)
    return lake.silver_products().read()


def upsert_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers after upserting updates that omit the name and add a store format."""
    table = Lakehouse.scratch(spark).table("bronze", "current_customers")
    for extract_name in ("raw_customers", "customer_updates"):
        merge_customer_extract(table, read_extract(spark, data_dir, extract_name))
    return table.read().select(*_CUSTOMER_COLUMNS, "read_timestamp", "file_name")


def append_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bronze customer rows under the merged schema after appending the updates."""
    table = Lakehouse.scratch(spark).bronze(CUSTOMERS)
    for extract_name in ("raw_customers", "customer_updates"):
        table.append(read_extract(spark, data_dir, extract_name))
    return table.read().select(*_CUSTOMER_COLUMNS, *INGEST_COLUMNS)


def merge_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting IDs that prevent merging the customer updates as is."""
    return find_merge_conflicts(
        read_extract(spark, data_dir, "customer_updates"),
        read_extract(spark, data_dir, "raw_customers"),
        "customer_id",
        ["city", "store_format"],
    )
