"""Input tables for reports, either stored in a lakehouse or derived from extracts."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.lakehouse import BRONZE_EXTRACTS, ORDERS, PRICES, Lakehouse
from larder.plans.customers import clean_customers
from larder.plans.marts import build_dimension, build_fact, select_staging_columns
from larder.plans.orders import clean_orders
from larder.plans.prices import PRICE_FILE_COLUMNS, clean_prices, select_yearly_prices
from larder.plans.products import clean_products
from larder.sources.csv_files import parse_csv_documents, read_csv_folder, read_headers
from larder.sources.extracts import read_extract
from larder.sources.files import Location


class Layers:
    """Tables derived lazily from extracts, so that a report computes only what it uses."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def extract(self, name: str) -> DataFrame:
        return read_extract(self._spark, self._data_dir, name)

    @cached_property
    def order_headers(self) -> DataFrame:
        """The header line of each landed order file."""
        header = F.substring_index("content", "\n", 1).alias("header")
        return self.extract("order_files").select("file_name", "modified_at", header)

    @cached_property
    def bronze_orders(self) -> DataFrame:
        return self.extract("raw_orders")

    @cached_property
    def silver_orders(self) -> DataFrame:
        return clean_orders(self.bronze_orders)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return clean_customers(
            self.extract("raw_customers"), self.extract("city_fixes")
        )

    @cached_property
    def silver_products(self) -> DataFrame:
        return clean_products(self.extract("raw_products"))

    @cached_property
    def silver_prices(self) -> DataFrame:
        return clean_prices(self.extract("raw_prices"), self.silver_products)

    @cached_property
    def yearly_prices(self) -> DataFrame:
        return select_yearly_prices(self.silver_prices)

    @cached_property
    def next_bronze_prices(self) -> DataFrame:
        """The raw rows of the pending price drop."""
        return parse_csv_documents(self.extract("price_files"), PRICE_FILE_COLUMNS)

    @cached_property
    def next_silver_prices(self) -> DataFrame:
        return clean_prices(self.next_bronze_prices, self.silver_products)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return build_dimension(
            select_staging_columns("customers", self.silver_customers)
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return build_dimension(select_staging_columns("products", self.silver_products))

    @cached_property
    def mart_fact_orders(self) -> DataFrame:
        orders_df = select_staging_columns("orders", self.silver_orders)
        return build_fact(
            orders_df, select_staging_columns("pricing", self.yearly_prices)
        )


class StoredLayers(Layers):
    """Layers backed by the tables that a lakehouse's jobs have written."""

    def __init__(self, lake: Lakehouse) -> None:
        super().__init__(lake.spark, lake.home)
        self._lake = lake

    def extract(self, name: str) -> DataFrame:
        sources = {extract: source for source, extract in BRONZE_EXTRACTS.items()}
        if name not in sources:
            return super().extract(name)
        return self._lake.without_withdrawn(
            self._lake.bronze(sources[name]).read(), sources[name]
        )

    @cached_property
    def order_headers(self) -> DataFrame:
        return read_headers(self._spark, self._lake.landing(ORDERS))

    @cached_property
    def silver_orders(self) -> DataFrame:
        return self._lake.silver_orders().read()

    @cached_property
    def silver_customers(self) -> DataFrame:
        return self._lake.silver_customers().read()

    @cached_property
    def silver_products(self) -> DataFrame:
        return self._lake.silver_products().read()

    @cached_property
    def silver_prices(self) -> DataFrame:
        return self._lake.silver_prices().read()

    @cached_property
    def yearly_prices(self) -> DataFrame:
        return self._lake.yearly_prices().read()

    @cached_property
    def next_bronze_prices(self) -> DataFrame:
        return read_csv_folder(
            self._spark, self._lake.landing(PRICES), PRICE_FILE_COLUMNS
        )


def open_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Open the tables in ``data_dir``, which contains either extracts or lakehouse layers."""
    if (Location(spark, data_dir) / "bronze").exists():
        return StoredLayers(Lakehouse.at(spark, data_dir))
    return Layers(spark, data_dir)
