"""Load a drop of price files into the price history and yearly price tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.dimensions import refresh_silver_products
from larder.lakehouse import PRICES, PRODUCTS, Lakehouse
from larder.layers import open_layers
from larder.plans.prices import (
    HISTORY_COLUMNS,
    PRICE_FILE_COLUMNS,
    YEARLY_KEY,
    clean_prices,
    price_per_date,
    select_yearly_prices,
)
from larder.session import run_concurrently
from larder.sources.csv_files import read_csv_folder
from larder.sources.files import Location
from larder.sources.tables import Table


def run_pricing_job(lake: Lakehouse, from_bronze: bool = False) -> None:
    """Load the landed price files into the bronze, silver, history and yearly price tables.

    Each drop overwrites the first three tables; use ``Table.changes`` to see what changed. With
    ``from_bronze``, skip ingestion and refresh the downstream tables from the existing bronze data.
    """
    if not from_bronze:
        ingest_price_drop(lake)
    refresh_silver_prices(lake)
    refresh_yearly_prices(lake)


def ingest_price_drop(lake: Lakehouse) -> None:
    """Overwrite bronze prices with the CSV files in the landing folder, even if they are empty."""
    folder = lake.landing(PRICES)
    Location(lake.spark, folder).make_folder()
    lake.bronze(PRICES).overwrite(
        read_csv_folder(lake.spark, folder, PRICE_FILE_COLUMNS)
    )


def refresh_silver_prices(lake: Lakehouse) -> None:
    """Rebuild silver prices from bronze, then rebuild the price history from silver."""
    silver = lake.silver_prices()
    silver.overwrite(
        clean_prices(lake.bronze(PRICES).read(), lake.silver_products().read())
    )
    lake.price_history().overwrite(silver.read().select(*HISTORY_COLUMNS))


def refresh_yearly_prices(lake: Lakehouse) -> None:
    """Upsert yearly prices from the history into the seller's and parent company's tables."""
    history = lake.price_history().read()
    tables = (lake.yearly_prices(), lake.parent_prices())
    run_concurrently(
        lake.spark, [partial(merge_yearly_prices, table, history) for table in tables]
    )


def merge_yearly_prices(table: Table, history: DataFrame) -> None:
    """Upsert the products and years in ``history``, updating only product code and price."""
    prices_df = select_yearly_prices(history)
    table.merge(
        prices_df, YEARLY_KEY, update=["product_code", "price_inr"], known_unique=True
    )


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table of monthly prices."""
    lake = Lakehouse.scratch(spark).adopt_extracts(data_dir, PRODUCTS, PRICES)
    refresh_silver_products(lake)
    refresh_silver_prices(lake)
    return lake.silver_prices().read()


def yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per product and year."""
    table = Lakehouse.scratch(spark).yearly_prices()
    merge_yearly_prices(table, open_layers(spark, data_dir).silver_prices)
    return table.read()


def price_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that the pending drop makes to the price history."""
    layers = open_layers(spark, data_dir)
    history = Lakehouse.scratch(spark).price_history()
    history.overwrite(layers.silver_prices.select(*HISTORY_COLUMNS))
    previous_version = history.version
    history.overwrite(layers.next_silver_prices.select(*HISTORY_COLUMNS))
    return history.changes(previous_version, ["product_id", "month"], price_per_date)
