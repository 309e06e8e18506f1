"""Storage locations and layouts of the lakehouse's tables and folders."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from larder.operators.joins import without_keys
from larder.operators.layout import Layout
from larder.plans.orders import ORDER_DATE
from larder.session import create_scratch_folder
from larder.sources.catalog import (
    is_identifier,
    publish_schema,
    publish_table,
    require_identifier,
)
from larder.sources.extracts import EXTRACT_SCHEMAS, extract_path
from larder.sources.files import Location
from larder.sources.tables import Table

# The sources that feed the lakehouse, and the extract that holds each source's bronze rows.
ORDERS = "orders"
CUSTOMERS = "customers"
CITY_FIXES = "city_fixes"
PRODUCTS = "products"
PRICES = "gross_price"
BRONZE_EXTRACTS = {
    ORDERS: "raw_orders",
    CUSTOMERS: "raw_customers",
    CITY_FIXES: "city_fixes",
    PRODUCTS: "raw_products",
    PRICES: "raw_prices",
}

LAYERS = ("bronze", "silver", "gold")

BY_ORDER_MONTH = Layout(month_of=ORDER_DATE)
BY_MONTH_AS_COMPUTED = Layout(month_of=ORDER_DATE, as_computed=True)
BY_ORDER_DATE = Layout(month_of=ORDER_DATE, cluster_by=(ORDER_DATE,))
# Reports filter gold by date, by customer or by both.
BY_DATE_AND_CUSTOMER = Layout(
    month_of=ORDER_DATE, zorder_by=(ORDER_DATE, "customer_id")
)

# Jobs compact a monthly partition when its files span more than this many writes.
MAX_WRITES_PER_MONTH = 48


@dataclass(frozen=True)
class Lakehouse:
    """The ``<catalog>.<layer>.<name>`` tables of one environment.

    Tables are stored in ``<root>/<environment>/<catalog>/<layer>/<name>``, and source files land in
    ``<root>/<environment>/<catalog>/landing/<source>``.

    If ``named`` is set, every write also updates ``<environment>_<catalog>_<layer>.<name>`` in the
    Spark catalog, which has a two-level namespace and may be shared by all environments.
    """

    spark: SparkSession
    root: str
    catalog: str = "retail"
    environment: str = "prod"
    named: bool = True

    def __post_init__(self) -> None:
        require_identifier(self.catalog, "catalog")
        require_identifier(self.environment, "environment")

    @classmethod
    def at(cls, spark: SparkSession, home: str) -> Self:
        """Open the lakehouse whose :attr:`home` is the given folder."""
        root, environment, catalog = str(Location(spark, home)).rsplit("/", 2)
        return cls(spark, root, catalog, environment)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lakehouse with no catalog entries, kept until the application exits."""
        return cls(
            spark, create_scratch_folder(spark), environment="scratch", named=False
        )

    def adopt_extracts(self, data_dir: str, *sources: str) -> Self:
        """Initialize the sources' bronze tables from a folder of extracts without copying data."""
        for source in sources:
            extract = BRONZE_EXTRACTS[source]
            self.bronze(source).adopt(
                extract_path(data_dir, extract), EXTRACT_SCHEMAS[extract]
            )
        return self

    @property
    def home(self) -> str:
        """The base folder that contains the layers."""
        return f"{self.root}/{self.environment}/{self.catalog}"

    @property
    def landing_root(self) -> str:
        return f"{self.home}/landing"

    def landing(self, source: str) -> str:
        return f"{self.landing_root}/{require_identifier(source, 'source')}"

    def table(self, layer: str, name: str, layout: Layout = Layout()) -> Table:
        require_identifier(layer, "layer")
        path = f"{self.home}/{layer}/{require_identifier(name, 'table')}"
        return Table(
            self.spark, path, f"{self.catalog}.{layer}.{name}", layout, self._publish
        )

    def tables(self) -> list[Table]:
        """List all existing tables."""
        candidates = [
            self.table(layer, name)
            for layer in LAYERS
            for name in sorted(
                Location(self.spark, f"{self.home}/{layer}").child_names()
            )
            if is_identifier(name)
        ]
        return [table for table in candidates if table.exists()]

    def schema(self, layer: str) -> str:
        """Return the layer's schema name in the Spark catalog."""
        return f"{self.environment}_{self.catalog}_{layer}"

    def publish(self) -> None:
        """Re-register all tables, for a new catalog or after a crash immediately after a write."""
        for table in self.tables() if self.named else ():
            self._publish(table)

    def _publish(self, table: Table) -> None:
        if self.named:
            _, layer, name = table.name.split(".")
            publish_schema(
                self.spark, self.schema(layer), f"{self.home}/catalog/{layer}"
            )
            publish_table(table, f"{self.schema(layer)}.{name}")

    def bronze(self, source: str) -> Table:
        return self.table("bronze", source)

    def withdrawn_files(self, source: str = ORDERS) -> Table:
        return self.table("bronze", f"{source}_withdrawn")

    def without_withdrawn(self, df: DataFrame, source: str = ORDERS) -> DataFrame:
        """Exclude rows of withdrawn files from a batch or streaming bronze DataFrame."""
        withdrawn = self.withdrawn_files(source)
        return (
            without_keys(df, withdrawn.read(), ["file_name"])
            if withdrawn.exists()
            else df
        )

    def silver_orders(self, source: str = ORDERS) -> Table:
        return self.table("silver", source, BY_ORDER_DATE)

    def quarantine(self, source: str = ORDERS) -> Table:
        return self.table("silver", f"{source}_quarantine", BY_ORDER_DATE)

    def silver_customers(self) -> Table:
        return self.table("silver", CUSTOMERS)

    def silver_products(self) -> Table:
        return self.table("silver", PRODUCTS)

    def silver_prices(self) -> Table:
        return self.table("silver", PRICES)

    def price_history(self) -> Table:
        return self.table("gold", "price_history")

    def yearly_prices(self) -> Table:
        return self.table("gold", "yearly_prices")

    def parent_prices(self) -> Table:
        """Return the parent company's yearly price table (merge only, as it has other writers)."""
        return self.table("gold", "dim_gross_price")

    def gold_orders(self, source: str = ORDERS) -> Table:
        return self.table("gold", f"fact_{source}", BY_DATE_AND_CUSTOMER)

    def gold_lines(self, source: str = ORDERS) -> Table:
        return self.table("gold", f"fact_{source}_lines", BY_MONTH_AS_COMPUTED)
