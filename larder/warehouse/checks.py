"""Data quality checks for the star schema."""

from pyspark.sql import DataFrame, SparkSession

from larder.layers import Layers, open_layers
from larder.operators.checks import Check, check_report, enforce_checks, find_violations
from larder.sources.catalog import publish_table
from larder.sources.tables import Table
from larder.warehouse.models import FACT_TABLE, MART_MODELS, mart_table
from larder.warehouse.settings import MARTS, Warehouse

MART_CHECKS = (
    Check("dim_customers", "customer_id", "unique"),
    Check("dim_customers", "customer_id", "not_null"),
    Check("dim_products", "product_id", "unique"),
    Check("dim_products", "product_id", "not_null"),
    Check(FACT_TABLE, "order_line_id", "unique"),
    Check(FACT_TABLE, "order_line_id", "not_null"),
    Check(FACT_TABLE, "order_id", "not_null"),
    Check(FACT_TABLE, "customer_id", "not_null"),
    Check(FACT_TABLE, "customer_id", "relationships", parent="dim_customers"),
    Check(FACT_TABLE, "product_id", "not_null"),
    # Orders for placeholder products are a known issue in the order system.
    Check(
        FACT_TABLE,
        "product_id",
        "relationships",
        parent="dim_products",
        severity="warn",
    ),
    Check(FACT_TABLE, "order_qty", "not_null"),
)


def run_checks_job(warehouse: Warehouse) -> None:
    """Run the mart checks and save the report. Raise on failures, but not on warnings."""
    enforce_checks(record_checks(warehouse))


def report_table(warehouse: Warehouse) -> Table:
    return warehouse.table(MARTS, "check_report")


def record_checks(warehouse: Warehouse) -> DataFrame:
    """Check the stored marts, write the report to the marts namespace and return it."""
    marts = {name: mart_table(warehouse, name).read() for name in MART_MODELS}
    report = report_table(warehouse)
    report.overwrite(check_report(marts, MART_CHECKS))
    warehouse.create_namespace(MARTS)
    publish_table(report)
    return report.read()


def _marts(layers: Layers) -> dict[str, DataFrame]:
    return {
        "dim_customers": layers.dim_customers,
        "dim_products": layers.dim_products,
        FACT_TABLE: layers.mart_fact_orders,
    }


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass, warn or fail status of each mart check."""
    return check_report(_marts(open_layers(spark, data_dir)), MART_CHECKS)


def mart_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all values that violate a mart check, so they can be fixed upstream."""
    return find_violations(_marts(open_layers(spark, data_dir)), MART_CHECKS)
